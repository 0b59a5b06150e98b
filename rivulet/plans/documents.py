"""Word counting over stored text documents (``documents``: one row per
document, lines separated by ``\\n``), with the same word rule as the folder
jobs: one trailing carriage return per line dropped, an empty line is one
empty word, an all-space line has none, otherwise split at every single space
after dropping trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import strip_one_cr, words
from rivulet.plans.folder import count_words
from rivulet.sources.tables import read_table


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of every document: ``doc_id, line_no`` (1-based),
    ``line``. A null text has no lines."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")).select(
        "doc_id", (F.col("pos") + 1).alias("line_no"), "line"
    )


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals over every line of every stored document."""
    lines = document_lines(read_table(spark, tables_dir, "documents"))
    return count_words(lines.select(F.explode(words(strip_one_cr("line"))).alias("word")))
