"""Word counting over a watched folder of text files (the ``doc_lines`` listing).

Words of a line: one trailing carriage return is removed; an empty line is one
empty word; a line of only spaces has none; otherwise trailing spaces are
dropped and the line is split at every single space, keeping empty pieces.
Words compare by exact code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import strip_one_cr, words
from rivulet.operators.keyed import running_total
from rivulet.operators.sketches import approx_distinct, frequent_items
from rivulet.plans.common import line_levels
from rivulet.sinks.files import write_lines, write_table
from rivulet.sinks.steps import StepTables
from rivulet.sources.folder import (
    all_version_lines,
    VERSION,
    current_lines,
    files_of,
    line_positions,
    read_changed_files,
    read_text_folder,
    version_ledger,
)
from rivulet.sources.tables import read_table
from rivulet.workspace import run_folder


def tokens(lines: DataFrame, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per word occurrence: ``*keep, pos, word``."""
    return lines.select(*keep, F.posexplode(words(strip_one_cr("line"))).alias("pos", "word"))


def count_words(occurrences: DataFrame) -> DataFrame:
    """``word, cnt``: partial counts per task, then one shuffle by word."""
    return occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_lines")


def word_count_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per word over the folder's current files, also written as
    ``(word,cnt)`` text lines."""
    out = run_folder(spark, "word_count_folder")
    totals = write_table(count_words(tokens(current_lines(_listing(spark, tables_dir)))), f"{out}/totals")
    write_lines(totals, F.format_string("(%s,%d)", "word", "cnt"), f"{out}/lines")
    return totals


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the current files with its 0-based position in its line."""
    return tokens(current_lines(_listing(spark, tables_dir))).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "word"
    )


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per file and word for the current content of the folder."""
    occ = tokens(current_lines(_listing(spark, tables_dir)))
    return occ.groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every word occurrence (ordered by modification time, path, line
    and position), that word's running total so far."""
    listing = _listing(spark, tables_dir)
    return rolling_counts(current_lines(listing), listing, run_folder(spark, "word_count_rolling"))


def rolling_counts(lines: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """``path, line_no, pos, word, cnt`` per word of ``lines``, which come from
    versions in ``listing``. A very large file, or many files of one
    modification time, are counted by several tasks. ``folder`` is new and
    takes the order of the files."""
    occ = tokens(line_positions(lines, listing, folder), ("path", "line_no", "position"))
    ran = running_total(occ, ["word"], ["position", "line_no", "pos"], *line_levels(F.col("position")))
    return ran.select("path", "line_no", F.col("pos").cast("int").alias("pos"), "word", "cnt")


def changed_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file version seen, with its status, stored for the next run."""
    out = run_folder(spark, "changed_file_ledger")
    return write_table(version_ledger(_listing(spark, tables_dir)), f"{out}/ledger")


def rescan_changed_files(
    spark: SparkSession, listing: DataFrame, state: str, run_id: int
) -> DataFrame:
    """One incremental run of the re-reading word count.

    Versions of the listing that are not yet in the ledger of run
    ``run_id - 1`` under ``state`` are read in full, their words are added to
    that run's totals, and the new ledger and totals are stored as run
    ``run_id``. Returns the new totals. A run that finds nothing new leaves
    the totals unchanged.
    """
    versions = listing.select(*VERSION).distinct()
    if run_id > 0:
        prior_ledger = spark.read.parquet(f"{state}/ledger/run={run_id - 1}")
        prior_totals = spark.read.parquet(f"{state}/totals/run={run_id - 1}")
    else:
        prior_ledger = spark.createDataFrame([], versions.schema)
        prior_totals = spark.createDataFrame([], "word string, cnt bigint")
    fresh = versions.join(prior_ledger, VERSION, "left_anti")
    new_lines = all_version_lines(listing.join(fresh, VERSION, "left_semi"))
    totals = (
        prior_totals.unionByName(count_words(tokens(new_lines)))
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    write_table(prior_ledger.unionByName(fresh), f"{state}/ledger/run={run_id}", replace=True)
    return write_table(totals, f"{state}/totals/run={run_id}", replace=True)


def word_count_changed_files(spark: SparkSession, tables_dir: str, state: str | None = None, run_id: int = 0) -> DataFrame:
    """Word totals where every changed file is read again in full, so old
    lines of appended files count once per version.

    One incremental run over the listing: versions missing from the ledger
    of the previous run under ``state`` are read and added to its totals.
    Scheduling this job repeatedly with increasing ``run_id`` keeps the
    totals current while each run reads only new and changed files.
    """
    state = state or run_folder(spark, "word_count_changed_files")
    return rescan_changed_files(spark, _listing(spark, tables_dir), state, run_id)


def recount_text_folder(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """Word totals over a folder of text files in which changed files are read
    again in full. Each call adds the files that are new or changed since the
    last call with the same ``state``, and opens no others."""
    tables = StepTables(spark, state)
    lines = read_changed_files(tables, folder)

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"))

    totals = tables.fold("totals", count_words(tokens(lines)), ["word"], add_up)
    tables.publish(tables.step + 1, add={"ledger": tables.write(files_of(lines))}, replace={"totals": totals})
    return tables.read("totals", "word string, cnt long")


def text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current lines as text files partitioned by their folder's
    date, then read them back as lines."""
    out = run_folder(spark, "text_roundtrip")
    cur = current_lines(_listing(spark, tables_dir)).withColumn(
        "day", F.regexp_extract("path", "^(?:.*/)?([^/]+)/[^/]+$", 1)
    )
    write_lines(cur, "line", f"{out}/lines", partition_by=["day"])
    return read_text_folder(spark, f"{out}/lines").select("line")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words in the current files, from a
    fixed-size HyperLogLog++ sketch per task."""
    occ = tokens(current_lines(_listing(spark, tables_dir)))
    return approx_distinct(occ, "word", rsd=0.01)


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word above 0.1% of all word occurrences, with its count."""
    occ = tokens(current_lines(_listing(spark, tables_dir)))
    return frequent_items(occ, "word", share=0.001).select("word", F.col("cnt").alias("cnt_est"))
