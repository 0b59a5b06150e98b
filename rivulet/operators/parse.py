"""Delimited lines to typed rows, and the rejects that are too short.

Fields come from splitting at every separator and dropping trailing empty
fields; there is no quoting, header or trimming, and extra fields are ignored.
Short lines are separated out rather than failing the job, so that they can
be quarantined with their source and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import delimited_fields


def with_fields(df: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """Add ``_fields`` (array) and ``n_fields`` (int) for ``line``."""
    return df.withColumn("_fields", delimited_fields(line, sep)).withColumn(
        "n_fields", F.size("_fields")
    )


def parse_lines(
    df: DataFrame,
    names: list[str],
    keep: list[str],
    line: str = "line",
    sep: str = ",",
) -> DataFrame:
    """Rows whose line has at least ``len(names)`` fields, with the first
    fields named ``names``; ``keep`` columns pass through, then ``n_fields``."""
    parsed = with_fields(df, line, sep).where(F.col("n_fields") >= len(names))
    return parsed.select(
        *keep,
        *[F.col("_fields")[i].alias(n) for i, n in enumerate(names)],
        "n_fields",
    )


def short_lines(df: DataFrame, need: int, source: str, line: str = "line", sep: str = ",") -> DataFrame:
    """Rows whose line has fewer than ``need`` fields: ``source, seq, line, n_fields``."""
    return (
        with_fields(df, line, sep)
        .where(F.col("n_fields") < need)
        .select(F.lit(source).alias("source"), "seq", F.col(line).alias("line"), "n_fields")
    )
