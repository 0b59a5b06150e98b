"""File outputs. Every writer refuses to overwrite: each run writes to a new
folder (see :mod:`rivulet.workspace`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_table(df: DataFrame, folder: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table.

    Reading back what was written cuts the lineage: a later action re-reads
    the files instead of recomputing the plan, and a lost executor costs a
    re-read, not a recomputation. With ``replace`` a folder left by an
    earlier attempt of the same run is overwritten, so re-running a failed
    run is safe.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def write_lines(
    df: DataFrame, line: Column | str, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one text line per row (plus optional partition folders)."""
    out = df.select(line if not isinstance(line, str) else df[line], *partition_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of every file below ``folder`` (``value`` column), split only
    at ``\\n``."""
    return spark.read.option("lineSep", "\n").text(folder)
