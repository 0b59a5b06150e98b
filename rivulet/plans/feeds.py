"""Merging two differently typed number feeds into labelled text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.combine import labelled, merge
from rivulet.sinks.files import write_lines, write_table
from rivulet.sources.tables import read_table
from rivulet.workspace import run_folder


def labelled_feeds(int_feed: DataFrame, long_feed: DataFrame) -> DataFrame:
    """``source, seq, line``: ``stream1: <value>`` for the int feed and
    ``stream2: <value>`` for the long feed, null written ``null``; every row
    of both inputs, duplicates kept."""
    return merge([labelled(int_feed, "stream1"), labelled(long_feed, "stream2")])


def labelled_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds as one set of labelled lines, also written as text."""
    merged = labelled_feeds(read_table(spark, tables_dir, "int_feed"), read_table(spark, tables_dir, "long_feed"))
    out = run_folder(spark, "labelled_merge")
    result = write_table(merged, f"{out}/merged")
    write_lines(result, "line", f"{out}/lines")
    return result
