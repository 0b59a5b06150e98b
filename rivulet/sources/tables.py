"""Stored tables, read whole as DataFrames (bounded input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Column pruning and filter push-down reach the
    scan because everything downstream is expressed with Columns."""
    return spark.read.parquet(table_path(tables_dir, name))
