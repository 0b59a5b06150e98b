"""Helpers shared by the training-text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rivulet.sinks.files import write_table
from rivulet.workspace import run_folder


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared checkpoint
    folder and return the stored table, so that later steps neither recompute
    it nor depend on the executors that made it."""
    return write_table(df, run_folder(df.sparkSession, job))


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds
