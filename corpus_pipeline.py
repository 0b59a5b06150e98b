"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder with the other tables. Every result is
stored and read again; a run that failed goes on after its last stored step when it
is given the same folder.

Null texts count as empty. Of documents that are alike the one with the smallest id
stays; rows without an id are compared with none and stay. An empty table gives no
sequences.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rivulet.llm import decontaminate, importance_sampling, line_dedup, packing, shingle_join
from rivulet.sinks.steps import StepTables
from rivulet.sources.tables import read_table
from rivulet.workspace import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn as resembling text that was labelled good."""
    labels = read_table(spark, tables_dir, "labels")
    return importance_sampling.resample(docs, labels).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return shingle_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``. Stages that are already
    stored in ``folder`` are not repeated."""
    tables = StepTables(spark, folder or run_folder(spark, "corpus_pipeline"))
    for number, (_, stage) in enumerate(STAGES):
        if number > tables.step:
            docs = _kept(tables) if number else read_table(spark, tables_dir, "documents")
            kept = stage(spark, docs, tables_dir)
            tables.publish(number, replace={"documents": tables.write(kept)}, notes={"schema": kept.schema.json()})
    return _kept(tables)


def _kept(tables: StepTables) -> DataFrame:
    return tables.read("documents", StructType.fromJson(json.loads(tables.notes["schema"])))
