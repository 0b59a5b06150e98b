"""Topic records: reading a topic, and working with captured records.

A captured record row is ``topic, partition, offset, timestamp, key, value``
with binary key and value, the shape a topic reader produces. A position
``(topic, partition, offset)`` identifies one record; a capture may hold the
same position more than once, and those rows are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.codec import decode_utf8, is_valid_utf8

POSITION = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets`` (earliest by default).

    Needs the Spark Kafka connector on the classpath. The group id is passed
    through for broker-side quotas and monitoring; progress itself lives in
    the query checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(*POSITION, "timestamp", "key", "value")


def unique_positions(records: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per record position; copies of a captured row collapse.

    Records produced again at a new offset stay: they are other positions.
    """
    # Rows at one position are whole-row copies, so grouping by every column
    # is a hash aggregate that never sorts record values.
    cols = [*POSITION, "timestamp", "key", "value"]
    if not with_copies:
        return records.select(*cols).distinct()
    return records.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, each position once."""
    return unique_positions(records.where(F.col("topic") == topic))


def decoded(records: DataFrame) -> DataFrame:
    """Keys and values as text (U+FFFD for invalid bytes) plus a validity flag."""
    return records.select(
        *POSITION,
        "timestamp",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
        is_valid_utf8("value").alias("valid_utf8"),
    )


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: captured offset range, count, gaps and the offset
    where a reader that consumed everything resumes."""
    per = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_records"),
    )
    return per.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "n_records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("n_missing"),
        (F.col("max_offset") + 1).alias("next_offset"),
    )


def keyed_check(records: DataFrame) -> DataFrame:
    """Records violating the keyed-number format (key and value equal bytes,
    the decimal text of 0 to 99): ``partition, offset, reason``."""
    key_text = F.col("key").cast("string")
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("key") != F.col("value"), F.lit("mismatch"))
        .when(~F.coalesce(key_text.rlike("\\A(?:0|[1-9][0-9]?)\\z"), F.lit(False)), F.lit("bad_number"))
    )
    return records.select("partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())
