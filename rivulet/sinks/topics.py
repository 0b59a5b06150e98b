"""Topic records and the topic writer.

Records are rows ``topic, key, value`` with binary key and value. Writing
needs the Spark Kafka connector; a failed send fails the task (and, after
retries, the job) rather than being skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_records(df: DataFrame, topic: str, value: Column, key: Column | None = None) -> DataFrame:
    """``topic, key, value`` with text encoded as UTF-8 bytes; a missing key
    is null."""
    k = F.lit(None).cast("binary") if key is None else key.cast("string").cast("binary")
    return df.select(
        F.lit(topic).alias("topic"), k.alias("key"), value.cast("string").cast("binary").alias("value")
    )


def write_topic(records: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Send records to their topic. A batch frame is written at once; a
    streaming frame starts a query (at-least-once, with ``checkpoint``)."""
    if records.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    return None
