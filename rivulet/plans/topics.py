"""Jobs over captured topic records (``topic_records``): the topics ``test``
(user names), ``test1`` (numbered keys) and ``lines`` (text lines).

A capture may hold a record position more than once; those rows are copies
and count once. A value produced again at a new offset is a new record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.codec import decode_utf8
from rivulet.plans.folder import count_words
from rivulet.functions.text import strip_one_cr, words
from rivulet.sinks.files import write_lines, write_table
from rivulet.sinks.topics import to_records, write_topic
from rivulet.sources.tables import read_table
from rivulet.sources.topics import decoded, keyed_check, of_topic, partition_offsets, read_topic, unique_positions
from rivulet.workspace import run_folder


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def topic_printout(
    spark: SparkSession,
    tables_dir: str,
    bootstrap_servers: str | None = None,
    group_id: str = "rivulet-printout",
) -> DataFrame:
    """Values of topic ``test`` from the earliest offset as text, each record
    once, also written as text lines. Reads the topic on
    ``bootstrap_servers`` when given, otherwise the captured records."""
    if bootstrap_servers:
        source = read_topic(spark, bootstrap_servers, "test", group_id, streaming=False)
    else:
        source = _records(spark, tables_dir)
    recs = of_topic(source, "test")
    out = run_folder(spark, "topic_printout")
    result = write_table(
        recs.select("partition", "offset", decode_utf8("value").alias("value_text")), f"{out}/records"
    )
    write_lines(result, F.coalesce("value_text", F.lit("null")), f"{out}/lines")
    return result


def decode_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's key and value as text, with a UTF-8 validity flag."""
    return decoded(unique_positions(_records(spark, tables_dir)))


def topic_capture_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record position with the number of captured copies."""
    return unique_positions(_records(spark, tables_dir), with_copies=True)


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets captured, gaps and where to resume."""
    return partition_offsets(_records(spark, tables_dir))


def keyed_topic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records of topic ``test1``, stored as a quarantine table."""
    bad = keyed_check(of_topic(_records(spark, tables_dir), "test1"))
    return write_table(bad, f"{run_folder(spark, 'keyed_topic_check')}/quarantine")


def topic_lines_words(records: DataFrame) -> DataFrame:
    """Word occurrences in the text values of the ``lines`` topic."""
    text = strip_one_cr(decode_utf8("value"))
    return records.where(F.col("value").isNotNull()).select(F.explode(words(text)).alias("word"))


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals over topic ``lines`` read from its earliest offset."""
    return count_words(topic_lines_words(of_topic(_records(spark, tables_dir), "lines")))


def top_words_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of topic ``lines`` per UTC hour; ties go
    to the word that sorts first by code points."""
    hour_micros = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / hour_micros) * hour_micros)
    lines = of_topic(_records(spark, tables_dir), "lines").where(F.col("value").isNotNull())
    text = strip_one_cr(decode_utf8("value"))
    counts = lines.select(hour.alias("hour"), F.explode(words(text)).alias("word")).groupBy("hour", "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    best = Window.partitionBy("hour").orderBy(F.desc("cnt"), "word")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "hour", "rank", "word", "cnt"
    )


def keyed_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic as a table: the current value of each key, by timestamp,
    then partition, then offset. A null value deletes its key."""
    newest = F.max(F.struct("timestamp", "partition", "offset", "value")).alias("_newest")
    current = _records(spark, tables_dir).where(F.col("key").isNotNull()).groupBy("topic", "key").agg(newest)
    return current.where(F.col("_newest.value").isNotNull()).select(
        "topic", "key", "_newest.value", "_newest.partition", "_newest.offset", "_newest.timestamp"
    )


def keyed_numbers(spark: SparkSession, n: int = 100, topic: str = "test1") -> DataFrame:
    """``n`` records whose key and value are the decimal text of 0 to n-1."""
    ids = spark.range(n)
    return to_records(ids, topic, value=F.col("id").cast("string"), key=F.col("id").cast("string"))


def publish_keyed_numbers(
    spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None
) -> DataFrame:
    """The hundred keyed records for topic ``test1``.

    The records are staged in an outbox table next to the captured topic's
    resume offsets (where the appended records will land; earlier records of
    the topic stay untouched). With ``bootstrap_servers`` the outbox is sent
    to the topic, and a failed send fails the job.
    """
    out = run_folder(spark, "publish_keyed_numbers")
    captured = of_topic(_records(spark, tables_dir), "test1")
    write_table(partition_offsets(captured), f"{out}/resume_offsets")
    outbox = write_table(keyed_numbers(spark), f"{out}/outbox")
    if bootstrap_servers:
        write_topic(outbox, bootstrap_servers)
    return outbox
