"""Jobs that run once a day and keep their results in stored tables.

Each job has a function for one day: it reads that day's input, changes its tables
in one step (see :mod:`rivulet.sinks.steps`) and remembers the day, so running a day
again changes nothing and a run that broke off is simply repeated. The function
with the job's name runs all days of a table in order; with ``state`` it goes on
after the last day done there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.keyed import latest
from rivulet.plans.actions import profiles, snapshot
from rivulet.plans.common import utc_day
from rivulet.plans.folder import count_words, tokens
from rivulet.sinks.steps import StepTables
from rivulet.sinks.topics import to_records, write_topic
from rivulet.sources.folder import VERSION, all_version_lines
from rivulet.sources.tables import read_table
from rivulet.workspace import run_folder

_EPOCH = dt.date(1970, 1, 1)


def _start(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def on_day(time: str, day: dt.date) -> Column:
    """Whether ``time`` lies on the UTC day. A plain range, so that it reaches
    the scan as a filter."""
    return (F.col(time) >= _start(day)) & before_end(time, day)


def before_end(time: str, day: dt.date) -> Column:
    """Whether ``time`` lies before the end of the UTC day."""
    return F.col(time) < _start(day + dt.timedelta(days=1))


def _every_day(
    rows: DataFrame, time: str, state: str | None, job: str, one_day: Callable[[StepTables, DataFrame, dt.date], None]
) -> StepTables:
    spark = rows.sparkSession
    tables = StepTables(spark, state or run_folder(spark, job))
    # The list of days with data is one short row per day.
    days = [r.day for r in rows.select(utc_day(F.col(time)).alias("day")).dropna().distinct().orderBy("day").collect()]
    for day in days:
        one_day(tables, rows, day)
    return tables


def _number(day: dt.date) -> int:
    return (day - _EPOCH).days


def _done(tables: StepTables, day: dt.date) -> bool:
    return _number(day) <= tables.step


PROFILE = "user_id string, seq long, age string, city string"


def upsert_profiles(tables: StepTables, profile_lines: DataFrame, day: dt.date) -> None:
    """Merge one day's profile lines into table ``profiles``: a user's row is
    replaced whole by a valid line with a larger seq. Parts of the table without
    such a user keep their files."""
    if _done(tables, day):
        return
    valid = profiles(profile_lines.where(on_day("received_at", day))).select("user_id", "seq", "age", "city")
    merged = tables.fold("profiles", valid, ["user_id"], lambda rows: latest(rows, ["user_id"], "seq", ["age", "city"]))
    tables.publish(_number(day), replace={"profiles": merged})


def profile_snapshot_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Maintain a stored profile snapshot by upserting each UTC day's lines."""
    lines = read_table(spark, tables_dir, "profile_lines")
    return _every_day(lines, "received_at", state, "profile_snapshot_upsert", upsert_profiles).read("profiles", PROFILE)


PROFILE_RECORD = "day date, topic string, key binary, value binary"


def publish_changed_profiles(
    tables: StepTables, profile_lines: DataFrame, day: dt.date, topic: str, bootstrap_servers: str | None = None
) -> None:
    """Publish the users whose age or city at the end of the day isn't that of
    the day before, and update the published state.

    Records are sent before the state changes: after a failure the day is sent
    again, and none is lost."""
    if _done(tables, day):
        return
    lines = profile_lines.where(on_day("received_at", day))
    newest = snapshot(profiles(lines)).select("user_id", "seq", "age", "city")
    known = tables.read("profiles", PROFILE).select(
        "user_id", F.col("seq").alias("_seq"), F.struct("age", "city").alias("_before")
    )
    both = newest.join(known, "user_id", "left")
    changed = both.where((F.col("_seq").isNull() | (F.col("seq") > F.col("_seq"))) & ~F.col("_before").eqNullSafe(F.struct("age", "city")))
    records = to_records(changed, topic, value=F.concat_ws(",", "user_id", "age", "city"), key=F.col("user_id"))
    written = tables.write(records.select(F.lit(day).alias("day"), "topic", "key", "value"))
    if bootstrap_servers:
        write_topic(tables.stored(written, PROFILE_RECORD).drop("day"), bootstrap_servers)
    merged = tables.fold("profiles", newest, ["user_id"], lambda rows: latest(rows, ["user_id"], "seq", ["age", "city"]))
    tables.publish(_number(day), add={"records": written}, replace={"profiles": merged})


def publish_profile_changes(
    spark: SparkSession, tables_dir: str, state: str | None = None, topic: str = "profiles",
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Per UTC day, one keyed record for each user whose profile changed, sent to
    ``topic`` where ``bootstrap_servers`` are given."""

    def one_day(tables: StepTables, lines: DataFrame, day: dt.date) -> None:
        publish_changed_profiles(tables, lines, day, topic, bootstrap_servers)

    lines = read_table(spark, tables_dir, "profile_lines")
    tables = _every_day(lines, "received_at", state, "publish_profile_changes", one_day)
    return tables.read("records", PROFILE_RECORD).drop("topic")


WORD_CHANGE = "day date, word string, total long, delta long"
FILE = "path string, modified_at timestamp"


def update_word_totals(tables: StepTables, listing: DataFrame, until: dt.date) -> None:
    """Bring the word totals of a folder to the end of the day ``until``, from the
    last day done. Words of replaced files leave, those of new versions come in;
    only the lines of these versions are read."""
    if _done(tables, until):
        return
    since = _EPOCH + dt.timedelta(days=tables.step + 1)
    news = listing.where((F.col("modified_at") >= _start(since)) & before_end("modified_at", until)).select(*VERSION, utc_day(F.col("modified_at")).alias("day"))
    news = news.groupBy("path", "day").agg(F.max("modified_at").alias("modified_at"))  # what each day ends with

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("path").agg(F.max("modified_at").alias("modified_at"))

    known = tables.read("files", FILE).join(news, "path", "left_semi").withColumn("day", F.lit(None).cast("date"))
    later = F.lead("day").over(Window.partitionBy("path").orderBy("modified_at"))  # few versions per path
    versions = tables.write(known.unionByName(news).withColumn("replaced", later))
    versions = tables.stored(versions, f"{FILE}, day date, replaced date")
    first = versions.agg(F.min("modified_at")).first()[0]

    lines = listing.where((F.col("modified_at") >= F.lit(first)) & before_end("modified_at", until))
    lines = all_version_lines(lines.join(versions, VERSION, "left_semi")).join(versions, VERSION)
    found = tokens(lines, ("day", "replaced")).groupBy("word", "day", "replaced").agg(F.count("*").alias("n"))
    came, went = F.struct("day", F.col("n").alias("n")), F.struct(F.col("replaced").alias("day"), (-F.col("n")).alias("n"))
    signed = found.select("word", F.explode(F.array(came, went)).alias("c")).select("word", "c.day", "c.n").dropna()
    changes = tables.write(signed.groupBy("word", "day").agg(F.sum("n").alias("delta")).where("delta <> 0"))
    changes = tables.stored(changes, "word string, day date, delta long")

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"))

    totals = tables.fold("totals", changes.withColumnRenamed("delta", "cnt"), ["word"], add_up)
    after = Window.partitionBy("word").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    still_to_come = F.coalesce(F.sum("delta").over(after), F.lit(0))
    report = changes.withColumn("later", still_to_come).join(tables.stored(totals, "word string, cnt long"), "word")
    report = tables.write(report.select("day", "word", (F.col("cnt") - F.col("later")).alias("total"), "delta"))
    files = tables.fold("files", news, ["path"], newest)
    tables.publish(_number(until), add={"changes": report}, replace={"files": files, "totals": totals})


def daily_word_total_changes(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Per UTC day, the words whose total over the folder changed: the total at
    the end of the day (0: gone) and the change. Run daily, it reads only what a
    day changed; days that were left out are caught up with in one run."""
    listing = read_table(spark, tables_dir, "doc_lines")
    tables = StepTables(spark, state or run_folder(spark, "daily_word_total_changes"))
    last = listing.agg(F.max(utc_day(F.col("modified_at")))).first()[0]
    if last is not None:
        update_word_totals(tables, listing, last)
    return tables.read("changes", WORD_CHANGE)


LOAD = "day date, topic string, partition int, from_offset long, to_offset long, n_records long, n_missing long"
RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def load_topics(tables: StepTables, records: DataFrame, day: dt.date) -> None:
    """Load every topic partition up to the last record of a day, from where its
    last load ended (at first, from its smallest offset). Table ``records`` gets
    each record once, and ``ledger`` the offset ranges loaded."""
    if _done(tables, day):
        return
    place = ["topic", "partition"]
    ends = records.where(on_day("timestamp", day)).groupBy(*place).agg((F.max("offset") + 1).alias("to_offset"))
    loaded = tables.read("ledger", LOAD).groupBy(*place).agg(F.max("to_offset").alias("next"))
    ranges = ends.join(loaded, place, "left").where(F.col("next").isNull() | (F.col("to_offset") > F.col("next")))
    ranges = tables.write(ranges)  # one row per topic partition
    ranges = tables.stored(ranges, "topic string, partition int, to_offset long, next long")
    inside = (F.col("offset") < F.col("to_offset")) & (F.col("next").isNull() | (F.col("offset") >= F.col("next")))
    found = records.join(ranges, place).where(inside)
    written = tables.write(found.select(*records.columns).dropDuplicates([*place, "offset"]))
    counts = tables.stored(written, RECORD).groupBy(*place).agg(F.count("*").alias("n_records"), F.min("offset").alias("first"))
    ledger = ranges.join(counts, place).select(
        F.lit(day).alias("day"), *place, F.coalesce("next", "first").alias("from_offset"), "to_offset", "n_records",
        (F.col("to_offset") - F.coalesce("next", "first") - F.col("n_records")).alias("n_missing"),
    )
    tables.publish(_number(day), add={"records": written, "ledger": tables.write(ledger)})


def topic_daily_load(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Load captured topics in daily runs; returns the ledger of offset ranges."""
    records = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "timestamp", "key", "value")
    return _every_day(records, "timestamp", state, "topic_daily_load", load_topics).read("ledger", LOAD)
