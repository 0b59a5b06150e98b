"""Reports over made-up rows, with expected rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.operators.enrich import lookup
from rivulet.operators.sessions import sessions
from rivulet.plans import actions, topics
from rivulet.sinks.files import read_lines
from rivulet.streaming import jobs
from rivulet.streaming.runner import run, stored_rows


def save(df, folder, name):
    df.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_pause_of_exactly_the_gap_keeps_a_session(spark):
    at = [("a", 0), ("a", 1800), ("a", 3600), ("a", 5401), ("b", 3599), ("b", 3601), ("a", 86_400), ("a", 0)]
    rows = spark.createDataFrame(at, "user string, at long").withColumn("at", F.timestamp_seconds("at"))
    got = sessions(rows, "user", "at").select(
        "user", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_rows"
    )
    assert sorted(map(tuple, got.collect())) == [("a", 0, 3600, 4), ("a", 5401, 5401, 1), ("a", 86_400, 86_400, 1), ("b", 3599, 3601, 2)]


def test_a_busy_key_is_looked_up_in_several_tasks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        events = spark.range(1000).select("id", F.lit("busy").alias("k"))
        found = lookup(events, spark.createDataFrame([("busy", 7)], "k string, v int"), "k")
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(r.id for r in rows) == list(range(1000)) and {r.v for r in rows} == {7}
    assert len({r.task for r in rows}) > 1


def test_profile_periods_and_repairs(spark, scratch):
    # Profile and action lines made up for the test.
    minute = 2**33
    lines = [(1, "u,1,Oslo"), (2, "u,1,Oslo"), (minute, "u,2,Oslo"), (9 * minute, "u,1,Oslo"), (3, "w,,Rom"), (4, "w,5")]
    timed = [F.col("seq"), F.timestamp_seconds(F.lit(60)).alias("received_at"), F.col("line")]
    save(spark.createDataFrame(lines, "seq long, line string").select(timed), scratch, "profile_lines")
    acts = [(0, "u,e1"), (1, "u,e2"), (2, "w,e3"), (5, "x,e4"), (6, "u,e1")]
    save(spark.createDataFrame(acts, "seq long, line string").select(timed), scratch, "action_lines")
    assert sorted(map(tuple, actions.profile_history(spark, scratch).collect())) == [
        ("u", 1, minute, "1", "Oslo", 2),
        ("u", minute, 9 * minute, "2", "Oslo", 1),
        ("u", 9 * minute, None, "1", "Oslo", 1),
        ("w", 3, None, "", "Rom", 1),
    ]
    assert sorted(map(tuple, actions.repair_missed_enrichment(spark, scratch).collect())) == [
        (0, "u", "e1", 1, "1", "Oslo", "u,e1,1,Oslo"),
        (2, "w", "e3", 3, "", "Rom", "w,e3,,Rom"),
    ]
    day = dt.date(1970, 1, 1)
    assert set(map(tuple, actions.daily_city_activity(spark, scratch).collect())) == {
        (day, None, 3, 3), (day, "Oslo", 1, 1)
    }


def test_topic_tables(spark, scratch):
    # Records made up for the test: topic, partition, offset, seconds, key, value.
    rows = [
        ("lines", 0, 0, 10, None, b"b a b "), ("lines", 0, 0, 10, None, b"b a b "), ("lines", 1, 0, 3599, None, b"a"),
        ("lines", 0, 1, 3600, None, b"\xff"), ("lines", 0, 2, 3601, None, None), ("lines", 0, 3, 7200, None, b"  "),
        ("t", 0, 0, 5, b"k", b"old"), ("t", 1, 0, 5, b"k", b""), ("t", 0, 1, 6, b"gone", None), ("t", 0, 2, 5, b"gone", b"x"),
        ("t", 0, 3, 1, b"", b"y"),
    ]
    schema = "topic string, partition int, offset long, timestamp long, key binary, value binary"
    save(spark.createDataFrame(rows, schema).withColumn("timestamp", F.timestamp_seconds("timestamp")), scratch, "topic_records")
    words = topics.top_words_per_hour(spark, scratch).withColumn("hour", F.unix_seconds("hour"))
    assert sorted(map(tuple, words.collect())) == [(0, 1, "a", 2), (0, 2, "b", 2), (3600, 1, "\ufffd", 1)]
    assert len(topics.top_words_per_hour(spark, scratch, 1).collect()) == 2
    table = topics.keyed_topic_table(spark, scratch).select("key", "value", "partition", "offset")
    assert sorted((bytes(r.key), bytes(r.value), r.partition, r.offset) for r in table.collect()) == [
        (b"", b"y", 0, 3), (b"k", b"", 1, 0)
    ]


def test_streamed_line_reports_go_on_after_a_stop(spark, scratch):
    """Two runs over growing input give each line once, in the table and the text sink."""

    def add(name, rows, schema):
        frame = spark.createDataFrame(rows, schema)
        frame.write.mode("append").parquet(f"{scratch}/{name}")
        return spark.readStream.schema(frame.schema).parquet(f"{scratch}/{name}")

    tick = "seq long, k string, t int"
    for step in ([(1, "a", 1), (2, "b", 5)], [(5, "a", 9), (6, "a", 12)]):
        left = add("left", step, tick)
        right = add("right", [(s + 100, k, t, None) for s, k, t in step], tick + ", v int")
        run(jobs.join_report(left, right, f"{scratch}/join"))
    pairs = stored_rows(spark, f"{scratch}/join", "left_seq long, right_seq long, line string")
    got = sorted((r.left_seq, r.right_seq) for r in pairs.collect())
    assert got == [(1, 101), (1, 105), (2, 102), (5, 101), (5, 105), (6, 106)]
    texts = [r.value for r in read_lines(spark, f"{scratch}/join/lines").collect()]
    assert sorted(texts) == sorted(r.line for r in pairs.collect()) and "(a,9)<----->(a,1,null)" in texts

    raw = "seq long, received_at timestamp, line string"
    now = dt.datetime(2026, 1, 1)
    for acts, profs in (([(1, now, "u,e1"), (3, now, "u,e2"), (4, now, "u")], [(2, now, "u,7,Rom")]), ([(6, now, "u,e3")], [(5, now, "u,8,")])):
        for writer in jobs.action_enrichment(add("acts", acts, raw), add("profs", profs, raw), f"{scratch}/enriched"):
            run(writer)
    rows = jobs.enriched_lines(spark, f"{scratch}/enriched", complete=True)
    assert sorted(map(tuple, rows.collect())) == [(1, "u,e1,null,null"), (3, "u,e2,7,Rom"), (6, "u,e3,7,Rom")]
    texts = [r.value for r in read_lines(spark, f"{scratch}/enriched/lines").collect()]
    assert sorted(texts) == sorted(r.line for r in rows.collect())
    short = stored_rows(spark, f"{scratch}/enriched", "seq long", "quarantine")
    assert sorted(r.seq for r in short.collect()) == [4, 5]
