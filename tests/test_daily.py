"""Daily jobs: separate days equal one run, repeated days change nothing, and only
touched parts are rewritten."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.plans import daily
from rivulet.sinks.steps import StepTables

MONDAY = dt.date(2026, 3, 2)


def at(day, second=0):
    return dt.datetime(2026, 3, 2 + day, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_word_totals_follow_changed_files(spark, scratch):
    # Made-up listing: a grows on day 1, is rewritten on day 2; b comes twice on day 1.
    rows = [
        ("a", at(0), 1, "x y x"), ("a", at(0), 1, "x y x"), ("b", at(1), 1, "gone"), ("b", at(1, 5), 1, "y"),
        ("a", at(1), 1, "x y x"), ("a", at(1), 2, "z"), ("a", at(2), 1, "z"),
    ]
    listing = spark.createDataFrame(rows, "path string, modified_at timestamp, line_no int, line string")
    want = [(0, "x", 2, 2), (0, "y", 1, 1), (1, "y", 2, 1), (1, "z", 1, 1), (2, "x", 0, -2), (2, "y", 1, -1)]
    want = [(MONDAY + dt.timedelta(days=d), *rest) for d, *rest in want]
    for folder, days in (("one_run", [2]), ("daily", [0, 0, 1, 2, 1])):
        tables = StepTables(spark, f"{scratch}/{folder}")
        for day in days:
            daily.update_word_totals(tables, listing, MONDAY + dt.timedelta(days=day))
        assert sorted(tuple(r) for r in tables.read("changes", daily.WORD_CHANGE).collect()) == want


def test_profiles_are_merged_day_by_day(spark, scratch):
    # Made-up profile lines.
    rows = [(i, at(0), f"u{i},20,Rome") for i in range(50)]
    rows += [(100, at(1), "u7,21,Oslo"), (101, at(1), "short"), (102, at(1), "u8,20,Rome")]
    lines = spark.createDataFrame(rows, "seq long, received_at timestamp, line string")
    tables = StepTables(spark, scratch)
    daily.upsert_profiles(tables, lines, MONDAY)
    first = tables.files("profiles")
    for _ in range(2):
        again = StepTables(spark, scratch)
        daily.upsert_profiles(again, lines, MONDAY + dt.timedelta(days=1))
        second = again.files("profiles")
        assert 1 <= sum(first[part] != second[part] for part in first) <= 2
    got = {r.user_id: (r.seq, r.age, r.city) for r in again.read("profiles", daily.PROFILE).collect()}
    assert len(got) == 50 and got["u7"] == (100, "21", "Oslo") and got["u9"] == (9, "20", "Rome")


def test_topic_loads_resume_where_the_last_one_ended(spark, scratch):
    # Made-up records; offset 3 has an older time than offset 2, offset 4 is missing.
    rows = [("t", 0, 1, 0), ("t", 0, 1, 0), ("t", 0, 2, 1), ("t", 0, 3, 0), ("t", 0, 5, 2), ("t", 1, 9, 2)]
    records = spark.createDataFrame(
        [(t, p, o, at(day), None, bytes([o])) for t, p, o, day in rows], daily.RECORD
    )
    tables = StepTables(spark, scratch)
    for day in (0, 1, 2, 2):
        tables = StepTables(spark, scratch)
        daily.load_topics(tables, records, MONDAY + dt.timedelta(days=day))
    ledger = tables.read("ledger", daily.LOAD).withColumn("day", F.date_diff("day", F.lit(MONDAY)))
    assert sorted(tuple(r) for r in ledger.collect()) == [
        (0, "t", 0, 1, 4, 3, 0), (2, "t", 0, 4, 6, 1, 1), (2, "t", 1, 9, 10, 1, 0),
    ]
    loaded = tables.read("records", daily.RECORD)
    assert sorted((r.partition, r.offset) for r in loaded.collect()) == [(0, 1), (0, 2), (0, 3), (0, 5), (1, 9)]
