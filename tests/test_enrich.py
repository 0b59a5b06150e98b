"""Lookups and as-of enrichment."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.enrich import as_of, lookup
from rivulet.operators.prefix import WHOLE_ROWS, cut_busy_keys
from rivulet.plans.actions import actions, enrich_as_of, profiles, snapshot, upsert_snapshot


def fixture(spark):
    # Event and profile lines made up for the test, with arrival positions.
    acts = spark.createDataFrame(
        [(1, "1,e1"), (3, "1,e2"), (4, "2,e3"), (5, "1,e4,extra"), (6, "1"), (7, "1,")],
        "seq long, line string",
    ).withColumn("received_at", F.timestamp_seconds("seq"))
    profs = spark.createDataFrame(
        [(2, "1,18,Oslo"), (5, "1,19,Lima"), (8, "1,18,"), (9, "3,,x")], "seq long, line string"
    ).withColumn("received_at", F.timestamp_seconds("seq"))
    return actions(acts), profiles(profs)


def test_as_of_fixture(spark):
    a, p = fixture(spark)
    got = sorted(tuple(r) for r in enrich_as_of(a, p).collect())
    assert got == [
        (1, "1", "e1", None, None, None),
        (3, "1", "e2", 2, "18", "Oslo"),
        (4, "2", "e3", None, None, None),
        (5, "1", "e4", 5, "19", "Lima"),
    ]


def test_snapshot_and_lookup_fixture(spark):
    a, p = fixture(spark)
    snap = snapshot(p)
    assert sorted(tuple(r) for r in snap.collect()) == [("1", 5, "19", "Lima"), ("3", 9, "", "x")]
    got = sorted(
        (r.event_id, r.age, r.city)
        for r in lookup(a.select("seq", "user_id", "event_id"), snap.select("user_id", "age", "city"), "user_id").collect()
    )
    assert got == [("e1", "19", "Lima"), ("e2", "19", "Lima"), ("e3", None, None), ("e4", "19", "Lima")]


def test_upsert_is_idempotent_and_ordered(spark):
    _, p = fixture(spark)
    empty = spark.createDataFrame([], "user_id string, seq bigint, age string, city string")
    once = upsert_snapshot(empty, p)
    twice = upsert_snapshot(once, p)
    assert sorted(once.collect()) == sorted(twice.collect())
    older = upsert_snapshot(once, p.where("seq = 2"))
    assert sorted(older.collect()) == sorted(once.collect())


def levels(order):
    return F.shiftright(order, 4), F.shiftright(order, 8)


@pytest.mark.parametrize("whole_rows", [0, 300, WHOLE_ROWS])
def test_as_of_with_hot_key_matches_brute_force(spark, whole_rows):
    rnd = random.Random(5)
    events, updates = [], []
    for seq in range(1, 2500):
        user = "hot" if rnd.random() < 0.4 else str(rnd.randint(1, 20))
        if rnd.random() < 0.15:
            updates.append((seq, user, str(rnd.randint(1, 99)), rnd.choice(["A", "B", ""])))
            if rnd.random() < 0.3:
                events.append((seq, user, f"ev{seq}"))  # a tie: the update goes first
        else:
            events.append((seq, user, f"ev{seq}"))
    ev = spark.createDataFrame(events, "seq long, user_id string, event_id string")
    up = spark.createDataFrame(updates, "seq long, user_id string, age string, city string")
    got = as_of(ev, up, "user_id", "seq", ["age", "city"], levels, "profile_seq", whole_rows)
    want = []
    for seq, user, eid in events:
        cand = [u for u in updates if u[1] == user and u[0] <= seq]
        best = max(cand) if cand else (None, None, None, None)
        want.append((seq, user, eid, best[0], best[2], best[3]))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("whole_rows", [0, WHOLE_ROWS])
def test_as_of_with_missing_keys_fields_and_positions(spark, whole_rows):
    # Rows made up for the test.
    ev = spark.createDataFrame(
        [(5, None, "a"), (None, None, "b"), (None, "u", "c"), (600, "u", None), (601, "v", "d"), (601, "v", "d"), (2, "", "e")],
        "seq long, user_id string, event_id string",
    )
    up = spark.createDataFrame([(1, None, "1"), (3, "u", "2"), (599, "u", None), (601, "v", "3")], "seq long, user_id string, age string")
    got = as_of(ev, up, "user_id", "seq", ["age"], levels, "profile_seq", whole_rows)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [
            (5, None, "a", None, None), (None, None, "b", None, None), (600, "u", None, 599, None),
            (601, "v", "d", 601, "3"), (601, "v", "d", 601, "3"), (2, "", "e", None, None),
        ],
        key=repr,
    )


def test_only_busy_keys_are_cut(spark):
    rows = spark.range(40).select("id", F.when(F.col("id") < 30, "busy").when(F.col("id") < 39, "calm").alias("k"))
    cut = cut_busy_keys(rows, ["k"], *levels(F.col("id")), whole_rows=9)
    assert {tuple(r) for r in cut.select("k", "_fine", "_mid").collect()} == {
        ("busy", 0, 0), ("busy", 1, 0), ("calm", None, None), (None, 2, 0)
    }


def test_short_lines_are_quarantined_with_their_field_counts(spark):
    from rivulet.operators.parse import short_lines

    # Lines made up for the test.
    raw = spark.createDataFrame(
        [(1, "1"), (2, "1,"), (3, "1,18,"), (4, "1,,x"), (5, ""), (6, ",,,"), (7, "1,e1")], "seq long, line string"
    )
    acts = sorted((r.seq, r.n_fields) for r in short_lines(raw, 2, "action").collect())
    profs = sorted((r.seq, r.n_fields) for r in short_lines(raw, 3, "profile").collect())
    assert acts == [(1, 1), (2, 1), (5, 1), (6, 0)]
    assert profs == [(1, 1), (2, 1), (3, 2), (5, 1), (6, 0), (7, 2)]
