"""Captured topic records: decoding, de-duplication, offsets and checks."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rivulet.functions.codec import decode_utf8, is_valid_utf8
from rivulet.plans.topics import topic_word_count
from rivulet.sources.topics import keyed_check
from rivulet.sources.topics import partition_offsets, unique_positions


def test_decode_matches_python_replacement(spark):
    # Byte strings made up for the test, several of them invalid UTF-8.
    values = [b"ok", b"\xff\xfeab", b"a\xe2\x82", b"\xed\xa0\x80x", b"\xf0\x9f\x98\x80", None, b"\xc3\x28", b"4f83\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    rows = df.select("i", decode_utf8("v").alias("s"), is_valid_utf8("v").alias("ok")).orderBy("i").collect()
    for v, r in zip(values, rows):
        if v is None:
            assert r.s is None and r.ok is None
        else:
            assert r.s == v.decode("utf-8", "replace")
            try:
                v.decode("utf-8")
                assert r.ok is True
            except UnicodeDecodeError:
                assert r.ok is False


def records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    )


def test_positions_offsets_and_keyed_check(spark):
    import datetime as dt

    ts = dt.datetime(2026, 3, 2)
    rows = [
        ("test1", 0, 0, ts, b"0", b"0"),
        ("test1", 0, 0, ts, b"0", b"0"),  # captured twice
        ("test1", 0, 1, ts, None, b"1"),
        ("test1", 0, 3, ts, b"2", None),
        ("test1", 1, 5, ts, b"3", b"4"),
        ("test1", 1, 6, ts, b"07", b"07"),
        ("test1", 1, 7, ts, b"100", b"100"),
        ("test1", 1, 8, ts, b"-1", b"-1"),
        ("test1", 1, 9, ts, b"99", b"99"),
        ("test1", 1, 10, ts, b"5\n", b"5\n"),
    ]
    df = records(spark, rows)
    dedup = unique_positions(df, with_copies=True)
    assert dedup.count() == 9 and dedup.where("copies = 2").count() == 1
    offs = {(r.partition): (r.min_offset, r.max_offset, r.n_records, r.n_missing, r.next_offset) for r in partition_offsets(df).collect()}
    assert offs == {0: (0, 3, 3, 1, 4), 1: (5, 10, 6, 0, 11)}
    reasons = {r.offset: r.reason for r in keyed_check(unique_positions(df)).collect()}
    assert reasons == {1: "null_key", 3: "null_value", 5: "mismatch", 6: "bad_number", 7: "bad_number", 8: "bad_number", 10: "bad_number"}


def test_topic_word_count_matches_python(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    got = {r.word: r.cnt for r in topic_word_count(spark, tables_dir).collect()}
    t = pq.read_table(os.path.join(tables_dir, "topic_records.parquet")).to_pylist()
    seen, counts = set(), Counter()
    for r in t:
        pos = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != "lines" or pos in seen:
            continue
        seen.add(pos)
        if r["value"] is None:
            continue
        line = r["value"].decode("utf-8", "replace")
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            words = [""]
        elif line.strip(" ") == "":
            words = []
        else:
            words = line.rstrip(" ").split(" ")
        counts.update(words)
    assert got == dict(counts)


def python_positions(tables_dir):
    seen = {}
    for r in pq.read_table(os.path.join(tables_dir, "topic_records.parquet")).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def valid(b):
    if b is None:
        return None
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decoded_values_and_printout_match_python(spark, data_dir, which):
    from rivulet.plans.topics import decode_topic_values, topic_printout

    tables_dir = os.path.join(data_dir, which)
    recs = python_positions(tables_dir)
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text, r.valid_utf8)
           for r in decode_topic_values(spark, tables_dir).collect()}
    assert got == {p: (decode(r["key"]), decode(r["value"]), valid(r["value"])) for p, r in recs.items()}
    printed = {(r.partition, r.offset): r.value_text for r in topic_printout(spark, tables_dir).collect()}
    assert printed == {(p[1], p[2]): decode(r["value"]) for p, r in recs.items() if p[0] == "test"}
