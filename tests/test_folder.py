"""Watched-folder jobs: incremental re-reading and the text round trip."""

import datetime as dt
import os

from pyspark.sql import Window, functions as F

from rivulet.plans.common import line_levels
from rivulet.plans.folder import rescan_changed_files, rolling_counts, tokens
from rivulet.sinks.files import read_lines, write_lines
from rivulet.functions.text import strip_one_cr
from rivulet.sources.folder import current_lines, line_positions

SCHEMA = "path string, modified_at timestamp, line_no int, line string"


def at(s):
    return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)


def test_incremental_runs_equal_one_run(spark, scratch):
    rows = [
        ("a", at(0), 1, "x y x"),
        ("a", at(0), 1, "x y x"),  # listed twice
        ("a", at(9), 1, "x y x"),
        ("a", at(9), 2, "x z"),
        ("b", at(20), 1, ""),
    ]
    listing = spark.createDataFrame(rows, SCHEMA)
    one = rescan_changed_files(spark, listing, f"{scratch}/one", 0)
    state = f"{scratch}/inc"
    rescan_changed_files(spark, listing.where(F.col("modified_at") < at(5)), state, 0)
    rescan_changed_files(spark, listing.where(F.col("modified_at") < at(15)), state, 1)
    inc = rescan_changed_files(spark, listing, state, 2)
    again = rescan_changed_files(spark, listing, state, 3)  # nothing new: unchanged
    want = {"x": 5, "y": 2, "z": 1, "": 1}
    for df in (one, inc, again):
        assert {r.word: r.cnt for r in df.collect()} == want
    ledger = spark.read.parquet(f"{state}/ledger/run=3")
    assert ledger.count() == 3


def test_text_round_trip_keeps_lines(spark, scratch):
    # Lines made up for the test: empty, blank, tabs, trailing CR, accents, CJK.
    lines = ["", "  ", "a\tb", "x\r", "x\r\r", "é é", "漢字", " lead", "trail  ", "a\rb"]
    df = spark.createDataFrame([(l, "d1" if i % 2 else "d2") for i, l in enumerate(lines)], "line string, day string")
    write_lines(df, "line", f"{scratch}/out", partition_by=["day"])
    back = read_lines(spark, f"{scratch}/out").select(strip_one_cr("value").alias("line"))
    want = sorted(l[:-1] if l.endswith("\r") else l for l in lines)
    assert sorted(r.line for r in back.collect()) == want


def test_rerunning_a_run_is_idempotent(spark, scratch):
    rows = [("a", at(0), 1, "x y"), ("b", at(9), 1, "y")]
    listing = spark.createDataFrame(rows, SCHEMA)
    state = f"{scratch}/state"
    rescan_changed_files(spark, listing.where(F.col("path") == "a"), state, 0)
    first = {r.word: r.cnt for r in rescan_changed_files(spark, listing, state, 1).collect()}
    again = {r.word: r.cnt for r in rescan_changed_files(spark, listing, state, 1).collect()}
    assert first == again == {"x": 1, "y": 2}


def test_only_changed_files_are_read_again(spark, scratch):
    from rivulet.plans.folder import recount_text_folder
    from rivulet.sinks.steps import StepTables
    from rivulet.sources.folder import read_changed_files

    folder, state = f"{scratch}/in box", f"{scratch}/state"
    os.makedirs(f"{folder}/below")

    def put(name, text, time):
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
        os.utime(f"{folder}/{name}", (time, time))

    def read():
        lines = read_changed_files(StepTables(spark, state), folder).collect()
        return sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines)

    big = [f"line {i} " + "x" * (i % 90) for i in range(3000)]
    put("a.txt", "x y\r\n\nx", 1000)
    put("below/big.txt", "\n".join(big), 1000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # the large file in several blocks
    try:
        assert read() == sorted([("a.txt", 1, "x y\r"), ("a.txt", 2, ""), ("a.txt", 3, "x")] + [
            ("big.txt", i + 1, line) for i, line in enumerate(big)
        ])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

    def count():
        return {r.word: r.cnt for r in recount_text_folder(spark, folder, state).collect() if r.word in ("x", "y", "line")}

    assert count() == {"x": 2 + 3000 // 90 + 1, "y": 1, "line": 3000} and read() == []
    put("a.txt", "x y\r\n\nx\ny", 2000)  # grows, and is counted again in full
    assert {name for name, *_ in read()} == {"a.txt"}
    assert count() == {"x": 4 + 3000 // 90 + 1, "y": 3, "line": 3000} == count()


def test_positions_follow_time_path_and_line(spark, scratch):
    rows = [(f"f{i * 7 % 50:02}", at(i % 3), n, "x") for i in range(50) for n in range(1, 2 + i % 4)]
    rows += [("f00", at(1), 1, "newer"), ("none", None, 1, "x"), ("f01", at(9), None, "no number")]
    listing = spark.createDataFrame(rows, SCHEMA)
    got = line_positions(listing, listing, f"{scratch}/order").orderBy("position").collect()
    assert len({r.position for r in got}) == len(got) == sum(r[1] is not None for r in rows)
    keys = [(r.modified_at, r.path, r.line_no or 0) for r in got]
    assert keys == sorted(keys)


def test_rolling_counts_spread_large_files_and_equal_times(spark, scratch):
    n = F.col("id")
    large = spark.range(150_000).select(F.lit("large").alias("path"), (n + 1).alias("line_no"))
    small = spark.range(90_000).select(F.format_string("s%05d", n % 30_000).alias("path"), F.expr("id div 30000"))
    listing = large.union(small).select(
        "path",
        F.lit(at(0)).alias("modified_at"),
        F.col("line_no").cast("int").alias("line_no"),
        F.concat(F.lit("the "), F.col("line_no") % 5).alias("line"),
    )
    lines = current_lines(listing)
    got = rolling_counts(lines, listing, f"{scratch}/order")
    order = Window.partitionBy("word").orderBy("path", "line_no", "pos")
    want = tokens(lines).withColumn("cnt", F.row_number().over(order).cast("long")).select(*got.columns)
    assert got.count() == 480_000 and got.exceptAll(want).isEmpty()
    buckets = line_positions(lines, listing, f"{scratch}/again").groupBy(line_levels(F.col("position"))[0]).count()
    assert buckets.count() == 4 and buckets.agg(F.max("count")).first()[0] <= 2**16


def test_line_positions_follow_time_and_path_over_several_ranges(spark, scratch):
    """Every file version gets later positions than those before it, whichever range holds it."""
    # File names and times made up for the test.
    versions = [(f"f{i * 7 % 40:02}", i // 3) for i in range(40)]
    lines = [(path, at, n, "a b") for path, at in versions for n in (1, 2, 5)]
    listing = spark.createDataFrame(lines, "path string, at long, line_no int, line string")
    listing = listing.select("path", F.timestamp_seconds("at").alias("modified_at"), "line_no", "line")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", False)  # which would bring so few rows into one range
        placed = line_positions(listing, listing, f"{scratch}/ranges").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert spark.read.parquet(f"{scratch}/ranges").select("range").distinct().count() > 1
    by_position = [(r.modified_at, r.path, r.line_no) for r in sorted(placed, key=lambda r: r.position)]
    assert len({r.position for r in placed}) == len(lines) and by_position == sorted(by_position)
