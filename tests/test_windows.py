"""Tumbling windows, window joins, co-groups and late rows."""

import random

from pyspark.sql import functions as F

from rivulet.operators.combine import (
    cogroup_line,
    join_line,
    pane_sizes,
    tagged_panes,
    window_cogroup,
    window_join,
)
from rivulet.operators.event_time import tumble_start
from rivulet.operators.lateness import late_rows

LEFT = [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
RIGHT = [("a", 1, 1), ("a", 11, 1), ("b", 2, 1), ("b", 12, 1), ("c", 14, 1), ("d", 15, 1)]


def sides(spark, left=LEFT, right=RIGHT):
    lt = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "seq long, k string, t int")
    rt = spark.createDataFrame(
        [(100 + i, k, t, v) for i, (k, t, v) in enumerate(right)], "seq long, k string, t int, v int"
    )
    return lt, rt


def test_join_fixture(spark):
    lt, rt = sides(spark)
    pairs = window_join(lt, rt, 10)
    lines = sorted(
        r.line for r in pairs.select(join_line(F.col("k"), F.col("left_t"), F.col("right_t"), F.col("right_v")).alias("line")).collect()
    )
    assert lines == ["(a,1)<----->(a,1,1)", "(a,2)<----->(a,1,1)", "(b,3)<----->(b,2,1)"]


def test_cogroup_fixture(spark):
    lt, rt = sides(spark)
    panes = tagged_panes(lt, rt, 5)
    lines = panes.select(
        "k", "window_start", "side", cogroup_line(F.col("side"), F.col("k"), F.col("t"), F.col("v")).alias("line")
    )
    got = {}
    for r in lines.collect():
        got.setdefault((r.window_start, r.k), {"left": [], "right": []})[r.side].append(r.line)
    assert {k: (sorted(v["left"]), sorted(v["right"])) for k, v in got.items()} == {
        (0, "a"): (["a1", "a2"], ["a11"]),
        (0, "b"): (["b3"], ["b21"]),
        (0, "c"): (["c4"], []),
        (10, "a"): ([], ["a111"]),
        (10, "b"): ([], ["b121"]),
        (10, "c"): ([], ["c141"]),
        (15, "d"): ([], ["d151"]),
    }
    sizes = {(r.k, r.window_start): (r.n_left, r.n_right, r.n_pairs) for r in pane_sizes(panes).collect()}
    assert sizes[("a", 0)] == (2, 1, 2) and sizes[("d", 15)] == (0, 1, 0)
    seqs = {(r.k, r.window_start): (r.left_seqs, r.right_seqs) for r in window_cogroup(panes).collect()}
    assert seqs[("a", 0)] == ([0, 1], [100]) and seqs[("c", 10)] == ([], [104])


def test_window_boundaries_and_nulls(spark):
    lt, rt = sides(spark, [("a", 9), (None, 1), ("n", None)], [("a", 10, 1), (None, 1, 1), ("n", None, 1)])
    assert window_join(lt, rt, 10).count() == 0
    df = spark.createDataFrame([(-1,), (0,), (4,), (5,), (None,), (2**31 - 1,)], "t int")
    got = [r.s for r in df.select(tumble_start("t", 5).alias("s")).collect()]
    assert got == [-5, 0, 0, 5, None, (2**31 - 1) // 5 * 5]


def test_null_keys_form_one_pane(spark):
    lt, rt = sides(spark, [(None, 1), (None, 2)], [(None, 3, None)])
    panes = tagged_panes(lt, rt, 5)
    sizes = pane_sizes(panes).collect()
    assert [(r.k, r.n_left, r.n_right, r.n_pairs) for r in sizes] == [(None, 2, 1, 0)]
    line = panes.where("side = 'right'").select(cogroup_line(F.col("side"), F.col("k"), F.col("t"), F.col("v"))).first()[0]
    assert line == "null3null"


def brute_late(rows, size):
    """Direct reading of the late-row rule over rows (side, seq, k, t)."""
    out = []
    for side, seq, k, t in rows:
        earlier = [r for r in rows if r[1] < seq and r[3] is not None]
        ml = max((r[3] for r in earlier if r[0] == "left"), default=None)
        mr = max((r[3] for r in earlier if r[0] == "right"), default=None)
        if t is None or ml is None or mr is None:
            continue
        wm = min(ml, mr)
        start = (t // size) * size
        if wm >= start + size:
            out.append((side, seq, k, t, start, wm))
    return sorted(out)


def test_late_rows_match_brute_force(spark):
    rnd = random.Random(11)
    rows, seq = [], 0
    for _ in range(400):
        seq += rnd.choice([0, 1, 1, 2, 5])  # equal seqs across sides arrive together
        side = rnd.choice(["left", "right"])
        t = None if rnd.random() < 0.05 else max(0, seq // 2 - rnd.choice([0, 0, 1, 3, 15, 40]))
        rows.append((side, seq, rnd.choice(["a", "b"]), t))
    # keep seq unique within a side
    seen, uniq = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            uniq.append(r)
    df = spark.createDataFrame(uniq, "side string, seq long, k string, t int")
    got = late_rows(df, 10, F.shiftright("seq", 3), F.shiftright("seq", 6))
    got = sorted(tuple(r) for r in got.select("side", "seq", "k", "t", "window_start", "watermark").collect())
    want = brute_late(uniq, 10)
    assert got == want
    assert len(want) > 10
