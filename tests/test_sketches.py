"""Distinct-count and frequent-item summaries against exact answers."""

import random
from collections import Counter

from rivulet.operators.sketches import approx_distinct, frequent_items


def test_approx_distinct_within_five_percent(spark):
    rnd = random.Random(1)
    values = [f"w{rnd.randint(0, 30000)}" for _ in range(60000)] + ["", "é", "é"]
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(7)
    est = approx_distinct(df, "word").first()[0]
    exact = len(set(values))
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_items_match_brute_force(spark):
    rnd = random.Random(2)
    # Heavy-tailed items, one holding about a third, plus a long tail.
    values = []
    for _ in range(50000):
        r = rnd.random()
        if r < 0.33:
            values.append("hot")
        elif r < 0.6:
            values.append(f"mid{rnd.randint(0, 40)}")
        else:
            values.append(f"tail{rnd.randint(0, 20000)}")
    values += [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(9)
    share = 0.001
    # A small capacity forces the summaries to prune.
    got = {r.word: r.cnt for r in frequent_items(df, "word", share, capacity=4000).collect()}
    counts = Counter(v for v in values if v is not None)
    n = sum(counts.values())
    want = {w: c for w, c in counts.items() if c > share * n}
    assert got == want
