"""Word splitting, delimited fields and keyed running totals."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.functions.text import delimited_fields, strip_one_cr, words
from rivulet.operators.keyed import latest, running_total
from rivulet.operators.prefix import WHOLE_ROWS


def split_all(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", fn("s").alias("out")).orderBy("i").collect()]


def test_words_edge_cases(spark):
    lines = ["", " ", " a", "a  b", "a b  ", "a\tb", "river", "x\r", "x\r\r", "  ", None, "é é"]
    got = split_all(spark, lambda c: words(strip_one_cr(c)), lines)
    assert got == [
        [""], [], ["", "a"], ["a", "", "b"], ["a", "b"], ["a\tb"], ["river"], ["x"], ["x\r"], [], None,
        ["é", "é"],
    ]


def test_joining_words_gives_line_without_trailing_spaces(spark):
    rnd = random.Random(7)
    lines = ["".join(rnd.choice("ab \t\r") for _ in range(rnd.randint(1, 8))) for _ in range(300)]
    got = split_all(spark, lambda c: words(strip_one_cr(c)), lines)
    for line, ws in zip(lines, got):
        base = line[:-1] if line.endswith("\r") else line
        if base.strip(" ") == "" and base != "":
            assert ws == []
        else:
            assert " ".join(ws) == base.rstrip(" ")


def test_delimited_fields(spark):
    lines = ["1,e1", "1,", "1", "", ",,", "1,,x", "1,18,", " a , b", "1,e4,extra", "a,,,"]
    got = split_all(spark, lambda c: delimited_fields(c), lines)
    assert got == [
        ["1", "e1"], ["1"], ["1"], [""], [], ["1", "", "x"], ["1", "18"], [" a ", " b"],
        ["1", "e4", "extra"], ["a"],
    ]


def test_word_count_fixture(spark):
    lines = spark.createDataFrame([(1, "river"), (2, "stone"), (3, "river")], "seq long, line string")
    occ = lines.select("seq", F.explode(words("line")).alias("word"))
    totals = {r.word: r.cnt for r in occ.groupBy("word").agg(F.count("*").alias("cnt")).collect()}
    assert totals == {"river": 2, "stone": 1}
    rolling = running_total(occ, ["word"], ["seq"], F.col("seq"), F.shiftright("seq", 1), whole_rows=0)
    assert sorted((r.seq, r.word, r.cnt) for r in rolling.collect()) == [
        (1, "river", 1), (2, "stone", 1), (3, "river", 2),
    ]


@pytest.mark.parametrize("whole_rows", [0, 200, WHOLE_ROWS])
def test_running_total_matches_single_window(spark, whole_rows):
    # A hot key holding about a third of the rows, null keys and null values,
    # spread over many buckets.
    rnd = random.Random(3)
    rows = []
    for seq in range(3000):
        k = "hot" if rnd.random() < 0.33 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([1, 2, 5, None])
        rows.append((seq * 10 + rnd.randint(0, 9), k, v))
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = running_total(df, ["k"], ["seq"], F.shiftright("seq", 5), F.shiftright("seq", 9), value=F.col("v"), out="run", whole_rows=whole_rows)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.coalesce(F.sum("v").over(w), F.lit(0)).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == len(rows)


def test_latest_takes_all_fields_from_one_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "x", 5), ("a", 3, None, None), ("b", 2, "y", 1), ("a", 2, "z", 9)],
        "k string, seq long, s string, v int",
    )
    got = {r.k: (r.seq, r.s, r.v) for r in latest(df, ["k"], "seq", ["s", "v"]).collect()}
    assert got == {"a": (3, None, None), "b": (2, "y", 1)}


def test_running_total_shuffles_a_text_key_once(spark):
    df = spark.range(9).select("id", F.when(F.col("id") > 2, F.concat(F.lit("k"), F.col("id") % 2)).alias("k"))
    ran = running_total(df, ["k"], ["id"], F.shiftright("id", 1), F.shiftright("id", 2))
    assert {r.id: (r.k, r.cnt) for r in ran.collect()} == {
        0: (None, 1), 1: (None, 2), 2: (None, 3), 3: ("k1", 1), 4: ("k0", 1), 5: ("k1", 2), 6: ("k0", 2), 7: ("k1", 3), 8: ("k0", 3)
    }
    plan = ran._jdf.queryExecution().optimizedPlan().toString()
    window = plan[plan.index("Window [") :].splitlines()[1]
    assert "_ks0#" in window and " k#" not in window and "[k#" not in window
