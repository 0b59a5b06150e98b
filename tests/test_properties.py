"""Property checks: the word rule against a direct Python reading of it, and
results that do not depend on how the input is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.text import delimited_fields, strip_one_cr, words
from rivulet.operators.combine import tagged_panes, window_cogroup
from rivulet.operators.keyed import running_total


def python_words(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    if line.strip(" ") == "":
        return []
    return line.rstrip(" ").split(" ")


def python_fields(line):
    if line == "":
        return [""]
    stripped = line.rstrip(",")
    return [] if stripped == "" else stripped.split(",")


TEXT = st.lists(st.text(alphabet=st.sampled_from(list("ab ,\t\ré")), max_size=8), min_size=1, max_size=200)


@settings(max_examples=6, deadline=None)
@given(TEXT)
def test_word_and_field_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    rows = df.select("i", words(strip_one_cr("s")).alias("w"), delimited_fields("s").alias("f")).orderBy("i").collect()
    assert [r.w for r in rows] == [python_words(s) for s in lines]
    assert [r.f for r in rows] == [python_fields(s) for s in lines]


ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), st.integers(-30, 60)), st.one_of(st.none(), st.integers(1, 9))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(ROWS, st.integers(1, 7))
def test_partitioning_changes_nothing(spark, rows, parts):
    data = [(i * 3, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, t int, v int")
    fine, mid = F.shiftright("seq", 2), F.shiftright("seq", 5)
    one = running_total(df.coalesce(1), ["k"], ["seq"], fine, mid, F.col("v"), "run", 0)
    many = running_total(df.repartition(parts), ["k"], ["seq"], fine, mid, F.col("v"), "run", 0)
    assert sorted(one.collect(), key=repr) == sorted(many.collect(), key=repr)
    panes_one = window_cogroup(tagged_panes(df.coalesce(1), df.coalesce(1), 5))
    panes_many = window_cogroup(tagged_panes(df.repartition(parts), df.repartition(parts), 5))
    assert sorted(panes_one.collect(), key=repr) == sorted(panes_many.collect(), key=repr)
