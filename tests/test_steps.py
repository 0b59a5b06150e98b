"""Tables that change in steps: merges, replays, touched parts, readers."""

import glob

from pyspark.sql import functions as F

from rivulet.operators.keyed import latest
from rivulet.sinks.steps import StepTables


def ids(spark, folder):
    return sorted(r.id for r in StepTables(spark, folder).read("rows", "id long").collect())


def test_rows_stay_the_same_through_merges_and_files_stay_few(spark, scratch):
    tables = StepTables(spark, scratch)
    for step in range(30):
        before = StepTables(spark, scratch).read("rows", "id long")  # a reader that is slower than the step
        tables.publish(step, add={"rows": tables.write(spark.range(step, step + 1))})
        assert before.count() == step
        assert ids(spark, scratch) == list(range(step + 1))
    assert len(tables.files("rows")[""]) <= 9
    assert len(glob.glob(f"{scratch}/data/*")) <= 15 and len(glob.glob(f"{scratch}/versions/*.json")) <= 3


def test_files_of_a_broken_step_are_not_read(spark, scratch):
    tables = StepTables(spark, scratch)
    tables.publish(0, add={"rows": tables.write(spark.range(3))}, notes={"seen": 3})
    tables.write(spark.range(100))  # the job ends before it publishes
    again = StepTables(spark, scratch)
    assert (again.step, again.notes) == (0, {"seen": 3})
    again.publish(1, add={"rows": again.write(spark.range(3, 5))})
    assert ids(spark, scratch) == list(range(5))


def test_a_fold_rewrites_touched_parts_only(spark, scratch):
    def newest(rows):
        return latest(rows, ["k"], "seq", ["v"])

    def change(step, rows):
        tables = StepTables(spark, scratch)
        changes = spark.createDataFrame(rows, "k string, seq long, v string")
        tables.publish(step, replace={"rows": tables.fold("rows", changes, ["k"], newest)})
        return tables.files("rows")

    first = change(0, [(f"k{i}", i, "old") for i in range(200)] + [(None, 1, "none")])
    second = change(1, [("k7", 500, "new"), ("k7", 3, "older"), (None, 0, "older")])
    assert len(first) == 16 and 1 <= sum(first[part] != second[part] for part in first) <= 2
    got = {r.k: (r.seq, r.v) for r in StepTables(spark, scratch).read("rows", "k string, seq long, v string").collect()}
    assert len(got) == 201 and got["k7"] == (500, "new") and got["k8"] == (8, "old") and got[None] == (1, "none")


def test_parts_can_be_read_and_dropped(spark, scratch):
    tables = StepTables(spark, scratch)
    rows = spark.range(10).withColumn("part", F.col("id") % 3)
    tables.publish(0, add={"rows": tables.write(rows, by="part")})
    assert sorted(r.id for r in tables.read("rows", "id long", ["1"]).collect()) == [1, 4, 7]
    tables.publish(1, drop={"rows": ["1", "unknown"]})
    assert ids(spark, scratch) == [0, 2, 3, 5, 6, 8, 9]
    assert tables.read("other", "id long").count() == 0
