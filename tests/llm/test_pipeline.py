"""The corpus pipeline: resuming, odd rows, and empty tables."""

import os

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables_dir(spark, scratch):
    """Made-up documents: ten of them alike, some null or empty, one of two pages."""
    rows = [(i, " ".join(f"word{i * j % 97}" for j in range(1, 80)), "en", None, 1) for i in range(60)]
    rows += [(100 + i, "the same long text of more than ten words stands here again " * 3 + str(i), None, "a", 1) for i in range(10)]
    rows += [(200, None, "en", "a", None), (201, "", "en", "a", 0), (None, "no id", "en", "a", 5)]
    spark.createDataFrame(rows, DOCS).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet"
    )
    spark.createDataFrame([(1, "a benchmark question that no document has, with enough words")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    return scratch


def test_a_failed_run_goes_on_after_its_last_stage(spark, tables_dir, scratch, monkeypatch):
    calls = []

    def stage(name, condition, fails=()):
        def apply(spark, docs, tables_dir):
            calls.append(name)
            if len(calls) in fails:
                raise RuntimeError("lost")
            return docs.filter(condition)

        return name, apply

    stages = [stage("a", "doc_id > 5"), stage("b", "doc_id < 50"), stage("c", "doc_id % 2 = 0", fails=(3,))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables_dir, f"{scratch}/run")
    got = corpus_pipeline.run(spark, tables_dir, f"{scratch}/run")
    assert sorted(r.doc_id for r in got.collect()) == list(range(6, 50, 2))
    assert calls == ["a", "b", "c", "c"]


def test_all_stages_take_odd_rows_and_empty_tables(spark, tables_dir, scratch):
    got = corpus_pipeline.run(spark, tables_dir).collect()
    assert {r.doc_id for r in got} <= {*range(60), *range(100, 110), 200, 201, None}
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
