"""Approximate queries over the sf0.01 tables and the tables with odd rows
against exact answers."""

import os

import pytest

from pyspark.sql import functions as F

from rivulet.plans import actions, folder

SETS = pytest.mark.parametrize("which", ["sf0.01", "odd"])


@SETS
def test_distinct_words_within_five_percent(spark, data_dir, which):
    tables = os.path.join(data_dir, which)
    est = folder.approx_distinct_words(spark, tables).first()[0]
    exact = folder.word_count_folder(spark, tables).count()
    assert abs(est - exact) <= 0.05 * exact


@SETS
def test_distinct_users_per_day_within_five_percent(spark, data_dir, which):
    tables = os.path.join(data_dir, which)
    est = {r.day: r.users_est for r in actions.approx_distinct_users_per_day(spark, tables).collect()}
    acts = actions.parse_action_lines(spark, tables).withColumn(
        "day", F.to_date("received_at")  # the test session runs in UTC
    )
    exact = {r.day: r.n for r in acts.groupBy("day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@SETS
def test_frequent_words_bounds(spark, data_dir, which):
    tables = os.path.join(data_dir, which)
    got = {r.word: r.cnt_est for r in folder.frequent_words_approx(spark, tables).collect()}
    exact = {r.word: r.cnt for r in folder.word_count_folder(spark, tables).collect()}
    n = sum(exact.values())
    assert {w for w, c in exact.items() if c > 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(got[w] - exact[w]) <= 0.0001 * n for w in got)
