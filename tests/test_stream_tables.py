"""Streaming jobs over the sf0.01 tables and the tables with odd rows lie
within their batch bounds."""

import os

import pytest

from rivulet.plans import folder, streams, ticks, topics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_window_join_within_bounds(spark, tables):
    got = set(rows(streams.stream_window_join(spark, tables)))
    upper = set(rows(ticks.window_join(spark, tables).select("left_seq", "right_seq", "k", "window_start")))
    lower = set(rows(ticks.window_join_on_time(spark, tables)))
    assert lower <= got <= upper


def test_stream_cogroup_report_within_bounds(spark, tables):
    got = rows(streams.stream_cogroup_report(spark, tables))
    full = rows(ticks.cogroup_report(spark, tables))
    late = {(r.side, r.seq) for r in ticks.cogroup_late_rows(spark, tables).collect()}
    assert set(got) <= set(full) and len(got) == len(set(got))
    assert {r for r in full if (r[0], r[1]) not in late} <= set(got)


def test_stream_tick_window_totals_within_bounds(spark, tables):
    got = {(r.k, r.window_start): (r.n_rows, r.total_v) for r in streams.stream_tick_window_totals(spark, tables).collect()}
    full = {(r.k, r.window_start): (r.n_rows, r.total_v) for r in ticks.tick_window_totals(spark, tables).collect()}
    assert set(got) <= set(full)
    assert all(got[k][0] <= full[k][0] for k in got)
    late = ticks.cogroup_late_rows(spark, tables).where("side = 'right'").count()
    assert sum(n for n, _ in got.values()) >= sum(n for n, _ in full.values()) - late


def test_stream_word_counts_equal_batch(spark, tables):
    assert rows(streams.stream_topic_word_count(spark, tables)) == rows(topics.topic_word_count(spark, tables))
    assert rows(streams.stream_changed_file_rescan(spark, tables)) == rows(folder.word_count_changed_files(spark, tables))
