"""Plan shape of the batch jobs: no cartesian products or nested-loop joins,
no Python evaluation, and scans that read only the columns a job needs."""

import contextlib
import io
import os

import pytest

from rivulet.plans import actions, folder, ticks, topics

PURE = [
    (folder, "tokenize_lines"),
    (folder, "word_count_rolling"),
    (folder, "word_count_per_file"),
    (actions, "as_of_enrich"),
    (actions, "profile_lookup"),
    (actions, "running_actions_per_user"),
    (actions, "enrichment_misses_per_user"),
    (actions, "dedupe_actions"),
    (actions, "actions_per_user"),
    (ticks, "window_join"),
    (ticks, "window_cogroup"),
    (ticks, "late_rows"),
    (ticks, "window_join_on_time"),
    (ticks, "running_tick_sum"),
    (topics, "topic_word_count"),
    (topics, "decode_topic_values"),
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", PURE, ids=[n for _, n in PURE])
def test_no_cartesian_or_python(spark, data_dir, module, name):
    plan = plan_text(getattr(module, name)(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_prune_columns(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    plan = plan_text(actions.actions_per_user(spark, tables))
    assert "ReadSchema: struct<line:string>" in plan
    plan = plan_text(ticks.tick_totals_per_key(spark, tables))
    assert "ReadSchema: struct<k:string,v:int>" in plan
    plan = plan_text(ticks.tick_window_totals(spark, tables))
    assert "PushedFilters: [IsNotNull(t)]" in plan


def test_only_the_lateness_prefix_is_single_partition(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    for module, name in PURE:
        plan = plan_text(getattr(module, name)(spark, tables))
        singles = plan.count("Arguments: SinglePartition")
        assert singles == (1 if name == "late_rows" else 0), name
