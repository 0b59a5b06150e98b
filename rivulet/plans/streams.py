"""Streaming jobs over the project's tables, each table replayed as a stream
of files. Each call runs over everything available and returns the final
result; pass ``state`` to resume a previous run instead of starting fresh."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.actions import profiles, snapshot
from rivulet.sinks.files import write_table
from rivulet.sources.tables import read_table
from rivulet.sources.topics import read_topic
from rivulet.streaming import jobs
from rivulet.streaming.runner import run, stored_rows, table_stream
from rivulet.workspace import run_folder


def _state(spark: SparkSession, name: str, state: str | None) -> str:
    return state or run_folder(spark, name)


def _exists(spark: SparkSession, folder: str) -> bool:
    """Whether a stored table is already at ``folder`` (a resumed run)."""
    try:
        spark.read.parquet(folder)
        return True
    except AnalysisException:
        return False


def stream_actions_per_user(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Action counts per user, continuously updated."""
    return jobs.actions_per_user(
        table_stream(spark, tables_dir, "action_lines"), _state(spark, "stream_actions_per_user", state)
    )


def stream_running_actions(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Per action, its user's running count, kept in state across restarts."""
    return jobs.running_actions(
        table_stream(spark, tables_dir, "action_lines"), _state(spark, "stream_running_actions", state)
    )


def stream_running_tick_sum(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Per right tick, its key's running sum of readings, kept in state."""
    return jobs.running_tick_sum(
        table_stream(spark, tables_dir, "right_ticks"), _state(spark, "stream_running_tick_sum", state)
    )


def stream_tick_totals_per_key(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Rows and summed readings per device key over right ticks read as a
    stream."""
    return jobs.tick_totals(
        table_stream(spark, tables_dir, "right_ticks"), _state(spark, "stream_tick_totals_per_key", state)
    )


def stream_latest_tick_per_key(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Latest right tick per device key, maintained over the ticks read as a
    stream."""
    return jobs.latest_tick(
        table_stream(spark, tables_dir, "right_ticks"), _state(spark, "stream_latest_tick_per_key", state)
    )


def stream_latest_profile(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Profile snapshot maintained from a stream of profile lines."""
    return jobs.latest_profile(
        table_stream(spark, tables_dir, "profile_lines"), _state(spark, "stream_latest_profile", state)
    )


def stream_profile_lookup(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Streaming actions enriched from the snapshot loaded once from all
    profile lines. The snapshot is stored before the stream starts, so each
    micro-batch joins the stored table instead of recomputing it."""
    state = _state(spark, "stream_profile_lookup", state)
    snap = snapshot(profiles(read_table(spark, tables_dir, "profile_lines")))
    folder = f"{state}/snapshot"
    stored = spark.read.parquet(folder) if _exists(spark, folder) else write_table(snap, folder)
    return jobs.profile_lookup(table_stream(spark, tables_dir, "action_lines"), stored, state)


def stream_as_of_enrich(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Streaming actions enriched with the profiles received so far. With
    ``state`` more input may follow; without it the tables are taken as complete."""
    return jobs.as_of_enrich(
        table_stream(spark, tables_dir, "action_lines"),
        table_stream(spark, tables_dir, "profile_lines"),
        _state(spark, "stream_as_of_enrich", state),
        complete=state is None,
    )


def stream_enrichment_misses(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Per user: actions, actions before any profile, first profile seq,
    maintained over both line tables read as streams."""
    return jobs.enrichment_misses(
        table_stream(spark, tables_dir, "action_lines"),
        table_stream(spark, tables_dir, "profile_lines"),
        _state(spark, "stream_enrichment_misses", state),
        complete=state is None,
    )


def stream_window_join(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Stream-stream 10-second window join with zero-delay watermarks."""
    return jobs.window_join(
        table_stream(spark, tables_dir, "left_ticks"),
        table_stream(spark, tables_dir, "right_ticks"),
        _state(spark, "stream_window_join", state),
    )


def stream_action_enrichment(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Actions with the profile known when they arrive, one text line each. With
    ``state`` more input may follow; without it the tables are taken as complete."""
    complete, state = state is None, _state(spark, "stream_action_enrichment", state)
    lines = [table_stream(spark, tables_dir, name) for name in ("action_lines", "profile_lines")]
    for writer in jobs.action_enrichment(*lines, state):
        run(writer)
    return jobs.enriched_lines(spark, state, complete)


def stream_action_archive(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Actions archived by UTC day as they arrive, each event once."""
    state = _state(spark, "stream_action_archive", state)
    run(jobs.action_archive(table_stream(spark, tables_dir, "action_lines"), state))
    return stored_rows(spark, state, jobs.ARCHIVED)


def stream_join_report(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Pairs of ticks in the same 10-second window, one text line each."""
    state = _state(spark, "stream_join_report", state)
    run(jobs.join_report(*[table_stream(spark, tables_dir, name) for name in ("left_ticks", "right_ticks")], state))
    return stored_rows(spark, state, "left_seq long, right_seq long, line string")


def stream_cogroup_report(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Streaming 5-second co-group report, panes emitted as windows close."""
    return jobs.cogroup_report(
        table_stream(spark, tables_dir, "left_ticks"),
        table_stream(spark, tables_dir, "right_ticks"),
        _state(spark, "stream_cogroup_report", state),
    )


def stream_tick_window_totals(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Streaming 5-second window totals of right-tick readings."""
    return jobs.tick_window_totals(
        table_stream(spark, tables_dir, "right_ticks"), _state(spark, "stream_tick_window_totals", state)
    )


def stream_word_count_rolling(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running word counts over new files, one row per occurrence."""
    return jobs.word_count_rolling(
        table_stream(spark, tables_dir, "doc_lines"), _state(spark, "stream_word_count_rolling", state)
    )


def word_count_folder_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Word totals over new files, each read once at its first version."""
    return jobs.word_count_new_files(
        table_stream(spark, tables_dir, "doc_lines"), _state(spark, "word_count_folder_stream", state)
    )


def stream_changed_file_rescan(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Word totals over a folder where changed files are read again in full."""
    return jobs.word_count_rescan(
        table_stream(spark, tables_dir, "doc_lines"), _state(spark, "stream_changed_file_rescan", state)
    )


def stream_labelled_merge(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Labelled merge of the int and long feeds read as streams."""
    return jobs.labelled_merge(
        table_stream(spark, tables_dir, "int_feed"),
        table_stream(spark, tables_dir, "long_feed"),
        _state(spark, "stream_labelled_merge", state),
    )


def stream_keyed_topic_check(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Invalid records of topic ``test1`` quarantined as the captured records
    are replayed as a stream."""
    return jobs.keyed_topic_check(
        table_stream(spark, tables_dir, "topic_records"), _state(spark, "stream_keyed_topic_check", state)
    )


def stream_topic_word_count(
    spark: SparkSession,
    tables_dir: str,
    state: str | None = None,
    bootstrap_servers: str | None = None,
    group_id: str = "rivulet-word-count",
) -> DataFrame:
    """Running word totals over topic ``lines`` from its earliest offset:
    subscribed on ``bootstrap_servers`` when given, otherwise replayed from
    the captured ``topic_records`` table."""
    if bootstrap_servers:
        records = read_topic(spark, bootstrap_servers, "lines", group_id)
    else:
        records = table_stream(spark, tables_dir, "topic_records")
    return jobs.topic_word_count(
        records, _state(spark, "stream_topic_word_count", state), captured=not bootstrap_servers
    )
