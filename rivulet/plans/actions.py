"""Jobs over user action lines (``user_id,event_id``) and profile lines
(``user_id,age,city``), both stamped with positions on a shared arrival clock
(``seq``).

Fields come from splitting at every comma and dropping trailing empty fields,
without trimming or quoting; actions need 2 fields and profiles 3. User ids
compare as exact text. One user may hold a large share of all actions, so no
job puts a whole user in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import null_as_text
from rivulet.operators.enrich import as_of, lookup
from rivulet.operators.keyed import latest, running_total
from rivulet.operators.parse import parse_lines, short_lines
from rivulet.operators.sessions import sessions
from rivulet.plans.common import arrival_levels, utc_day
from rivulet.sinks.files import write_lines, write_table
from rivulet.sources.tables import read_table
from rivulet.workspace import run_folder

ACTION_FIELDS = ["user_id", "event_id"]
PROFILE_FIELDS = ["user_id", "age", "city"]


def actions(raw: DataFrame) -> DataFrame:
    """Valid action rows: ``seq, received_at, user_id, event_id, n_fields``."""
    return parse_lines(raw, ACTION_FIELDS, ["seq", "received_at"])


def profiles(raw: DataFrame) -> DataFrame:
    """Valid profile rows: ``seq, received_at, user_id, age, city, n_fields``."""
    return parse_lines(raw, PROFILE_FIELDS, ["seq", "received_at"])


def snapshot(valid_profiles: DataFrame) -> DataFrame:
    """Current profile per user: ``user_id, seq, age, city`` of the valid line
    with the largest seq (a grouped max, combined map-side)."""
    return latest(valid_profiles, ["user_id"], "seq", ["age", "city"])


def upsert_snapshot(stored: DataFrame, day_profiles: DataFrame) -> DataFrame:
    """Merge valid profile rows into a snapshot: a user's row is replaced whole
    only by a line with a larger seq, so merging them again changes nothing."""
    return latest(stored.unionByName(snapshot(day_profiles)), ["user_id"], "seq", ["age", "city"])


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actions(read_table(spark, tables_dir, "action_lines"))


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles(read_table(spark, tables_dir, "profile_lines"))


def parse_action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw action lines as typed rows; short lines are left out."""
    return _actions(spark, tables_dir)


def parse_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw profile lines as typed rows, age kept as text."""
    return _profiles(spark, tables_dir)


def short_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action or profile line too short to parse, also stored as a
    quarantine table."""
    rejects = short_lines(read_table(spark, tables_dir, "action_lines"), 2, "action").unionByName(
        short_lines(read_table(spark, tables_dir, "profile_lines"), 3, "profile")
    )
    return write_table(rejects, f"{run_folder(spark, 'short_line_report')}/quarantine")


def latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile per user; a later line replaces the earlier one whole."""
    return snapshot(_profiles(spark, tables_dir))


def profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid action with the user's final profile, or nulls."""
    snap = snapshot(_profiles(spark, tables_dir)).select("user_id", "age", "city")
    acts = _actions(spark, tables_dir).select("seq", "user_id", "event_id")
    return lookup(acts, snap, "user_id").select("seq", "user_id", "event_id", "age", "city")


def enrich_as_of(valid_actions: DataFrame, valid_profiles: DataFrame) -> DataFrame:
    """Each action with the latest profile of its user that arrived at or
    before it (a profile wins a tie): ``seq, user_id, event_id, profile_seq,
    age, city``."""
    return as_of(
        valid_actions.select("seq", "user_id", "event_id"),
        valid_profiles.select("seq", "user_id", "age", "city"),
        key="user_id",
        order="seq",
        fields=["age", "city"],
        levels=arrival_levels,
        matched_order="profile_seq",
    )


def as_of_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action with the profile known when it arrived, never revised."""
    return enrich_as_of(_actions(spark, tables_dir), _profiles(spark, tables_dir))


def action_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched actions as text lines ``user_id,event_id,age,city`` (a missing
    profile written ``null,null``), with short lines quarantined."""
    out = run_folder(spark, "action_enrichment")
    raw_a = read_table(spark, tables_dir, "action_lines")
    raw_p = read_table(spark, tables_dir, "profile_lines")
    write_table(
        short_lines(raw_a, 2, "action").unionByName(short_lines(raw_p, 3, "profile")),
        f"{out}/quarantine",
    )
    enriched = enrich_as_of(actions(raw_a), profiles(raw_p))
    line = F.concat_ws(",", "user_id", "event_id", null_as_text("age"), null_as_text("city"))
    result = write_table(
        enriched.select("seq", "user_id", "event_id", "age", "city", line.alias("line")),
        f"{out}/enriched",
    )
    write_lines(result, "line", f"{out}/lines")
    return result


def enrichment_misses_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: actions, actions that arrived before any profile, and the
    first profile's seq."""
    first = _profiles(spark, tables_dir).groupBy("user_id").agg(F.min("seq").alias("first_profile_seq"))
    joined = lookup(_actions(spark, tables_dir).select("user_id", "seq"), first, "user_id")
    missed = F.col("first_profile_seq").isNull() | (F.col("first_profile_seq") > F.col("seq"))
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.count_if(missed).alias("n_missed"),
        F.min("first_profile_seq").alias("first_profile_seq"),
    )


def dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: its first delivery and how often it came."""
    first = F.min(F.struct("seq", "user_id")).alias("_first")
    return (
        _actions(spark, tables_dir)
        .groupBy("event_id")
        .agg(first, F.count(F.lit(1)).alias("n_deliveries"))
        .select("event_id", "_first.seq", "_first.user_id", "n_deliveries")
    )


def _first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, user_id, received_at`` of every event id's first delivery."""
    first = F.min(F.struct("seq", "user_id", "received_at")).alias("_first")
    return _actions(spark, tables_dir).groupBy("event_id").agg(first).select("_first.*")


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's actions as sessions, cut by more than ``gap_minutes`` of
    silence. Redeliveries don't count."""
    return sessions(_first_deliveries(spark, tables_dir), "user_id", "received_at", gap_minutes).withColumnRenamed(
        "n_rows", "n_actions"
    )


def daily_city_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions and acting users per UTC day and city, the city being that of
    the user's profile when the action first arrived (null: none yet)."""
    acts = _first_deliveries(spark, tables_dir).select("seq", "user_id", utc_day(F.col("received_at")).alias("day"))
    profs = _profiles(spark, tables_dir).select("seq", "user_id", "city")
    placed = as_of(acts, profs, "user_id", "seq", ["city"], arrival_levels, "profile_seq")
    return placed.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("n_actions"), F.count_distinct("user_id").alias("n_users")
    )


def repair_missed_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions that arrived before their user's first profile, with that
    profile, also written as corrected text lines."""
    first = _profiles(spark, tables_dir).groupBy("user_id").agg(F.min(F.struct("seq", "age", "city")).alias("_p"))
    first = first.select("user_id", F.col("_p.seq").alias("profile_seq"), "_p.age", "_p.city")
    found = lookup(_actions(spark, tables_dir).select("seq", "user_id", "event_id"), first, "user_id")
    out = run_folder(spark, "repair_missed_enrichment")
    missed = found.where(F.col("profile_seq") > F.col("seq")).select(
        "seq", "user_id", "event_id", "profile_seq", "age", "city",
        F.concat_ws(",", "user_id", "event_id", "age", "city").alias("line"),
    )
    result = write_table(missed, f"{out}/repaired")
    write_lines(result, "line", f"{out}/lines")
    return result


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a user's age and city stayed the same, from the first
    line of each (``valid_from``) to that of the next (``valid_to``)."""
    profs = _profiles(spark, tables_dir).select("seq", "user_id", "age", "city")
    before = profs.select(  # one position later, so that a line finds the one before it
        (F.col("seq") + 1).alias("seq"), "user_id", F.col("age").alias("old_age"), F.col("city").alias("old_city")
    )
    lines = as_of(profs, before, "user_id", "seq", ["old_age", "old_city"], arrival_levels, "before")
    same = F.col("age").eqNullSafe(F.col("old_age")) & F.col("city").eqNullSafe(F.col("old_city"))
    lines = lines.withColumn("changed", F.when(F.col("before").isNotNull() & same, 0).otherwise(1))
    lines = running_total(lines, ["user_id"], ["seq"], *arrival_levels(F.col("seq")), value=F.col("changed"), out="period")
    periods = lines.groupBy("user_id", "period").agg(
        F.min("seq").alias("valid_from"), F.min("age").alias("age"), F.min("city").alias("city"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    periods = write_table(periods, f"{run_folder(spark, 'profile_history')}/periods")
    following = periods.select("user_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["user_id", "period"], "left").select(
        "user_id", "valid_from", "valid_to", "age", "city", "n_lines"
    )


def profile_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current profile snapshot as ``user_id,age,city`` lines, also
    written as text files."""
    snap = snapshot(_profiles(spark, tables_dir))
    out = run_folder(spark, "profile_snapshot_export")
    result = write_table(
        snap.select("user_id", F.concat_ws(",", "user_id", "age", "city").alias("line")),
        f"{out}/snapshot",
    )
    write_lines(result, "line", f"{out}/lines")
    return result


def actions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid action rows per user (redeliveries count)."""
    return _actions(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))


def running_actions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each action, its user's number of actions so far by arrival."""
    acts = _actions(spark, tables_dir).select("seq", "user_id", "event_id")
    return running_total(acts, ["user_id"], ["seq"], *arrival_levels(F.col("seq")))


def profile_versions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: profile lines sent, distinct (age, city) pairs, first and
    last seq."""
    return _profiles(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("age", "city").alias("n_distinct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct acting users per UTC day (HyperLogLog++)."""
    acts = _actions(spark, tables_dir).withColumn("day", utc_day(F.col("received_at")))
    return acts.groupBy("day").agg(F.approx_count_distinct("user_id", 0.01).alias("users_est"))


__all__ = [
    "action_enrichment",
    "actions_per_user",
    "approx_distinct_users_per_day",
    "as_of_enrich",
    "daily_city_activity",
    "dedupe_actions",
    "enrichment_misses_per_user",
    "latest_profile",
    "parse_action_lines",
    "parse_profile_lines",
    "profile_history",
    "profile_lookup",
    "profile_snapshot_export",
    "profile_versions_per_user",
    "repair_missed_enrichment",
    "running_actions_per_user",
    "short_line_report",
    "user_sessions",
]
