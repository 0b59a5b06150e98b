"""Enrichment of actions from profiles where both arrive as streams.

An action gets the latest profile of its user that isn't later than itself, however
the two inputs are cut into micro-batches. It therefore waits until the profiles
have been read up to its position; each input must arrive in ``seq`` order. Profile
versions are kept only as long as an action still to come could need them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators.parse import parse_lines
from rivulet.plans.actions import ACTION_FIELDS, PROFILE_FIELDS, enrich_as_of
from rivulet.sinks.steps import Files, StepTables
from rivulet.streaming.runner import steps

ENRICHED = "seq long, user_id string, event_id string, profile_seq long, age string, city string"
_ACTION = "seq long, user_id string, event_id string"
_PROFILE = "user_id string, seq long, age string, city string"

#: Waiting actions are stored by spans of 2**40 positions (about 2 hours), so that
#: spans which the profiles have passed are dropped whole.
_SPAN_BITS = 40


def _still_needed(profiles: DataFrame, low: int) -> DataFrame:
    """``profiles`` without those that a later one replaces for every action
    after position ``low``."""
    newest = profiles.groupBy("user_id").agg(F.max(F.when(F.col("seq") <= low, F.col("seq"))).alias("_newest"))
    needed = F.col("_newest").isNull() | (F.col("seq") >= F.col("_newest"))
    return profiles.join(newest, "user_id").where(needed).drop("_newest")


def enrichment(
    action_lines: DataFrame, profile_lines: DataFrame, state: str, name: str = "rows",
    emit: Callable[[StepTables, Files, int], None] | None = None,
) -> DataStreamWriter:
    """Writer of a query that appends every valid action once, with its profile,
    to table ``rows`` of the :class:`StepTables` at ``state/name``. ``emit`` gets the
    stored files of a step before they are published, and may get them again
    after a failure."""
    both = action_lines.select(F.lit("actions").alias("input"), "seq", "line").unionByName(
        profile_lines.select(F.lit("profiles").alias("input"), "seq", "line")
    )

    def step(tables: StepTables, batch: DataFrame, batch_id: int) -> None:
        newest = {r["input"]: r["seq"] for r in batch.groupBy("input").agg(F.max("seq").alias("seq")).collect()}
        passed = {i: max(newest.get(i, -1), tables.notes.get(i, -1)) for i in ("actions", "profiles")}
        actions = parse_lines(batch.where("input = 'actions'"), ACTION_FIELDS, ["seq"]).drop("n_fields")
        profiles = parse_lines(batch.where("input = 'profiles'"), PROFILE_FIELDS, ["seq"]).drop("n_fields")
        _advance(tables, batch_id, actions, profiles, passed, emit)

    return steps(both, state, name, step)


def release(tables: StepTables, emit: Callable[[StepTables, Files, int], None] | None = None) -> None:
    """Append the actions that still wait, as no more profiles will come."""
    spark = tables.spark
    passed = {**tables.notes, "profiles": max(tables.notes.values(), default=-1)}
    none = spark.createDataFrame([], _ACTION), spark.createDataFrame([], _PROFILE)
    if passed != tables.notes:
        _advance(tables, tables.step, *none, passed, emit)


def enriched_so_far(tables: StepTables) -> DataFrame:
    """All actions with their profile; those that still wait, with the profile
    known by now."""
    rows, passed = tables.read("rows", ENRICHED), tables.notes.get("profiles", -1)
    if tables.notes.get("actions", -1) <= passed:
        return rows
    waiting = tables.read("waiting", _ACTION).where(F.col("seq") > passed)
    return rows.unionByName(enrich_as_of(waiting, tables.read("profiles", _PROFILE)))


def _advance(tables: StepTables, step: int, actions: DataFrame, profiles: DataFrame, passed: dict[str, int], emit) -> None:
    before, now = tables.notes.get("profiles", -1), passed["profiles"]
    spans = {part: int(part) << _SPAN_BITS for part in tables.files("waiting")}
    due = [part for part, start in spans.items() if start <= now]
    waited = tables.read("waiting", _ACTION, due).where((F.col("seq") > before) & (F.col("seq") <= now))
    ready = actions.where(F.col("seq") <= now).unionByName(waited)

    part = F.pmod(F.hash("user_id"), F.lit(16))
    known = tables.read("profiles", _PROFILE)
    rows = tables.write(enrich_as_of(ready, known.unionByName(profiles)))
    later = tables.write(
        actions.where(F.col("seq") > now).withColumn("_part", F.shiftright("seq", _SPAN_BITS)), by="_part"
    )
    fresh = tables.write(profiles.withColumn("_part", part), by="_part")
    touched = tables.stored(fresh, _PROFILE).unionByName(tables.read("profiles", _PROFILE, fresh))
    kept = tables.write(_still_needed(touched, min(passed.values())).withColumn("_part", part), by="_part")
    if emit:
        emit(tables, rows, step)
    passed_spans = [part for part, start in spans.items() if start + (1 << _SPAN_BITS) - 1 <= now]
    tables.publish(
        step, add={"rows": rows, "waiting": later}, replace={"profiles": kept}, drop={"waiting": passed_spans}, notes=passed
    )
