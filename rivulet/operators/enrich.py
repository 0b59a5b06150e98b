"""Enriching events from a dimension: a lookup in a fixed snapshot, and an
as-of lookup where the dimension changes over time.

The as-of lookup gives every event the latest update of its key that arrived
at or before it (an update wins a tie), or nulls, and never revises a row.
Events and updates are distributed by key once, and a window finds the latest update.
A hot key may hold a third of all events, so the order within a busy key is cut
into fine buckets: each bucket's latest update comes from a grouped
aggregate, the update carried into a bucket from the two-level prefix of
:mod:`rivulet.operators.prefix`, and the updates inside a bucket from the window,
which is partitioned by key and fine bucket. No task ever holds a whole busy key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.prefix import WHOLE_ROWS, carry_in, cut_busy_keys


def lookup(events: DataFrame, snapshot: DataFrame, key: str, spread: int = 8) -> DataFrame:
    """Left lookup: every event once, with the snapshot's columns (null when
    the key is absent). The snapshot must hold one row per key.

    The snapshot is repeated ``spread`` times and each event meets one of the
    copies, so that a hot key's events go to up to ``spread`` tasks where Spark
    shuffles both sides. That also holds in streams and below a grouping by the
    key, where Spark doesn't split skewed partitions by itself.
    """
    copies = snapshot.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    share = F.pmod(F.xxhash64(*events.columns), F.lit(spread)).cast("int")
    return events.withColumn("_copy", share).join(copies, [key, "_copy"], "left").drop("_copy")


def as_of(
    events: DataFrame,
    updates: DataFrame,
    key: str,
    order: str,
    fields: Sequence[str],
    levels: Callable[[Column], tuple[Column, Column]],
    matched_order: str,
    whole_rows: int = WHOLE_ROWS,
) -> DataFrame:
    """Every event once, with ``matched_order`` (the ``order`` value of the
    matched update) and ``fields`` from the latest update of the same key with
    ``order`` at most the event's. ``levels`` maps the ``order`` column to its
    fine and mid bucket numbers (see :mod:`rivulet.operators.prefix`), by which keys
    with more than ``whole_rows`` events and updates are cut. Null keys match nothing,
    and events with a key but no ``order`` are left out.
    """
    upd = F.struct(F.col(order).alias("o"), *[F.col(f).alias(f) for f in fields])

    # Events have no `_update`; updates have only that beside key and order.
    changes = updates.where(F.col(key).isNotNull()).select(key, order, upd.alias("_update"))
    both = events.unionByName(changes, allowMissingColumns=True)
    both = cut_busy_keys(both, [key], *levels(F.col(order)), whole_rows)

    # One summary row per busy key and fine bucket: the newest update in it, or null.
    summary = both.where("_busy").groupBy(key, "_fine", "_mid").agg(F.max("_update").alias("last"))
    carried = carry_in(summary, [key], ["last"], "max")

    is_event = F.col("_update").isNull()
    so_far = Window.partitionBy(key, "_fine").orderBy(order, is_event).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seen = both.withColumn("_latest", F.max("_update").over(so_far))
    seen = seen.where(is_event & (F.col(key).isNull() | F.col(order).isNotNull()))
    match = F.coalesce(F.col("_latest"), F.col("carry_last"))
    return seen.join(carried, [key, "_fine"], "left").select(
        *events.columns, match["o"].alias(matched_order), *[match[f].alias(f) for f in fields]
    )
