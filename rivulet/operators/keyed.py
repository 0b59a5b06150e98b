"""Keyed aggregates: totals, latest row per key, and running aggregates.

Totals and latest rows are plain grouped aggregates, so Spark combines them
map-side before the shuffle and a hot key costs one partial row per task.

Running aggregates (a value emitted after every row) need an order inside a
key. A single window partitioned by key would put a hot key - one that may
hold a third of all rows - in one task. :func:`running_total` instead splits
every busy key into ordered fine buckets, sums each bucket, carries the sums of
earlier buckets forward in two levels (:mod:`rivulet.operators.prefix`), and
adds each bucket's carry to a window partitioned by key and fine bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rivulet.operators.prefix import WHOLE_ROWS, carry_in, cut_busy_keys, with_key_columns


def totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """One row per key with the given aggregates (null keys form one group)."""
    return df.groupBy(*keys).agg(*aggs)


def latest(df: DataFrame, keys: Sequence[str], order_by: str, fields: Sequence[str]) -> DataFrame:
    """Per key, ``order_by`` and ``fields`` of the row with the largest
    ``order_by``, all from that one row (a later row replaces earlier ones
    whole)."""
    newest = F.max(F.struct(F.col(order_by), *[F.col(f) for f in fields])).alias("_newest")
    return df.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_newest.{c}").alias(c) for c in [order_by, *fields]]
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fine: Column,
    mid: Column,
    value: Column | None = None,
    out: str = "cnt",
    whole_rows: int = WHOLE_ROWS,
) -> DataFrame:
    """Add ``out``: per key, the sum of ``value`` (row count when None) over
    rows at or before this one in ``order_by`` order.

    ``fine`` and ``mid`` are bucket numbers that never decrease along
    ``order_by``, ``mid`` being constant across each fine bucket (see
    :mod:`rivulet.operators.prefix`). Keys with more than ``whole_rows`` rows are cut
    by them. Null keys form one group; null values add nothing. The result has every
    input row once, except rows without a ``fine`` number.
    """
    amount = F.lit(1).cast("long") if value is None else F.coalesce(value.cast("long"), F.lit(0))
    rows, kcols = with_key_columns(df, keys)
    rows = cut_busy_keys(rows, kcols, fine, mid, whole_rows)
    summary = rows.where("_busy").groupBy(*kcols, "_fine", "_mid").agg(F.sum(amount).alias("s"))
    carry = carry_in(summary, kcols, ["s"], "sum")

    within = Window.partitionBy(*kcols, "_fine").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ran = rows.withColumn("_so_far", F.sum(amount).over(within)).where(fine.isNotNull())
    total = F.col("_so_far") + F.coalesce("carry_s", F.lit(0))
    # Text keys are read back from their stand-ins, so that they aren't shuffled twice.
    flags, texts = kcols[::2], kcols[1::2]
    same = {k: F.when(~F.col(z), F.col(s)) for k, z, s in zip(keys, flags, texts) if df.schema[k].dataType == StringType()}
    columns = [same.get(c, F.col(c)).alias(c) for c in df.columns]
    return ran.join(carry, [*kcols, "_fine"], "left").select(*columns, total.alias(out))
