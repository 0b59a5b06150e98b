"""Prefix aggregates over ordered buckets, computed in two levels so that no
window ever holds more than a bounded slice of one key.

Rows are cut into *fine* buckets, and fine buckets into *mid* buckets (a mid
bucket is constant across each fine bucket and never decreases with it). Given
one summary row per ``(keys, fine)``, :func:`carry_in` returns, for every fine
bucket, the aggregate of all strictly earlier fine buckets of its key:

* inside each mid bucket, a window over its fine summaries (at most
  ``mid / fine`` rows each);
* across mid buckets, a window over one row per ``(keys, mid)``, whose size
  follows the key's time span, not its row count.

Choose fine buckets that hold many rows of a busy key but still fit in one task.

Most keys have few rows, which would lie in nearly as many buckets. Only busy keys
are therefore cut (:func:`cut_busy_keys`); the others need no summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A key with more rows than this is busy; so many rows are what a window holds in
#: memory by default. At most MOST_CUT keys are cut, the busiest ones, so that their
#: list stays small however large the input is; any other key has less than one in
#: MOST_CUT rows.
WHOLE_ROWS, MOST_CUT = 1 << 12, 10_000


def _agg(how: str, c: Column) -> Column:
    return F.sum(c) if how == "sum" else F.max(c)


def combine(how: str, a: Column, b: Column) -> Column:
    """Combine two partial aggregates, either of which may be null."""
    if how == "sum":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return F.greatest(a, b)


def with_key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for possibly null grouping keys: for each key a
    null flag and the key as text (empty when null). Windows and joins on the
    stand-ins treat null keys as one group while joining with plain equality,
    so a join's keys are exactly the window's partitioning keys and Spark does
    not shuffle the large side again."""
    cols = []
    for i, k in enumerate(keys):
        df = df.withColumn(f"_kz{i}", F.col(k).isNull()).withColumn(
            f"_ks{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))
        )
        cols += [f"_kz{i}", f"_ks{i}"]
    return df, cols


def cut_busy_keys(
    rows: DataFrame, keys: Sequence[str], fine: Column, mid: Column, whole_rows: int = WHOLE_ROWS
) -> DataFrame:
    """Add ``_busy``, whether the row's key has more than ``whole_rows`` rows (true or
    null), and the bucket numbers ``_fine`` and ``_mid``. These are null if the key
    stays in one piece. Rows with a null key are always cut."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > whole_rows)
    # Sorted by key, too, so that every evaluation chooses the same ones.
    busy = sizes.orderBy(F.desc("_rows"), *keys).limit(MOST_CUT).select(*keys, F.lit(True).alias("_busy"))
    cut = F.col("_busy")
    for key in keys:
        cut = cut | F.col(key).isNull()
    marked = rows.join(F.broadcast(busy), list(keys), "left")
    return marked.withColumn("_fine", F.when(cut, fine)).withColumn("_mid", F.when(cut, mid))


def carry_in(summary: DataFrame, keys: Sequence[str], values: Sequence[str], how: str) -> DataFrame:
    """``keys, _fine, carry_<value>...``: for each fine bucket of ``summary``
    (columns ``keys, _fine, _mid`` and ``values``, one row per
    ``(keys, _fine)``), the ``how`` ('sum' or 'max') of each value over the
    key's strictly earlier fine buckets (null when there are none). Keys must
    not be null (see :func:`with_key_columns`)."""
    keys, values = list(keys), list(values)
    in_mid = Window.partitionBy(*keys, "_mid").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)
    within = summary.select(
        *keys, "_fine", "_mid", *[_agg(how, F.col(v)).over(in_mid).alias(f"_in_{v}") for v in values]
    )

    per_mid = summary.groupBy(*keys, "_mid").agg(*[_agg(how, F.col(v)).alias(f"_m_{v}") for v in values])
    top = Window.partitionBy(*keys).orderBy("_mid") if keys else Window.orderBy("_mid")
    before_mid = top.rowsBetween(Window.unboundedPreceding, -1)
    mids = per_mid.select(
        *keys, "_mid", *[_agg(how, F.col(f"_m_{v}")).over(before_mid).alias(f"_b_{v}") for v in values]
    )

    # Every row has a partner. An inner join would filter only one of its sides further
    # down, and Spark would compute the summary twice.
    joined = within.join(mids, [*keys, "_mid"], "left")
    return joined.select(
        *keys,
        "_fine",
        *[combine(how, F.col(f"_b_{v}"), F.col(f"_in_{v}")).alias(f"carry_{v}") for v in values],
    )
