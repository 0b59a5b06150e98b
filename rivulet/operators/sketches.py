"""Bounded-memory summaries: distinct counts and frequent items.

* :func:`approx_distinct` uses Spark's HyperLogLog++ aggregate: each task keeps
  a fixed-size register array and only those arrays are shuffled.
* :func:`frequent_items` finds every item above a share of all occurrences.
  Each task folds its rows into a Misra-Gries summary of at most ``capacity``
  counters; the summaries are merged by a grouped sum and the ``capacity``
  largest estimates are kept as candidates (a bounded set, so it is safe to
  broadcast). A second scan counts the candidates exactly, and only items
  whose exact count clears the threshold are reported.

Misra-Gries guarantee: after merging, every estimate is at most
``N / (capacity + 1)`` below the true count. With ``capacity >= 4 / share``
every item above ``share * N`` keeps an estimate above ``N / capacity`` and
therefore ranks among the ``capacity`` largest, so no frequent item is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, out: str = "n_distinct") -> DataFrame:
    """One row: estimated number of distinct non-null ``col`` values
    (relative standard deviation ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(out))


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count from
    every counter and keep the positive ones (at most ``capacity``)."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _summaries(item: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        for pdf in batches:
            vc = pdf[item].value_counts(dropna=True).astype("int64")
            acc = vc if acc.empty else acc.add(vc, fill_value=0).astype("int64")
            if len(acc) > 4 * capacity:
                acc = _prune(acc, capacity)
        acc = _prune(acc, capacity)
        yield pd.DataFrame({item: acc.index.astype(object), "_est": acc.values.astype("int64")})

    return summarize


def frequent_items(df: DataFrame, item: str, share: float, capacity: int | None = None) -> DataFrame:
    """Items whose count exceeds ``share`` of all non-null ``item`` rows, with
    their exact counts: ``item, cnt, total``."""
    if capacity is None:
        capacity = math.ceil(4.0 / share)
    items = df.select(item).where(F.col(item).isNotNull())
    schema = T.StructType(
        [T.StructField(item, items.schema[item].dataType), T.StructField("_est", T.LongType())]
    )
    merged = (
        items.mapInPandas(_summaries(item, capacity), schema)
        .groupBy(item)
        .agg(F.sum("_est").alias("_est"))
    )
    # At most `capacity` rows: a proven bound, so the broadcast is safe.
    candidates = (
        merged.orderBy(F.desc("_est"), F.asc(item)).limit(capacity).select(item, F.lit(True).alias("_cand"))
    )
    # One more pass counts every candidate exactly and, in the same
    # aggregate, all other rows under a null item, so the total comes along.
    counts = (
        items.join(F.broadcast(candidates), item, "left")
        .groupBy(F.when(F.col("_cand"), F.col(item)).alias(item))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    # At most capacity + 1 rows, so one window over all of them is bounded.
    with_total = counts.withColumn("total", F.sum("cnt").over(Window.partitionBy()))
    return with_total.where(F.col(item).isNotNull() & (F.col("cnt") > F.col("total") * F.lit(share)))
