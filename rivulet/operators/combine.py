"""Combining two inputs: a labelled merge, a tumbling-window join and a
tumbling-window co-group.

The window join pairs rows with equal key in the same window: a pane with
``m`` left and ``n`` right rows gives ``m * n`` pairs. It is an equi-join on
``(key, window_start)``, so Spark shuffles both sides on that pair (or
broadcasts a side that AQE measures as small) and splits skewed partitions at
run time. The co-group keeps panes that only one side reaches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.event_time import tumble_start


def merge(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate inputs already projected to one schema; duplicates stay."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelled(df: DataFrame, label: str, value: str = "value", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """``source, *keep, line``: the line is ``<label>: <value>`` with a null
    value written ``null``."""
    text = F.coalesce(F.col(value).cast("string"), F.lit("null"))
    return df.select(
        F.lit(label).alias("source"), *keep, F.concat(F.lit(f"{label}: "), text).alias("line")
    )


def windowed(df: DataFrame, t: str, size: int) -> DataFrame:
    """Rows with a non-null time, with ``window_start`` added."""
    return df.where(F.col(t).isNotNull()).withColumn("window_start", tumble_start(t, size))


def window_join(
    left: DataFrame,
    right: DataFrame,
    size: int,
    key: str = "k",
    t: str = "t",
    left_cols: Sequence[str] = ("seq", "t"),
    right_cols: Sequence[str] = ("seq", "t", "v"),
) -> DataFrame:
    """Inner join of left and right rows with equal non-null ``key`` and the
    same ``size``-second window. Columns: ``key, window_start`` then
    ``left_<c>`` and ``right_<c>`` for the listed columns."""
    lw = windowed(left.where(F.col(key).isNotNull()), t, size).select(
        key, "window_start", *[F.col(c).alias(f"left_{c}") for c in left_cols]
    )
    rw = windowed(right.where(F.col(key).isNotNull()), t, size).select(
        key, "window_start", *[F.col(c).alias(f"right_{c}") for c in right_cols]
    )
    return lw.join(rw, [key, "window_start"], "inner")


def tagged_panes(
    left: DataFrame,
    right: DataFrame,
    size: int,
    key: str = "k",
    t: str = "t",
    cols: Sequence[str] = ("seq", "k", "t", "v"),
) -> DataFrame:
    """Both sides in one frame with ``side`` ('left'/'right') and
    ``window_start``; rows without a time are dropped, null keys kept."""
    def side(df: DataFrame, name: str) -> DataFrame:
        present = [F.col(c) if c in df.columns else F.lit(None).cast("int").alias(c) for c in cols]
        return windowed(df, t, size).select(F.lit(name).alias("side"), *present, "window_start")

    return side(left, "left").unionByName(side(right, "right"))


def window_cogroup(panes: DataFrame, key: str = "k", order: str = "seq") -> DataFrame:
    """One row per pane ``(key, window_start)`` with the sorted ``order``
    values of each side (empty array for a side without rows)."""
    is_left = F.col("side") == "left"
    return panes.groupBy(key, "window_start").agg(
        F.array_sort(F.collect_list(F.when(is_left, F.col(order)))).alias("left_seqs"),
        F.array_sort(F.collect_list(F.when(~is_left, F.col(order)))).alias("right_seqs"),
    )


def pane_sizes(panes: DataFrame, key: str = "k") -> DataFrame:
    """Per pane: left and right row counts and the pairs a join on a
    non-null key gives."""
    is_left = F.col("side") == "left"
    counted = panes.groupBy(key, "window_start").agg(
        F.count_if(is_left).alias("n_left"), F.count_if(~is_left).alias("n_right")
    )
    return counted.withColumn(
        "n_pairs",
        F.when(F.col(key).isNull(), F.lit(0).cast("long")).otherwise(
            F.col("n_left") * F.col("n_right")
        ),
    )


def cogroup_line(side: Column, k: Column, t: Column, v: Column) -> Column:
    """Fields concatenated with no separator: left ``k t``, right ``k t v``;
    a null key or value is written ``null``."""
    kt = F.concat(F.coalesce(k, F.lit("null")), t.cast("string"))
    return F.when(side == "left", kt).otherwise(
        F.concat(kt, F.coalesce(v.cast("string"), F.lit("null")))
    )


def join_line(k: Column, left_t: Column, right_t: Column, v: Column) -> Column:
    """``(k,lt)<----->(k,rt,v)`` with a null ``v`` written ``null``."""
    return F.format_string(
        "(%s,%s)<----->(%s,%s,%s)",
        k,
        left_t.cast("string"),
        k,
        right_t.cast("string"),
        F.coalesce(v.cast("string"), F.lit("null")),
    )
