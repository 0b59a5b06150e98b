"""Which rows a zero-delay event-time watermark drops as late.

Rows of two inputs arrive in one global order (``seq``). Before a row, each
input's mark is the largest event time among its earlier rows; the watermark
is the smaller mark, and there is none until both inputs have one. A row is
late when the watermark has reached the end of its window.

The marks are prefix maxima over the whole arrival order. Instead of one
window over all rows (a single task), arrival order is cut into fine buckets:
the maximum of each bucket is taken by a grouped aggregate, the two-level
prefix of :mod:`rivulet.operators.prefix` gives each bucket's carried-in
marks (its only single-partition step runs over one row per mid bucket, so
its size follows the time span, not the data volume), and a window
partitioned by fine bucket adds the marks inside the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.event_time import tumble_start
from rivulet.operators.prefix import carry_in


def with_watermark_before(
    rows: DataFrame, fine: Column, mid: Column, order: str = "seq", t: str = "t", side: str = "side"
) -> DataFrame:
    """Add ``watermark``: the zero-delay watermark just before each row.

    ``rows`` holds both inputs with ``side`` set to ``'left'`` or ``'right'``;
    ``fine`` and ``mid`` are bucket numbers that never decrease along
    ``order`` (see :mod:`rivulet.operators.prefix`).
    """
    left_t = F.when(F.col(side) == "left", F.col(t).cast("long"))
    right_t = F.when(F.col(side) == "right", F.col(t).cast("long"))
    r = (
        rows.withColumn("_fine", fine).withColumn("_mid", mid)
        .withColumn("_lt", left_t).withColumn("_rt", right_t)
    )
    summary = r.groupBy("_fine", "_mid").agg(F.max("_lt").alias("lt"), F.max("_rt").alias("rt"))
    carried = carry_in(summary, [], ["lt", "rt"], "max")

    # A range frame: rows with an equal position arrived together and do not
    # see each other.
    earlier_rows = Window.partitionBy("_fine").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    marked = r.withColumn("_ml", F.max("_lt").over(earlier_rows)).withColumn(
        "_mr", F.max("_rt").over(earlier_rows)
    )
    joined = marked.join(carried, "_fine")
    mark_l = F.greatest(F.col("_ml"), F.col("carry_lt"))
    mark_r = F.greatest(F.col("_mr"), F.col("carry_rt"))
    wm = F.when(mark_l.isNotNull() & mark_r.isNotNull(), F.least(mark_l, mark_r))
    return joined.select(*rows.columns, wm.alias("watermark"))


def late_rows(
    rows: DataFrame, size: int, fine: Column, mid: Column, order: str = "seq", t: str = "t"
) -> DataFrame:
    """Rows with a time whose ``size``-second window had ended when they
    arrived: ``*rows, window_start, watermark``."""
    marked = with_watermark_before(rows, fine, mid, order, t)
    start = tumble_start(t, size)
    return marked.where(
        F.col(t).isNotNull() & (F.col("watermark") >= start + size)
    ).withColumn("window_start", start)


def on_time_rows(
    rows: DataFrame, size: int, fine: Column, mid: Column, order: str = "seq", t: str = "t"
) -> DataFrame:
    """Rows a zero-delay watermark keeps for ``size``-second windows (rows
    without a time are left out, as they have no window): ``*rows``."""
    marked = with_watermark_before(rows, fine, mid, order, t)
    start = tumble_start(t, size)
    late = F.coalesce(F.col("watermark") >= start + size, F.lit(False))
    return marked.where(F.col(t).isNotNull() & ~late).select(*rows.columns)

