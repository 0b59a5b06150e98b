"""Jobs over keyed device ticks: ``left_ticks (seq, k, t)`` and
``right_ticks (seq, k, t, v)``, with event time ``t`` in epoch seconds.

Keys compare exactly (case matters). Null keys form one group in totals and
co-groups but never join; rows without a time have no window. A few gateway
keys are busy in every window: aggregates combine map-side, and the window
join leaves skewed partitions to AQE's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.combine import (
    cogroup_line,
    join_line,
    pane_sizes,
    tagged_panes,
    window_cogroup as cogroup_panes,
    window_join as join_panes,
)
from rivulet.operators.event_time import event_ms, tumble_start
from rivulet.operators.keyed import latest, running_total
from rivulet.operators.lateness import late_rows as find_late_rows
from rivulet.operators.lateness import on_time_rows
from rivulet.plans.common import arrival_levels
from rivulet.sinks.files import write_lines, write_table
from rivulet.sources.tables import read_table
from rivulet.workspace import run_folder

JOIN_WINDOW = 10
COGROUP_WINDOW = 5


def _left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "left_ticks")


def _right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "right_ticks")


def _sum_v():
    return F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("total_v")


def tick_totals_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and the sum of readings per key (null keys as one group)."""
    return _right(spark, tables_dir).groupBy("k").agg(F.count(F.lit(1)).alias("n_rows"), _sum_v())


def running_tick_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each right tick, its key's running sum of readings by arrival."""
    ticks = _right(spark, tables_dir).select("seq", "k", "v")
    return running_total(ticks, ["k"], ["seq"], *arrival_levels(F.col("seq")), value=F.col("v"), out="running_v")


def latest_tick_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null key, the last right tick by arrival, whole."""
    ticks = _right(spark, tables_dir).where(F.col("k").isNotNull())
    return latest(ticks, ["k"], "seq", ["t", "v"])


def tick_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and readings per key and tumbling 5-second window."""
    ticks = _right(spark, tables_dir).where(F.col("t").isNotNull())
    return (
        ticks.withColumn("window_start", tumble_start("t", COGROUP_WINDOW))
        .groupBy("k", "window_start")
        .agg(F.count(F.lit(1)).alias("n_rows"), _sum_v())
    )


def assign_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick with a time, with its event time in ms and its 10-second
    window."""
    def one(df: DataFrame, side: str) -> DataFrame:
        start = tumble_start("t", JOIN_WINDOW)
        return df.where(F.col("t").isNotNull()).select(
            F.lit(side).alias("side"),
            "seq",
            "k",
            event_ms("t").alias("event_ms"),
            start.alias("window_start"),
            (start + JOIN_WINDOW).alias("window_end"),
        )

    return one(_left(spark, tables_dir), "left").unionByName(one(_right(spark, tables_dir), "right"))


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_panes(left, right, JOIN_WINDOW)


def window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every left-right pair with equal key in the same 10-second window."""
    pairs = _pairs(_left(spark, tables_dir), _right(spark, tables_dir))
    return pairs.select(
        "left_seq", "right_seq", "k", "window_start", "left_t", "right_t", F.col("right_v").alias("v")
    )


def join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(k,lt)<----->(k,rt,v)`` text line per window-join pair."""
    pairs = _pairs(_left(spark, tables_dir), _right(spark, tables_dir))
    out = run_folder(spark, "join_report")
    result = write_table(
        pairs.select(
            "left_seq",
            "right_seq",
            join_line(F.col("k"), F.col("left_t"), F.col("right_t"), F.col("right_v")).alias("line"),
        ),
        f"{out}/pairs",
    )
    write_lines(result, "line", f"{out}/lines")
    return result


def _panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_panes(_left(spark, tables_dir), _right(spark, tables_dir), COGROUP_WINDOW)


def window_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and 5-second window, the sorted seqs of each side."""
    return cogroup_panes(_panes(spark, tables_dir))


def cogroup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text line per row of every pane (left ``k t``, right ``k t v``).

    A row's line depends only on the row and its pane key, so no grouping is
    needed: every row with a time belongs to exactly one pane.
    """
    panes = _panes(spark, tables_dir)
    line = cogroup_line(F.col("side"), F.col("k"), F.col("t"), F.col("v"))
    out = run_folder(spark, "cogroup_report")
    result = write_table(panes.select("side", "seq", "k", "window_start", line.alias("line")), f"{out}/rows")
    write_lines(result, "line", f"{out}/lines")
    return result


def cogroup_report_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The co-group report without the rows a zero-delay watermark drops as
    late for 5-second panes: the rows a streaming co-group report must
    contain."""
    rows = tagged_panes(
        _left(spark, tables_dir), _right(spark, tables_dir), COGROUP_WINDOW, cols=("seq", "k", "t", "v")
    ).drop("window_start")
    kept = on_time_rows(rows, COGROUP_WINDOW, *arrival_levels(F.col("seq")))
    line = cogroup_line(F.col("side"), F.col("k"), F.col("t"), F.col("v"))
    return kept.select(
        "side", "seq", "k", tumble_start("t", COGROUP_WINDOW).alias("window_start"), line.alias("line")
    )


def cogroup_pane_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pane: left rows, right rows, and the pairs a join would give."""
    return pane_sizes(_panes(spark, tables_dir))


def _late(spark: SparkSession, tables_dir: str, size: int) -> DataFrame:
    rows = tagged_panes(
        _left(spark, tables_dir), _right(spark, tables_dir), size, cols=("seq", "k", "t")
    ).drop("window_start")
    # Rows without a time move no mark and are never late, so leaving them
    # out of the arrival order changes nothing.
    return find_late_rows(rows, size, *arrival_levels(F.col("seq")), order="seq", t="t")


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks a zero-delay watermark would drop as late for 10-second windows."""
    return _late(spark, tables_dir, JOIN_WINDOW).select(
        "side", "seq", "k", "t", "window_start", "watermark"
    )


def late_rows_per_pane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and 10-second window, how many left and right rows a
    zero-delay watermark drops, and by how far the watermark had passed the
    window's end at the latest such row (a guide for allowed lateness)."""
    late = _late(spark, tables_dir, JOIN_WINDOW)
    return late.groupBy("k", "window_start").agg(
        F.count_if(F.col("side") == "left").alias("n_left_late"),
        F.count_if(F.col("side") == "right").alias("n_right_late"),
        F.max(F.col("watermark") - (F.col("window_start") + JOIN_WINDOW)).alias("max_overshoot"),
    )


def cogroup_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks a zero-delay watermark would drop as late for 5-second panes:
    the rows a streaming co-group report may leave out."""
    return _late(spark, tables_dir, COGROUP_WINDOW).select(
        "side", "seq", "k", "t", "window_start", "watermark"
    )


def window_join_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-second window join without the rows a zero-delay watermark
    drops as late.

    Each row's watermark is computed once over both inputs, the rows that
    stay are stored, and the stored table gives both join sides.
    """
    rows = tagged_panes(
        _left(spark, tables_dir), _right(spark, tables_dir), JOIN_WINDOW, cols=("seq", "k", "t", "v")
    ).drop("window_start")
    kept = on_time_rows(rows, JOIN_WINDOW, *arrival_levels(F.col("seq")))
    on_time = write_table(kept, f"{run_folder(spark, 'window_join_on_time')}/on_time")
    left = on_time.where(F.col("side") == "left").drop("side", "v")
    right = on_time.where(F.col("side") == "right").drop("side")
    return _pairs(left, right).select("left_seq", "right_seq", "k", "window_start")


def device_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device key and UTC day: ticks on each side, and those with at least
    one partner in their 10-second window. Counts per window are enough to tell,
    so no pair is formed."""
    sides = _left(spark, tables_dir).select("k", "t", F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        _right(spark, tables_dir).select("k", "t", F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    panes = sides.dropna(subset=["k", "t"]).groupBy("k", tumble_start("t", JOIN_WINDOW).alias("start")).agg(
        F.sum("l").alias("l"), F.sum("r").alias("r")
    )
    day = F.date_from_unix_date(F.floor(F.col("start") / 86_400).cast("int"))
    return panes.groupBy("k", day.alias("day")).agg(
        F.sum("l").alias("n_left"),
        F.sum(F.when(F.col("r") > 0, F.col("l")).otherwise(0)).alias("left_matched"),
        F.sum("r").alias("n_right"),
        F.sum(F.when(F.col("l") > 0, F.col("r")).otherwise(0)).alias("right_matched"),
    )
