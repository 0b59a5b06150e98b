"""Sessions: runs of a key's rows without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sessions(rows: DataFrame, key: str, time: str, gap_minutes: int = 30) -> DataFrame:
    """``key, session_start, session_end, n_rows``: a key's rows in ``time``
    order, cut wherever more than ``gap_minutes`` lie between neighbours.

    Each hour of a key is cut into sessions first, and those are then joined
    across hours, so a busy key's rows spread over many tasks and only a few
    rows an hour meet in one. Rows without a time are left out.
    """
    seconds = (F.unix_micros("_end") - F.unix_micros("_start")) / 1_000_000 + 60 * gap_minutes
    hour = F.floor(F.unix_micros("_start") / F.lit(3_600_000_000))

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        session = F.session_window("_start", F.make_interval(secs=seconds)).alias("_session")
        return parts.groupBy(*keys, session).agg(
            F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n")
        )

    single = rows.select(key, F.col(time).alias("_start"), F.col(time).alias("_end"), F.lit(1).alias("_n"))
    hourly = joined(single.withColumn("_hour", hour), key, "_hour").drop("_session")
    return joined(hourly, key).select(
        key, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), F.col("_n").alias("n_rows")
    )
