"""Parameters shared by the jobs over the project's tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival positions (`seq`) are microseconds since the epoch times 128 plus a
# small source number, unique within each table. Running aggregates, as-of
# lookups and late-row detection cut the arrival order into fine buckets of
# 2**33 positions (about 67 seconds of arrivals) grouped into mid buckets of
# 2**43 positions (about 19 hours, at most 1024 fine buckets each). Fine buckets
# are long enough for a busy key's summary to be far smaller than its rows.
ARRIVAL_FINE_BITS = 33
ARRIVAL_MID_BITS = 43

# Word occurrences are bucketed by the position of their line among all lines of
# a folder: a fine bucket is 65,536 lines, of one file or of many, and a mid
# bucket 1024 fine ones.
LINE_FINE_BITS = 16
LINE_MID_BITS = 26


def arrival_levels(seq: Column) -> tuple[Column, Column]:
    """Fine and mid bucket numbers of an arrival position: exact 64-bit floor
    divisions by powers of two (arithmetic shifts), never decreasing with
    ``seq``."""
    return F.shiftright(seq, ARRIVAL_FINE_BITS), F.shiftright(seq, ARRIVAL_MID_BITS)


def line_levels(position: Column) -> tuple[Column, Column]:
    """Fine and mid bucket numbers of a line's position in a folder."""
    return F.shiftright(position, LINE_FINE_BITS), F.shiftright(position, LINE_MID_BITS)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
