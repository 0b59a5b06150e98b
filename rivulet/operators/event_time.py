"""Event time and tumbling windows.

Windows are epoch aligned: a window of ``size`` seconds starts at
``floor(t / size) * size`` and covers ``[start, start + size)``. Start and end
are computed in whole seconds with 64-bit integers, so negative times floor
toward minus infinity and nothing overflows near the int range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumble_start(t_seconds: Column | str, size: int) -> Column:
    """Start, in epoch seconds, of the ``size``-second window holding ``t``."""
    t = (F.col(t_seconds) if isinstance(t_seconds, str) else t_seconds).cast("long")
    return t - F.pmod(t, F.lit(size).cast("long"))


def event_time(t_seconds: Column | str) -> Column:
    """Event time as a timestamp from epoch seconds."""
    t = F.col(t_seconds) if isinstance(t_seconds, str) else t_seconds
    return F.timestamp_seconds(t)


def event_ms(t_seconds: Column | str) -> Column:
    """Event time in epoch milliseconds from epoch seconds."""
    t = F.col(t_seconds) if isinstance(t_seconds, str) else t_seconds
    return t.cast("long") * 1000
