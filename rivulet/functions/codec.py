"""UTF-8 decoding of binary record keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(b: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD.
    Null stays null."""
    c = F.col(b) if isinstance(b, str) else b
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(b: Column | str) -> Column:
    """True for valid UTF-8, false for invalid bytes, null for null."""
    c = F.col(b) if isinstance(b, str) else b
    return F.is_valid_utf8(c.cast("string"))
