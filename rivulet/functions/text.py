"""Text expressions: line cleanup, word splitting, delimited fields, rendering.

All of them are built-in Column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove exactly one trailing carriage return, as a reader that splits on
    ``\\n`` and tolerates ``\\r\\n`` endings does. ``\\z`` anchors at the very end
    (``$`` would also match before a final line terminator)."""
    return F.regexp_replace(_col(line), "\\r\\z", "")


def words(line: Column | str) -> Column:
    """Split a line into words at every single space.

    * an empty line yields one empty word;
    * a line of only spaces yields no word;
    * otherwise trailing spaces are dropped and the rest is split at each
      space, keeping the empty pieces that leading or repeated spaces make.

    Tabs, punctuation, case and every other code point stay inside words.
    A null line yields null (no words after ``explode``).
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def delimited_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields of a delimited line: split at every ``sep`` and drop trailing
    empty fields. No quoting and no trimming.

    An empty line has one empty field; a line made only of separators has none;
    ``"1,"`` has one field and ``"1,,x"`` three.
    """
    c = _col(line)
    esc = "\\" + sep if sep in ".[]{}()\\*+?^$|" else sep
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def null_as_text(c: Column | str) -> Column:
    """The value as text, with null written as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))
