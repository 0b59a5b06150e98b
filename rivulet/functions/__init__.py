"""Column expressions shared by the operators and jobs."""

from rivulet.functions.text import (
    delimited_fields,
    null_as_text,
    strip_one_cr,
    words,
)
from rivulet.functions.codec import decode_utf8, is_valid_utf8

__all__ = [
    "decode_utf8",
    "delimited_fields",
    "is_valid_utf8",
    "null_as_text",
    "strip_one_cr",
    "words",
]
