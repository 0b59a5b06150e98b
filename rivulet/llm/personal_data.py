"""Find personal data in texts by anchor expansion.

One Aho-Corasick pass over a text reports anchors: at-signs, plus signs,
digits, URL schemes and identifier cues such as ``iban``. At each anchor a
local parser extends to both sides and validates what it finds, so text without
anchors is never parsed.

Kinds of span, in the order in which they are listed:

* ``email``, ``ip``, ``card``, ``phone`` - leftmost, non-overlapping matches of
  the patterns below that pass their check (octets up to 255, 16 to 19 digits
  with a valid Luhn sum, 8 to 15 digits). A match that fails its check still
  uses up its characters.
* ``login`` - a URL that carries ``user:password@``.
* ``account`` - a token with at least five digits that follows a cue.

Spans of different kinds may overlap: a phone number can hold a card number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "login", "account")

#: Words that announce an account or identity number in the next token.
CUES = (
    "account", "acct", "bic", "compte", "cuenta", "iban", "konto", "kontonummer",
    "passport", "passnummer", "pasaporte", "passeport", "sort code", "ssn", "swift", "tax id",
)

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP_REST = re.compile(r"\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@]+")
_ACCOUNT = re.compile(r"(?:\s?(?:no|nr|number|#)\.?)?\s?[:=#]?\s?([A-Z0-9][A-Z0-9-]{4,33})(?![A-Za-z0-9])")


def build_anchors():
    """The automaton over all anchors; each carries the parser to start."""
    import ahocorasick

    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for anchor, parser in (("@", "email"), ("+", "phone"), ("://", "login")):
        anchors.add_word(anchor, (parser, len(anchor)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(form, ("account", len(form)))
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """Whether the Luhn sum of a digit string is divisible by ten."""
    total = sum(map(int, digits[-1::-2]))
    total += sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_spans(text: str, anchors) -> list[tuple[int, int, int]]:
    """Sorted ``(kind index, start, end)`` of every span; ends are exclusive."""
    found: list[tuple[int, int, int]] = []
    email_free = ip_free = card_free = phone_free = account_free = 0  # where each kind may start again
    for last, (parser, width) in anchors.iter(text):
        start = last - width + 1
        if parser == "digit":
            if start >= card_free and (match := _CARD.match(text, start)):
                card_free = match.end()
                digits = re.sub("[ -]", "", match[0])
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, start, card_free))
            if start >= ip_free:
                ip_free = _DIGITS.match(text, start).end()
                if rest := _IP_REST.match(text, ip_free):
                    parts = (text[start:ip_free], *rest.groups())
                    ip_free = rest.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in parts):
                        found.append((1, start, ip_free))
        elif parser == "email":
            left = start
            while left > email_free and text[left - 1] in _LOCAL:
                left -= 1
            if left < start and (match := _DOMAIN.match(text, start + 1)):
                email_free = match.end()
                found.append((0, left, email_free))
        elif parser == "phone":
            if start >= phone_free and (match := _PHONE.match(text, start)):
                phone_free = match.end()
                if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                    found.append((3, start, phone_free))
        elif parser == "login":
            if match := _LOGIN.match(text, last + 1):
                found.append((4, last + 1, match.end()))
        elif start >= account_free and not text[max(0, start - 1) : start].isalnum():
            match = _ACCOUNT.match(text, last + 1)
            if match and sum(map(str.isdigit, match[1])) >= 5:
                account_free = match.end(1)
                found.append((5, match.start(1), account_free))
    found.sort()
    return found


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data per row of ``docs``: the id and ``spans``, an
    array of ``(kind, start, end)`` in code points, sorted by kind and start.

    Every row gives one row, repeated rows included; a null or empty text has
    an empty array.
    """
    out = docs.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("_text"))
    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    id_type = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = build_anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in find_spans(text, anchors)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_column, "spans"])

    return out.mapInArrow(scan, f"`{id_column}` {id_type}, spans {span}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four basic kinds, a
    digest of their spans, and all spans as text."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("spans", lambda s: s.kind.isin(*KINDS[:4]))
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:4]),
        F.sha2(joined(basic), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
