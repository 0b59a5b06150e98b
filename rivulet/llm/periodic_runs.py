"""Find stretches of text that repeat one phrase over and over, and shorten them.

A run is a longest possible stretch of words in which every word equals the one
``period`` words before it. Every run holds a Lyndon word of its period that no
longer Lyndon word starts with, for the order of words or for the reverse order.
So each word gives two candidates, and extending them to both sides by longest
common extensions, on suffix trees of the words and of their reversal, gives
every run exactly.

Words that lie in no repeated phrase can't be in a run. They are told apart by
hashes first, so that trees are built for the suspicious stretches alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rivulet.llm.suffix_tree import CommonPrefixes

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _next_lower(rank: list[int]) -> np.ndarray:
    """For every place, the next one with a lower rank, or the end."""
    end = len(rank)
    out = [end] * end
    for i in range(end - 2, -1, -1):
        j, own = i + 1, rank[i]
        while j < end and rank[j] > own:
            j = out[j]
        out[i] = j
    return np.asarray(out, "int64")


def runs_of(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs with at least ``least`` words and
    ``repeats`` periods."""
    number: dict = {}
    symbols = [number.setdefault(word, len(number) + 1) for word in words]
    size = len(symbols)
    ahead, behind = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1])
    rank = ahead.rank[:size]
    start = np.tile(np.arange(size), 2)
    up, down = _next_lower(rank.tolist()), _next_lower((-rank).tolist())
    down[down == size] = 2 * size  # in reverse order the end sorts last, so it would belong to the word
    root = np.concatenate([up, down])
    short = repeats * (root - start) <= size
    start, root = start[short], root[short]
    first = start - behind.lengths(size - start, size - root)
    length = root + ahead.lengths(start, root) - first
    period = root - start
    long = length >= np.maximum(least, repeats * period)
    return sorted({*zip(*(x[long].tolist() for x in (first, length, period)))}, key=lambda run: (run[0], run[2]))


def suspicious_stretches(words: list, width: int) -> list[tuple[int, int]]:
    """Stretches covered by sequences of ``width`` words (a power of 2) that
    occur more than once."""
    if len(words) <= width:
        return []
    grams, step = np.fromiter(map(hash, words), "int64", len(words)).view("uint64"), 1
    while step < width:
        grams = (grams[:-step] ^ (grams[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + grams[step:]
        step *= 2
    ordered = np.sort(grams)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return []
    at = np.flatnonzero(np.isin(grams, repeated))
    gap = np.flatnonzero(np.diff(at) > width)
    return list(zip(at[np.r_[0, gap + 1]].tolist(), (at[np.r_[gap, len(at) - 1]] + width).tolist()))


def repeated_phrases(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """``doc_id, runs, text`` per row of ``docs``: all runs of at least
    ``least`` words and ``repeats`` (2 or more) periods by start and period, and
    the text with every run cut down to its first period.

    ``text`` holds the words that stay, joined by one space; ASCII white space
    separates words. Runs may overlap; a word goes if any run has it after the
    first period. A null or empty text has no runs and gives an empty text.
    Repeated rows, null ids and other columns don't matter. A text is handled
    whole, within about a kilobyte of memory for each word in repeated phrases.
    """
    width = 1 << max(0, (least * (repeats - 1) // repeats).bit_length() - 1)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found, texts = [], []
                for text in part.column(1).cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    runs = [
                        (low + start, length, period)
                        for low, high in suspicious_stretches(words, width)
                        for start, length, period in runs_of(words[low:high], least, repeats)
                    ]
                    if runs:
                        keep = np.ones(len(words), bool)
                        for start, length, period in runs:
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    texts.append(b" ".join(words))
                columns = [part.column(0), pa.array(found, _RUN_TYPE), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(shorten, f"doc_id {id_type}, runs {RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_runs``; ``start, length, period`` and
    ``exponent_milli`` (1000 times length over period, rounded down) of the run
    with most periods, the first of equal ones, or nulls; and SHA-256 digests of
    the list of runs and of the shortened text."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    found = repeated_phrases(docs)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), better)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
        best.alias("best"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
