"""Pack documents into token sequences of a fixed length, with few sequences.

The lengths of all pieces form a histogram with at most as many entries as a
sequence has tokens. Over it stands a linear program whose columns are all ways
to fill one sequence (configurations). Multiplicative weights solve it: a length
weighs less the better it is covered, a knapsack dynamic program finds the most
valuable configurations at these weights, and they are taken up in turn. The
solution is rounded down to whole sequences, what is left is solved again, and
the last few pieces are placed best-fit. All of this depends on the histogram
alone; the pieces themselves are placed by joins on their rank within a length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.llm.common import store
from rivulet.llm.token_ids import TokenIds, read_tokenizer
from rivulet.sources.tables import read_table

#: Shares into which the pieces of one length are split for ranking.
SHARES = 256


def best_fills(lengths: np.ndarray, value: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack over every capacity up to ``capacity``: the index of the
    length to take first for the highest total value (-1: leave one free)."""
    best, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            values = best[room - lengths[:n]] + value[:n]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], take[room] = values[i], i
    return take


def _fill(take: np.ndarray, lengths: np.ndarray, first: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """The most valuable configuration that holds length ``first``, as
    ``(index, count)`` pairs."""
    items, room = Counter([first]), capacity - int(lengths[first])
    while room > 0:
        if (i := int(take[room])) < 0:
            room -= 1
        else:
            items[i] += 1
            room -= int(lengths[i])
    return tuple(sorted(items.items()))


def fractional_cover(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 20, rate: float = 0.3
) -> Counter:
    """Configurations and how often to use each, so that lengths are covered
    about as often as demanded and never more often, by multiplicative weights.

    Weights start slightly in favour of long pieces, since short ones fit
    anywhere, and fall with the share already covered. A length that has reached
    its share for the round weighs nothing.
    """
    covered, used = np.zeros(len(lengths)), Counter()
    for turn in range(1, rounds + 1):
        goal = demand * turn / rounds
        lacking = covered < goal * (1 - 1e-9)
        weight = np.where(lacking, lengths**1.5 * np.exp(-rate * (covered / demand - turn / rounds)), 0)
        take = best_fills(lengths, weight, capacity)
        for first in np.argsort(-lengths):
            missing = goal[first] - covered[first]
            if missing <= 1e-9 * goal[first]:
                continue
            items = _fill(take, lengths, int(first), capacity)
            at, counts = np.asarray(items).T
            step = min(missing / dict(items)[int(first)], ((demand - covered)[at] / counts).min())
            if step > 1e-9:
                covered[at] += step * counts
                used[items] += step
    return used


def best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Counter:
    """Place the pieces still left, longest first, each where the least room
    remains."""
    open_by_room: dict[int, list[Counter]] = {}
    rooms = np.zeros(capacity + 1, bool)
    for i in np.argsort(-lengths):
        size = int(lengths[i])
        for _ in range(int(left[i])):
            ahead = rooms[size:]
            room = size + int(ahead.argmax()) if ahead.any() else capacity
            sequence = open_by_room[room].pop() if rooms[room] else Counter()
            rooms[room] = bool(open_by_room.get(room))
            sequence[int(i)] += 1
            open_by_room.setdefault(room - size, []).append(sequence)
            rooms[room - size] = True
    return Counter(tuple(sorted(s.items())) for many in open_by_room.values() for s in many)


def configurations(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence, each ``{length: count}`` with how many
    sequences use it, that together hold every piece exactly once."""
    lengths = np.asarray(sorted(histogram), int)
    left = np.asarray([histogram[n] for n in lengths], float)
    whole: Counter = Counter()
    while left.sum() > 4 * capacity:
        present = np.flatnonzero(left)
        used = fractional_cover(lengths[present], left[present], capacity)
        free = {items: capacity - sum(int(lengths[present[i]]) * n for i, n in items) for items in used}
        waste = sum(free[items] * times for items, times in used.items()) / sum(used.values())
        before = left.sum()
        for items, times in sorted(used.items(), key=lambda x: (free[x[0]], -x[1], x[0])):
            if free[items] > waste and left.sum() < before / 2:  # poorly filled ones are solved again
                break
            at, counts = np.asarray(items).T
            copies = int(min(np.ceil(times), (left[present[at]] // counts).min()))
            if copies:
                whole[tuple((int(present[i]), n) for i, n in items)] += copies
                left[present[at]] -= copies * counts
        if left.sum() == before:
            break
    whole += best_fit(lengths, left, capacity)
    return [({int(lengths[i]): n for i, n in items}, copies) for items, copies in sorted(whole.items())]


def token_pieces(
    docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Every document as token pieces: ``doc_id, piece, start, length,
    ids_crc32``.

    A document's ids end with ``end_id``, so an empty or null text is one
    piece of one token. Only documents longer than ``capacity`` are cut; all
    their pieces but the first are full. Every row is packed, repeated rows too.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))  # a file of fixed size
    end = np.asarray([end_id], "<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(definition.value)
        for batch in batches:
            source, rows = [], []
            for first in range(0, len(batch), 500):
                texts = batch.column(1).slice(first, 500).to_pylist()
                for i, text in enumerate(texts, first):
                    ids = encoder.encode(text) + end
                    total, start = len(ids) // 4, 0
                    length = total % capacity or capacity
                    piece = 0
                    while start < total:
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        source.append(i)
                        rows.append((piece, start, length, crc))
                        start, length, piece = start + length, capacity, piece + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 3))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a
    ``length`` from 1 to ``capacity``. Every row gets its own place, repeated
    rows too; a sequence is filled from 0 without gaps."""
    spark = pieces.sparkSession
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES)))
    counts = store(shared.groupBy("length", "share").agg(F.count("*").alias("n")), "packing/counts")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before")
    )
    # At most one row per possible length.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, taken, sequence = [], Counter(), 0
    for items, copies in configurations(histogram, capacity):
        offset = 0
        for length, n in items.items():
            slots.append((length, taken[length], taken[length] + n * copies, n, sequence, offset))
            taken[length] += n * copies
            offset += n * length
        sequence += copies
    slots = spark.createDataFrame(
        slots, "slot_length long, first long, end long, each long, first_sequence long, first_offset long"
    )

    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    ranked = (
        shared.withColumn("rank", rank)
        .join(offsets, ["length", "share"])
        .withColumn("rank", F.col("rank") - 1 + F.col("ranks_before"))
    )
    inside = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first"), F.col("end") - 1)
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(slots), inside).select(  # their number depends on the capacity alone
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Tokenize documents and place every piece in a sequence."""
    return pack(store(token_pieces(docs, capacity, tokenizer), "packing/pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
