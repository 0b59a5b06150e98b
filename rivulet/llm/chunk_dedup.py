"""Find passages repeated across documents by content-defined marks.

A gear hash rolls over the UTF-8 bytes of a text, and a place is marked if its
hash is the lowest among some 32 neighbouring places. Marks therefore depend on
nearby bytes only: a repeated passage is marked alike wherever it stands, and no
stretch of 32 places is without a mark. The bytes before each mark form a block;
blocks are matched by digest, and overlapping blocks that occurred in an earlier
document join into repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.llm.common import store
from rivulet.sources.tables import read_table

#: Bytes that the rolling hash looks back on, and neighbouring places of which one is marked at least.
REACH, WINDOW = 32, 32


def gear_table() -> np.ndarray:
    """A random-looking number per byte value; 0 for the byte 0."""
    import xxhash

    table = np.asarray([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], "uint32")
    table[0] = 0
    return table


def marks(data: np.ndarray, usable: np.ndarray, gear: np.ndarray) -> np.ndarray:
    """Positions after the marked places of ``data`` (bytes), all ``usable``."""
    rolled = gear[data]
    span = 1
    while span < REACH:  # each pass doubles the bytes that a hash covers
        rolled[span:] += rolled[:-span] << np.uint32(span)
        span *= 2
    places = np.arange(len(data), dtype="uint64")
    none = np.uint64(2**64 - 1)
    lowest = np.where(usable, rolled.astype("uint64") << np.uint64(32) | places, none)
    span = 1
    while span < WINDOW:  # likewise for the places that a minimum covers
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    new = np.flatnonzero(np.diff(lowest, prepend=none))
    chosen = lowest[new]
    return (chosen[chosen != none] & np.uint64(2**32 - 1)).astype("int64") + 1


def blocks(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, start, digest`` of the ``width`` bytes before every mark."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        gear, digest_of = gear_table(), xxhash.xxh3_64_intdigest
        for batch in batches:
            for first in range(0, len(batch), 250):
                part = batch.slice(first, 250)
                texts = [(text or "").encode() for text in part.column(1).to_pylist()]
                gap = bytes(WINDOW)  # keeps the marks of one text free of the text before
                data = np.frombuffer(gap.join(texts) + gap, "uint8")
                begins = np.cumsum([0, *(len(text) + WINDOW for text in texts)])
                usable = np.zeros(len(data), bool)
                for begin, text in zip(begins, texts):
                    usable[begin + width - 1 : begin + len(text)] = True
                ends = marks(data, usable, gear)
                source = np.searchsorted(begins, ends, "right") - 1
                ends -= begins[source]
                digests = [digest_of(texts[i][end - width : end]) for i, end in zip(source.tolist(), ends.tolist())]
                columns = [pa.array(ends - width, pa.int32()), pa.array(np.asarray(digests, "uint64").view("int64"))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(source)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, start int, digest long")


def repeated_passages(docs: DataFrame, least: int = 112) -> DataFrame:
    """Passages that an earlier document (by ``doc_id``) holds as well:
    ``doc_id, start, end, sources``.

    ``start`` and ``end`` are byte positions in the UTF-8 text; ``sources``
    lists the earliest documents of the passage's blocks. A block has ``least``
    bytes (32 or more), all of which stand in one earlier document, so common
    phrases never add up to a passage. Every repeated passage of ``least`` + 31
    bytes is found, shorter ones of ``least`` bytes or more only if a mark falls
    right; either end can lack up to 31 bytes. The default finds passages of 50
    words, and long single sentences too. Null and empty texts hold no passage, rows without an id are ignored,
    and repeated rows count once.
    """
    found = blocks(docs.dropna(subset=["doc_id"]), least)
    shared = found.groupBy("digest").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    # Stored, so that the join reads it through a plain shuffle and can split frequent blocks.
    shared = store(shared.filter("source < last").drop("last"), "chunk_dedup/shared")
    repeated = found.join(shared, "digest").filter("doc_id > source").drop("digest")

    before = Window.partitionBy("doc_id").orderBy("start")
    opens = F.coalesce(F.lag("start").over(before) + least < F.col("start"), F.lit(True))
    runs = repeated.distinct().withColumn("opens", opens.cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(before))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        (F.max("start") + least).alias("end"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    return passages.drop("run")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of documents that repeat an earlier document."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
