"""Select documents that resemble a target by importance resampling.

Two generative models draw the words and word pairs of a text, hashed into a
fixed number of slots: one fitted to target texts, one to all raw texts. A
document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the log weights and keeping the ``k`` highest draws ``k``
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.common import store
from rivulet.sources.tables import read_table

#: Slots for hashed words and pairs, and labelled documents used at most.
SLOTS, LABELLED = 1 << 14, 20_000

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


class _Hashes(dict):
    """Hash of a token, computed once."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = value = zlib.crc32(token)
        return value


def slots(text: str, hashes: dict[bytes, int]) -> np.ndarray:
    """Slots of all words, runs of symbols, and neighbouring pairs of them.
    Pairs of a word with itself share slot 0."""
    tokens = _TOKEN.findall(text.lower().encode())
    single = np.fromiter(map(hashes.__getitem__, tokens), "uint64", len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:] * np.uint64(0x85EBCA77)
    pairs[single[:-1] == single[1:]] = 0
    return (np.concatenate([single, (pairs >> np.uint64(20))]) % np.uint64(SLOTS)).astype("int64")


def _labelled(labels: DataFrame) -> DataFrame:
    """At most :data:`LABELLED` labelled ids, chosen by hash."""
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return store(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED), "importance/labelled")


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Per slot, the log of its probability in the target over that in all
    texts. ``target_ids`` must be small enough to broadcast."""
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target_ids.select("doc_id", F.lit(True).alias("target"))), "doc_id", "left"
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, totals = _Hashes(), np.zeros((2, SLOTS), "int64")
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"]):
                found = np.bincount(slots(text or "", hashes), minlength=SLOTS)
                totals[0] += found
                if target is True:
                    totals[1] += found
        yield pd.DataFrame({"slot": np.arange(SLOTS), "raw": totals[0], "target": totals[1]})

    sums = marked.mapInPandas(count, "slot int, raw long, target long")
    rows = sums.groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.ones(SLOTS), np.ones(SLOTS)
    raw[rows["slot"]] += rows["raw"]
    target[rows["slot"]] += rows["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def with_log_weight(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with a column ``log_weight`` (replacing one of that name);
    0 for a null text or one without words."""
    docs = docs.drop("log_weight")
    text_at = docs.columns.index("text")
    schema = docs.withColumn("log_weight", F.lit(0.0)).schema

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            weights = [float(ratios[slots(t or "", hashes)].sum()) for t in batch.column(text_at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(weights, pa.float64())], [*batch.schema.names, "log_weight"]
            )

    return docs.mapInArrow(weigh, schema)


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """The ``k`` rows with the highest ``log_weight`` plus Gumbel noise. The
    noise depends on ``doc_id`` and ``seed`` alone, so a repeated run draws the
    same rows. Rows that tie with the last one drawn are kept too."""
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighted.withColumn("draw", F.col("log_weight") - F.log(-F.log(even)))
    low, high = drawn.agg(F.min("draw"), F.max("draw")).first()
    if k <= 0 or low is None:
        return drawn.filter(F.lit(False)).drop("draw")
    above, bins = 0, 4096
    for _ in range(4):  # narrow the place of the k-th highest draw down to a 2**48th of the range
        width = (high - low) / bins
        if width <= 0:
            break
        inside = drawn.filter(F.col("draw").between(low, high))
        place = F.least(F.floor((F.col("draw") - low) / width), F.lit(bins - 1)).cast("int")
        counts = {r.place: r["count"] for r in inside.groupBy(place.alias("place")).count().collect()}
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                break
            above += counts[at]
        low, high = low + at * width, low + (at + 1) * width
    return drawn.filter(F.col("draw") >= low).drop("draw")


def best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The threshold that separates good from bad rows with the fewest
    errors, in the middle of its gap."""
    order = np.argsort(scores)
    scores, good = scores[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum((1 - good)[::-1])[::-1], [0]])
    at = int(errors.argmin())
    if at in (0, len(scores)):
        return -np.inf if at == 0 else np.inf
    return float((scores[at - 1] + scores[at]) / 2)


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents drawn as good text, with all their columns and
    ``log_weight``.

    ``labels`` has ``doc_id`` and ``quality`` (1: target). As many documents
    are drawn as weigh more than the cut that separates the labelled rows best.
    Without a labelled good document all are kept. Each row is drawn by its own
    weight; null and empty texts weigh as much as an average text.
    """
    known = _labelled(labels)
    target = known.filter(F.col("quality") == 1)
    if target.isEmpty():
        return docs.withColumn("log_weight", F.lit(0.0))
    weighted = store(with_log_weight(docs, log_ratios(docs, target)), "importance/weighted")
    judged = weighted.select("doc_id", "log_weight").join(F.broadcast(known), "doc_id").toPandas()
    cut = best_cut(judged["log_weight"].to_numpy(), judged["quality"].to_numpy())
    return gumbel_top_k(weighted, weighted.filter(F.col("log_weight") > cut).count())


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and log weights of all documents drawn as good text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, tables_dir, "labels")).select("doc_id", "log_weight")
