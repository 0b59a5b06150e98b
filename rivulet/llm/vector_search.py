"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are dealt into blocks of neighbours: each joins the nearest of a few
pivots, and a block is a range of that order. For a query, the sum over the
components of the largest product that a block allows bounds every score in the
block. A query visits blocks from the highest bound down, scores them through
their packed vectors, and stops at the first bound below its k-th best score, so
the answer is exact. Work is split into groups of query blocks and segments of
vectors, each small enough for one task; the best rows of all groups are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rivulet.llm.common import store
from rivulet.sources.tables import read_table

#: Vectors per block, and per stored segment of blocks.
BLOCK, SEGMENT = 128, 2048
#: Segments and queries that one task handles together.
SEGMENTS_PER_GROUP, QUERIES_PER_GROUP = 32, 256
#: Score of a place that no vector has taken.
NONE = -(2**62)


def scaled(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column | str) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)), F.lit(False)
    )


def _pack(vectors: DataFrame, pivots: np.ndarray, rows: int, job: str) -> DataFrame:
    """Vectors in pivot order, packed ``rows`` to a row of a stored table."""

    def near(batches):
        for batch in batches:
            place = [
                int(np.argmax(pivots @ np.asarray(v, float))) if len(v) == pivots.shape[1] else 0
                for v in batch["vector"]
            ]
            yield batch.assign(place=np.asarray(place, "int32"))

    def pack(batches):
        held, dim = [], None
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["vector"]):
                if held and (len(held) == rows or len(vector) != dim):
                    yield _segment(held, dim)
                    held = []
                dim = len(vector)
                held.append((vec_id, vector))
        if held:
            yield _segment(held, dim)

    placed = vectors.mapInPandas(near, "vec_id long, vector array<long>, place int")
    ranged = placed.repartitionByRange(F.size("vector"), "place", "vec_id").sortWithinPartitions(
        F.size("vector"), "place", "vec_id"
    )
    packed = store(ranged.mapInPandas(pack, "dim int, ids binary, vectors binary"), job)
    # The path and position of a stored row number it without a global sort.
    return packed.withColumn("number", F.monotonically_increasing_id())


def _segment(held: list, dim: int) -> pd.DataFrame:
    ids = np.asarray([vec_id for vec_id, _ in held], "int64")
    vectors = np.asarray([vector for _, vector in held], "int64")
    return pd.DataFrame({"dim": [dim], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "int64")
    return ids, np.frombuffer(vectors, "int64").reshape(len(ids), -1)


def search_blocks(
    query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` ids and scores of each query over ``blocks`` of ids and
    vectors; unused places hold the score ``NONE``. Ties go to the smaller id."""
    largest = max(1, *(int(np.abs(v).max(initial=0)) for _, v in blocks)) * int(np.abs(queries).max(initial=1))
    exact = float if largest * max(1, queries.shape[1]) < 2**53 else int  # floats multiply much faster
    queries = queries.astype(exact)
    blocks = [(ids, vectors.astype(exact)) for ids, vectors in blocks]
    high = np.stack([v.max(axis=0) for _, v in blocks])
    low = np.stack([v.min(axis=0) for _, v in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")

    best_id = np.full((len(queries), k), -1, "int64")
    best = np.full((len(queries), k), NONE, "int64")
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = order[active, turn]
        going = bounds[active, block] >= best[active, -1]
        active, block = active[going], block[going]
        if not len(active):
            break
        for b in np.unique(block):
            rows = active[block == b]
            ids, vectors = blocks[b]
            scores = (queries[rows] @ vectors.T).astype("int64")
            scores[ids[None, :] == query_ids[rows, None]] = NONE
            all_scores = np.concatenate([best[rows], scores], axis=1)
            all_ids = np.concatenate([best_id[rows], np.broadcast_to(ids, scores.shape)], axis=1)
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(all_scores, top, 1)
            best_id[rows] = np.take_along_axis(all_ids, top, 1)
    return best_id, best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); the
    result has ``query_id, rank, vec_id, score``. Only vectors of equal length
    are compared. Rows without an id or vector take no part; rows that repeat
    an id count once, with the greatest of their vectors. A query with fewer
    than ``k`` partners gets them all.
    """
    rows = vectors.dropna(subset=["vec_id", "vector"]).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    rows = store(rows, "vector_search/vectors")
    sample = [r.vector for r in rows.orderBy(F.xxhash64("vec_id")).limit(128).collect()]
    width = max(map(len, sample), default=0)
    pivots = np.asarray([v for v in sample if len(v) == width] or [[]], float)

    segments = _pack(rows, pivots, SEGMENT, "vector_search/segments")
    parts = max(1, -(-segments.count() // SEGMENTS_PER_GROUP))
    segments = segments.withColumn("part", F.pmod(F.xxhash64("number"), F.lit(parts)))
    asked = _pack(rows.filter(is_query), pivots, QUERIES_PER_GROUP, "vector_search/queries").select(
        "dim",
        F.col("number").alias("asked"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        query_ids, queries = _unpack(group["query_ids"][0], group["queries"][0])
        blocks = []
        for ids, packed in zip(group["ids"], group["vectors"]):
            ids, packed = _unpack(ids, packed)
            blocks += [(ids[i : i + BLOCK], packed[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
        ids, scores = search_blocks(query_ids, queries, blocks, k)
        out = pd.DataFrame(
            {"query_id": np.repeat(query_ids, k), "vec_id": ids.ravel(), "score": scores.ravel()}
        )
        return out[out["score"] > NONE]

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(segments, ["dim", "part"])
        .groupBy("asked", "part")
        .applyInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all
    others, by the inner product of components scaled to integers."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.filter(usable("embedding")).select("vec_id", scaled("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
