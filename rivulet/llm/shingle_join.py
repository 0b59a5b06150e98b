"""Group documents whose sets of word n-grams are similar, by vertical partitioning.

* Candidates: n-grams have one global order, in which every set is cut. Two sets
  with a Jaccard similarity at or over the threshold share a known number of n-grams
  before their cuts. Of those that several sets have, each set keeps its rarest
  ones, as many as it takes for similar sets to have one left in common.
* Families: candidates that hang together. Large ones are divided by a closer search.
* Verification: the members of a family are compared in blocks. The order is
  cut into fragments; the overlap of every pair is counted fragment by fragment and
  summed.

Documents with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rivulet.llm.common import store
from rivulet.llm.components import connected_components
from rivulet.sources.tables import read_table

#: Documents of a family that are compared in one block, and n-grams per fragment then.
BLOCK, COLUMNS = 512, 4096

#: Bytes of text that are hashed together, and the length from which a word is hashed by itself.
HASHED_BYTES, LONG_WORD = 500_000, 64

SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
FIRST_BYTES = np.asarray([(1 << 8 * n) - 1 for n in range(9)], "uint64")


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text, and where it starts. All words are hashed
    together, 8 bytes of each at a time; the few long ones one by one."""
    letters = np.frombuffer(b" " + text + bytes(8), "uint8")
    space = SPACE[letters[: len(text) + 2]]
    space[-1] = True
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    found = scramble(sizes.astype("uint64"))
    eights = np.ndarray(len(letters) - 7, "<u8", letters, strides=(1,))
    for done in range(0, min(LONG_WORD, int(sizes.max(initial=0))), 8):
        rest = np.flatnonzero(sizes > done)
        found[rest] = scramble(found[rest] ^ eights[starts[rest] + done] & FIRST_BYTES[np.minimum(sizes[rest] - done, 8)])
    for i in np.flatnonzero(sizes > LONG_WORD):
        found[i] = xxhash.xxh3_64_intdigest(letters[starts[i] : starts[i] + sizes[i]])
    return found, starts - 1


def mixed_words(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` successive words."""
    mixed = np.full(max(0, len(words) - width + 1), width, "uint64")
    for i in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i : len(mixed) + i]
    return scramble(mixed)


def shingles(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word n-grams.
    Letters A-Z count as lower case and ASCII white space separates words. A text
    with fewer words has them all as its only n-gram; without words it has none."""

    def hashed(raw: list[bytes]) -> Iterator[np.ndarray]:
        words, starts = word_hashes(b" ".join(raw))
        ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in raw])).tolist()
        grams = mixed_words(words, width)
        for start, end in zip([0, *ends], ends):
            if 0 < end - start < width:
                yield mixed_words(words[start:end], end - start)
            else:
                own = np.sort(grams[start : max(start, end - width + 1)])
                yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own

    raw, size = [], 0
    for text in texts:
        raw.append((text or "").encode().lower())
        size += len(raw[-1])
        if size > HASHED_BYTES:
            yield from hashed(raw)
            raw, size = [], 0
    if raw:
        yield from hashed(raw)


def set_id(grams: np.ndarray) -> int:
    """A number that equal sets of n-grams have in common, as a signed 64-bit one."""
    return int(grams.sum(dtype="uint64").view("int64"))


def shared_at_least(size: int, percent: int) -> int:
    """N-grams that a set of ``size`` and any similar one have in common among
    the :func:`first_grams` of both."""
    return max(1, -(-size * percent // 100) // 5)


def first_grams(grams: np.ndarray, percent: int) -> np.ndarray:
    """The first of a set's sorted n-grams. A similar set lacks at most ``100 -
    percent`` percent of them, so a fifth of the set more holds that many common ones."""
    lacking = len(grams) - -(-len(grams) * percent // 100)
    return grams[: lacking + max(1, len(grams) // 5)]


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the index of the first set that it is linked with,
    directly or through others."""
    sizes = np.asarray([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1  # n-grams of one set alone overlap with nothing
    shared = count[gram] > 1
    owner, column = owner[shared], column[gram[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), "float32")
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        start, end = np.searchsorted(column, [low, low + COLUMNS])
        fragment = np.zeros((len(sets), COLUMNS), "float32")
        fragment[owner[start:end], column[start:end] - low] = 1
        overlap += fragment @ fragment.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            root[i], fresh = i, np.asarray([i])
            while len(fresh):
                fresh = np.flatnonzero(linked[fresh].any(axis=0) & (root < 0))
                root[fresh] = i
    return root


def _set_table(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` per row; equal sets have equal ids."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(grams), set_id(grams)) for grams in shingles(batch.column(1).to_pylist(), width)]
            sizes, ids = np.asarray(sets, "int64").reshape(-1, 2).T
            columns = [batch.column(0), pa.array(sizes), pa.array(ids)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, n_shingles long, set_id long")


def _candidates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of set ids that tie all similar sets together.

    If ``docs`` have a ``family``, only sets of the same one are tied, and all of
    their n-grams are looked at, not just the first: fewer unlike sets are tied then."""
    within = "family" in docs.columns

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for first in range(0, len(batch), 500):
                ids, least, grams = [], [], []
                part = batch.slice(first, 500)
                families = np.asarray(part.column(1) if within else np.zeros(len(part), "int64")).view("uint64")
                for found, family in zip(shingles(part.column(0).to_pylist(), width), families):
                    own = set_id(found)
                    if len(found) and own not in seen:  # copies within a task count once
                        seen.add(own)
                        ids.append(own)
                        if within:
                            least.append(-(-len(found) * percent // 100))
                            grams.append(scramble(found ^ family))
                        else:
                            least.append(shared_at_least(len(found), percent))
                            grams.append(first_grams(found, percent))
                if grams:
                    times = [len(x) for x in grams]
                    ids = np.repeat(np.asarray(ids, "int64"), times)
                    columns = [np.concatenate(grams).view("int64"), ids, np.repeat(np.asarray(least, "int32"), times)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["gram", "b", "least"])

    # An n-gram of one set alone ties nothing. Of the others, similar sets have `least`
    # in common, so the most frequent ones are not needed: common phrases tie nothing.
    grams = docs.select("text", *["family"] * within).mapInArrow(emit, "gram long, b long, least int")
    sets = Window.partitionBy("gram")
    shared = grams.select(
        "*", F.count("*").over(sets).alias("n"), F.min("b").over(sets).alias("low"), F.max("b").over(sets).alias("high")
    ).filter("low < high")
    from_end = F.dense_rank().over(Window.partitionBy("b").orderBy(F.desc("n"), F.desc("gram")))
    keys = shared.select("gram", "b", (from_end >= F.col("least")).alias("rare")).filter("rare").select("gram", "b")
    keys = store(keys.distinct(), "shingle_join/keys")  # so that the join can split frequent ones
    lowest = keys.groupBy("gram").agg(F.min("b").alias("a"))
    return keys.join(lowest, "gram").filter("a < b").select("a", "b").distinct()


def _families(docs: DataFrame, first: DataFrame, width: int, percent: int) -> DataFrame:
    """``family, members, doc_id, text`` of the documents in ``first`` that may have
    similar ones, which are always of the same family; ``members`` is its size.

    In a large corpus many unlike texts share some phrases and so hang together.
    Families of many blocks, for which comparing all members costs more than a
    search, are therefore searched again by themselves, as long as that leaves at
    most half of their members.

    Texts are stored with their family and its size, so that choosing the large
    families, and the blocks to compare, takes no further join of texts."""
    small, searched, before = None, docs, float("inf")
    while True:
        tied = connected_components(_candidates(searched, width, percent))
        found = tied.select(F.col("node").alias("set_id"), F.col("component").alias("family")).join(first, "set_id")
        found = store(found.select("family", "doc_id").distinct(), "shingle_join/families")
        sized = found.join(found.groupBy("family").agg(F.count("*").alias("members")), "family")
        texts = searched.select("doc_id", "text").join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        texts = store(texts.join(sized, "doc_id"), "shingle_join/texts")
        large = F.col("members") > 8 * BLOCK
        left = texts.filter(large).count()
        if not left or 2 * left > before:
            return small.unionByName(texts) if small else texts
        rest = texts.filter(~large)
        small, before = small.unionByName(rest) if small else rest, left
        searched = texts.filter(large)


def _verified(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between ``doc_id`` s of the same ``family`` that join the
    same documents as all similar pairs do.

    Texts are distributed by block, so that a large family spreads over many tasks."""
    blocks = members.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    blocks = blocks.withColumn("block", F.pmod(F.hash("doc_id"), F.col("blocks")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    pairs = blocks.withColumn("other", F.explode(others)).select(
        "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "text"
    )
    id_type = members.schema["doc_id"].dataType.simpleString()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        root = similar_sets([*shingles(group["text"], width)], percent)
        ids = group["doc_id"].to_numpy()
        tied = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[root[tied]], "b": ids[tied]})

    return pairs.groupBy("family", "i", "j").applyInPandas(compare, f"a {id_type}, b {id_type}")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``.

    Two documents are linked if their sets of ``width``-word n-grams share at
    least ``percent`` percent of their union; ``component_id`` is the smallest id
    reachable by links. Texts that are null or have no word are linked with
    nothing. Rows without an id are left out; repeated rows each give a row.
    """
    docs = docs.select("doc_id", "text").dropna(subset=["doc_id"])
    sets = store(_set_table(docs, width), "shingle_join/sets")
    first = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    first = store(first, "shingle_join/first")

    verified = _verified(_families(docs, first, width, percent), width, percent)
    linked = connected_components(verified).withColumnRenamed("node", "doc_id")

    components = first.join(linked, "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    filled = sets.filter("n_shingles > 0").join(store(components, "shingle_join/components"), "set_id")
    empty = sets.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    names = ["doc_id", "n_shingles", "component_id"]
    return filled.select(*names).unionByName(empty.select(*names))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of every group of similar ones, that
    with the smallest id. Texts without words all stay."""
    later = similar_documents(docs, width, percent).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word n-grams, 85 percent."""
    return similar_documents(read_table(spark, tables_dir, "documents"), 4, 85)
