"""Score texts with a word language model smoothed by deleted interpolation.

The model mixes three estimates of the next word: its share after the word
before, its share among all words, and an even share for every known word and the
unknown one. The mixture depends on how often the word before was seen, in buckets
of powers of two. Its weights are learned by expectation-maximisation on training
texts whose own counts are left out (deleted) from the estimates.

No count table is ever held whole. Texts are stored as blocks of word numbers.
Every block asks for the counts of its distinct words and pairs; questions are
grouped by ranges of their hashes, added up there, and the answers return to the
blocks, which then score their texts on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rivulet.llm.common import fold, store
from rivulet.llm.shingle_join import scramble
from rivulet.sources.tables import read_table

#: Tokens per block, and counts that one group of questions holds on average.
BLOCK_TOKENS, GROUP_KEYS = 600_000, 600_000
#: Bins per unit of the logarithm in which held-out events are summed up.
BINS = 4

_COUNTS = "words binary, pairs binary, words_kept binary, pairs_kept binary"


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes first, which compresses well."""
    return numbers.view("uint8").reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The numbers that :func:`packed` wrote."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, "uint8").reshape(width, -1).T).view(kind).ravel()


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    """Texts gathered for one stored row. Word 0 is the end of a text, which
    also stands before the first word of the next."""

    def __init__(self):
        self.numbers = _Numbers({b" ": 0})
        self.ids, self.training, self.lengths, self.tokens = [], [], [], []
        self.size = 0

    def add(self, doc_id, training: bool, text: str) -> None:
        words = text.encode().lower().split()
        self.tokens.append(np.fromiter(map(self.numbers.__getitem__, words), "int32", len(words)))
        self.tokens.append(np.zeros(1, "int32"))
        self.ids.append(doc_id)
        self.training.append(training)
        self.lengths.append(len(words) + 1)
        self.size += len(words) + 1

    def row(self, block: int, tuning: bool) -> pd.DataFrame:
        import xxhash

        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), "uint64", len(self.numbers))
        return pd.DataFrame(
            {
                "block": [block],
                "tuning": [tuning],
                "ids": [self.ids],
                "training": [self.training],
                "lengths": [self.lengths],
                "hashes": [packed(hashes)],
                "tokens": [packed(np.concatenate(self.tokens))],
            }
        )


class _Grams:
    """Distinct words and pairs of a stored block, sorted by hash."""

    def __init__(self, row):
        hashes, tokens = unpacked(row.hashes, "uint64"), unpacked(row.tokens, "int32")
        self.lengths = np.asarray(row.lengths)
        self.training = np.repeat(np.asarray(row.training, bool), self.lengths)
        order = np.argsort(hashes)
        self.words = hashes[order]
        self.word_of = np.argsort(order)[tokens]  # place of every token's word among the words
        before = np.r_[0, tokens[:-1]]
        self.context_of = np.argsort(order)[before]
        pair = scramble(hashes[before] * np.uint64(0x9E3779B97F4A7C15) + hashes[tokens])
        self.pairs, self.pair_of = np.unique(pair, return_inverse=True)

    def questions(self, groups: int) -> Iterator[dict]:
        """Hashes and training counts, by group of hash ranges."""
        sides = []
        for keys, of in ((self.words, self.word_of), (self.pairs, self.pair_of)):
            counts = np.bincount(of[self.training], minlength=len(keys)).astype("uint32")
            group = ((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            sides.append((keys, counts, np.searchsorted(group, np.arange(groups + 1))))
        for g in range(groups):
            part = {"part": g}
            for name, (keys, counts, bounds) in zip(("word", "pair"), sides):
                own = slice(bounds[g], bounds[g + 1])
                part[name + "s"] = packed(np.diff(keys[own], prepend=np.uint64(0)))
                part[name + "_counts"] = packed(counts[own])
            yield part


def _blocks(docs: DataFrame, training: Column, tuning: Column) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", training.alias("training"), tuning.alias("tuning"), "text")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, made = {False: _Block(), True: _Block()}, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, trains, tunes, text in batch.itertuples(index=False):
                block = held[tunes]
                block.add(doc_id, trains, text or "")
                if block.size >= BLOCK_TOKENS:
                    yield block.row(made, tunes)
                    held[tunes], made = _Block(), made + 1
        for tunes, block in held.items():
            if block.size:
                yield block.row(made + tunes, tunes)

    schema = f"block long, tuning boolean, ids array<{id_type}>, training array<boolean>, lengths array<int>"
    return store(rows.mapInPandas(gather, f"{schema}, hashes binary, tokens binary"), "language_model/blocks")


def _answers(blocks: DataFrame) -> DataFrame:
    """Per block and part of the hash range, the training counts of its words
    and pairs; for tuning blocks also those without the tuning texts. One row per
    part carries how many different words were counted."""
    tokens = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    groups = int(tokens // GROUP_KEYS) + 1

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(_Grams(row).questions(groups)).assign(block=row.block, tuning=row.tuning)

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        out = group[["block", "part"]].copy()
        for name in ("word", "pair"):
            keys = [np.cumsum(unpacked(x, "uint64"), dtype="uint64") for x in group[name + "s"]]
            counts = np.concatenate([unpacked(x, "uint32") for x in group[name + "_counts"]])
            bounds = np.cumsum([0, *map(len, keys)])
            known, of = np.unique(np.concatenate(keys), return_inverse=True)
            tuned = np.repeat(group["tuning"].to_numpy(bool), np.diff(bounds))
            total = np.bincount(of, counts, len(known)).astype("uint32")
            kept = np.bincount(of, np.where(tuned, 0, counts), len(known)).astype("uint32")
            spans = list(zip(bounds, bounds[1:]))
            out[name + "s"] = [packed(total[of[a:b]]) for a, b in spans]
            out[name + "s_kept"] = [
                packed(kept[of[a:b]]) if tunes else b"" for (a, b), tunes in zip(spans, group["tuning"])
            ]
            if name == "word":
                first = np.arange(len(group)) == 0
                out["distinct"] = np.where(first, np.count_nonzero(total), 0)
                out["distinct_kept"] = np.where(first, np.count_nonzero(kept), 0)
        return out

    asked = "part int, words binary, word_counts binary, pairs binary, pair_counts binary, block long, tuning boolean"
    answered = blocks.select("block", "tuning", "training", "lengths", "hashes", "tokens").mapInPandas(ask, asked)
    schema = f"block long, part int, {_COUNTS}, distinct long, distinct_kept long"
    return store(answered.groupBy("part").applyInPandas(add_up, schema), "language_model/counts")


def _counts(grams: _Grams, answers: pd.DataFrame, suffix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the word before, the word, and the pair, for every token."""
    answers = answers.sort_values("part")
    words = np.concatenate([unpacked(x, "uint32") for x in answers["words" + suffix]]).astype(float)
    pairs = np.concatenate([unpacked(x, "uint32") for x in answers["pairs" + suffix]]).astype(float)
    return words[grams.context_of], words[grams.word_of], pairs[grams.pair_of]


def bucket(context: np.ndarray) -> np.ndarray:
    """Bucket of a context by its frequency; 0: never seen."""
    return np.ceil(np.log2(context + 1)).astype(int)


def learn_mixture(events: pd.DataFrame, turns: int = 60) -> np.ndarray:
    """Weights of the pair, word and even estimates for each of 64 buckets.

    ``events`` counts (``n``) held-out words by ``bucket`` and by the estimates
    for pair and word relative to the even one. A bucket without events takes
    the weights of the next lower one.
    """
    mixture = np.full((64, 3), 1 / 3)
    at, times = events["bucket"].to_numpy(int), events["n"].to_numpy(float)
    estimates = np.column_stack([events["pair"], events["word"], np.ones(len(events))]).astype(float)
    for _ in range(turns):
        share = mixture[at] * estimates
        share *= (times / share.sum(axis=1))[:, None]
        sums = np.zeros_like(mixture)
        np.add.at(sums, at, share)
        sums[:, 1:] += 1e-3  # the word and even estimates never vanish
        mixture = sums / sums.sum(axis=1, keepdims=True)
    seen = np.bincount(at, times, 64) > 0
    for i in range(64):
        if not seen[i]:
            mixture[i] = mixture[i - 1] if i > 1 else (0, 0.5, 0.5)
    return mixture


def log_probabilities(docs: DataFrame, training: Column, tuning: Column) -> DataFrame:
    """Log10 probability of every row's text, with the counts behind it.

    The model learns from rows where ``training`` holds; ``tuning`` picks the
    part of them that sets the mixture and must not hold elsewhere. Words are
    separated by ASCII white space, with A-Z in lower case, and every text ends
    with one more token, so a null or empty text has one. Returns ``doc_id,
    training, n_tokens, n_known, train_tokens, base_score, score``:
    ``base_score`` is that of single words with one added to every count.
    Repeated rows count and are scored as often as they come.
    """
    blocks = _blocks(docs, training, tuning)
    answers = _answers(blocks)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    each = blocks.select("tuning", F.explode(F.arrays_zip("training", "lengths")).alias("d")).filter("d.training")
    sizes = each.groupBy("tuning").agg(F.sum("d.lengths").alias("n")).collect()
    tokens = sum(r.n for r in sizes)
    tokens_kept = sum(r.n for r in sizes if not r.tuning)
    distinct, distinct_kept = answers.select(F.sum("distinct"), F.sum("distinct_kept")).first()

    def observe(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        context, word, pair = _counts(_Grams(next(block.itertuples())), answers, "_kept")
        with np.errstate(divide="ignore", invalid="ignore"):
            bins = [
                np.where(count > 0, np.round(BINS * np.log(count / of * (distinct_kept + 1))), -999).astype(int)
                for count, of in ((pair, context), (word, tokens_kept))
            ]
        events = pd.DataFrame({"bucket": bucket(context), "pair": bins[0], "word": bins[1]})
        return events.value_counts().rename("n").reset_index()

    mixture = np.tile([0.0, 0.5, 0.5], (64, 1))
    if tokens_kept < tokens:
        events = (
            blocks.filter("tuning")
            .groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInPandas(_if_both(observe), "bucket int, pair int, word int, n long")
        )
        # At most one row per bucket and pair of bins, however many texts there are.
        events = events.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
        for name in ("pair", "word"):
            events[name] = np.where(events[name] == -999, 0, np.exp(events[name] / BINS))
        mixture = learn_mixture(events)

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        grams = _Grams(row)
        context, word, pair = _counts(grams, answers)
        weight = mixture[bucket(context)]
        chance = weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(tokens, 1)
        chance += weight[:, 2] / (distinct + 1)
        starts = np.r_[0, np.cumsum(grams.lengths)[:-1]]
        return pd.DataFrame(
            {
                "doc_id": row.ids,
                "training": row.training,
                "n_tokens": grams.lengths,
                "n_known": np.add.reduceat((word > 0).astype(int), starts),
                "train_tokens": tokens,
                "base_score": np.add.reduceat(np.log10((word + 1) / (tokens + distinct + 1)), starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    schema = f"doc_id {id_type}, training boolean, n_tokens long, n_known long, train_tokens long"
    return (
        blocks.groupBy("block")
        .cogroup(answers.select("block", "part", "words", "pairs").groupBy("block"))
        .applyInPandas(score, f"{schema}, base_score double, score double")
    )


def _if_both(function):
    """``function``, called only for groups with rows on both sides."""

    def call(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) and len(right):
            return function(left, right)
        return pd.DataFrame({"bucket": [], "pair": [], "word": [], "n": []})

    return call


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents, from a model that leaves out one
    fold of seven and tunes its mixture on another."""
    part = fold("doc_id", 7)
    scored = log_probabilities(read_table(spark, tables_dir, "documents"), part != 2, part == 3)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
