"""Score texts for toxicity by weak supervision.

Many voters look at a text: each fires if a term of an insult lexicon, or a
word or word beginning that stands out in labelled toxic texts, occurs in it. A
generative label model estimates how often each voter fires on toxic and on
other texts, counts voters that fire together for less than independent ones,
and treats the given labels as one more voter that can err. Its posterior labels
train a linear classifier on the voters, which then scores any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rivulet.llm.common import fold, store
from rivulet.sources.tables import read_table

#: Common insults in English, German, French and Spanish.
LEXICON = (
    "bastard", "clown", "creep", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile",
    "jerk", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "worthless",
    "abschaum", "dreckig", "dumm", "idiotin", "trottel", "versager", "widerlich",
    "abruti", "connard", "débile", "minable", "ordure", "pathétique", "stupide",
    "asqueroso", "basura", "estúpido", "idiota", "imbécil", "inútil", "patético",
)
#: Labelled texts of each class that are used at most, and terms that vote.
SAMPLE_PER_CLASS, MOST_TERMS = 10_000, 400

_WORD = re.compile(r"\w+")


def terms(text: str) -> set[str]:
    """Words of a text and, marked by ``*``, their first 4, 5 and 6 letters."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in (4, 5, 6)))


def label_model(fired: np.ndarray, labels: np.ndarray, share: np.ndarray, turns: int = 25) -> np.ndarray:
    """Posterior probability of the toxic class for every row.

    ``fired`` holds 0 or 1 per row and voter; a voter that doesn't fire
    abstains. The given ``labels`` vote both ways, and ``share`` says for how
    many rows each row stands. Expectation-maximisation over
    two classes; a voter's weight is one over its summed positive correlation
    with all voters, itself included, that the classes do not explain.
    """
    belief = 0.05 + 0.9 * labels
    weight = np.ones(fired.shape[1])
    for turn in range(turns):
        of_other, of_toxic = share * (1 - belief), share * belief
        count = np.asarray([of_other.sum(), of_toxic.sum()])
        other = (of_other @ fired + 0.1) / (count[0] + 1)
        toxic = np.maximum((of_toxic @ fired + 0.1) / (count[1] + 1), other)  # no voter speaks for the other class
        right = np.clip((of_toxic @ labels + 1) / (count[1] + 2), 0.5, 0.98)  # how often the labels find each class
        clean = np.clip((of_other @ (1 - labels) + 1) / (count[0] + 2), 0.5, 0.98)
        if turn % 8 == 0:
            rest = fired - np.outer(belief, toxic) - np.outer(1 - belief, other)
            rest *= np.sqrt(share)[:, None]
            spread = np.sqrt((rest**2).sum(axis=0)) + 1e-6
            weight = 1 / np.maximum(1, np.maximum(rest.T @ rest / np.outer(spread, spread), 0).sum(axis=0))
        evidence = fired @ (weight * np.log(toxic / other)) + np.log((count[1] + 1) / (count[0] + 1))
        evidence += np.where(labels > 0, np.log(right / (1 - clean)), np.log((1 - right) / clean))
        belief = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return belief


def linear_classifier(fired: np.ndarray, target: np.ndarray, share: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression on soft labels,
    in which each row counts ``share`` times."""
    rows = np.column_stack([fired, np.ones(len(fired))]).astype(float)
    weights = np.zeros(rows.shape[1])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curvature = (rows * (share * (p * (1 - p) + 1e-6))[:, None]).T @ rows + np.diag(penalty)
        weights += np.linalg.solve(curvature, rows.T @ (share * (target - p)) - penalty * weights)
    return weights


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """Texts of a bounded sample of the labelled rows, with their label, and
    for how many labelled rows a sampled one of each class stands."""
    known = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = [
        known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        for c in (0, 1)
    ]
    sample = F.broadcast(pick[0].unionByName(pick[1]))  # at most 2 * SAMPLE_PER_CLASS ids
    stands_for = {r.toxic: max(1.0, r["count"] / SAMPLE_PER_CLASS) for r in known.groupBy("toxic").count().collect()}
    return store(docs.select("doc_id", "text").join(sample, "doc_id"), "toxicity/sample"), stands_for


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Weights by term, and the bias, learned from labelled rows.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). At
    most :data:`SAMPLE_PER_CLASS` texts of each class are used, weighted so that
    the classes keep their shares among all labelled rows and a score means the
    same whatever the size of the table. Without any toxic or any other text the
    lexicon alone decides.
    """
    sample, stands_for = _labelled_texts(docs, labels)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(terms(text or ""))
        yield pd.DataFrame(
            [(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()], columns=["term", "toxic", "other"]
        )

    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return {term: 4.0 for term in LEXICON}, -2.0
    odds = F.log((F.col("toxic") + 0.5) / size[1]) - F.log((F.col("other") + 0.5 * size[0] / size[1]) / size[0])
    counts = sample.mapInPandas(count, "term string, toxic long, other long")
    totals = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = totals.filter((F.col("toxic") >= 3) & (F.col("toxic") * 200 >= size[1]) & (odds > 2.5))
    best = telling.orderBy(F.desc(odds * F.sqrt("toxic")), "term").limit(MOST_TERMS).collect()
    voters = sorted({r.term for r in best} | set(LEXICON))
    place = {term: i for i, term in enumerate(voters)}

    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [[place[t] for t in terms(text or "") if t in place] for text in batch["text"]]
            yield pd.DataFrame({"hits": hits, "toxic": batch["toxic"]})

    rows = sample.mapInPandas(fire, "hits array<int>, toxic int").collect()
    fired = np.zeros((len(rows), len(voters)), "float32")
    for i, row in enumerate(rows):
        fired[i, row.hits] = 1
    share = np.asarray([stands_for[r.toxic] for r in rows])
    share /= share.mean()
    posterior = label_model(fired, np.asarray([r.toxic for r in rows], float), share)
    *weights, bias = linear_classifier(fired, posterior, share)
    return dict(zip(voters, map(float, weights))), float(bias)


def toxicity(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, repeated rows included.
    A null or empty text fires no voter and gets the bias alone."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = frozenset(weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = [bias + sum(map(weights.get, sorted(names & terms(t or "")))) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(sums, -30, 30)))})

    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned without one fold of three, which
    is left for evaluation."""
    docs = read_table(spark, tables_dir, "documents")
    held_out: Column = fold("doc_id", 3) == 1
    weights, bias = train(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity(docs, weights, bias).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
