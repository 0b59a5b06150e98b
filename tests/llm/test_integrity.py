"""Repeated phrases, equal texts and the manifest against brute force."""

import hashlib
import random

from pyspark.sql import functions as F

from rivulet.llm.exact_dedup import OwnerTrie, equal_texts
from rivulet.llm.merkle import audit, digest
from rivulet.llm.periodic_runs import repeated_phrases, run_report, runs_of

DOCS = "doc_id long, text string, a int, tree string, node string"  # with clashing extra columns


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", "y") for row in rows], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def all_runs(words, least, repeats):
    """Every run, by trying every period at every place."""
    found = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(
                words[start : start + length - q] == words[start + q : start + length] for q in range(1, period)
            )
            if end > start and length >= max(least, repeats * period) and not shorter:
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_all_periods_at_all_places():
    rng = random.Random(4)
    for _ in range(1500):
        words = rng.choices("abc"[: rng.choice([1, 2, 3])], k=rng.randrange(1, 45))
        for least, repeats in ((1, 2), (5, 3)):
            assert runs_of(words, least, repeats) == all_runs(words, least, repeats)


def test_repeated_phrases_are_cut_to_their_first_period(spark):
    rng = random.Random(8)
    rows = [(900, None), (901, ""), (902, " \t\n"), (None, "no id"), (903, "same " * 23), (904, "same " * 24)]
    for doc_id in range(150):
        words = rng.choices("aAbé", k=rng.choice([0, 30]))
        for _ in range(rng.choice([0, 1, 2])):
            phrase = rng.choices(["a", "b", "word", "é"], k=rng.randrange(1, 30))
            words += (phrase * 9)[: rng.randrange(len(phrase) * 9)] + rng.choices("abc", k=rng.choice([0, 3]))
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [rows[-1], (2000, " ".join(rng.choices("xy", k=9) * 4000))]  # a repeated row and a very long text
    want = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 36000, 9)] if doc_id == 2000 else all_runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = repeated_phrases(frame(spark, rows)).collect()
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got), key=str) == sorted(want, key=str)
    assert any(len(runs) > 1 for _, runs, _ in want)

    report = {r.doc_id: r for r in run_report(frame(spark, rows)).collect()}
    for doc_id, runs, text in want:
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        row = report[doc_id]
        assert (row.start, row.length, row.period, row.n_runs) == (*best, len(runs))
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert row.collapsed_sha256 == sha(text)
    assert run_report(frame(spark, rows).limit(0)).count() == 0


def test_equal_texts_have_one_owner(spark):
    rng = random.Random(6)
    long = "long text " * 20000
    rows = [(5, None), (6, ""), (7, " "), (8, "\n\t"), (3, long), (2, long + "x"), (1, long), (None, "a b"), (None, "no id")]
    rows += [(rng.randrange(400), "".join(rng.choices(["a", "b", " ", "\n", "é"], k=rng.randrange(5)))) for _ in range(600)]
    rows += [(10, "twice"), (10, "twice"), (11, "twice")]
    groups = {}
    for doc_id, text in rows:
        normal = "".join(" " if c in " \t\n\x0b\f\r" else c for c in text or "")
        while "  " in normal:
            normal = normal.replace("  ", " ")
        groups.setdefault(normal, []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(doc_id, keep, len(ids), sha(text)) for doc_id in ids]
    docs = frame(spark, rows).repartition(5)
    for size in (1 << 26, 2000):  # the second one gives up subtrees all the time
        got = equal_texts(docs, size).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(want, key=str)
        kept = [r for r in got if r.kept]
        assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert equal_texts(docs.limit(0)).count() == 0


def test_trie_keeps_texts_whole_when_it_gives_up_subtrees():
    rng = random.Random(2)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(3000)]
    trie, out = OwnerTrie(5000), []
    for i, text in enumerate(texts):
        trie.add(text, i)
        if trie.full:
            out += trie.spill()
            assert not trie.full
    out += trie.spill(everything=True)
    assert sorted((i, text) for text, members in out for i in members) == list(enumerate(texts))


def test_manifest_equals_trees_built_by_hand(spark):
    rng = random.Random(1)
    rows = [(i, f"text {i}", i, rng.choice([None, "", "de", "en", "en", "en", "zz"]), None) for i in range(90)]
    rows += [(None, None, None, "en", None), (4, "text", 1, "de", "é"), (4, "text", 1, "de", "é"), (200, "alone", 1, "xx", "é")]

    def leaf(row):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    def climb(level, fanout):
        levels = [level]
        while len(level) > 1:
            level = [sha("".join(level[i : i + fanout])) for i in range(0, len(level), fanout)]
            levels.append(level)
        return levels

    docs = spark.createDataFrame(rows, "doc_id long, text string, a int, tree string, node string").repartition(4)
    changed = F.when(F.col("doc_id") % 5 == 0, F.col("a") + 1).otherwise(F.col("a"))
    order = ["doc_id", "text", "a", "tree", "node"]
    docs = docs.select(
        F.col("doc_id").alias("key"), "tree", digest(*order).alias("leaf"),
        digest("doc_id", "text", changed, "tree", "node").alias("received"),
    )
    for fanout, height in ((2, 10), (2, 2), (3, 1)):
        trees = {}
        for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
            trees.setdefault(row[3], []).append((row[0], leaf(row)))
        names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
        built = {name: climb([digest for _, digest in trees[name]], fanout) for name in names}
        top = climb([built[name][-1][0] for name in names], fanout)
        want = []
        for place, name in enumerate(names):
            for i, (key, digest_) in enumerate(trees[name]):
                siblings = []
                for levels, at in ((built[name], i), (top, place)):
                    for level in levels[:-1]:
                        run = at // fanout * fanout
                        siblings += [d for j, d in enumerate(level[run : run + fanout], run) if j != at]
                        at //= fanout
                want.append((key, digest_, built[name][-1][0], top[-1][0], sha("".join(siblings)), key is None or key % 5 != 0))
        got = audit(docs, fanout, height).collect()
        assert sorted((tuple(r)[:5] + (r.verified,) for r in got), key=str) == sorted(want, key=str)
        assert all((r.folded_root == r.root) == r.verified for r in got)
    assert audit(docs.limit(0)).count() == 0
