"""Deduplication and learned scores against brute force and held-out labels."""

import random
import zlib
from collections import Counter
from math import log10

from pyspark.sql import functions as F

from rivulet.llm import chunk_dedup, importance_sampling, interpolated_lm, line_dedup, shingle_join, toxicity
from rivulet.llm.common import fold

DOCS = "doc_id long, text string, a int, component string"  # with clashing extra columns


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS)


def near_lines(a, b):
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    if a == b or len(a) < line_dedup.LEAST_WORDS or len(b) - len(a) > 1:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_repeated_lines_equal_all_comparisons(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") * 2 for _ in range(rng.choice([1, 3, 7, 8, 12]))] for _ in range(10)]
    rows = [(90, None), (91, ""), (92, " \n")]
    for doc_id in range(40):
        lines = []
        for _ in range(rng.choice([1, 4])):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words)) :][:1] = []
                words.insert(rng.randrange(len(words)), rng.choice("qxyz"))
            lines.append(" ".join(words[: len(words) - rng.choice([0, 0, 1])] or ["q"]))
        rows.append((doc_id, "\n".join(lines)))
    lines = sorted(((d, n), line) for d, t in rows for n, line in enumerate((t or "").split("\n")) if line.strip())
    want = set()
    for i, (at, line) in enumerate(lines):
        earlier = [place for place, other in lines[:i] if near_lines(line, other)]
        want |= {(*at, *earlier[0])} if earlier else set()
    docs = frame(spark, rows)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    gone = {(d, n) for d, n, *_ in want}
    for doc_id, text in rows:
        kept = [x for n, x in enumerate((text or "").split("\n")) if (doc_id, n) not in gone]
        assert (left[doc_id] or "") == "\n".join(kept) if doc_id in left else not "".join(kept).strip()
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_one_word_may_differ_at_any_place_of_a_line(spark):
    rows, want = [], set()
    for size in range(line_dedup.LEAST_WORDS, line_dedup.LEAST_WORDS + 6):
        words = [f"w{size}x{i}" for i in range(size)]
        lines = [words]
        for i in range(size + 1):
            lines.append([*words[:i], "added", *words[i:]])
            if i < size:
                lines.append([*words[:i], "replaced", *words[i + 1 :]])
            if i < size > line_dedup.LEAST_WORDS:
                lines.append([*words[:i], *words[i + 1 :]])
        rows.append((size, "\n".join(map(" ".join, lines))))
        want |= {(size, n, size, 0) for n in range(1, len(lines))}
    assert {tuple(r) for r in line_dedup.repeated_lines(frame(spark, rows)).collect()} == want


def test_similar_documents_equal_all_comparisons(spark):
    rng = random.Random(7)
    rows = [(500, None), (501, ""), (502, "one two"), (503, "One  two"), (504, "one"), (0, "repeated row"), (0, "repeated row")]
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 15, 60, 200]))]
        for copy in range(8):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "new"
            rows.append((family * 10 + copy + 1, " ".join(words)))
    sets = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        width = min(4, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    component = [doc_id for doc_id, _ in rows]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    for _ in rows:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    got = shingle_join.similar_documents(frame(spark, rows), 4, 85).collect()
    assert sorted(map(tuple, got)) == sorted((d, len(s), c) for (d, _), s, c in zip(rows, sets, component))
    assert shingle_join.similar_documents(frame(spark, rows).limit(0)).count() == 0


def test_texts_with_a_common_phrase_form_no_family(spark):
    rng = random.Random(13)
    phrase = " ".join(f"p{i}" for i in range(40))
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(150)) + " " + phrase) for i in range(300)]
    rows.append((300, rows[7][1] + " more"))
    docs = frame(spark, rows)
    assert shingle_join._candidates(docs, 5, 80).count() == 1
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert got == {**{i: i for i in range(300)}, 300: 7}


def test_unlike_texts_that_hang_together_are_not_compared(spark, monkeypatch):
    passages = [" ".join(f"p{i}x{j}" for j in range(40)) for i in range(22)]
    own = [" ".join(f"own{i}x{j}" for j in range(40)) for i in range(121)]
    rows = [(i, f"{passages[i % 11]} {passages[11 + i // 11]} {own[i]}") for i in range(121)]
    rows.append((121, rows[7][1] + " more"))
    compared, verified = [], shingle_join._verified

    def counted(members, *rest):
        compared.append(members.count())
        return verified(members, *rest)

    monkeypatch.setattr(shingle_join, "BLOCK", 6)
    monkeypatch.setattr(shingle_join, "_verified", counted)
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(frame(spark, rows)).collect()}
    assert got == {**{i: i for i in range(121)}, 121: 7}
    assert compared == [2]


def test_texts_are_moved_once_to_be_compared(spark):
    # Texts made up for the test, one row repeated.
    base = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(3)]
    rows = [(0, base[0]), (0, base[0]), (1, base[0] + " more"), (2, base[1]), (3, base[1] + " more"), (4, base[1] + " end"), (5, base[2]), (6, None)]
    docs = frame(spark, rows)
    first = shingle_join._set_table(docs, 4).filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    members = shingle_join._families(docs, first, 4, 80)
    assert sorted(map(tuple, members.select("doc_id", "members", "text").collect())) == [
        (i, 2 if i < 2 else 3, text) for i, text in rows[1:6]
    ]
    plan = shingle_join._verified(members, 4, 80)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_words_of_any_length_and_bytes_give_n_grams():
    texts = [None, " ", "a", "A", "a\0", "b\x0bC  d\te", "B c\x1fd e", "é É", "z" * 200, "z" * 201, "q " * 9, "Q q q q", "abcdefgh i j k"]
    words = [(text or "").encode().lower().split() for text in texts]
    want = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    got = [frozenset(grams.tolist()) for grams in shingle_join.shingles(texts, 4)]
    assert [*map(len, got)] == [*map(len, want)]
    assert all((a == b) == (c == d) for a, c in zip(got, want) for b, d in zip(got, want))


def test_similar_sets_share_a_key_at_every_size():
    rng = random.Random(14)
    for percent in (80, 85):
        for size in [*range(1, 60), 400]:
            for _ in range(20):
                a = {rng.randrange(10**9) for _ in range(size)}
                b = set(rng.sample(sorted(a), max(1, size - rng.randrange(size // 5 + 1))))
                b |= {rng.randrange(10**9) for _ in range(rng.randrange(size // 5 + 1))}
                if 100 * len(a & b) >= percent * len(a | b):
                    first = [
                        set(shingle_join.first_grams(shingle_join.np.asarray(sorted(x), "uint64"), percent).tolist())
                        for x in (a, b)
                    ]
                    assert len(first[0] & first[1]) >= max(shingle_join.shared_at_least(len(x), percent) for x in (a, b))


def test_passages_are_found_at_any_place(spark):
    rng = random.Random(9)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    passage = prose(60)
    rows = [(i, prose(20 + i) + " é " + passage + prose(30)) for i in range(5)]
    rows += [(10 + i, prose(200)) for i in range(20)] + [(40, None), (41, "")]
    got = chunk_dedup.repeated_passages(frame(spark, rows)).collect()
    assert {r.doc_id for r in got} == {1, 2, 3, 4} and all(r.sources == [0] for r in got)
    for r in got:
        assert rows[r.doc_id][1].encode()[r.start : r.end].decode() in " é " + passage


def test_every_passage_of_fifty_words_is_found(spark):
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))

    rows = []
    for i in range(600):
        passage = prose(50)
        rows += [(i, f"{prose(9)} {passage} {prose(9)}"), (1000 + i, f"{prose(7)} {passage} {prose(12)}")]
    got = chunk_dedup.repeated_passages(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.sources) for r in got) == [(1000 + i, [i]) for i in range(600)]


def test_phrases_of_several_documents_are_no_passage(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices("abcdefg hijklmnop ", k=300)) for _ in range(20000)]
    rows = [*enumerate(texts), (30000, "".join(text[100:190] for text in texts))]
    assert chunk_dedup.repeated_passages(frame(spark, rows)).count() == 0


def test_language_model_counts_and_beats_single_words(spark):
    rng = random.Random(3)
    pairs = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}
    rows = [(0, None), (1, ""), (2, "unseen Words"), (2, "unseen Words")]
    for doc_id in range(3, 300):
        words = ["a"]
        while len(words) < 40:
            words.append(rng.choice(pairs[words[-1]]))
        rows.append((doc_id, " ".join(words).upper()))
    part = fold("doc_id", 7)
    got = interpolated_lm.log_probabilities(frame(spark, rows), part != 2, part == 3).collect()
    tokens = [(d, [*(t or "").lower().split(), None]) for d, t in rows]
    held_out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d, _ in rows}
    counts = Counter(w for d, words in tokens if not held_out[d] for w in words)
    total = counts.total()
    want = sorted(
        (d, len(w), sum(x in counts for x in w), total,
         round(sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
        for d, w in tokens
    )
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if not r.training]
    assert sum(r.score for r in unseen) > 0.5 * sum(r.base_score for r in unseen)


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    got = toxicity.document_toxicity(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").filter("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > counts.get((1, 0), 0) and counts.get((0, 1), 0) <= 0.02 * counts[0, 0]
    weights, bias = toxicity.train(docs, labels.limit(0))  # without labels the lexicon decides
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot"), (3, "you idiot")], "doc_id long, text string")
    scores = sorted((r.doc_id, r.score > 0.7) for r in toxicity.toxicity(odd, weights, bias).collect())
    assert scores == [(1, False), (2, False), (3, True), (3, True)]


def test_toxicity_keeps_its_meaning_when_labels_are_sampled(spark, monkeypatch):
    # Made-up texts: a tenth is toxic, and "loser" alone is a weak hint.
    rng = random.Random(8)
    rows = []
    for doc_id in range(3300):
        toxic = doc_id % 11 == 0
        words = rng.choices("abcdefghijklmnop", k=12)
        words += ["loser"] * (rng.random() < (0.3 if toxic else 0.1)) + ["idiot"] * (toxic and rng.random() < 0.9)
        rows.append((doc_id, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    hint = spark.createDataFrame([(0, "a loser"), (1, "an idiot")], "doc_id long, text string")

    def scores():
        weights, bias = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
        return [r.score for r in toxicity.toxicity(hint, weights, bias).orderBy("doc_id").collect()]

    whole = scores()
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 250)
    sampled = scores()
    assert whole[0] < 0.7 < whole[1] and sampled[0] < 0.7 < sampled[1]
    assert abs(whole[0] - sampled[0]) < 0.15


def test_good_text_is_drawn_and_junk_is_not(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("log_weight", F.lit("x"))
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    kept = importance_sampling.resample(docs, labels).select("doc_id", F.lit(True).alias("kept"))
    counts = labels.join(kept, "doc_id", "left").groupBy("quality", F.coalesce("kept", F.lit(False)).alias("kept"))
    counts = {(r.quality, r.kept): r["count"] for r in counts.count().collect()}
    assert counts[1, True] >= 0.98 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts.get((0, True), 0))
    assert importance_sampling.resample(docs, labels.limit(0)).count() == docs.count()
    weighted = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(0.0).alias("log_weight"))
    assert importance_sampling.gumbel_top_k(weighted, 100).count() == 100
