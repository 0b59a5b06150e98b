"""Personal data, benchmark leaks, vector search and packing against plain Python."""

import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import decontaminate, packing, personal_data, token_ids, vector_search

DOCS = "doc_id long, text string, kind string, spans int"  # with clashing extra columns

# The addresses and numbers below are made up for the tests.
TEXTS = [
    None,
    "",
    "mail a@b.c@d.e or x@y z.q@w-1.com. 1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (555) 010-9999 ++12 345 678 +1",
    "iban DE89370400440532013000 ftp://me:secret@host/x passport no 12",
    "7" * 3000 + " " + "a." * 2000 + "@" + "b." * 500,
]


def plain_spans(text):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in kinds.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append((kind, *match.span()))
    return out


def test_personal_data_equals_the_patterns(spark):
    rows = [(i % 5, text, "x", 0) for i, text in enumerate(TEXTS)]
    got = personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()
    basic = [(r.doc_id, [tuple(s) for s in r.spans if s.kind in personal_data.KINDS[:4]]) for r in got]
    assert sorted(basic) == sorted((i, plain_spans(text or "")) for i, text, *_ in rows)
    assert {s.kind for r in got for s in r.spans} >= {"login", "account"}


def test_edited_items_are_found_and_other_text_is_not(spark):
    rng = random.Random(4)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))) for i in range(6)]
    edited = [list(text) for _, text in items]
    for text in edited:
        for at in rng.sample(range(len(text)), int(0.06 * len(text))):
            text[at] = "z"
    docs = [(i, "Before, " + "".join(text).upper() + "\n after") for i, text in enumerate(edited)]
    docs += [(90, "nothing to see " * 50), (91, None), (92, ""), (0, docs[0][1])]
    docs = spark.createDataFrame([(*d, "x", 0) for d in docs], DOCS)
    benchmark = spark.createDataFrame([*items, (7, None), (8, "short")], "item_id long, text string")
    got = decontaminate.leaked_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted([(i, i) for i in range(6)] + [(0, 0)])
    assert decontaminate.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_items_are_found_at_the_start_of_a_text_and_with_repeated_wording():
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau"
    finder = decontaminate.ItemFinder([(1, item)], 0.07)
    assert finder.find(item[1:]) == [(1, 0, len(item) - 1, 1)]
    assert finder.find(f"{item} {item[2:]}") == [(1, 0, len(item), 0), (1, len(item) + 1, 2 * len(item) - 1, 2)]

    rng = random.Random(6)
    hits = 0
    for _ in range(3000):
        words = ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(3)]
        item = " ".join(rng.choices(words, k=12))  # the same few words again and again
        text = list(item)
        for at in rng.sample(range(len(text)), min(len(text), rng.randint(0, 5))):
            text[at] = rng.choice(["", "c", text[at] + "c"])
        text = " ".join(rng.choices(words, k=rng.randint(0, 9))) + "".join(text) + " ".join(rng.choices(words, k=4))
        budget = int(0.1 * len(item))
        found = decontaminate.ItemFinder([(1, item)], 0.1).find(text)
        assert bool(found) == bool(decontaminate.best_end(item, text, budget))
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))
        assert all(decontaminate.best_end(item, text[a:b], budget)[0] == d for _, a, b, d in found)
        hits += bool(found)
    assert 300 < hits < 3000


def test_vector_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.integers(-3, 4, (700, 6)) / 4)]
    odd = [(-50, None), (750, [1.0, None]), (800, [float("nan")] * 6), (850, [float("inf")] * 6), (900, [1.0]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = table.filter(vector_search.usable("embedding"))
    vectors = vectors.select("vec_id", vector_search.scaled("embedding").alias("vector"))
    got = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0).collect()
    scaled = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    want = []
    for q in range(0, 700, 50):
        scores = sorted((-int(np.dot(scaled[q], v)), i) for i, v in scaled.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_pieces_are_exact_and_sequences_gapless(spark):

    texts = ["", None, "a  b\n\nc", " x\t", "one two\nthree it's", "word " * 700, "word " * 700, "<|endoftext|> a b"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    got = packing.pack_documents(docs, capacity=256).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_str(token_ids.read_tokenizer().definition)
    ids = [np.asarray([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    end = {}
    for r in got:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert max(end.values()) <= 256 and sum(end.values()) == sum(map(len, ids))
    assert len(end) == -(-sum(map(len, ids)) // 256)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_configurations_hold_every_piece_once():
    rng = random.Random(2)
    histogram = {length: rng.randint(1, 60) for length in range(1, 301)}
    whole = packing.configurations(histogram, 300)
    held = {length: sum(items.get(length, 0) * copies for items, copies in whole) for length in histogram}
    assert held == histogram
    assert all(sum(length * n for length, n in items.items()) <= 300 for items, _ in whole)
    least = -(-sum(length * n for length, n in histogram.items()) // 300)
    assert sum(copies for _, copies in whole) <= 1.01 * least


def test_uneven_lengths_leave_few_pieces_for_best_fit(monkeypatch):
    left, best_fit = [], packing.best_fit

    def counted(lengths, pieces, capacity):
        left.append(pieces.sum())
        return best_fit(lengths, pieces, capacity)

    monkeypatch.setattr(packing, "best_fit", counted)
    histogram = {1100: 950_000, 2000: 50_000}
    whole = packing.configurations(histogram, 2048)
    assert left[0] <= 4 * 2048
    assert sum(copies for _, copies in whole) == 1_000_000  # no two of them fit together
    assert {n: sum(items.get(n, 0) * copies for items, copies in whole) for n in histogram} == histogram


def test_ids_equal_the_tokenizer_on_odd_white_space_and_words():
    tokenizer = token_ids.read_tokenizer()
    assert tokenizer.ranks
    exact, encoder = Tokenizer.from_str(tokenizer.definition), token_ids.TokenIds(tokenizer)
    unranked = token_ids.TokenIds(tokenizer._replace(ranks=None))
    rng = random.Random(21)
    parts = ["a", "Bc", " ", "  ", "\n\n", "\t", "\r\n", "'s", "é", "12", "!", "\u3000", "\x1c", "\x85", "中", "don't", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(9))) + "".join(rng.choices("etaoinshrdlu", k=rng.randrange(12)))
        want = exact.encode(text, add_special_tokens=False).ids
        assert list(memoryview(encoder.encode(text)).cast("I")) == want
        assert encoder.encode(text) == unranked.encode(text)
