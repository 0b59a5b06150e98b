"""Find benchmark items inside documents, also with small edits.

Texts are compared in lower case with every run of other characters than letters
and digits as one space. An item may differ from a passage by a share of its length
in single-character edits. Cut into one piece more than that budget allows edits,
an item leaves at least one piece untouched in any such passage; an Aho-Corasick
pass finds these pieces, and Myers' bit-parallel edit distance checks the text
around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.sources.tables import read_table

#: Items and characters that one pass over the documents looks for together.
ITEMS_PER_PASS, CHARS_PER_PASS = 5_000, 4_000_000

_OTHER = re.compile(r"[\W_]+")


def normalized(text: str) -> str:
    """Lower case, other characters than letters and digits as single spaces."""
    return _OTHER.sub(" ", text.lower()).strip()


def best_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The lowest edit distance of ``pattern`` to any part of ``text`` and
    where the first such part ends, if the distance is at most ``most``."""
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    more, less, distance = full, 0, len(pattern)  # where a column of the distance table grows and falls
    best = None
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        grows, falls = less | ~(diagonal | more) & full, more & diagonal
        distance += bool(grows & last) - bool(falls & last)
        grows, falls = grows << 1 & full, falls << 1 & full
        more, less = falls | ~(diagonal | grows) & full, grows & diagonal
        if distance <= most:
            best, most = (distance, end), distance - 1
    return best


class ItemFinder:
    """Looks for a set of items in one text after the other."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        import ahocorasick

        self._items, pieces = [], {}
        for number, (item_id, text) in enumerate(items):
            budget = int(edits * len(text))
            self._items.append((item_id, text, budget))
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item id, start, end, distance)`` of each item's passages, which
        don't overlap."""
        starts: dict[int, set[int]] = {}  # of passages, as their pieces imply them, give or take the budget
        for last, (width, places) in self._pieces.iter(text):
            for number, offset in places:
                starts.setdefault(number, set()).add(last - width + 1 - offset)
        found = []
        for number, implied in starts.items():
            item_id, item, budget = self._items[number]
            free, ahead = 0, -budget  # the end of the last passage; lower starts are searched or impossible
            for start in sorted(implied):
                if start < ahead:
                    continue
                low, high = max(free, start - budget), start + len(item) + 2 * budget
                ahead = start + budget + 1  # the window holds passages that imply a start below
                match = best_end(item, text[low:high], budget)
                if match and match[0]:  # a better passage may reach beyond the window
                    match = best_end(item, text[low : high + 2 * budget], budget)
                if match:
                    distance, end = match
                    back = best_end(item[::-1], text[low : low + end][::-1], budget)
                    free = low + end
                    ahead = free - budget
                    found.append((item_id, free - back[1], free, distance))
        return found


def _item_sets(benchmark: DataFrame, shortest: int) -> Iterator[list[tuple[int, str]]]:
    held, chars = [], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        text = normalized(row.text)
        if len(text) < shortest:
            continue
        if held and (len(held) == ITEMS_PER_PASS or chars + len(text) > CHARS_PER_PASS):
            yield held
            held, chars = [], 0
        held.append((row.item_id, text))
        chars += len(text)
    yield held


def leaked_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.07, shortest: int = 20) -> DataFrame:
    """Where documents contain benchmark items: ``doc_id, item_id, start,
    end, distance``, with places in the normalized text.

    ``edits`` is the share of an item's characters that may differ. Items with
    fewer than ``shortest`` normalized characters prove no leak and are left
    out, as are rows without an id. Null and empty texts contain nothing; every
    row of ``docs`` is searched, repeated rows too. The items are looked for in
    sets of bounded size, each in one pass over the documents.
    """
    id_type, item_type = (
        t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))
    )
    schema = f"doc_id {id_type}, item_id {item_type}, start int, end int, distance int"
    texts = docs.select("doc_id", "text").dropna()

    def search(items: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, edits)
            for batch in batches:
                source, rows = [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    for row in finder.find(normalized(text)):
                        source.append(i)
                        rows.append(row)
                if rows:
                    ids, *places = zip(*rows)
                    columns = [batch.column(0).take(pa.array(source)), pa.array(ids)]
                    columns += [pa.array(p, pa.int32()) for p in places]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "distance"])

        return texts.mapInArrow(find, schema)

    passes = [search(items) for items in _item_sets(benchmark, shortest) if items]
    found = passes[0] if passes else docs.sparkSession.createDataFrame([], schema)
    for more in passes[1:]:
        found = found.unionByName(more)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns
    )


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of documents that stem from the benchmark."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
