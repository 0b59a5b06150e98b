"""Group documents with equal texts, comparing whole texts in Patricia tries.

Each task puts its texts into a compressed radix trie. Equal texts end at the same
node, which keeps the smallest id and the number of rows, so that only one copy
per task goes on. Those are divided by length and content hash and sorted, and
tries over them find the owner of every text. A trie that grows too large gives
up its heaviest subtrees; at that moment the texts in them are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.common import store
from rivulet.sources.tables import read_table

#: Bytes of text and members that a trie holds at most, beside the texts of one hash.
TRIE_BYTES = 64 << 20


def _agree(a: bytes, b: bytes, start: int) -> int:
    """How many bytes ``a`` has in common with ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[start + low : start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A trie node: the bytes on the way to it, what lies below, and the members
    whose text ends here."""

    __slots__ = ("label", "below", "members")

    def __init__(self, label: bytes):
        self.label, self.below, self.members = label, {}, []

    def find(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if it wasn't there."""
        node, at = self, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                size = _agree(child.label, text, at)
                middle = node.below[text[at]] = Node(child.label[:size])
                child.label = child.label[size:]
                middle.below[child.label[0]] = child
                child = middle
            node, at = child, at + len(child.label)
        return node

    def texts(self) -> Iterator[tuple[bytes, list]]:
        """All texts below this node with their members."""
        left = [(self, b"")]
        while left:
            node, before = left.pop()
            text = before + node.label
            if node.members:
                yield text, node.members
            left += [(child, text) for child in node.below.values()]


class OwnerTrie:
    """A trie of bounded size over texts with members."""

    def __init__(self, most: int = TRIE_BYTES):
        self._root, self._most, self._size = Node(b""), most, 0

    def add(self, text: bytes, member: Any) -> None:
        node = self._root.find(text)
        self._size += 100 + (0 if node.members else len(text))
        node.members.append(member)

    @property
    def full(self) -> bool:
        return self._size > self._most

    def spill(self, everything: bool = False) -> Iterator[tuple[bytes, list]]:
        """Take out the heaviest subtrees, until half of the room is free."""
        branches = [(self._weight(child), key) for key, child in self._root.below.items()]
        if self._root.members:
            yield b"", self._root.members
            self._root.members = []
        self._size = sum(weight for weight, _ in branches)
        for weight, key in sorted(branches, reverse=True):
            if everything or self._size > self._most // 2:
                yield from self._root.below.pop(key).texts()
                self._size -= weight

    @staticmethod
    def _weight(top: Node) -> int:
        weight, left = 0, [top]
        while left:
            node = left.pop()
            weight += len(node.label) + 100 * len(node.members)
            left += node.below.values()
        return weight


def _order(doc_id: Any) -> tuple:
    return (doc_id is None, doc_id)


def equal_texts(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` per row of ``docs``.

    Texts are equal if they are the same after every run of ASCII white space has
    become one space; a null text is an empty one. ``keep_id`` is the smallest id
    of the group (null only if no row has one) and exactly one row with it is
    ``kept``, also where ids repeat. ``text_sha256`` is the digest of the text so
    changed. An empty table gives an empty one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, number = OwnerTrie(trie_bytes), TaskContext.get().partitionId() << 33
        names = ["doc_id", "node", "copies", "text"]

        def rows(spilled: Iterator[tuple[bytes, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
            nonlocal number
            ids, nodes, copies, texts, size = [], [], [], [], 0
            for text, members in spilled:
                members.sort(key=_order)
                ids += members
                nodes += [number] * len(members)
                copies += [len(members)] + [None] * (len(members) - 1)
                texts += [text] + [None] * (len(members) - 1)  # with the row that may be kept
                number, size = number + 1, size + len(text)
                if size > 8 << 20 or len(ids) > 100_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, nodes, copies, texts), schema.types)], names)
                    ids, nodes, copies, texts, size = [], [], [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, nodes, copies, texts), schema.types)], names)

        schema = None
        for batch in batches:
            schema = pa.schema(
                [("doc_id", batch.schema.field(0).type), ("node", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())]
            )
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    trie.add(text, doc_id)
                    if trie.full:
                        yield from rows(trie.spill(), schema)
        if schema:
            yield from rows(trie.spill(everything=True), schema)

    placed = docs.select("doc_id", text.cast("binary").alias("text")).mapInArrow(
        combine, f"doc_id {id_type}, node long, copies long, text binary"
    )
    placed = store(placed, "exact_dedup/placed")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, key = OwnerTrie(trie_bytes), None
        names = ["node", "keep_id", "group_size", "keeps", "text_sha256"]

        def rows(spilled: Iterator[tuple[bytes, list]], id_type: pa.DataType) -> pa.RecordBatch:
            out = []
            for text, members in spilled:
                keeper = min(members, key=lambda member: (_order(member[0]), member[1]))
                size, digest = sum(copies for _, _, copies in members), hashlib.sha256(text).hexdigest()
                out += [(node, keeper[0], size, node == keeper[1], digest) for _, node, _ in members]
            types = (pa.int64(), id_type, pa.int64(), pa.bool_(), pa.string())
            return pa.RecordBatch.from_arrays([*map(pa.array, zip(*out), types)] if out else [pa.array([], t) for t in types], names)

        found = None
        for batch in batches:
            found = batch.schema.field("doc_id").type
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                for doc_id, node, copies, text, *after in zip(*(column.to_pylist() for column in part.columns)):
                    if after != key:  # the texts so far are complete
                        key = after
                        if trie.full:
                            yield rows(trie.spill(), found)
                    trie.add(text, (doc_id, node, copies))
        if found:
            yield rows(trie.spill(everything=True), found)

    texts = placed.filter("copies IS NOT NULL").select("*", F.length("text").alias("bytes"), F.xxhash64("text").alias("hash"))
    owners = texts.repartition("bytes", "hash").sortWithinPartitions("bytes", "hash").mapInArrow(
        own, f"node long, keep_id {id_type}, group_size long, keeps boolean, text_sha256 string"
    )
    return placed.select("doc_id", "node", F.col("copies").isNotNull().alias("first")).join(owners, "node").select(
        "doc_id", "keep_id", "group_size", (F.col("first") & F.col("keeps")).alias("kept"), "text_sha256"
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the one that stays for their text."""
    return equal_texts(read_table(spark, tables_dir, "documents"))
