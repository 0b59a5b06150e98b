"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves; per tree they stand in order of a key, and runs of consecutive
nodes are hashed together until one node is left. The roots of all trees are
hashed in the same way into the root of the dataset.

The manifest is a store of records from a digest to the digests below it. They are
made and kept in segments of several levels, so that a tree over billions of rows
takes a few jobs. To prove a leaf, its path is followed from the root down: the
digits of its rank choose the child at every level, and the others are collected.
The paths of the segments, turned round, are the proof from the leaf up. Leaves
below the same node share the path above it, which is followed once for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rivulet.llm.common import store


def digest(*values: str | Column) -> Column:
    """Lower-case SHA-256 of values, each written as its length in UTF-8 bytes,
    a colon and itself, or as a dash when null."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def ranked(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``nodes`` with ``rank`` (from 0, in ``order``, nulls first) and ``size``
    (number of nodes) within their ``tree``, which is never null. Rows are sorted
    by range, so a tree with most of the rows spreads over all tasks."""
    place = [F.col(tree), *(F.col(c).asc_nulls_first() for c in order)]
    parts = store(nodes.repartitionByRange(*place).withColumn("part", F.spark_partition_id()), "merkle/sorted")
    whole = Window.partitionBy(tree)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(tree, "part").agg(F.count("*").alias("n")).select(  # one row per task and tree
        tree, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size")
    )
    inside = F.row_number().over(Window.partitionBy(tree, "part").orderBy(*place[1:])) - 1
    numbered = parts.withColumn("inside", inside).join(counts, [tree, "part"])
    return numbered.select(*nodes.columns, (F.col("inside") + F.col("before")).alias("rank"), "size")


def _grow(digests: list[str], levels: int, fanout: int) -> tuple[str, dict[str, list[str]]]:
    """Top node over ``digests`` and the records of all nodes below it."""
    records = {}
    for _ in range(levels):
        runs = [digests[i : i + fanout] for i in range(0, len(digests), fanout)]
        digests = [_hash(run) for run in runs]
        records.update(zip(digests, runs))
    return digests[0], records


def _segments(nodes: DataFrame, fanout: int, height: int) -> DataFrame:
    """The records above ``nodes`` (``tree, rank, size, digest``), one row per
    segment of at most ``height`` levels: its place, its top node, how many
    segments its tree has, and the records."""
    width = fanout**height
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.list_(pa.string()))]
    names = ["tree", "segment", "top", "segments", "levels", "parents", "children"]

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        tree, rank, size = (group[name][0].as_py() for name in ("tree", "rank", "size"))
        levels, left = 0, size
        while left > 1 and levels < height:
            left, levels = -(-left // fanout), levels + 1
        top, records = _grow(group["digest"].to_pylist(), levels, fanout)
        row = (tree, rank // width, top, -(-size // width), levels, [*records], [*records.values()])
        return pa.table([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    schema = "tree string, segment long, top string, segments long, levels int, parents array<string>, children array<array<string>>"
    nodes = nodes.select("tree", "rank", "size", "digest", F.floor(F.col("rank") / width).alias("segment"))
    return nodes.groupBy("tree", "segment").applyInArrow(build, schema)


def _ways(held: pa.Table, ranks: list[int], fanout: int, height: int) -> Iterator[tuple[list[int], list[list[str]]]]:
    """For every rank, the way from its node up to the root: which child it is
    at every level, and the others. ``held`` is the one row of its segment, with
    the way from there on."""
    segment = held.to_pylist()[0]
    records = dict(zip(segment["parents"], segment["children"]))
    for rank in ranks:
        node, digits, others = segment["top"], [], []
        for level in reversed(range(segment["levels"])):
            children = records[node]
            digit = rank % fanout**height // fanout**level % fanout
            digits.append(digit)
            others.append(children[:digit] + children[digit + 1 :])
            node = children[digit]
        yield digits[::-1] + segment["digits"], others[::-1] + segment["others"]


def _fold(node: str, digits: list[int], others: list[list[str]]) -> str:
    for digit, rest in zip(digits, others):
        node = _hash([*rest[:digit], node, *rest[digit:]])
    return node


def audit(rows: DataFrame, fanout: int = 2, height: int = 10) -> DataFrame:
    """Build the manifest over the digests ``leaf`` and check the digests
    ``received`` against it. ``rows`` also have a ``key`` and a string ``tree``.

    Trees stand in order of their UTF-8 bytes, null first; within one, leaves
    ascend by ``key``, null first, and rows with equal keys by ``leaf``.
    ``fanout`` consecutive nodes, or fewer at the end, get one parent, and
    ``height`` levels are stored together. Returns per row: ``key, leaf,
    subroot, root``; ``proof_sha256``, the digest of all siblings from the leaf
    to the root; ``folded_root``, to which ``received`` and the siblings lead; and
    ``verified``, whether that is the root. An empty table gives an empty one.
    """
    key_type = rows.schema["key"].dataType.simpleString()
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # never null, in the same order
    leaves = store(rows.select("key", tree.alias("tree"), "leaf", "received"), "merkle/leaves")
    leaves = store(ranked(leaves, "tree", ["key", "leaf"]), "merkle/ranked")
    names = ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    schema = f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if not leaves.head(1):
        return rows.sparkSession.createDataFrame([], schema)

    # Up: the tops of all segments are the nodes of the next layer. When every
    # tree has one node left, these are the leaves of the tree over all trees.
    layers, nodes, subroots = [], leaves.withColumnRenamed("leaf", "digest"), None
    while True:
        segments = store(_segments(nodes, fanout, height), "merkle/segments")
        layers.append((nodes, segments))
        below = [F.col("tree").alias("below_tree"), F.col("segment").alias("below_segment"), F.col("top").alias("digest")]
        if segments.filter("segments > 1").select("segments").head(1):
            nodes = segments.select("tree", F.col("segment").alias("rank"), F.col("segments").alias("size"), *below)
        elif subroots is None:
            subroots = segments.select("tree", F.col("top").alias("subroot"))
            nodes = store(ranked(segments.select(F.lit("").alias("tree"), *below), "tree", ["below_tree"]), "merkle/subroots")
        else:
            break
    root = segments.select("top").first()["top"]

    # Down: the way from a segment's top to the root is followed once for all nodes below.
    way = "digits array<int>, others array<array<string>>"
    ways = rows.sparkSession.createDataFrame([("", 0, [], [])], f"tree string, segment long, {way}")
    place = F.floor(F.col("rank") / fanout**height).alias("segment")

    def descend(wanted: pa.Table, held: pa.Table) -> pa.Table:
        digits, others = zip(*_ways(held, wanted["rank"].to_pylist(), fanout, height))
        columns = [wanted["below_tree"], wanted["below_segment"], pa.array(digits, pa.list_(pa.int32()))]
        return pa.table([*columns, pa.array(others, pa.list_(pa.list_(pa.string())))], ["tree", "segment", "digits", "others"])

    for nodes, segments in reversed(layers[1:]):
        held = segments.join(ways, ["tree", "segment"]).groupBy("tree", "segment")
        wanted = nodes.select("tree", place, "rank", "below_tree", "below_segment").groupBy("tree", "segment")
        ways = store(wanted.cogroup(held).applyInArrow(descend, f"tree string, segment long, {way}"), "merkle/ways")

    def check(wanted: pa.Table, held: pa.Table) -> pa.Table:
        proofs, folded = [], []
        received = wanted["received"].to_pylist()
        for node, (digits, others) in zip(received, _ways(held, wanted["rank"].to_pylist(), fanout, height)):
            proofs.append(_hash([sibling for rest in others for sibling in rest]))
            folded.append(_fold(node, digits, others))
        size = len(received)
        columns = [wanted["key"], wanted["leaf"], pa.array([held["subroot"][0].as_py()] * size, pa.string()), pa.array([root] * size)]
        return pa.table([*columns, pa.array(proofs), pa.array(folded), pa.array([top == root for top in folded])], names)

    held = layers[0][1].join(ways, ["tree", "segment"]).join(subroots, "tree").groupBy("tree", "segment")
    wanted = leaves.select("tree", place, "rank", "key", "leaf", "received").groupBy("tree", "segment")
    return wanted.cogroup(held).applyInArrow(check, schema)
