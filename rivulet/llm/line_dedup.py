"""Remove repeated and nearly repeated lines, keeping the earliest.

Two lines are near when one word is added, missing or replaced, in lines of at
least :data:`LEAST_WORDS` words; shorter lines must be equal. Lines within that
bound share a variant with at most one word deleted, so every line emits the
hashes of its variants and equal hashes are joined.

Only lines that have their first or last words in common with another line, just
under half of them, emit variants: one changed word leaves one of these two ends
as it was, so no pair is lost.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rivulet.llm.common import store
from rivulet.sources.tables import read_table

#: Words from which on a line may differ from another by one word.
LEAST_WORDS = 8

_ID = ["id_a", "id_b"]  # two hashes that stand for a line's text


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank, with its place."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return split.filter(F.trim("line") != "").select(
        F.xxhash64("line").alias("id_a"), F.hash("line").alias("id_b"), F.struct("doc_id", "line_no").alias("at"), "line"
    )


_HALVES = ["first", "last", "first_of_shorter", "last_of_shorter"]


def _half_keys(line: Column) -> dict[str, Column]:
    """Hashes of a line's first and last words, just under half of it each.

    Their number changes with every fourth word of a line. There, a second pair
    of hashes has the number that lines with one word less take."""
    size = F.octet_length("line") - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    half = (F.floor(size / 4) * 2).cast("int")

    def words(count: Column) -> Column:  # from the end if negative
        return F.xxhash64(F.signum(count), F.call_function("substring_index", line, F.lit(" "), count))

    long, turn = size >= LEAST_WORDS, (size > LEAST_WORDS) & (size % 4 == 0)
    keys = [F.when(long, words(half)), F.when(long, words(-half)), F.when(turn, words(half - 2)), F.when(turn, words(2 - half))]
    return dict(zip(_HALVES, keys))


def _variants(lines: DataFrame) -> DataFrame:
    """One row per line and deleted word: the hash and number of the words
    left, and the place of the deleted word; place -1 is the whole line.

    A hash combines those of all words with their places, so taking out one word
    and moving up those behind it needs only a running value over the line."""

    def combined(shift: int) -> Column:
        hashes = F.transform("words", lambda word, i: F.xxhash64(word, i - shift))
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))

    kept = [*_ID, "first_at"]
    whole = lines.select(*kept, F.lit(-1).alias("place"), combined(0).alias("left"), F.size("words").alias("size"))
    moved = lines.select(*kept, "words", combined(1).alias("moved"), (F.size("words") - 1).alias("size"))
    word = moved.select(*kept, "moved", "size", F.posexplode("words").alias("place", "word"))
    word = word.withColumn("here", F.xxhash64("word", "place"))
    change = F.bit_xor(F.col("here").bitwiseXOR(F.xxhash64("word", F.col("place") - 1)))
    so_far = change.over(Window.partitionBy(*_ID).orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    left = F.col("moved").bitwiseXOR(so_far).bitwiseXOR(F.col("here"))
    return word.select(*kept, "place", left.alias("left"), "size").unionByName(whole)


def _without(words: Column, place: Column) -> Column:
    """``words`` without the one at ``place``; all of them for -1."""
    return F.when(place < 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), F.greatest(place, F.lit(0))), F.slice(words, place + 2, F.size(words)))
    )


def _near(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with an earlier line within one word: their id and the first
    place of that earlier line."""
    keys = distinct.select(*_ID, "first_at", F.explode(F.array(*_HALVES)).alias("half"))
    shared = keys.groupBy("half").agg(F.min("id_a").alias("low"), F.max("id_a").alias("high")).filter("low < high")
    shared = store(shared.select("half"), "line_dedup/halves")
    # Stored, so that Spark knows the size before it moves the text of all lines.
    chosen = store(keys.join(shared, "half").select(*_ID, "first_at").distinct(), "line_dedup/chosen")
    texts = lines.join(chosen, _ID).filter("at = first_at").groupBy(*_ID, "first_at").agg(F.first("line").alias("line"))
    candidates = store(texts.withColumn("words", F.split("line", " ")).drop("line"), "line_dedup/candidates")

    variants = store(_variants(candidates), "line_dedup/variants")
    common = variants.groupBy("size", "left").agg(F.min("id_a").alias("low"), F.max("id_a").alias("high"))
    variants = store(variants.join(common.filter("low < high"), ["size", "left"], "left_semi"), "line_dedup/common")
    # Lines that lost the word at the same place differ in that word alone; a
    # line that lost one is near the line that equals what is left.
    whole, cut = variants.filter("place < 0"), variants.filter("place >= 0")
    earliest = cut.groupBy("size", "left", "place").agg(F.min(F.struct("first_at", *_ID, "place")).alias("near"))
    replaced = cut.join(earliest, ["size", "left", "place"])
    added = cut.join(
        whole.select("size", "left", F.struct("first_at", *_ID, "place").alias("near")), ["size", "left"]
    )
    longer = cut.groupBy("size", "left").agg(F.min(F.struct("first_at", *_ID, "place")).alias("near"))
    missing = whole.join(longer, ["size", "left"])
    pairs = replaced.unionByName(added).unionByName(missing).filter("near.first_at < first_at")

    words = candidates.select(*_ID, "words")
    other = candidates.select(F.col("id_a").alias("near_a"), F.col("id_b").alias("near_b"), F.col("words").alias("near_words"))
    pairs = pairs.select(
        *_ID, "place", F.col("near.id_a").alias("near_a"), F.col("near.id_b").alias("near_b"),
        F.col("near.first_at").alias("kept_at"), F.col("near.place").alias("near_place"),
    )  # the pair's words are compared in full, as hashes can agree by chance
    checked = pairs.join(words, _ID).join(other, ["near_a", "near_b"])
    equal = _without(F.col("words"), F.col("place")) == _without(F.col("near_words"), F.col("near_place"))
    return checked.filter(equal).groupBy(*_ID).agg(F.min("kept_at").alias("near_at"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: ``doc_id, line_no, earlier_doc_id, earlier_line_no``.

    A line goes if an equal or near line stands earlier, in the order of
    ``doc_id`` and ``line_no`` (from 0); the earlier place is that of the first
    such line. Lines are what stands between newlines. Blank lines, null texts
    and rows without an id are left alone. Of repeated rows with one ``doc_id``,
    places are the same, so each counts as the same line.
    """
    lines = _lines(docs.dropna(subset=["doc_id"]))
    first = lines.withColumns(_half_keys(F.col("line"))).groupBy(*_ID).agg(
        F.min("at").alias("first_at"), F.count("*").alias("n"), *(F.max(half).alias(half) for half in _HALVES)
    )
    distinct = store(first, "line_dedup/distinct")
    near = store(_near(distinct.filter("first is not null"), lines), "line_dedup/near")
    sources = distinct.join(near, _ID, "left").filter("n > 1 or near_at is not null")
    sources = store(sources.select(*_ID, "first_at", "near_at"), "line_dedup/sources")
    found = lines.select(*_ID, "at").join(sources, _ID).withColumn("kept", F.least("first_at", "near_at"))
    return found.filter("kept < at").select(
        "at.doc_id", "at.line_no", F.col("kept.doc_id").alias("earlier_doc_id"), F.col("kept.line_no").alias("earlier_line_no")
    ).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, with
    ``n_chars``, if there is one, brought up to date. A document of which no
    line is left is removed; one that had none stays."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    joined = docs.join(gone, "doc_id", "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    )
    out = joined.filter(F.col("_gone").isNull() | (F.trim(F.translate("text", "\n", " ")) != ""))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of documents that repeat an earlier line."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
