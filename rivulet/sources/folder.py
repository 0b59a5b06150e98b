"""A watched folder of text files, seen as a table of file-version lines.

Each row of the listing is one line of one file version:
``path, modified_at, line_no, line``. A version is identified by
``(path, modified_at)``; a version may be listed more than once, and such
copies are whole-row repeats.

Three views of the folder are offered, matching three ways of reading it:

* :func:`current_lines` - the folder as it is now: the latest version of each
  path, each line once;
* :func:`first_version_lines` - what a reader that takes each new file once
  sees: the first version of each path;
* :func:`all_version_lines` - what a reader that re-reads every changed file
  in full sees: every distinct version, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import strip_one_cr
from rivulet.sinks.files import write_table
from rivulet.sinks.steps import StepTables

VERSION = ["path", "modified_at"]
LINE_KEY = ["path", "modified_at", "line_no"]
COLUMNS = [*LINE_KEY, "line"]
LEDGER = "path string, modified_at timestamp"

#: Positions of one range of file versions: 2**44 lines, which leaves room for 2**19 ranges.
RANGE_BITS = 44


def _once(lines: DataFrame) -> DataFrame:
    # Rows equal in (path, modified_at, line_no) are whole-row copies, so a
    # hash distinct over the four columns removes them without sorting lines.
    return lines.select(*COLUMNS).distinct()


def _pick_version(lines: DataFrame, pick: Column) -> DataFrame:
    # One small aggregate per path, then a semi join: AQE broadcasts it when
    # its measured size allows, and otherwise both sides shuffle on the
    # version key. The copies are then removed by line, not by version, so that
    # the lines of a very large file spread over many tasks.
    chosen = lines.groupBy("path").agg(pick.alias("modified_at"))
    return _once(lines.join(chosen, VERSION, "left_semi").repartition(*LINE_KEY))


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest version of every path, each line once."""
    return _pick_version(lines, F.max("modified_at"))


def first_version_lines(lines: DataFrame) -> DataFrame:
    """Lines of the first version of every path, each line once."""
    return _pick_version(lines, F.min("modified_at"))


def all_version_lines(lines: DataFrame) -> DataFrame:
    """Every distinct file version read once in full."""
    return _once(lines)


def line_positions(lines: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """``lines`` with ``position``, a number that rises with ``modified_at``, then
    ``path``, then ``line_no`` over all versions of ``listing``.

    Versions are cut into ranges of that order, which are stored in ``folder``. The
    line numbers are added up within each range, and each range has positions of
    its own, so no task sees more than a range of versions. Positions are not
    gapless. Lines whose version is not in ``listing``, or has a null, are left out.
    """
    sizes = listing.groupBy(*VERSION).agg((F.coalesce(F.max("line_no"), F.lit(0)) + 1).cast("long").alias("size"))
    ranges = sizes.repartitionByRange("modified_at", "path").withColumn("range", F.spark_partition_id())
    ranges = write_table(ranges, folder)
    earlier = Window.partitionBy("range").orderBy("modified_at", "path").rowsBetween(Window.unboundedPreceding, -1)
    start = F.shiftleft(F.col("range").cast("long"), RANGE_BITS) + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    starts = ranges.select(*VERSION, start.alias("position"))
    return lines.join(starts, VERSION).select(
        *lines.columns, (F.col("position") + F.greatest("line_no", F.lit(0))).alias("position")
    )


def version_ledger(lines: DataFrame) -> DataFrame:
    """One row per distinct file version.

    ``n_lines`` counts distinct line numbers, ``listed`` how often line 1 of
    the version appears, ``status`` is ``new`` for a path's earliest version
    and ``changed`` for later ones, and ``prev_modified_at`` is the path's
    previous version time.
    """
    versions = lines.groupBy(*VERSION).agg(
        F.count_distinct("line_no").alias("n_lines"),
        F.count_if(F.col("line_no") == 1).alias("listed"),
    )
    # One row per version here, so the per-path window is as small as the
    # number of versions of a path.
    w = Window.partitionBy("path").orderBy("modified_at")
    prev = F.lag("modified_at").over(w)
    return versions.select(
        "path",
        "modified_at",
        "n_lines",
        F.when(prev.isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("status"),
        "listed",
        prev.alias("prev_modified_at"),
    )


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text file below ``folder`` as lines.

    Lines end only at ``\\n``; one trailing ``\\r`` is removed, so CRLF files
    read like LF files while every other character survives. Each row carries
    the file path and modification time from the file metadata.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            strip_one_cr("value").alias("line"),
        )
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modified_at`` of every file below ``folder`` and the ``location`` to
    read it from, by the file system's listing alone; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("path").alias("location"),
    )


def read_changed_files(tables: StepTables, folder: str) -> DataFrame:
    """Lines of the text files below ``folder`` that are new, or have changed
    since the last call with these tables, as ``path, modified_at, line_no, line``.

    A changed file is read again in full; no other file is opened. Whoever has used
    the lines adds their files to table ``ledger``, in the step that publishes the
    result (:func:`files_of`); a job that fails before gets the same files again."""
    spark = tables.spark
    known = tables.read("ledger", LEDGER)
    fresh = list_files(spark, folder).join(known, VERSION, "left_anti")
    paths = [row.location for row in fresh.select("location").collect()]  # as a scan holds its list of files, too
    if not paths:
        return spark.createDataFrame([], f"{LEDGER}, line_no int, line string")
    # A large file is read by several tasks, each a block of it, so lines are
    # numbered within their block and moved by the lines of the blocks before.
    read = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    lines = tables.stored(tables.write(read), f"{LEDGER}, block long, id long, line string")
    blocks = lines.groupBy(*VERSION, "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*VERSION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    line_no = (F.col("id") - F.col("first") + F.col("before") + 1).cast("int")
    return lines.join(blocks, [*VERSION, "block"]).select(*VERSION, line_no.alias("line_no"), "line")


def files_of(lines: DataFrame) -> DataFrame:
    """The file versions that ``lines`` come from, as ledger entries."""
    return lines.select(*VERSION).distinct()


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text files of ``folder`` as lines, each new file read once
    when it first appears (a file changed after it was read is not read
    again). Lines end only at ``\n`` and lose one trailing ``\r``; rows
    carry the file path and modification time."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        strip_one_cr("value").alias("line"),
    )

