"""Operators on streams that remember earlier rows: running totals, and the first
or every version of a file.

Running totals keep one row per key in a stored table, which each micro-batch joins
and updates, so a hot key is divided over tasks as in batch jobs. The first version
of a file is kept in Spark's state store by hash buckets of paths: one pandas call
handles all new lines of a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.keyed import running_total
from rivulet.sinks.steps import StepTables
from rivulet.streaming.runner import steps

DEFAULT_BUCKETS = 1024


def key_bucket(key: Column, buckets: int) -> Column:
    """Hash bucket of a key (null keys share one bucket)."""
    return F.pmod(F.hash(key), F.lit(buckets))


def _batch(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(pdfs), ignore_index=True)


def sums(keys: Sequence[str], *columns: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up ``columns`` of rows with equal ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def running_totals(
    stream: DataFrame,
    state: str,
    key: str,
    order_by: Sequence[str],
    levels: tuple[Column, Column],
    value: str | None = None,
    out: str = "cnt",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Writer of a query that appends each row with ``out``: per key, the number
    of rows so far (or the sum of non-null ``value`` so far), this row included,
    in ``order_by`` order within a micro-batch and in their order across them.
    Null keys form one group; keys are strings. ``levels`` are as in
    :func:`rivulet.operators.keyed.running_total`. ``prepare`` adds columns to each
    micro-batch for ``order_by`` and ``levels``, which are not written."""
    first = F.lit(-(2**62))  # a bucket before all others, for the totals so far

    def step(tables: StepTables, batch: DataFrame, batch_id: int) -> None:
        amount = F.lit(1) if value is None else F.coalesce(value, F.lit(0))
        rows = (prepare(batch) if prepare else batch).select(
            "*", F.coalesce(F.concat(F.lit("="), key), F.lit("")).alias("_key"), amount.cast("long").alias("_amount")
        )
        totals = tables.fold("totals", rows.select("_key", "_amount"), ["_key"], sums(["_key"], "_amount"))
        known = [part for part in totals if part in tables.files("totals")]
        marked = rows.withColumn("_row", F.lit(True))
        if known:
            so_far = tables.read("totals", "_key string, _amount long", known)
            so_far = so_far.join(rows.select("_key").distinct(), "_key", "left_semi")
            marked = marked.unionByName(so_far, allowMissingColumns=True)
        fine, mid = (F.coalesce(level, first) for level in levels)
        ran = running_total(marked, ["_key"], order_by, fine, mid, F.col("_amount"), out)
        written = tables.write(ran.where("_row").select(*batch.columns, out))
        tables.publish(batch_id, add={"rows": written}, replace={"totals": totals})

    return steps(stream, state, "rows", step)


_LINES = "path string, modified_at timestamp, line_no int, line string"


def _with_micros(listing: DataFrame, buckets: int) -> DataFrame:
    # Version times as epoch microseconds, computed in Spark: exact and
    # independent of the session time zone, so stored state stays valid.
    return listing.withColumn("_micros", F.unix_micros("modified_at")).withColumn(
        "_bucket", key_bucket(F.col("path"), buckets)
    )


def first_versions(listing: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Lines of a file listing stream, keeping only the version of each path
    that came first (like a file stream that takes each new file once), each
    line once, whenever it arrives. State: per path, the version taken and one
    bit per line number read."""

    def fold(b: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _batch(pdfs)
        taken = {p: (m, r) for p, m, r in zip(*state.get)} if state.exists else {}
        out = []
        for path, rows in pdf.groupby("path", sort=False):
            version, read = taken.get(path, (int(rows["_micros"].min()), b""))
            rows = rows[rows["_micros"] == version].drop_duplicates("line_no")
            lines = rows["line_no"].to_numpy()
            bits = np.unpackbits(np.frombuffer(read, "uint8"))
            bits = np.pad(bits, (0, max(0, int(lines.max(initial=0)) + 1 - len(bits))))
            out.append(rows[bits[lines] == 0])
            bits[lines] = 1
            taken[path] = (version, np.packbits(bits).tobytes())
        state.update((list(taken), [v for v, _ in taken.values()], [r for _, r in taken.values()]))
        yield pd.concat(out)[["path", "modified_at", "line_no", "line"]]

    schema = "paths array<string>, versions array<long>, lines_read array<binary>"
    return (
        _with_micros(listing, buckets)
        .groupBy("_bucket")
        .applyInPandasWithState(fold, _LINES, schema, "append", GroupStateTimeout.NoTimeout)
    )


def new_versions(listing: DataFrame) -> DataFrame:
    """Lines of a file listing stream where every version of a path, newer or
    older than those before, is read in full (a changed file is re-read), each
    line of a version once."""
    return listing.dropDuplicates(["path", "modified_at", "line_no"]).select("path", "modified_at", "line_no", "line")
