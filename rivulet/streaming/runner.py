"""Reading tables as streams, running queries to the end of their input, and
sinks that keep their rows in stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.sinks.steps import StepTables


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files named ``name.parquet`` directly in ``folder``:
    every new matching file is new input. (For a table stored as a folder of
    part files, use :func:`folder_stream` on that folder.)"""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file written below ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run(writer, poll: str | None = None) -> StreamingQuery:
    """Run a configured ``DataStreamWriter`` over everything available and
    return when it is done.

    Without ``poll`` the query uses the ``availableNow`` trigger. With
    ``poll`` (for example ``"2 seconds"``) it checks its sources on that
    processing-time interval and stops once it has caught up. A query that
    should keep running is started with ``writer.trigger(...).start()``
    directly.
    """
    if poll is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime=poll).start()
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def steps(
    stream: DataFrame, state: str, name: str, step: Callable[[StepTables, DataFrame, int], None]
) -> DataStreamWriter:
    """Writer of a query that calls ``step(tables, batch, batch_id)`` for every
    micro-batch that the tables at ``state/name`` don't hold yet. The step must
    publish them under ``batch_id``, so each micro-batch lands exactly once."""
    tables = StepTables(stream.sparkSession, f"{state}/{name}")

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id > tables.step:
            step(tables, batch, batch_id)

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{state}/checkpoint/{name}")


def appended(stream: DataFrame, state: str, name: str = "rows") -> DataStreamWriter:
    """Writer of a query that appends its rows to a stored table."""
    return steps(stream, state, name, lambda tables, batch, i: tables.publish(i, add={"rows": tables.write(batch)}))


def folded(
    stream: DataFrame, state: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame], name: str = "rows"
) -> DataStreamWriter:
    """Writer of a query that merges its rows into a stored table with one row
    per key (see :meth:`StepTables.fold`)."""
    return steps(
        stream, state, name,
        lambda tables, batch, i: tables.publish(i, replace={"rows": tables.fold("rows", batch, keys, combine)}),
    )


def stored_rows(spark: SparkSession, state: str, schema: str, name: str = "rows") -> DataFrame:
    """What :func:`appended` or :func:`folded` have written so far."""
    return StepTables(spark, f"{state}/{name}").read("rows", schema)
