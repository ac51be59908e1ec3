"""Helpers for starting streaming queries that write to a database."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panewright.storage.database import Database


def start_foreach_batch(
    stream: DataFrame,
    database: Database,
    name: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The last batch may be reprocessed after a restart.

    The query runs in update mode, so for aggregations ``handler`` receives only the changed groups.
    ``every`` is a trigger interval such as ``'1 minute'``; if ``None``, the query processes available data and stops.
    """
    return (
        _create_stream_writer(stream, database, name, every)
        .outputMode("update")
        .foreachBatch(handler)
        .start()
    )


def start_append_stream(
    stream: DataFrame,
    database: Database,
    table: str,
    comment: str,
    partition_by: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Append ``stream`` to ``table`` using Spark's file sink, whose commit log gives readers exactly-once semantics."""
    database.ensure(table, stream.schema, comment, partition_by)
    return (
        _create_stream_writer(stream, database, table, every)
        .partitionBy(*partition_by)
        .toTable(database.qualified(table))
    )


def _create_stream_writer(
    stream: DataFrame, database: Database, name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer. The checkpoint is stored with the tables because their batch ids depend on it."""
    writer = stream.writeStream.queryName(database.qualified(name))
    writer = writer.option(
        "checkpointLocation", (database.folder / f"_checkpoints/{name}").uri
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
