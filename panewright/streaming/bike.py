"""Streaming ingestion of rental files into the bike tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panewright.plans.bike import IncrementalTables
from panewright.storage.database import Database
from panewright.storage.running_totals import STREAM_WRITER
from panewright.streaming.runner import start_foreach_batch


def start_bike_tables(
    rentals: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append incoming rentals to the hourly table and update the daily table after each micro-batch."""
    return start_foreach_batch(
        rentals,
        database,
        "bike_sharing",
        IncrementalTables(rentals, database, STREAM_WRITER).add,
        every,
    )
