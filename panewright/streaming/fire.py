"""Streaming ingestion and scoring of fire calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panewright.functions.clock import month_key
from panewright.plans.fire.als_jobs import score_calls
from panewright.plans.fire.layout import RECEIVED_TIME, response_seconds
from panewright.storage.database import Database
from panewright.streaming.runner import start_append_stream

STREAMED_CALLS_TABLE = "fire_calls_streamed"
STREAMED_PREDICTIONS_TABLE = "als_predictions_streamed"


def start_call_ingestion(
    calls: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Append parsed rows from incoming export files to a table partitioned by the month the call was received."""
    enriched = calls.select(
        "*", response_seconds(), month_key(RECEIVED_TIME).alias("yyyy_mm")
    )
    return start_append_stream(
        enriched,
        database,
        STREAMED_CALLS_TABLE,
        "Fire calls, one row per export line",
        ["yyyy_mm"],
        every,
    )


def start_scoring(
    calls: DataFrame, database: Database, model_path: str, every: str | None = None
) -> StreamingQuery:
    """Score incoming calls with a saved model and append each prediction, or the reason a call was not scored."""
    scored = score_calls(calls, model_path)
    return start_append_stream(
        scored, database, STREAMED_PREDICTIONS_TABLE, "Predicted ALS units", [], every
    )
