"""Streaming pickup and drop-off features for taxi trips.

None of these streams uses a watermark. A single trip timestamped years in the future would advance the watermark and
cause all subsequent trips to be dropped as late. Window totals are stored in the feature tables instead, so each batch
reads only the affected months and no state accumulates in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from panewright.concurrency import run_in_parallel
from panewright.functions.clock import (
    Duration,
    floor_seconds,
    from_epoch_seconds,
    to_seconds,
)
from panewright.operators.projections import compact_partitions
from panewright.plans.taxi.features import DROPOFF, PICKUP
from panewright.plans.taxi.store import build_running_features
from panewright.storage.database import BatchTable, Database
from panewright.storage.running_totals import STREAM_WRITER
from panewright.streaming.runner import start_foreach_batch

LATE_TRIPS_TABLE = "late_dropoff_trips"


def start_pickup_features(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain pickup features that match a batch run over all trips so far, however late they arrive."""
    feature_table = build_running_features(trips, database, PICKUP, STREAM_WRITER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feature_table.add(PICKUP.totals(batch_df), batch_id)

    return start_foreach_batch(trips, database, PICKUP.table.name, process_batch, every)


def start_dropoff_features(
    trips: DataFrame,
    database: Database,
    every: str | None = None,
    final_after: Duration = "2 hours",
) -> StreamingQuery:
    """Maintain drop-off features with an allowed lateness of ``final_after`` past the end of each window.

    Trips loaded after that go to ``late_dropoff_trips``. Lateness depends only on a trip's own drop-off and load times.
    """
    feature_table = build_running_features(trips, database, DROPOFF, STREAM_WRITER)
    late_trips = BatchTable(
        database,
        LATE_TRIPS_TABLE,
        trips.schema,
        "Trips that came after their window was final",
    )
    window_start = floor_seconds(DROPOFF.time_column, DROPOFF.length)
    lateness_cutoff = from_epoch_seconds(
        window_start + to_seconds(DROPOFF.length) + to_seconds(final_after)
    )
    is_late = (col("loaded_at") > lateness_cutoff).eqNullSafe(True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            database.spark,
            lambda: feature_table.add(
                DROPOFF.totals(batch_df.filter(~is_late)), batch_id
            ),
            lambda: late_trips.write(
                compact_partitions(batch_df.filter(is_late)), batch_id
            ),
        )

    return start_foreach_batch(
        trips, database, DROPOFF.table.name, process_batch, every
    )
