"""Streaming pickup features that deduplicate resent trips and apply corrections.

The latest version of each trip is stored in a table partitioned by month. Each batch is upserted into it and features
are recomputed for the changed months, so the cost scales with the affected keys and months, not with the full history.
Recomputing instead of subtracting means a huge or infinite fare cannot corrupt the totals once it is corrected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panewright.concurrency import run_in_parallel
from panewright.functions.clock import month_key
from panewright.functions.columns import null_safe_isin
from panewright.operators.windows import ends_in_months, window_month
from panewright.plans.taxi.features import FARE, PICKUP, PICKUP_TIME
from panewright.sources.tables import from_records
from panewright.storage.database import BATCH_ID, Database
from panewright.storage.keyed_table import KeyedTable, TableSpec
from panewright.storage.running_totals import RunningTotals
from panewright.streaming.runner import start_foreach_batch

PICKUP_VERSIONS_SPEC = TableSpec(
    "pickup_versions",
    ("trip_id",),
    "window_months",
    "The current version of every trip's pickup",
)
UNKEYED_TOTALS_SPEC = TableSpec(
    "pickups_without_id",
    ("zip", "ts"),
    "yyyy_mm",
    "Totals of the trips without an id",
    partition_follows_key=True,
)
CHANGED_MONTHS_TABLE = "pickup_changed_months"
# The columns the features need. They also form the sort key for deduplication: a trip's greatest version is kept.
VERSION_COLUMNS = ("loaded_at", FARE, PICKUP_TIME, "pickup_zip")

_WRITER_NAME = "stream with corrections"
_CHANGE_SCHEMA = f"{BATCH_ID} bigint, yyyy_mm string"


def start_corrected_pickup_features(
    trips: DataFrame, database: Database, every: str | None = None
) -> StreamingQuery:
    """Maintain pickup features from each trip's latest version. Trips without an id are all counted, uncorrected."""
    versions = trips.select("trip_id", *VERSION_COLUMNS)
    tables = CorrectedPickups(versions, database)
    return start_foreach_batch(
        versions, database, "corrected_pickup_features", tables.apply, every
    )


class CorrectedPickups:
    """The stream's target tables. Batches must match ``template``, with ``trip_id`` and ``VERSION_COLUMNS``."""

    def __init__(self, template: DataFrame, database: Database):
        self._database = database
        self._features = KeyedTable(
            database, PICKUP.table, PICKUP.compute(template).schema, _WRITER_NAME
        )
        self._versions = KeyedTable(
            database,
            PICKUP_VERSIONS_SPEC,
            _with_window_months(template).schema,
            _WRITER_NAME,
        )
        self._unkeyed = RunningTotals(
            database, UNKEYED_TOTALS_SPEC, PICKUP.totals(template), {}, _WRITER_NAME
        )
        database.ensure(
            CHANGED_MONTHS_TABLE,
            StructType.fromDDL(_CHANGE_SCHEMA),
            "The months that each batch has changed",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Safe to retry after a failure at any point.

        The changed months are recorded before the merge, because a retry would find its versions already merged.
        """
        change_log = self._database.read(CHANGED_MONTHS_TABLE).filter(
            col(BATCH_ID) == batch_id
        )
        months = {row.yyyy_mm for row in change_log.collect()}

        def record_changed_months(partitions: Iterable[str | None]) -> None:
            changed_months = {
                month
                for partition in partitions
                if partition
                for month in partition.split("_")
            }
            records = [
                {BATCH_ID: batch_id, "yyyy_mm": month} for month in changed_months
            ]
            self._database.append_records(
                CHANGED_MONTHS_TABLE,
                from_records(self._database.spark, records, _CHANGE_SCHEMA),
            )
            months.update(changed_months)

        keyed = batch_df.filter(isnotnull("trip_id"))
        unkeyed = batch_df.filter(isnull("trip_id"))
        run_in_parallel(
            self._database.spark,
            lambda: self._versions.merge_versions(
                _with_window_months(keyed), VERSION_COLUMNS, record_changed_months
            ),
            lambda: months.update(self._unkeyed.add(PICKUP.totals(unkeyed), batch_id)),
        )
        if months:
            self._features.replace_partitions(
                months, self._features_of(months), is_grouped=True
            )

    def _features_of(self, months: set[str]) -> DataFrame:
        first_month, last_month = (
            substring_index(PICKUP_VERSIONS_SPEC.partition_by, "_", n) for n in (1, -1)
        )
        keyed = PICKUP.totals(
            self._versions.read().filter(
                first_month.isin(months) | last_month.isin(months)
            )
        )
        combined = keyed.unionByName(
            self._unkeyed.read()
            .filter(null_safe_isin("yyyy_mm", months))
            .select(*keyed.columns)
        )
        sums = [
            F.sum(name).alias(name)
            for name in keyed.columns
            if name not in ("zip", "ts", "yyyy_mm")
        ]
        totals = combined.filter(ends_in_months(months)).groupBy("zip", "ts").agg(*sums)
        return PICKUP.from_totals(totals.select("*", window_month()))


def _with_window_months(versions: DataFrame) -> DataFrame:
    """Add a partition column of the pickup month and the last window's end month, such as ``2016-01_2016-02``.

    This puts trips from a month's last hour in a small separate partition that is read for both months.
    """
    parts = [
        month_key(col(PICKUP_TIME)),
        lit("_"),
        month_key(col(PICKUP_TIME) + lit(PICKUP.length)),
    ]
    return versions.withColumn(PICKUP_VERSIONS_SPEC.partition_by, concat(*parts))
