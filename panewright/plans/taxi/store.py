"""Jobs that write and maintain the trip tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from panewright.concurrency import map_in_parallel, run_in_parallel
from panewright.functions.clock import (
    TimestampLike,
    timestamp_ntz_literal,
    epoch_seconds,
    month_key,
)
from panewright.operators.projections import compact_partitions
from panewright.plans.taxi.features import (
    DROPOFF,
    DROPOFF_TIME,
    FARE,
    GROUPS,
    PICKUP,
    PICKUP_TIME,
    FeatureGroup,
)
from panewright.storage.database import BatchTable, Database
from panewright.storage.keyed_table import (
    KeyedTable,
    TableSpec,
    load_table_spec,
    get_table_writer,
)
from panewright.storage.ledger import IncrementalJob
from panewright.storage.running_totals import (
    CATCH_UP_WRITER,
    STREAM_WRITER,
    RunningTotals,
)
from panewright.storage.scratch import staging

CURRENT_TRIPS = TableSpec(
    "current_trips", ("trip_id",), "yyyy_mm", "The latest version of every trip"
)
# When deduplicating a trip, keep the version that sorts highest by these columns.
VERSION_ORDER = (
    "loaded_at",
    FARE,
    PICKUP_TIME,
    DROPOFF_TIME,
    "trip_distance",
    "pickup_zip",
    "dropoff_zip",
)

_FEATURE_LOCK = "trip_features"


def run_feature_job(
    trips: DataFrame,
    database: Database,
    start: TimestampLike | None,
    end: TimestampLike | None,
    ts_type: str = "bigint",
) -> dict[str, DataFrame]:
    """Upsert features for trips in ``[start, end)`` into both feature tables and return the tables by name.

    Windows that span a boundary include only trips within the range. The job is idempotent, and rerunning it
    completes an interrupted run.
    """

    def upsert_group(group: FeatureGroup) -> tuple[str, DataFrame]:
        return group.table.name, _merge(
            database, group.table, group.compute(trips, start, end, ts_type)
        )

    with database.exclusive(_FEATURE_LOCK):
        return dict(map_in_parallel(database.spark, upsert_group, GROUPS))


def merge_features(
    database: Database, spec: TableSpec, features: DataFrame
) -> DataFrame:
    """Upsert ``features`` into a feature table, creating it if missing, and return the stored rows."""
    with database.exclusive(_FEATURE_LOCK):
        return _merge(database, spec, features)


def ensure_feature_tables(
    trips: DataFrame,
    database: Database,
    start: TimestampLike | None,
    end: TimestampLike | None,
    ts_type: str = "bigint",
    groups: Sequence[FeatureGroup] = GROUPS,
) -> dict[str, bool]:
    """Create and populate missing feature tables, and return whether each table was created.

    Existing rows are not modified. Empty tables are also populated, because a run interrupted right after creating
    a table leaves it empty.
    """

    def ensure_table(group: FeatureGroup) -> tuple[str, bool]:
        features = group.compute(trips, start, end, ts_type)
        table = KeyedTable(database, group.table, features.schema)
        if table.created or table.read().isEmpty():
            table.merge(features)
        return group.table.name, table.created

    with database.exclusive(_FEATURE_LOCK):
        return dict(map_in_parallel(database.spark, ensure_table, groups))


def describe_feature_tables(
    database: Database, created_by_table: Mapping[str, bool]
) -> DataFrame:
    """Return one row of stored metadata and statistics for each table reported by :func:`ensure_feature_tables`."""

    def describe_table(name: str) -> DataFrame:
        spec = load_table_spec(database, name)
        return database.read(name).agg(
            lit(name).alias("table_name"),
            lit(created_by_table[name]).alias("created"),
            lit(",".join(spec.primary_keys)).alias("primary_keys"),
            lit(spec.partition_by).alias("partition_columns"),
            lit(spec.description).alias("description"),
            count("*").alias("row_count"),
            count_distinct("zip").alias("zip_count"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, created_by_table))


def rebuild_month(
    trips: DataFrame, database: Database, group: FeatureGroup, yyyy_mm: str
) -> DataFrame:
    """Overwrite one monthly partition of a feature table with features from ``trips`` and return the full table.

    Windows are partitioned by their end time, so the input range starts one window length before the month. For a
    table maintained by incremental catch-up runs, only trips already loaded by those runs are included. For a table
    maintained by a stream, let the stream catch up and stop, then pass the trips it has processed.
    """
    month_start = datetime.strptime(yyyy_mm, "%Y-%m")
    month = f"{month_start.year:04}-{month_start.month:02}"
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)

    def compute_month_totals(source_trips: DataFrame) -> DataFrame:
        return group.totals(
            source_trips, month_start - group.length, next_month_start
        ).filter(col("yyyy_mm") == month)

    with database.exclusive(_FEATURE_LOCK):
        writer = get_table_writer(database, group.table.name)
        if writer == CATCH_UP_WRITER:
            job = IncrementalFeatures(trips, database, group)
            with job.paused() as loaded_trips:
                job.table.replace_partition(month, compute_month_totals(loaded_trips))
        elif writer == STREAM_WRITER:
            build_running_features(
                trips, database, group, STREAM_WRITER
            ).replace_partition(month, compute_month_totals(trips))
        else:
            features = group.from_totals(
                compute_month_totals(trips),
                dict(database.read(group.table.name).dtypes)["ts"],
            )
            KeyedTable(database, group.table, features.schema).replace_partitions(
                [month], features
            )
    return database.read(group.table.name)


def add_features(database: Database, spec: TableSpec, features: DataFrame) -> DataFrame:
    """Upsert only the columns in ``features``, evolving the table schema if needed, and return the table."""
    with database.exclusive(_FEATURE_LOCK):
        table = KeyedTable(database, spec, features.schema)
        table.merge_columns(features)
    return table.read()


class IncrementalFeatures(IncrementalJob):
    """Incrementally maintains a feature table over all trips loaded so far, reading only new trips on each run.

    New trips are detected by ``loaded_at``, so late-arriving trips are never dropped. Monthly partitions with no new
    trips are not rewritten.
    """

    def __init__(self, trips: DataFrame, database: Database, group: FeatureGroup):
        super().__init__(trips, "loaded_at", database, group.table.name)
        self._group = group
        self.table = build_running_features(trips, database, group, CATCH_UP_WRITER)

    def write(self, rows: DataFrame, run: int) -> None:
        """Aggregate the new trips and add them to each window's running totals."""
        self.table.add(self._group.totals(rows), run)


def build_running_features(
    trips: DataFrame, database: Database, group: FeatureGroup, writer: str
) -> RunningTotals:
    """Build a feature table that also stores running totals, so ``writer`` can add trips incrementally."""
    return RunningTotals(
        database, group.table, group.totals(trips), group.columns(), writer
    )


def publish_latest_features(
    trips: DataFrame, database: Database, as_of: TimestampLike
) -> DataFrame:
    """Overwrite the snapshot of each ZIP code's latest pickup and drop-off windows ending at or before ``as_of``."""

    def get_latest_windows(group: FeatureGroup, ts_alias: str) -> DataFrame:
        closed_windows = group.compute(trips, end=as_of).filter(
            col("ts") <= epoch_seconds(timestamp_ntz_literal(as_of))
        )
        feature_struct = struct(col("ts").alias(ts_alias), *group.columns())
        return (
            closed_windows.groupBy("zip")
            .agg(max_by(feature_struct, "ts").alias("latest"))
            .select("zip", "latest.*")
        )

    snapshot = get_latest_windows(PICKUP, "pickup_ts").join(
        get_latest_windows(DROPOFF, "dropoff_ts"), "zip", "full"
    )
    with database.exclusive("latest_zip_features"):
        return database.materialize(
            "latest_zip_features", snapshot, f"Each zip's latest features as of {as_of}"
        )


def upsert_trips(batch: DataFrame, database: Database, batch_id: int) -> DataFrame:
    """Upsert a batch of new, redelivered and corrected trips into ``current_trips`` and return that table.

    A corrected pickup time can move a trip to another monthly partition. Rows with a null ID are quarantined in
    ``trips_without_id``. ``batch`` is materialized once, because filtering it by time from a long history can
    require a full scan.
    """
    with database.exclusive(CURRENT_TRIPS.name), staging(batch) as trips:
        trips_with_id = trips.filter(isnotnull("trip_id")).withColumn(
            "yyyy_mm", month_key(PICKUP_TIME)
        )
        quarantine_table = BatchTable(
            database,
            "trips_without_id",
            batch.schema,
            "Trips that cannot be merged by id",
        )
        table = KeyedTable(database, CURRENT_TRIPS, trips_with_id.schema)
        run_in_parallel(
            database.spark,
            lambda: table.merge_versions(trips_with_id, VERSION_ORDER),
            lambda: quarantine_table.write(
                compact_partitions(trips.filter(isnull("trip_id"))), batch_id
            ),
        )
    return table.read()


def _merge(database: Database, spec: TableSpec, features: DataFrame) -> DataFrame:
    table = KeyedTable(database, spec, features.schema)
    table.merge(features)
    return table.read()
