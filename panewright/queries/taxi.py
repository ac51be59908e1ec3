"""Queries on ``taxi_trips``."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panewright.operators.projections import filter_time_range
from panewright.plans.taxi import audits, lookups, series, store
from panewright.plans.taxi.fare_model import run_fare_model
from panewright.plans.taxi.features import (
    DROPOFF,
    DROPOFF_TIME,
    FARE,
    GROUPS,
    PICKUP,
    PICKUP_DISTANCE,
    PICKUP_TIME,
    TRIP_SCHEMA,
)
from panewright.sources.tables import read_table
from panewright.storage.database import Database
from panewright.storage.running_totals import LAST_RUN, PREVIOUS_ROW_COUNT
from panewright.streaming.corrections import start_corrected_pickup_features
from panewright.streaming.replay import StartJob, batch_by_time, replay_rows
from panewright.streaming.taxi import start_dropoff_features, start_pickup_features

FEATURE_RANGE = ("2016-01-01", "2016-01-31")
ARRIVAL_CUTOFFS = ("2016-02-01", "2016-03-01")


def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recurring feature job for January and return the union of both tables, labeled by ``feature_table``."""
    tables = store.run_feature_job(
        _read_trips(spark, data_dir), _database(spark), *FEATURE_RANGE, ts_type="int"
    )
    labeled_dfs = [
        df.select(lit(name).alias("feature_table"), "*") for name, df in tables.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select(
        "feature_table", *dict.fromkeys(PICKUP.output + DROPOFF.output)
    )


def pickup_features_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window pickup features over the full history, including outlier timestamps."""
    return PICKUP.compute(_read_trips(spark, data_dir))


def dropoff_features_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute half-hour drop-off counts with the New York weekend flag, from February on."""
    return DROPOFF.compute(_read_trips(spark, data_dir), start="2016-02-01")


def feature_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping date ranges into one table; ``run_no`` identifies the run that last wrote each row."""
    trips = _read_trips(spark, data_dir)
    database = _database(spark)
    for run_no, (start, end) in enumerate(
        [FEATURE_RANGE, ("2016-01-16", "2016-02-15")], start=1
    ):
        features = PICKUP.compute(trips, start, end, ts_type="int").withColumn(
            "run_no", lit(run_no)
        )
        store.merge_features(database, PICKUP.table, features)
    return database.read(PICKUP.table.name).select(*PICKUP.output, "run_no")


def feature_column_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pickup features until March, then merge in only the mean distance, from February on."""
    trips = _read_trips(spark, data_dir)
    database = _database(spark)
    store.merge_features(
        database, PICKUP.table, PICKUP.compute(trips, end="2016-03-01")
    )
    extended_df = store.add_features(
        database, PICKUP.table, PICKUP_DISTANCE.compute(trips, start="2016-02-01")
    )
    return extended_df.select(*PICKUP.output, *PICKUP_DISTANCE.columns())


def feature_late_trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup feature rows inserted or updated by trips loaded on or after March 20."""
    job = store.IncrementalFeatures(
        _read_trips(spark, data_dir), _database(spark), PICKUP
    )
    job.run("2016-03-20")
    changes = job.table.changes(job.run()).filter("change_type != 'unchanged'")
    return changes.select(
        *PICKUP.output,
        col(PREVIOUS_ROW_COUNT).cast("int").alias("previous_count"),
        "change_type",
    )


def feature_job_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build drop-off features in four incremental runs; the third stops before it is marked complete and is retried."""
    job = store.IncrementalFeatures(
        _read_trips(spark, data_dir), _database(spark), DROPOFF
    )
    job.run("2016-01-15")
    job.run("2016-02-01")
    job.apply(job.begin("2016-03-01"))
    job.run("2016-03-01")
    job.run()
    return job.table.read().select(*DROPOFF.output, col(LAST_RUN).cast("int"))


def feature_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pickup features, then rebuild February from only the trips with a positive fare."""
    trips = _read_trips(spark, data_dir)
    database = _database(spark)
    store.merge_features(database, PICKUP.table, PICKUP.compute(trips))
    return store.rebuild_month(
        trips.filter(col(FARE) > 0), database, PICKUP, "2016-02"
    ).select(*PICKUP.output)


def feature_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure both feature tables exist in a database that has only the pickup table, and return their metadata."""
    trips = _read_trips(spark, data_dir)
    database = _database(spark)
    store.ensure_feature_tables(
        trips, database, *FEATURE_RANGE, ts_type="int", groups=[PICKUP]
    )
    created = store.ensure_feature_tables(
        trips, database, *FEATURE_RANGE, ts_type="int"
    )
    return store.describe_feature_tables(database, created)


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips by id in three batches, keeping only the latest version of each, in that version's month."""
    trips = _read_trips(spark, data_dir)
    database = _database(spark)
    for batch_id, (start, end) in enumerate(
        zip((None, *ARRIVAL_CUTOFFS), (*ARRIVAL_CUTOFFS, None))
    ):
        store.upsert_trips(
            filter_time_range(trips, "loaded_at", start, end), database, batch_id
        )
    return database.read(store.CURRENT_TRIPS.name)


def merge_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate trip ids within each load date."""
    return audits.find_daily_key_violations(_read_trips(spark, data_dir))


def feature_input_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input, excluded and used trip counts of January's feature run."""
    return audits.reconcile_feature_inputs(_read_trips(spark, data_dir), *FEATURE_RANGE)


def trip_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the features of the pickup and drop-off windows that had just ended."""
    trips = _read_trips(spark, data_dir)
    base_df = trips.select(
        "trip_id", PICKUP_TIME, DROPOFF_TIME, "pickup_zip", "dropoff_zip", FARE
    )
    return lookups.with_features(
        base_df, {group: group.compute(trips) for group in GROUPS}
    )


def trip_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its zip's latest pickup features as of the pickup time, and include their age."""
    trips = _read_trips(spark, data_dir)
    base_df = trips.select("trip_id", PICKUP_TIME, "pickup_zip")
    return lookups.with_latest_features(base_df, PICKUP, PICKUP.compute(trips))


def latest_zip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each zip's most recent features as of March 1."""
    return store.publish_latest_features(
        _read_trips(spark, data_dir), _database(spark), "2016-03-01"
    )


def dropoff_features_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a zero-filled half-hour series of January's drop-offs for each zip."""
    return series.compute_zero_filled_dropoffs(
        _read_trips(spark, data_dir), *FEATURE_RANGE, ts_type="int"
    )


def pickup_features_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pickup counts and mean fares over the trailing 1, 6 and 24 hours."""
    return series.compute_trailing_pickups(_read_trips(spark, data_dir))


def trip_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup zip and New York calendar day."""
    return series.aggregate_trips_by_local_day(_read_trips(spark, data_dir))


def fare_quantile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quantiles per pickup zip and day, which are more robust to outliers than the mean."""
    return series.compute_daily_fare_quantiles(_read_trips(spark, data_dir))


def distinct_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and destination counts per pickup zip over a one-week sliding window."""
    return series.estimate_distinct_pickups(_read_trips(spark, data_dir))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for trips from March on, using a model trained on earlier trips."""
    return run_fare_model(_read_trips(spark, data_dir), _database(spark), "2016-03-01")


def pickup_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the resulting pickup feature table."""
    database = _database(spark)
    _replay_trips(spark, data_dir, partial(start_pickup_features, database=database))
    return database.read(PICKUP.table.name).select(*PICKUP.output)


def dropoff_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed drop-off features, excluding trips that arrived over two hours after their window ended."""
    database = _database(spark)
    _replay_trips(spark, data_dir, partial(start_dropoff_features, database=database))
    return database.read(DROPOFF.table.name).select(*DROPOFF.output)


def corrected_pickup_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed pickup features, counting only the latest version of each trip."""
    database = _database(spark)
    _replay_trips(
        spark, data_dir, partial(start_corrected_pickup_features, database=database)
    )
    return database.read(PICKUP.table.name).select(*PICKUP.output)


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "taxi")


def _replay_trips(spark: SparkSession, data_dir: str, start_job: StartJob) -> None:
    replay_rows(
        _read_trips(spark, data_dir),
        TRIP_SCHEMA,
        batch_by_time("loaded_at", ARRIVAL_CUTOFFS),
        start_job,
    )
