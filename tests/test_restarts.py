"""Jobs that crash after any write and are restarted produce the same result as an uninterrupted run."""

import threading
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit

from panewright.ml.tracking import RUN_SCHEMA
from panewright.plans import bike, images
from panewright.plans.fire.layout import LAYOUT
from panewright.plans.taxi import store
from panewright.plans.taxi.features import DROPOFF, PICKUP, TRIP_SCHEMA
from panewright.queries import bike_sql, experiments_sql, taxi_sql
from panewright.sources.files import FILE_SCHEMA
from panewright.sources.lines import (
    unpack_to_temp_folder,
    filter_data_lines,
    parse_lines,
    stream_unpacked_files,
)
from panewright.sources.tables import read_table, stream_parquet
from panewright.storage.database import Database
from panewright.storage.keyed_table import RejectedUpdateError
from panewright.storage.lock import AlreadyRunningError
from panewright.streaming.bike import start_bike_tables
from panewright.streaming.corrections import start_corrected_pickup_features
from panewright.streaming.fire import STREAMED_CALLS_TABLE, start_call_ingestion
from panewright.streaming.images import start_image_table
from panewright.streaming.replay import (
    batch_by_file_order,
    batch_by_key,
    batch_by_time,
    replay_csv_files,
    replay_rows,
)
from panewright.streaming.runs import LATEST_RUNS_SPEC, start_latest_runs
from panewright.streaming.taxi import (
    LATE_TRIPS_TABLE,
    start_dropoff_features,
    start_pickup_features,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    reopen_database,
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def with_stops(monkeypatch):
    """Run a job, injecting a crash after its first write, then after its second, and so on until it succeeds."""
    remaining_writes = [None]
    write_lock = threading.Lock()

    def inject_crash(write):
        def write_then_crash(*args, **kwargs):
            with write_lock:
                if remaining_writes[0] == 0:
                    raise SimulatedCrash
                result = write(*args, **kwargs)
                if remaining_writes[0] is not None:
                    remaining_writes[0] -= 1
                    if not remaining_writes[0]:
                        raise SimulatedCrash
                return result

        return write_then_crash

    for name in (
        "overwrite_partitions",
        "empty_partition",
        "materialize",
        "append_records",
    ):
        monkeypatch.setattr(Database, name, inject_crash(getattr(Database, name)))

    def run(job):
        for attempt in count(1):
            remaining_writes[0] = attempt
            try:
                return job()
            except (SimulatedCrash, StreamingQueryException):
                if remaining_writes[0]:
                    raise
            finally:
                remaining_writes[0] = None

    return run


@pytest.fixture
def unsteady(with_stops, database):
    """Wrap a streaming job so that every micro-batch crashes and is restarted."""

    def run_to_completion(start_job, stream):
        query = start_job(stream, database=reopen_database(database))
        query.awaitTermination()
        return query

    return lambda start_job: lambda stream: with_stops(
        partial(run_to_completion, start_job, stream)
    )


@pytest.fixture
def trips(spark, odd_dir):
    return read_table(spark, odd_dir, "taxi_trips")


@pytest.fixture
def rental_lines(spark, odd_dir):
    return read_table(spark, odd_dir, "bike_csv_lines")


def test_feature_job(with_stops, trips, database):
    tables = with_stops(
        lambda: store.run_feature_job(trips, reopen_database(database), None, None)
    )
    for group in (PICKUP, DROPOFF):
        assert_same_rows(
            tables[group.table.name].select(*group.output), group.compute(trips)
        )


@pytest.mark.parametrize("name", ["features", "chain", "incremental"])
def test_jobs_reject_concurrent_runs(monkeypatch, trips, rental_lines, database, name):
    job = {
        "features": lambda: store.run_feature_job(trips, database, None, None),
        "chain": lambda: bike.refresh_tables(
            parse_lines(rental_lines, bike.LAYOUT), database
        ),
        "incremental": lambda: store.IncrementalFeatures(
            trips, database, DROPOFF
        ).run(),
    }[name]
    for write_method in ("overwrite_partitions", "materialize"):
        monkeypatch.setattr(Database, write_method, lambda *_, **__: job())
    with pytest.raises(AlreadyRunningError):
        job()


def test_incremental_features(with_stops, odd_dir, trips, database):
    for cutoff in ("2016-02-01", None):
        with_stops(
            lambda until=cutoff: store.IncrementalFeatures(
                trips, reopen_database(database), PICKUP
            ).run(until)
        )
    assert_matches_sql(
        database.read(PICKUP.table.name).select(*PICKUP.output),
        odd_dir,
        taxi_sql.PICKUP_FEATURES,
    )


def test_interrupted_run_keeps_its_bounds_when_resumed_with_later_cutoff(
    trips, database
):
    job = store.IncrementalFeatures(trips, database, DROPOFF)
    job.apply(job.begin("2016-02-01"))
    assert job.run("2016-04-01") == 2
    assert job.run("2016-03-01") is None and job.run() is None
    assert_same_rows(job.table.read().select(*DROPOFF.output), DROPOFF.compute(trips))


def test_months_without_new_trips_are_not_rewritten(trips, database):
    job = store.IncrementalFeatures(trips, database, PICKUP)
    job.run("2016-03-20")
    february_files = list_data_files(database, f"{PICKUP.table.name}/yyyy_mm=2016-02")
    job.run()
    assert (
        february_files
        and list_data_files(database, f"{PICKUP.table.name}/yyyy_mm=2016-02")
        == february_files
    )


def test_running_totals_table_rejects_other_writers(trips, database, tmp_path):
    store.IncrementalFeatures(trips, database, PICKUP).run("2016-02-01")
    for start_job in (start_pickup_features, start_corrected_pickup_features):
        with pytest.raises(RejectedUpdateError, match="kept by 'catch-up'"):
            start_job(
                stream_parquet(database.spark, str(tmp_path), TRIP_SCHEMA), database
            )
    with pytest.raises(RejectedUpdateError, match="kept by 'catch-up'"):
        store.merge_features(database, PICKUP.table, PICKUP.compute(trips))


def test_running_totals_month_can_be_rebuilt_between_runs(trips, database):
    is_missing = expr("loaded_at < TIMESTAMP_NTZ '2016-02-01' AND trip_id <=> 1")
    store.IncrementalFeatures(trips.filter(~is_missing), database, PICKUP).run(
        "2016-02-01"
    )
    store.rebuild_month(trips, database, PICKUP, "2016-01")
    store.IncrementalFeatures(trips, database, PICKUP).run()
    assert_same_rows(
        database.read(PICKUP.table.name).select(*PICKUP.output), PICKUP.compute(trips)
    )


def test_streaming_table_month_can_be_rebuilt(trips, database):
    start_job = partial(start_pickup_features, database=database)
    replay_rows(trips.filter("NOT trip_id <=> 1"), TRIP_SCHEMA, lit(0), start_job)
    rebuilt_df = store.rebuild_month(trips, database, PICKUP, "2016-01")
    assert_same_rows(rebuilt_df.select(*PICKUP.output), PICKUP.compute(trips))


def test_trip_upsert_with_out_of_order_batches(with_stops, odd_dir, trips, database):
    batch_col = batch_by_time("loaded_at", ["2016-02-01", "2016-03-01"])
    for batch_id in (1, 0, 2):
        current_df = with_stops(
            partial(
                store.upsert_trips,
                trips.filter(batch_col == batch_id),
                database,
                batch_id,
            )
        )
    assert_matches_sql(current_df, odd_dir, taxi_sql.CURRENT_TRIPS)
    assert_same_rows(
        database.read("trips_without_id").drop("batch_id"),
        trips.filter("trip_id IS NULL"),
    )


def test_bike_full_refresh(with_stops, odd_dir, rental_lines, database):
    tables = with_stops(
        lambda: bike.refresh_tables(
            parse_lines(rental_lines, bike.LAYOUT), reopen_database(database)
        )
    )
    assert_matches_sql(tables[bike.DAILY_TABLE], odd_dir, bike_sql.DAILY)


def test_bike_incremental_refresh(with_stops, odd_dir, rental_lines, database):
    for cutoff in ("2022-10-15", None):
        with_stops(
            lambda until=cutoff: bike.IncrementalRefresh(
                rental_lines, reopen_database(database)
            ).run(until)
        )
    assert_matches_sql(
        database.read(bike.HOURLY_TABLE).drop("batch_id"), odd_dir, bike_sql.HOURLY
    )
    assert_matches_sql(
        database.read(bike.DAILY_TABLE).select(*bike.DAILY_COLUMNS),
        odd_dir,
        bike_sql.DAILY,
    )
    files_before = list_data_files(database)
    assert bike.IncrementalRefresh(rental_lines, database).run() is None
    assert list_data_files(database) == files_before


@pytest.mark.parametrize(
    ("start_job", "group", "expected", "order"),
    [
        (start_pickup_features, PICKUP, taxi_sql.PICKUP_FEATURES, -1),
        (start_dropoff_features, DROPOFF, taxi_sql.ON_TIME_DROPOFF_FEATURES, 1),
        (
            start_corrected_pickup_features,
            PICKUP,
            taxi_sql.CORRECTED_PICKUP_FEATURES,
            1,
        ),
        (
            start_corrected_pickup_features,
            PICKUP,
            taxi_sql.CORRECTED_PICKUP_FEATURES,
            -1,
        ),
    ],
    ids=["pickup backwards", "dropoff", "corrected", "corrected backwards"],
)
def test_trip_streams(
    unsteady, odd_dir, trips, database, start_job, group, expected, order
):
    replay_rows(
        trips,
        TRIP_SCHEMA,
        order * batch_by_time("loaded_at", ["2016-02-03"]),
        unsteady(start_job),
    )
    assert_matches_sql(
        database.read(group.table.name).select(*group.output), odd_dir, expected
    )
    if group is DROPOFF:
        assert_same_rows(
            database.read(LATE_TRIPS_TABLE).select("trip_id"),
            zip([2, 3, 5, 5, 7, 12, 13, None]),
        )


@pytest.mark.parametrize(
    ("start_job", "expected"),
    [
        (start_pickup_features, taxi_sql.PICKUP_FEATURES),
        (start_corrected_pickup_features, taxi_sql.CORRECTED_PICKUP_FEATURES),
    ],
    ids=["pickup", "corrected"],
)
def test_long_running_stream_reads_its_own_writes(
    odd_dir, trips, database, tmp_path, start_job, expected
):
    (tmp_path / "inbox").mkdir()
    query = start_job(
        stream_parquet(database.spark, f"{tmp_path}/inbox", TRIP_SCHEMA),
        database,
        "100 milliseconds",
    )
    try:
        for batch_id in range(3):
            trips.filter(
                batch_by_time("loaded_at", ["2016-02-03", "2016-03-01"]) == batch_id
            ).write.parquet(f"{tmp_path}/next")
            (tmp_path / "next").rename(tmp_path / "inbox" / str(batch_id))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        database.read(PICKUP.table.name).select(*PICKUP.output), odd_dir, expected
    )


def test_bike_stream(unsteady, odd_dir, rental_lines, database):
    replay_csv_files(
        rental_lines,
        bike.LAYOUT,
        -batch_by_file_order(rental_lines, 2),
        unsteady(start_bike_tables),
    )
    assert_matches_sql(
        database.read(bike.HOURLY_TABLE).drop("batch_id"), odd_dir, bike_sql.HOURLY
    )
    assert_matches_sql(
        database.read(bike.DAILY_TABLE).select(*bike.DAILY_COLUMNS),
        odd_dir,
        bike_sql.DAILY,
    )


def test_latest_run_stream(spark, unsteady, odd_dir, database):
    start_job = partial(
        start_latest_runs, experiments=read_table(spark, odd_dir, "experiments")
    )
    replay_rows(
        read_table(spark, odd_dir, "experiment_runs"),
        RUN_SCHEMA,
        batch_by_key("run_id", 2),
        unsteady(start_job),
    )
    stored_df = database.read(LATEST_RUNS_SPEC.name).drop("bucket")
    assert_matches_sql(stored_df, odd_dir, experiments_sql.LATEST_RUN_PER_EXPERIMENT)


def test_image_stream(spark, unsteady, odd_dir, database):
    files_df = read_table(spark, odd_dir, "stored_files")
    replay_rows(
        files_df, FILE_SCHEMA, batch_by_key("file_path", 2), unsteady(start_image_table)
    )
    valid_df, quarantine_df = (
        database.read(name).select("origin")
        for name in (images.VALID_IMAGES, images.QUARANTINE)
    )
    assert_same_rows(
        valid_df.union(quarantine_df),
        files_df.filter(images.has_image_extension()).select("file_path"),
    )


def test_append_stream_does_not_duplicate_uncommitted_batch(
    spark, odd_dir, database, tmp_path
):
    lines_df = read_table(spark, odd_dir, "fire_csv_lines")
    stream = stream_unpacked_files(
        lines_df, unpack_to_temp_folder(lines_df, LAYOUT.names), LAYOUT
    )
    start_call_ingestion(stream, database).awaitTermination()
    for commit_file in (
        tmp_path / "database" / "_checkpoints" / STREAMED_CALLS_TABLE / "commits"
    ).iterdir():
        commit_file.unlink()
    start_call_ingestion(stream, reopen_database(database)).awaitTermination()
    stored_df = database.read(STREAMED_CALLS_TABLE)
    assert_same_rows(
        stored_df.groupBy("file_name").count(),
        filter_data_lines(lines_df).groupBy("file_name").count(),
    )
    assert stored_df.filter(col("yyyy_mm") == "2023-06").count() == 1
