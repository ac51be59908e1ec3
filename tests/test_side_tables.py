"""Tests for the auxiliary tables that batch jobs write alongside their main output."""

import pytest
from pyspark.errors import PySparkException

from panewright.plans import bike, sheets
from panewright.plans.fire.layout import LAYOUT
from panewright.plans.taxi import store
from panewright.plans.taxi.features import PICKUP
from panewright.queries import experiments, taxi_sql
from panewright.sources.lines import filter_data_lines
from panewright.sources.tables import read_table
from panewright.storage.keyed_table import KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    reopen_database,
)


def test_load_status_is_persisted_without_overwriting_cells_or_affecting_loads(
    spark, database
):
    ranges = [
        (1, "A2:B"),
        (2, "A1:Z"),
        (3, "A1:AB"),
        (4, "A1:Z"),
        (5, "junk"),
        (6, None),
    ]
    ranges_df = create_df(spark, "sheet_id bigint, read_range string", ranges)
    titled_sheet_rows = [
        (1, 1, ["title"]),
        (1, 2, ["a"]),
        (1, 3, ["x"]),
        (1, 4, ["x", "y"]),
    ]
    other_rows = [
        (2, 1, [*"x" * 26, "Week 26"]),
        (3, 1, ["a"]),
        (4, 2, ["a"]),
        (4, 3, ["x"]),
        (9, 1, ["unlisted"]),
    ]
    rows_df = create_df(
        spark,
        "sheet_id bigint, row_no bigint, cells array<string>",
        titled_sheet_rows + other_rows,
    )
    statuses = [
        (1, "title", "1 rows, 1 too long"),
        (5, "", "malformed range"),
        (6, "", "0 rows, 0 too long"),
    ]
    status_rows = [
        (sheet, 1, [first, *[""] * 25, f"Load status: {status}"])
        for sheet, first, status in statuses
    ]
    for _ in range(2):
        rejected = (
            sheets.write_back_status(ranges_df, rows_df, database, "AA1")
            .filter("outcome != 'written'")
            .collect()
        )
        assert sorted(row[:3:2] for row in rejected) == [
            (2, "occupied"),
            (3, "in_read_range"),
            (4, "in_read_range"),
        ]
        rows_df = reopen_database(database).read(sheets.ROWS_WITH_STATUS)
        assert_same_rows(rows_df, status_rows + titled_sheet_rows[1:] + other_rows)


def test_bike_quarantine_records_reason_for_every_rejected_line(
    spark, odd_dir, database
):
    lines_df = read_table(spark, odd_dir, "bike_csv_lines")
    tables = bike.refresh_validated(lines_df, database)
    reason_counts = dict(
        tables[bike.QUARANTINE_TABLE].groupBy("reason").count().collect()
    )
    assert reason_counts == {
        "missing_key": 6,
        "bad_count": 2,
        "weather_out_of_range": 1,
        "repeated": 2,
    }
    assert (
        tables[bike.HOURLY_TABLE].count() + sum(reason_counts.values())
        == filter_data_lines(lines_df).count()
    )


def test_rebuild_month_can_empty_partition_without_affecting_others(
    spark, odd_dir, database
):
    trips = read_table(spark, odd_dir, "taxi_trips")
    other_rows = (
        store.merge_features(database, PICKUP.table, PICKUP.compute(trips))
        .filter("yyyy_mm != '2016-02'")
        .collect()
    )
    january_files = list_data_files(database, f"{PICKUP.table.name}/yyyy_mm=2016-01")
    for _ in range(2):
        assert_same_rows(
            store.rebuild_month(trips.filter("false"), database, PICKUP, "2016-02"),
            other_rows,
        )
    assert (
        list_data_files(database, f"{PICKUP.table.name}/yyyy_mm=2016-01")
        == january_files
    )


def test_feature_table_left_empty_by_interrupted_run_is_populated_once(
    spark, odd_dir, database
):
    trips = read_table(spark, odd_dir, "taxi_trips")
    KeyedTable(database, PICKUP.table, PICKUP.compute(trips).schema)
    assert store.ensure_feature_tables(
        trips, database, None, None, groups=[PICKUP]
    ) == {PICKUP.table.name: False}
    assert_same_rows(
        database.read(PICKUP.table.name).select(*PICKUP.output), PICKUP.compute(trips)
    )
    files_before = list_data_files(database)
    store.ensure_feature_tables(trips, database, None, None, groups=[PICKUP])
    assert list_data_files(database) == files_before


def test_window_end_after_2038_raises_instead_of_overflowing(spark, configure, odd_dir):
    configure({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(PySparkException, match="bigint"):
        PICKUP.compute(
            read_table(spark, odd_dir, "taxi_trips"), ts_type="int"
        ).collect()


def test_long_rows_and_malformed_ranges_are_stored(spark, odd_dir, database):
    ranges_df = read_table(spark, odd_dir, "sheets")
    rows_df = read_table(spark, odd_dir, "sheet_rows")
    sheets.load_cells(rows_df, database)
    sheets.load_ranges(ranges_df, rows_df, database)
    long_rows_df = database.read(f"{sheets.CELLS}_too_long").select(
        "sheet_id", "row_no"
    )
    assert_same_rows(
        long_rows_df, [*((sheet, 5) for sheet in (*range(1, 11), 99)), (98, 7)]
    )
    assert_same_rows(
        database.read(sheets.MALFORMED_RANGES).select("sheet_id"),
        [(5,), (6,), (7,), (8,)],
    )
    long_range_rows_df = database.read(f"{sheets.RANGE_ROWS}_too_long")
    assert_same_rows(
        long_range_rows_df.filter("sheet_id = 3").select("row_no"), [(5,), (6,)]
    )


def test_runs_are_queryable_with_sql(spark, odd_dir):
    latest_run = experiments.latest_run(spark, odd_dir).first()
    assert (
        spark.sql(
            "SELECT * FROM als_unit_runs ORDER BY start_time DESC, run_id LIMIT 1"
        ).first()
        == latest_run
    )
    assert_same_rows(
        experiments.run_table(spark, odd_dir), spark.sql("SELECT * FROM flat_runs")
    )


def test_empty_replayed_and_null_key_batches_do_not_change_current_trips(
    spark, odd_dir, database
):
    trips = read_table(spark, odd_dir, "taxi_trips")
    null_key_df = trips.filter("trip_id IS NULL")
    store.upsert_trips(trips, database, 0)
    files_before = list_data_files(database, store.CURRENT_TRIPS.name)
    for batch_id, batch_df in enumerate([trips, trips.filter("false"), null_key_df]):
        assert_matches_sql(
            store.upsert_trips(batch_df, database, batch_id),
            odd_dir,
            taxi_sql.CURRENT_TRIPS,
        )
    assert list_data_files(database, store.CURRENT_TRIPS.name) == files_before
    assert_same_rows(
        database.read("trips_without_id"),
        [(*row, n) for row in null_key_df.collect() for n in (0, 2)],
    )
