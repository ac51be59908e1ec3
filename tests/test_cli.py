"""Smoke tests that run each CLI command from its command-line arguments."""

import pytest
from pyspark.sql.functions import timestamp_seconds

from panewright import cli
from panewright.functions.clock import epoch_seconds
from panewright.functions.logged import final_param
from panewright.ml.tracking import Experiment
from panewright.plans import bike
from panewright.plans.fire import als_jobs
from panewright.plans.fire.layout import LAYOUT
from panewright.plans.taxi.features import PICKUP
from panewright.sources.files import unpack_files
from panewright.sources.lines import unpack_to_temp_folder
from panewright.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def run(database):
    def run_command(command, **options):
        args = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        cli.main(
            [
                command,
                "--database",
                database.name,
                "--location",
                database.folder.uri,
                *args,
            ]
        )

    return run_command


@pytest.fixture(scope="module")
def sources(spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("sources")
    read_table(spark, odd_dir, "taxi_trips").write.parquet(f"{root}/trips")
    unpack_files(read_table(spark, odd_dir, "stored_files"), f"{root}/tree")
    return {
        "trips": f"{root}/trips",
        "tree": f"{root}/tree",
        "rentals": unpack_to_temp_folder(
            read_table(spark, odd_dir, "bike_csv_lines"), bike.LAYOUT.names
        ),
        "export": unpack_to_temp_folder(
            read_table(spark, odd_dir, "fire_csv_lines"), LAYOUT.names
        ),
    }


@pytest.mark.parametrize(
    ("command", "source", "options", "table"),
    [
        (
            "taxi-catch-up",
            "trips",
            {"side": "dropoff", "cutoff": "2016-02-01"},
            "trip_dropoff_features",
        ),
        ("taxi-upsert", "trips", {"batch_id": 1}, "current_trips"),
        ("taxi-stream", "trips", {"kind": "pickup"}, "trip_pickup_features"),
        ("bike-tables", "rentals", {}, "bike_sharing_daily"),
        ("bike-validate", "rentals", {}, "bike_sharing_quarantine"),
        ("fire-daily", "export", {}, "fire_calls_daily"),
        ("fire-validate", "export", {}, "fire_lines_rejected"),
        ("fire-upsert", "export", {"delivery": 1}, "fire_calls_current"),
        ("bike-stream", "rentals", {}, "bike_sharing_daily"),
        ("fire-stream", "export", {}, "fire_calls_streamed"),
        ("load-images", "tree", {}, "images"),
    ],
)
def test_command_populates_target_table(
    run, database, sources, command, source, options, table
):
    run(command, source=sources[source], **options)
    assert not database.read(table).isEmpty()


def test_features_and_backfill(run, database, sources):
    run(
        "taxi-features",
        source=sources["trips"],
        start="2016-01-01",
        end="2016-03-01",
        ts_type="int",
    )
    run(
        "taxi-backfill",
        source=sources["trips"],
        side="pickup",
        month="2016-02",
        where="pickup_zip = 4",
    )
    zips_df = (
        database.read("trip_pickup_features")
        .filter("yyyy_mm = '2016-02'")
        .select("zip")
        .distinct()
    )
    assert [row.zip for row in zips_df.collect()] == [4]


def test_timezone_aware_timestamps_produce_same_features(
    spark, run, database, sources, tmp_path
):
    trips_df = spark.read.parquet(sources["trips"])
    tz_aware_columns = {
        name: timestamp_seconds(epoch_seconds(name))
        for name in (PICKUP.time_column, "loaded_at")
    }
    trips_df.withColumns(tz_aware_columns).write.parquet(f"{tmp_path}/zoned")
    run("taxi-catch-up", source=f"{tmp_path}/zoned", side="pickup", cutoff="2016-02-01")
    run("taxi-catch-up", source=f"{tmp_path}/zoned", side="pickup")
    assert_same_rows(
        database.read(PICKUP.table.name).select(*PICKUP.output),
        PICKUP.compute(trips_df),
    )


def test_train_show_and_score(run, database, sources, odd_dir, capsys):
    run("als-train", source=sources["export"], run_name="nightly", seed=3)
    run("latest-run")
    assert "nightly" in capsys.readouterr().out
    model_path = (
        Experiment(database, als_jobs.EXPERIMENT)
        .latest_run()
        .select(final_param("model_path"))
        .first()[0]
    )
    run("als-score", source=f"{odd_dir}/fire_calls.parquet", model_path=model_path)
    assert not database.read(als_jobs.PREDICTIONS).filter("status = 'scored'").isEmpty()


def test_load_sheets(run, database, odd_dir):
    run(
        "load-sheets",
        requests=f"{odd_dir}/sheets.parquet",
        source=f"{odd_dir}/sheet_rows.parquet",
    )
    assert not database.read("sheet_range_rows").isEmpty()


def test_read_only_commands_print_results(sources, odd_dir, capsys):
    cli.main(["list-files", "--root", sources["tree"], "--view", "sizes"])
    cli.main(["preview-images", "--pattern", f"{sources['tree']}/*.png"])
    cli.main(
        ["show-sheet", "--source", f"{odd_dir}/sheet_rows.parquet", "--sheet-id", "1"]
    )
    cli.main(["csv-types", "--source", sources["rentals"]])
    cli.main(["query", "--name", "taxi.trip_daily_rollup", "--tables", odd_dir])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "store/exports/1",
            "top.png",
            "LOCATION",
            "windspeed",
            "total_fare",
        )
    )
