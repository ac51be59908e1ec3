"""Queries on ``bike_csv_lines``, which holds the raw lines of the hourly rental CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panewright.plans import bike
from panewright.sources.csv import read_csv
from panewright.sources.lines import unpack_to_temp_folder, parse_lines
from panewright.sources.tables import read_table
from panewright.storage.database import Database
from panewright.streaming.bike import start_bike_tables
from panewright.streaming.replay import batch_by_file_order, replay_csv_files


def hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rental files with schema inference into the hourly table, including its comment metadata."""
    folder = unpack_to_temp_folder(_read_lines(spark, data_dir), bike.LAYOUT.names)
    return bike.refresh_hourly(
        bike.read_rentals(spark, folder), _database(spark)
    ).select(*bike.HOURLY_COLUMNS)


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rental files into the hourly table and aggregate it into the daily table."""
    folder = unpack_to_temp_folder(_read_lines(spark, data_dir), bike.LAYOUT.names)
    return bike.refresh_tables(read_csv(spark, folder, bike.LAYOUT), _database(spark))[
        bike.DAILY_TABLE
    ]


def validated_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from valid, deduplicated rows, with daily counts of invalid and duplicate rows."""
    return bike.refresh_validated(_read_lines(spark, data_dir), _database(spark))[
        bike.DAILY_TABLE
    ]


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in two incremental runs, split at mid-October, and return the second run's changes per day."""
    job = bike.IncrementalRefresh(_read_lines(spark, data_dir), _database(spark))
    job.run("2022-10-15")
    return job.tables.daily.changes(job.run()).select(
        *bike.DAILY_COLUMNS, "change_type"
    )


def hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate hours for each area and date."""
    return bike.find_hour_gaps(parse_lines(_read_lines(spark, data_dir), bike.LAYOUT))


def demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hourly rentals from October onward with a model trained on earlier data."""
    database = _database(spark)
    hourly = bike.refresh_hourly(
        parse_lines(_read_lines(spark, data_dir), bike.LAYOUT).select(
            *bike.LAYOUT.names
        ),
        database,
    )
    return bike.run_demand_model(hourly, database, "2022-10-01")


def daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rental files through the streaming pipeline and return the daily table."""
    lines = _read_lines(spark, data_dir)
    database = _database(spark)
    replay_csv_files(
        lines,
        bike.LAYOUT,
        batch_by_file_order(lines),
        partial(start_bike_tables, database=database),
    )
    return database.read(bike.DAILY_TABLE).select(*bike.DAILY_COLUMNS)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_csv_lines")


def _database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "bike")
