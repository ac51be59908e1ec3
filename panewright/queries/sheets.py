"""Queries on the spreadsheets in ``sheets`` and ``sheet_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewright.plans import sheets
from panewright.sources.tables import read_table
from panewright.storage.database import Database


def to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every cell of every sheet with its column header, padding short rows."""
    return sheets.load_cells(_read_sheet_rows(spark, data_dir), _database(spark))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested sheet can be loaded as a valid table."""
    return sheets.build_load_report(
        read_table(spark, data_dir, "sheets"), _read_sheet_rows(spark, data_dir)
    )


def range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows in each sheet's requested cell range."""
    return sheets.load_ranges(
        read_table(spark, data_dir, "sheets"),
        _read_sheet_rows(spark, data_dir),
        _database(spark),
    )


def people_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets that contain people records, matching columns by header name."""
    return sheets.load_people(_read_sheet_rows(spark, data_dir), _database(spark))


def status_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each sheet with its load status in cell AA1, outside the usual range, and report if that cell was free."""
    requested_sheets = read_table(spark, data_dir, "sheets")
    return sheets.write_back_status(
        requested_sheets, _read_sheet_rows(spark, data_dir), _database(spark), "AA1"
    )


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def _database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "sheets")
