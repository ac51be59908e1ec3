"""Test helpers for building DataFrames, comparing results, and inspecting query plans and data files."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panewright.sources.tables import from_records
from panewright.storage.database import Database


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    columns = StructType.fromDDL(ddl).names
    return from_records(spark, [dict(zip(columns, row)) for row in rows], ddl)


def reopen_database(database: Database) -> Database:
    """Simulate a restart without a metastore: drop the catalog entries, keep the files, and reopen the database."""
    for table in (
        database.spark.sql(f"SHOW TABLES IN {database.name}")
        .filter("NOT isTemporary")
        .collect()
    ):
        database.spark.sql(f"DROP TABLE {database.qualified(table.tableName)}")
    return Database(database.spark, database.name, database.folder.uri)


def list_data_files(database: Database, folder: str = "") -> set[Path]:
    """Recursively list the Parquet files in a database folder. A rewritten file always gets a new name."""
    return set(
        Path(database.folder.uri.removeprefix("file:"), folder).rglob("*.parquet")
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_records(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Return the rows from :func:`run_sql` as dictionaries."""
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result, ignoring row order."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Floats are compared with a tolerance because they can vary with summation order.
    """
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    mismatches = [
        pair for pair in zip(left, right) if pair[0] != pair[1] and not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} and {len(right)} rows differ, first: {mismatches[0]}"
    assert len(left) == len(right)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After an action on ``df``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_read_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return its total input and shuffle write record counts."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    normalized_rows = [
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(normalized_rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    return repr([v for v in row if not isinstance(v, float)]), [
        f"{v:.4e}" for v in row if isinstance(v, float)
    ]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=3e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
