"""Bike rental pipeline: CSV ingestion into hourly and daily tables, data quality checks and a demand model."""

from __future__ import annotations

import logging
import sys

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    year,
)

from panewright.functions.clock import TimestampLike
from panewright.functions.columns import any_of, first_match
from panewright.ml.evaluation import regression_errors
from panewright.ml.model import LABEL, Features
from panewright.ml.tracking import Experiment
from panewright.ml.training import training_set
from panewright.operators.joins import lookup_join
from panewright.operators.profiling import infer_types
from panewright.operators.projections import (
    block_filter_pushdown,
    filter_time_range,
    compact_partitions,
)
from panewright.operators.rollups import daily_rollup, mean_from_totals, totals
from panewright.operators.splits import SEED
from panewright.plans.chain import Dataset, refresh
from panewright.sources.csv import CsvLayout
from panewright.sources.lines import parse_lines, read_with_extra_fields
from panewright.storage.database import BatchTable, Database
from panewright.storage.keyed_table import TableSpec
from panewright.storage.ledger import IncrementalJob
from panewright.storage.running_totals import CATCH_UP_WRITER, RunningTotals
from panewright.storage.scratch import staging

# Schema of the rental CSV files, in column order.
LAYOUT = CsvLayout(
    {
        "instant": "int",
        "area": "int",
        "dteday": "date",
        "season": "int",
        "yr": "int",
        "mnth": "int",
        "hr": "int",
        "holiday": "int",
        "weekday": "int",
        "workingday": "int",
        "weathersit": "int",
        "temp": "double",
        "atemp": "double",
        "hum": "double",
        "windspeed": "double",
        "casual": "int",
        "registered": "int",
        "cnt": "int",
    }
)
WEATHER = ("temp", "atemp", "hum", "windspeed")
HOURLY_COLUMNS = (*LAYOUT.names, "atempx2")
DAILY_COLUMNS = ("dteday", *WEATHER, "cnt")
DEMAND_FEATURES = Features(numeric=("hr", "workingday", "weathersit", *WEATHER))

HOURLY_TABLE = "bike_sharing_hourly"
DAILY_TABLE = "bike_sharing_daily"
QUARANTINE_TABLE = "bike_sharing_quarantine"

CHAIN = "bike_sharing"
_HOURLY_COMMENT = "Bike rentals and weather per area and hour"
_DAILY_COMMENT = "Total bike rentals and mean weather per day"

log = logging.getLogger(__name__)


def read_rentals(spark: SparkSession, path: str) -> DataFrame:
    """Read rental files with schema inference.

    Extra trailing columns in any file use their inferred type. Known columns keep their declared type even if the
    values no longer match it; the schema drift is logged and values that cannot be cast become null.
    """
    raw_df = read_with_extra_fields(spark, path, LAYOUT.names)
    inferred = infer_types(raw_df)
    if drift := {
        name: inferred[name]
        for name, declared in LAYOUT.types.items()
        if inferred[name] != declared
    }:
        log.warning(
            "the values in %s suggest other types than the tables promise: %s",
            path,
            drift,
        )
    return CsvLayout(inferred | dict(LAYOUT.types)).typed(raw_df)


def to_hourly(rentals: DataFrame) -> DataFrame:
    """Build the hourly rows by adding ``atempx2``, twice the apparent temperature, to the rentals."""
    return rentals.withColumn("atempx2", 2 * col("atemp"))


def to_daily(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly rows into daily weather averages and rental totals."""
    return daily_rollup(hourly, "dteday", means=WEATHER, sums=["cnt"])


def chain_datasets(rentals: DataFrame) -> list[Dataset]:
    """Return the dataset definitions for the hourly and daily tables."""
    return [
        Dataset(HOURLY_TABLE, _HOURLY_COMMENT, lambda: to_hourly(rentals)),
        Dataset(DAILY_TABLE, _DAILY_COMMENT, to_daily, (HOURLY_TABLE,)),
    ]


def refresh_hourly(rentals: DataFrame, database: Database) -> DataFrame:
    """Overwrite only the hourly table and return it."""
    return refresh(database, CHAIN, chain_datasets(rentals)[:1])[HOURLY_TABLE]


def refresh_tables(
    rentals: DataFrame, database: Database, keep_history: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the hourly table, then rebuild the daily table from the stored hourly data."""
    return refresh(database, CHAIN, chain_datasets(rentals), keep_history)


def refresh_validated(lines: DataFrame, database: Database) -> dict[str, DataFrame]:
    """Refresh the tables from raw lines like :func:`refresh_tables`, quarantining invalid and duplicate lines.

    Valid lines are deduplicated by area and hour, keeping the latest arrival. The daily table includes counts of
    accepted, invalid and duplicate lines.
    """
    with staging(
        block_filter_pushdown(parse_lines(lines, LAYOUT)).withColumn(
            "fault", _validation_error()
        )
    ) as validated_df:
        flagged_df = _with_rejection_reasons(validated_df)
        accepted_df = flagged_df.filter(isnull("reason")).select(*LAYOUT.names)
        rejected_df = compact_partitions(
            flagged_df.filter(isnotnull("reason")).select(
                *lines.columns, "dteday", "reason"
            )
        )
        datasets = [
            Dataset(HOURLY_TABLE, _HOURLY_COMMENT, lambda: to_hourly(accepted_df)),
            Dataset(
                QUARANTINE_TABLE,
                "Rental lines that are invalid or repeated, with the reason",
                lambda: rejected_df,
            ),
            Dataset(
                DAILY_TABLE,
                _DAILY_COMMENT,
                _daily_with_line_counts,
                (HOURLY_TABLE, QUARANTINE_TABLE),
            ),
        ]
        return refresh(database, CHAIN, datasets)


class IncrementalTables:
    """Incrementally loaded hourly and daily tables for rentals with the schema of ``template_df``.

    Late-arriving rows update the aggregates for their day.
    """

    def __init__(self, template_df: DataFrame, database: Database, writer: str):
        spec = TableSpec(
            DAILY_TABLE, ("dteday",), "year", _DAILY_COMMENT, partition_follows_key=True
        )
        measures = {name: mean_from_totals(name) for name in WEATHER} | {
            "cnt": col("cnt_sum")
        }
        self.hourly = BatchTable(
            database,
            HOURLY_TABLE,
            to_hourly(template_df.select(*LAYOUT.names)).schema,
            _HOURLY_COMMENT,
        )
        self.daily = RunningTotals(
            database, spec, _daily_totals(template_df), measures, writer
        )

    def add(self, rentals: DataFrame, batch_id: int) -> None:
        """Append a batch to the hourly table and update the daily totals. Replaying a batch is idempotent."""
        stored_df = self.hourly.write(
            to_hourly(rentals.select(*LAYOUT.names)), batch_id
        )
        self.daily.add(_daily_totals(stored_df), batch_id)


class IncrementalRefresh(IncrementalJob):
    """Incremental job that updates both tables with the raw lines ingested since the last run."""

    def __init__(self, lines: DataFrame, database: Database):
        super().__init__(lines, "landed_at", database, CHAIN)
        self.tables = IncrementalTables(
            parse_lines(lines, LAYOUT), database, CATCH_UP_WRITER
        )

    def write(self, df: DataFrame, run: int) -> None:
        """Parse the new lines and add them to both tables."""
        self.tables.add(parse_lines(df, LAYOUT), run)


def find_hour_gaps(rentals: DataFrame) -> DataFrame:
    """Return each area and day that does not have exactly one row per hour, with its missing and duplicate hours."""
    valid_df = (
        block_filter_pushdown(rentals.select("area", "dteday", "hr"))
        .dropna()
        .filter("hr BETWEEN 0 AND 23")
    )
    hourly_counts = array(*(expr(f"count_if(hr = {hour})") for hour in range(24)))
    return (
        valid_df.groupBy("area", "dteday")
        .agg(count("*").alias("line_count"), hourly_counts.alias("lines"))
        .filter("exists(lines, n -> n != 1)")
        .selectExpr(
            "* EXCEPT (lines)",
            "filter(sequence(0, 23), hr -> lines[hr] = 0) AS missing_hours",
            "filter(sequence(0, 23), hr -> lines[hr] > 1) AS repeated_hours",
        )
    )


def run_demand_model(
    hourly: DataFrame,
    database: Database,
    train_until: TimestampLike,
    max_depth: int = 8,
) -> DataFrame:
    """Train an hourly demand model on days before ``train_until``, save predictions for the rest and log the run."""
    df = (
        hourly.dropna(subset=[*DEMAND_FEATURES.names, "dteday"])
        .filter("cnt >= 0")
        .withColumn(LABEL, col("cnt"))
    )
    # Clamp the weather values: numbers that overflow a double parse as infinity, which Spark ML estimators reject.
    df = df.withColumns(
        {
            n: expr(f"sign({n}) * least(abs({n}), {sys.float_info.max / 2!r}D)")
            for n in WEATHER
        }
    )
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, minWeightFractionPerNode=0.005, seed=SEED
    )
    with Experiment(database, "bike_demand").start_run("regression tree") as run:
        run.log_params({"train_until": train_until, "max_depth": max_depth})
        with training_set(
            filter_time_range(df, "dteday", end=train_until), DEMAND_FEATURES, None
        ) as train_set:
            model = train_set.fit(estimator)
        run.log_model(model)
        predictions = model.score(
            filter_time_range(df, "dteday", start=train_until)
        ).select(
            "instant",
            "area",
            "dteday",
            "hr",
            "cnt",
            col("prediction").alias("predicted_cnt"),
        )
        stored_df = database.materialize(
            "bike_demand_predictions",
            predictions,
            f"Predicted rentals from {train_until} on",
        )
        run.log_metrics(
            {
                "train_rows": train_set.row_count,
                **regression_errors(stored_df, "cnt", "predicted_cnt"),
            }
        )
    return stored_df


def _daily_totals(hourly: DataFrame) -> DataFrame:
    return (
        hourly.groupBy("dteday")
        .agg(*totals(*WEATHER, "cnt"))
        .withColumn("year", year("dteday"))
    )


def _validation_error() -> Column:
    return first_match(
        missing_key=any_of(isnull(name) for name in ("area", "dteday", "hr")),
        bad_count=isnull("cnt") | (col("cnt") < 0),
        weather_out_of_range=any_of(~col(name).between(0, 1) for name in WEATHER),
    )


def _with_rejection_reasons(validated_df: DataFrame) -> DataFrame:
    """Add each line's rejection ``reason``, if any. The lookup holds only duplicate keys, and no sort is needed."""
    key_cols = ["area", "dteday", "hr"]
    arrival_order = struct("landed_at", "file_name", "line_no")
    duplicate_keys = (
        validated_df.filter(isnull("fault"))
        .groupBy(*key_cols)
        .agg(F.max(arrival_order).alias("last_arrival"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    reason = coalesce("fault", when(arrival_order < col("last_arrival"), "repeated"))
    return lookup_join(validated_df, duplicate_keys, key_cols).withColumn(
        "reason", reason
    )


def _daily_with_line_counts(hourly: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Build the daily rollup with line counts. Quarantined lines have null measures, so they only affect the counts."""
    counts = [
        count_if(isnull("reason")).alias("kept_rows"),
        count_if(col("reason") != "repeated").alias("invalid_rows"),
        count_if(col("reason") == "repeated").alias("repeated_rows"),
    ]
    all_lines = hourly.unionByName(
        quarantine.select("dteday", "reason"), allowMissingColumns=True
    )
    return daily_rollup(all_lines, "dteday", means=WEATHER, sums=["cnt"], others=counts)
