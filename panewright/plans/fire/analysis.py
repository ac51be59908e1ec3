"""Reports and features built from the stored call table, which keeps dates and times as strings."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    struct,
    try_divide,
)

from panewright.functions.clock import Duration, elapsed_seconds
from panewright.functions.columns import any_of
from panewright.functions.text import safe_int
from panewright.operators.projections import block_filter_pushdown
from panewright.operators.rollups import ROW_COUNT, quantile_rollup
from panewright.operators.windows import sliding_features, window_month
from panewright.plans.fire.layout import (
    DISPATCH_TIME,
    DATETIME_FORMATS,
    RECEIVED_TIME,
    STAGES,
    response_seconds,
    parse_timestamps,
)
from panewright.storage.database import Database
from panewright.storage.keyed_table import KeyedTable, TableSpec

STATION_LOAD = TableSpec(
    "station_load_features",
    ("station", "ts"),
    "yyyy_mm",
    "Workload and dispatch delay of each fire station",
    partition_follows_key=True,
)


def audit_time_fields(calls: DataFrame) -> DataFrame:
    """Return the null, parsed and unparseable counts and the min/max parsed value of each datetime column."""
    parsed = parse_timestamps(
        calls.select(*DATETIME_FORMATS, struct(*DATETIME_FORMATS).alias("text"))
    )
    audits = [
        expr(
            f"struct('{name}' AS column_name, count(*) - count(text.{name}) AS null_count, "
            f"count({name}) AS parsed_count, count(text.{name}) - count({name}) AS unreadable_count, "
            f"min({name}) AS earliest, max({name}) AS latest)"
        )
        for name in DATETIME_FORMATS
    ]
    return parsed.agg(array(*audits).alias("audits")).select(inline("audits"))


def compute_stage_durations(calls: DataFrame) -> DataFrame:
    """Compute the seconds between consecutive stages for each unit and flag out-of-order timestamps."""
    time_cols = [f"{stage}_dt_tm" for stage in STAGES]
    durations = [
        elapsed_seconds(f"{stage}_dt_tm", f"{prev_stage}_dt_tm").alias(
            f"to_{stage}_seconds"
        )
        for prev_stage, stage in pairwise(STAGES[:-1])
    ]
    is_out_of_order = any_of(
        col(time_cols[i]) < greatest(*time_cols[: i + 1])
        for i in range(1, len(time_cols))
    )
    return parse_timestamps(calls, *time_cols).select(
        "record_id",
        *durations,
        elapsed_seconds(time_cols[-1], time_cols[0]).alias("total_seconds"),
        is_out_of_order.eqNullSafe(True).alias("out_of_order"),
    )


def compute_delay_quantiles(calls: DataFrame) -> DataFrame:
    """Compute the approximate median and tail quantiles of dispatch delay per call type and priority."""
    keys = ["call_type", "final_priority"]
    delays = parse_timestamps(calls, RECEIVED_TIME, DISPATCH_TIME).select(
        *keys, response_seconds().alias("delay")
    )
    return quantile_rollup(delays, keys, "delay").filter("delay_count > 0")


def compute_station_load(
    calls: DataFrame, length: Duration = "1 hour", slide: Duration = "15 minutes"
) -> DataFrame:
    """Compute unit, distinct call and ALS unit counts and mean dispatch delay per station and sliding window.

    Windows are aggregated per call first, so a plain row count gives the distinct calls without collecting a set.
    """
    units = parse_timestamps(calls, RECEIVED_TIME, DISPATCH_TIME).select(
        safe_int("station_area").alias("station"),
        "call_number",
        RECEIVED_TIME,
        col("als_unit").eqNullSafe(True).cast("int").alias("als"),
        response_seconds().alias("delay"),
    )
    station_units = block_filter_pushdown(units).filter(isnotnull("station"))
    return (
        sliding_features(
            station_units,
            ["station", "call_number"],
            RECEIVED_TIME,
            ["als", "delay"],
            length,
            slide,
        )
        .groupBy("station", "ts")
        .agg(
            window_month(),
            F.sum(ROW_COUNT).cast("int").alias("unit_count"),
            count("call_number").cast("int").alias("call_count"),
            F.sum("als_sum").cast("int").alias("als_count"),
            try_divide(F.sum("delay_sum"), F.sum("delay_count"))
            .cast("float")
            .alias("mean_response_seconds"),
        )
    )


def merge_station_load(calls: DataFrame, database: Database) -> DataFrame:
    """Upsert the output of :func:`compute_station_load` into its feature table and return that table."""
    features = compute_station_load(calls)
    with database.exclusive(STATION_LOAD.name):
        table = KeyedTable(database, STATION_LOAD, features.schema)
        table.merge(features)
    return table.read().select(*features.columns)
