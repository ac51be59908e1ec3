"""Additional time series per zip. Each pre-aggregates the trips to one row per zip and pane."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from panewright.functions.clock import (
    NEW_YORK,
    Duration,
    TimestampLike,
    timestamp_ntz_literal,
    floor_seconds,
    from_epoch_seconds,
    is_weekend_day,
    local_date,
    to_seconds,
    to_utc,
)
from panewright.functions.columns import is_finite
from panewright.operators.rollups import (
    ROW_COUNT,
    estimate_union_distinct,
    quantile_rollup,
    theta_sketch,
    totals,
)
from panewright.operators.windows import (
    aggregate_panes,
    aggregate_windows,
    tumbling_features,
    window_month,
)
from panewright.plans.taxi.features import DROPOFF, FARE, PICKUP, PICKUP_TIME

_HOUR = to_seconds("1 hour")
_DAY = to_seconds("1 day")


def compute_zero_filled_dropoffs(
    trips: DataFrame, start: TimestampLike, end: TimestampLike, ts_type: str = "bigint"
) -> DataFrame:
    """Compute zero-filled half-hourly drop-off features over ``[start, end)`` for zips with a drop-off in that range."""
    if to_utc(start) >= to_utc(end):
        raise ValueError("the start must come before the end")
    step = to_seconds(DROPOFF.length)
    first_start, last_start = (
        floor_seconds(timestamp_ntz_literal(bound), DROPOFF.length)
        for bound in (start, end)
    )
    counts = DROPOFF.totals(trips, start, end).select("zip", "ts", ROW_COUNT)
    zero_counts = (
        counts.select("zip")
        .distinct()
        .withColumn("opens", explode(sequence(first_start, last_start, lit(step))))
        .filter(from_epoch_seconds("opens") < timestamp_ntz_literal(end))
        .select("zip", (col("opens") + step).alias("ts"), lit(0).alias(ROW_COUNT))
    )
    filled = (
        counts.unionByName(zero_counts)
        .groupBy("zip", "ts")
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
    )
    return DROPOFF.from_totals(filled.select("*", window_month()), ts_type)


def compute_trailing_pickups(
    trips: DataFrame, lookback_hours: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute each zip's trailing pickup count and mean fare every hour, with one column pair per lookback window."""
    panes = tumbling_features(
        PICKUP.located(trips), ["zip"], PICKUP_TIME, [FARE], "1 hour"
    )
    panes = panes.withColumn("pane_end", col("ts"))
    counts, means = [], []
    for hours in lookback_hours:
        in_window = col("ts") - col("pane_end") < hours * _HOUR
        trip_count, fare_sum, fare_count = (
            F.sum(when(in_window, col(name)))
            for name in (ROW_COUNT, f"{FARE}_sum", f"{FARE}_count")
        )
        counts.append(zeroifnull(trip_count).cast("int").alias(f"count_trips_{hours}h"))
        means.append(
            try_divide(fare_sum, fare_count).cast("float").alias(f"mean_fare_{hours}h")
        )
    return aggregate_windows(
        panes, ["zip"], f"{max(lookback_hours)} hours", "1 hour", [*counts, *means]
    )


def aggregate_trips_by_local_day(
    trips: DataFrame, time_zone: str = NEW_YORK
) -> DataFrame:
    """Aggregate trip counts, fares and distances by pickup zip (including null) and calendar day in ``time_zone``."""
    return (
        trips.filter(isnotnull(PICKUP_TIME))
        .withColumn("local_date", local_date(PICKUP_TIME, time_zone))
        .groupBy("pickup_zip", "local_date")
        .agg(
            is_weekend_day("local_date").alias("is_weekend"),
            count("*").alias("trip_count"),
            avg(FARE).alias("mean_fare"),
            avg("trip_distance").alias("mean_distance"),
            F.sum(FARE).alias("total_fare"),
        )
    )


def compute_daily_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of finite fares per pickup zip and UTC day; ``ts`` is the day's end."""
    fares = PICKUP.located(trips).filter(isnotnull(PICKUP_TIME) & is_finite(FARE))
    day_end = floor_seconds(PICKUP_TIME, "1 day") + _DAY
    return quantile_rollup(
        fares.select("zip", day_end.alias("ts"), col(FARE).alias("fare")),
        ["zip", "ts"],
        "fare",
    )


def estimate_distinct_pickups(
    trips: DataFrame, length: Duration = "7 days"
) -> DataFrame:
    """Count rows and estimate distinct trips and destinations per pickup zip in trailing windows ending at midnight.

    Each trip is added to a single day's sketch, and the daily sketches are merged per window.
    """
    if to_seconds(length) % _DAY:
        raise ValueError("the length must be a number of whole days")
    distinct_cols = {
        "distinct_trips": "trip_id",
        "distinct_destinations": "dropoff_zip",
    }
    sketches = [
        theta_sketch(column).alias(name) for name, column in distinct_cols.items()
    ]
    daily_panes = aggregate_panes(
        PICKUP.located(trips), ["zip"], PICKUP_TIME, "1 day", [*totals(), *sketches]
    )
    estimates = [estimate_union_distinct(name).alias(name) for name in distinct_cols]
    return aggregate_windows(
        daily_panes,
        ["zip"],
        length,
        "1 day",
        [F.sum(ROW_COUNT).alias(ROW_COUNT), *estimates],
    )
