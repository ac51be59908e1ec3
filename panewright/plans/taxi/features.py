"""Pickup and drop-off feature group definitions, shared by batch jobs, streaming jobs and models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, raise_error

from panewright.functions.clock import TimestampLike, from_epoch_seconds, is_weekend
from panewright.operators.rollups import ROW_COUNT, mean_from_totals
from panewright.operators.windows import sliding_features, window_month
from panewright.storage.keyed_table import TableSpec

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
FARE = "fare_amount"
TRIP_SCHEMA = (
    f"trip_id bigint, {PICKUP_TIME} timestamp_ntz, {DROPOFF_TIME} timestamp_ntz, trip_distance double, "
    f"{FARE} double, pickup_zip bigint, dropoff_zip bigint, loaded_at timestamp_ntz"
)

PICKUP_MEAN_FARE = "mean_fare_window_1h_pickup_zip"
PICKUP_COUNT = "count_trips_window_1h_pickup_zip"
PICKUP_MEAN_DISTANCE = "mean_distance_window_1h_pickup_zip"
DROPOFF_COUNT = "count_trips_window_30m_dropoff_zip"
DROPOFF_IS_WEEKEND = "dropoff_is_weekend"


@dataclass(frozen=True)
class FeatureGroup:
    """Features keyed by zip and time window. ``columns`` derives them from per-window aggregates of ``values``."""

    table: TableSpec
    zip_column: str
    time_column: str
    length: timedelta
    slide: timedelta
    values: tuple[str, ...]
    columns: Callable[[], dict[str, Column]]

    @property
    def output(self) -> tuple[str, ...]:
        """The output column names, in order."""
        return ("zip", "ts", "yyyy_mm", *self.columns())

    def compute(
        self,
        trips: DataFrame,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
        ts_type: str = "bigint",
    ) -> DataFrame:
        """Return one row per zip and window with a trip in ``[start, end)``. An ``int`` ``ts`` overflows in 2038."""
        return self.from_totals(self.totals(trips, start, end), ts_type)

    def located(self, trips: DataFrame) -> DataFrame:
        """Filter to trips where this group's zip column is not null and copy that column to ``zip``."""
        return trips.filter(isnotnull(self.zip_column)).withColumn(
            "zip", col(self.zip_column)
        )

    def totals(
        self,
        trips: DataFrame,
        start: TimestampLike | None = None,
        end: TimestampLike | None = None,
    ) -> DataFrame:
        """Aggregate the counts and sums used to derive the features, by ``zip``, ``ts`` and ``yyyy_mm``."""
        windows = sliding_features(
            self.located(trips),
            ["zip"],
            self.time_column,
            self.values,
            self.length,
            self.slide,
            start,
            end,
        )
        return windows.select("*", window_month())

    def from_totals(self, totals: DataFrame, ts_type: str = "bigint") -> DataFrame:
        """Derive feature rows from the output of :meth:`totals`."""
        features = [column.alias(name) for name, column in self.columns().items()]
        return totals.select("zip", _cast_window_end(ts_type), "yyyy_mm", *features)


def _cast_window_end(ts_type: str) -> Column:
    """Cast ``ts``, raising on overflow. Outside ANSI mode a plain cast would wrap around and produce a wrong key."""
    if ts_type == "bigint":
        # Overflow is impossible, and wrapping ts in a check would stop Spark from reusing the existing partitioning.
        return col("ts").cast(ts_type)
    overflow_error = raise_error(
        f"a window end does not fit a ts of type {ts_type}; narrow the dates or use bigint"
    )
    return coalesce(col("ts").try_cast(ts_type), overflow_error).alias("ts")


def _pickup_columns() -> dict[str, Column]:
    return {
        PICKUP_MEAN_FARE: mean_from_totals(FARE).cast("float"),
        PICKUP_COUNT: col(ROW_COUNT).cast("int"),
    }


def _distance_columns() -> dict[str, Column]:
    return {PICKUP_MEAN_DISTANCE: mean_from_totals("trip_distance").cast("float")}


def _dropoff_columns() -> dict[str, Column]:
    return {
        DROPOFF_COUNT: col(ROW_COUNT).cast("int"),
        DROPOFF_IS_WEEKEND: is_weekend(from_epoch_seconds("ts")),
    }


def _feature_table_spec(name: str, description: str) -> TableSpec:
    return TableSpec(
        name, ("zip", "ts"), "yyyy_mm", description, partition_follows_key=True
    )


PICKUP = FeatureGroup(
    table=_feature_table_spec("trip_pickup_features", "Taxi Fares. Pickup Features"),
    zip_column="pickup_zip",
    time_column=PICKUP_TIME,
    length=timedelta(hours=1),
    slide=timedelta(minutes=15),
    values=(FARE,),
    columns=_pickup_columns,
)
DROPOFF = FeatureGroup(
    table=_feature_table_spec("trip_dropoff_features", "Taxi Fares. Dropoff Features"),
    zip_column="dropoff_zip",
    time_column=DROPOFF_TIME,
    length=timedelta(minutes=30),
    slide=timedelta(minutes=30),
    values=(),
    columns=_dropoff_columns,
)
GROUPS = (PICKUP, DROPOFF)
# An additional feature that can be merged into the pickup table independently.
PICKUP_DISTANCE = replace(PICKUP, values=("trip_distance",), columns=_distance_columns)
