"""Data quality checks on the trips that feed the feature tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from panewright.functions.clock import TimestampLike, timestamp_ntz_literal
from panewright.operators.profiling import key_violations
from panewright.operators.rollups import ROW_COUNT
from panewright.plans.taxi.features import GROUPS, FeatureGroup


def reconcile_feature_inputs(
    trips: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Reconcile used and excluded input trip counts with the output row and trip counts of each feature table."""
    inputs = trips.agg(
        array(*(_input_counts(group, start, end) for group in GROUPS)).alias("counts")
    )
    outputs = [
        group.totals(trips, start, end).agg(
            lit(group.table.name).alias("feature_table"),
            count("*").alias("feature_rows"),
            zeroifnull(F.sum(ROW_COUNT)).alias("counted_trips"),
        )
        for group in GROUPS
    ]
    return inputs.select(inline("counts")).join(
        reduce(DataFrame.unionByName, outputs), "feature_table"
    )


def find_daily_key_violations(trips: DataFrame) -> DataFrame:
    """Find the null and duplicate trip IDs that would block the merge of each daily batch."""
    batches = trips.withColumn("load_date", col("loaded_at").cast("date")).drop(
        "loaded_at"
    )
    return key_violations(batches, ["load_date", "trip_id"])


def _input_counts(
    group: FeatureGroup, start: TimestampLike, end: TimestampLike
) -> Column:
    event_time = col(group.time_column)
    in_range = (event_time >= timestamp_ntz_literal(start)) & (
        event_time < timestamp_ntz_literal(end)
    )
    return struct(
        lit(group.table.name).alias("feature_table"),
        count("*").alias("input_rows"),
        count_if(event_time.isNull()).alias("null_time_rows"),
        count_if(~in_range).alias("out_of_range_rows"),
        count_if(in_range & isnull(group.zip_column)).alias("null_zip_rows"),
        count_if(in_range & isnotnull(group.zip_column)).alias("used_rows"),
    )
