"""Feature and label preparation for the model that predicts whether a unit provides advanced life support (ALS)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, isnull, lit, when

from panewright.functions.clock import TimestampLike, timestamp_ntz_literal, month_key
from panewright.functions.columns import all_not_null, first_match
from panewright.functions.text import safe_int
from panewright.ml.model import LABEL, Features
from panewright.operators.categories import CategoryIndex, learn_category_index
from panewright.operators.profiling import distribution_drift
from panewright.operators.projections import block_filter_pushdown
from panewright.plans.fire.layout import (
    DISPATCH_TIME,
    RECEIVED_TIME,
    response_seconds,
    parse_timestamps,
)
from panewright.storage.scratch import materialize

FEATURES = Features(
    categorical=("call_type", "unit_type"),
    numeric=("station_area", "final_priority", "response_seconds"),
)
# Source columns needed to derive the features and label.
INPUT_FIELDS = (
    *FEATURES.categorical,
    "station_area",
    "final_priority",
    RECEIVED_TIME,
    DISPATCH_TIME,
    "als_unit",
)


def build_training_data(calls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, the typed ``FEATURES`` and the ``label`` for each call. Accepts string timestamps."""
    if dict(calls.dtypes)[RECEIVED_TIME] == "string":
        calls = parse_timestamps(calls, RECEIVED_TIME, DISPATCH_TIME)
    derived_cols = {
        "station_area": safe_int("station_area"),
        "response_seconds": response_seconds(),
        LABEL: col("als_unit").cast("int"),
    }
    return block_filter_pushdown(
        calls.withColumns(derived_cols).select(
            *passthrough_cols, *FEATURES.names, LABEL
        )
    )


def is_training(train_until: TimestampLike) -> Column:
    """Return whether a call was received before ``train_until``, or null if its received time is null."""
    return (col(RECEIVED_TIME) < timestamp_ntz_literal(train_until)).alias(
        "is_training"
    )


def build_feature_vectors(calls: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Build a ``features`` vector for each call with no missing features, indexing categories on the training split."""
    df = materialize(
        build_training_data(calls, "record_id", RECEIVED_TIME).withColumn(
            "split", _time_split_label(train_until)
        )
    )
    category_index = learn_category_index(
        df.filter("split = 'train'"), FEATURES.categorical
    )
    encoded_cols = [FEATURES.encoded(name) for name in FEATURES.names]
    vector = array(*encoded_cols).cast("array<double>")
    indexed_df = CategoryIndex(category_index).apply(df, FEATURES.categorical)
    return indexed_df.filter(all_not_null(*encoded_cols)).select(
        "record_id", "split", vector.alias("features"), LABEL
    )


def count_skipped_rows(calls: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Count the calls that a model uses or skips in each time split, by skip reason."""
    validation_status = first_match(
        null_label=isnull(LABEL),
        null_category=~all_not_null(*FEATURES.categorical),
        bad_station=isnull("station_area"),
        null_priority=isnull("final_priority"),
        bad_time=isnull("response_seconds"),
        used=lit(True),
    )
    counts_df = materialize(
        build_training_data(calls, RECEIVED_TIME)
        .groupBy(
            _time_split_label(train_until).alias("split"),
            *FEATURES.categorical,
            validation_status.alias("fault"),
        )
        .count()
    )
    flagged_df = counts_df
    for name in FEATURES.categorical:
        train_categories = (
            counts_df.filter("split = 'train'")
            .select(name, lit(True).alias(f"{name}_seen"))
            .distinct()
        )
        flagged_df = flagged_df.join(train_categories, name, "left")
    is_unseen = ~all_not_null(*(f"{name}_seen" for name in FEATURES.categorical))
    outcome = when(
        is_unseen & ~col("fault").isin("null_label", "null_category"), "unseen_category"
    )
    return (
        flagged_df.groupBy("split", outcome.otherwise(col("fault")).alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy("split")),
        )
    )


def compute_feature_drift(new_calls: DataFrame, baseline_calls: DataFrame) -> DataFrame:
    """Compute monthly feature and label drift against the baseline. Response times are binned into whole minutes."""

    def bin_features(calls: DataFrame) -> DataFrame:
        df = build_training_data(calls, RECEIVED_TIME, "als_unit")
        binned_df = df.withColumn(
            "response_seconds", floor(col("response_seconds") / 60)
        )
        return binned_df.select(
            month_key(RECEIVED_TIME).alias("yyyy_mm"), *FEATURES.names, "als_unit"
        )

    return distribution_drift(
        bin_features(new_calls), bin_features(baseline_calls).drop("yyyy_mm"), "yyyy_mm"
    )


def _time_split_label(train_until: TimestampLike) -> Column:
    return first_match(
        undated=isnull(RECEIVED_TIME), train=is_training(train_until), test=lit(True)
    )
