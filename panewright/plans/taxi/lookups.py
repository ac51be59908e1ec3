"""Point-in-time feature lookups. A trip only joins windows that ended by its event time, which prevents leakage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panewright.concurrency import map_in_parallel
from panewright.functions.clock import epoch_seconds, floor_seconds, to_seconds
from panewright.operators.joins import as_of_join, prepare_lookup
from panewright.plans.taxi.features import FeatureGroup

_AS_OF_BUCKET_DURATION = "4 weeks"


def with_features(
    trips: DataFrame,
    features: Mapping[FeatureGroup, DataFrame],
    time_column: str | None = None,
) -> DataFrame:
    """Join each group's ``features`` from the latest window that ended at or before ``time_column``.

    ``time_column`` defaults to the group's own time column. The features are null if that window has no trips.
    """

    def build_lookup(group: FeatureGroup) -> DataFrame:
        return prepare_lookup(
            features[group].select(*_join_keys(group), *group.columns())
        )

    for group, lookup in zip(
        features, map_in_parallel(trips.sparkSession, build_lookup, features)
    ):
        keyed_trips = trips.withColumn(
            "_ts", floor_seconds(time_column or group.time_column, group.slide)
        )
        trips = keyed_trips.join(lookup, [group.zip_column, "_ts"], "left").select(
            *trips.columns, *group.columns()
        )
    return trips


def with_latest_features(
    trips: DataFrame, group: FeatureGroup, features: DataFrame
) -> DataFrame:
    """As-of join each trip to the latest ``features`` for its zip, adding ``feature_ts`` and ``age_seconds``."""
    history = features.select(
        *_join_keys(group), col("ts").alias("feature_ts"), *group.columns()
    )
    keyed_trips = trips.withColumn("_ts", floor_seconds(group.time_column, group.slide))
    age = epoch_seconds(group.time_column) - col("feature_ts")
    joined = as_of_join(
        keyed_trips,
        history,
        [group.zip_column],
        "_ts",
        to_seconds(_AS_OF_BUCKET_DURATION),
    )
    return joined.select(
        *trips.columns, "feature_ts", age.alias("age_seconds"), *group.columns()
    )


def _join_keys(group: FeatureGroup) -> list[Column]:
    return [col("zip").alias(group.zip_column), col("ts").alias("_ts")]
