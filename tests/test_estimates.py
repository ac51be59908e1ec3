"""Tests that approximate results stay within their error bounds when compared with exact results."""

import math
from collections import defaultdict

import pytest

from panewright.plans.fire.layout import LAYOUT
from panewright.plans.taxi.series import estimate_distinct_pickups
from panewright.queries import als, taxi
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_valid_quantiles(result_df, data_dir, groups_sql):
    values_by_group = {
        (key, ts): values for key, ts, values in run_sql(data_dir, groups_sql)[1]
    }
    rows = result_df.collect()
    assert len(rows) == len(values_by_group)
    for key, ts, count, *quantiles in rows:
        values = values_by_group[key, ts]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * count
            )


def test_fare_quantiles(spark, data_dir):
    groups_sql = """
        SELECT pickup_zip, epoch(tpep_pickup_datetime::date + 1)::bigint, list(fare_amount) FROM taxi_trips
        WHERE pickup_zip IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND isfinite(fare_amount) GROUP BY ALL"""
    assert_valid_quantiles(
        taxi.fare_quantile_features(spark, data_dir), data_dir, groups_sql
    )


def test_distinct_trips(spark, data_dir):
    exact_counts_sql = """
        SELECT pickup_zip, ts, count(*), count(DISTINCT trip_id), count(DISTINCT dropoff_zip)
        FROM (SELECT *, epoch(tpep_pickup_datetime::date)::bigint + 86400 * unnest(range(1, 8)) AS ts FROM taxi_trips)
        WHERE pickup_zip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(taxi.distinct_trip_features(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, run_sql(data_dir, exact_counts_sql)[1], strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def assert_split_ratio(splits):
    assert set(splits) <= {"train", "test"}
    assert len(splits) < 100 or abs(
        splits.count("train") - 0.8 * len(splits)
    ) <= 2 * math.sqrt(len(splits))


def assert_split_ratio_per_decile(splits):
    assert_split_ratio(splits)
    for decile in range(10):
        assert_split_ratio(
            splits[len(splits) * decile // 10 : len(splits) * (decile + 1) // 10]
        )


def test_random_split(spark, data_dir):
    rows = sorted(als.random_split(spark, data_dir).collect())
    unit_types = dict(
        run_sql(data_dir, "SELECT record_id, unit_type FROM fire_calls ORDER BY 1")[1]
    )
    assert [row.record_id for row in rows] == list(unit_types)
    assert_split_ratio_per_decile([row.split for row in rows])
    splits_by_unit_type = defaultdict(list)
    for row in rows:
        splits_by_unit_type[unit_types[row.record_id]].append(row.split)
    for splits in splits_by_unit_type.values():
        assert_split_ratio(splits)


def test_keyed_split(spark, data_dir):
    rows = als.keyed_split(spark, data_dir).collect()
    _, calls = run_sql(
        data_dir, "SELECT record_id, call_number FROM fire_calls ORDER BY 1"
    )
    assert sorted(row[:2] for row in rows) == calls
    split_by_key = {row.call_number: row.split for row in rows}
    assert all(row.split == split_by_key[row.call_number] for row in rows)
    assert_split_ratio_per_decile(
        [split_by_key[key] for key in sorted(split_by_key.keys() - {None})]
    )


def test_distinct_trip_estimates_ignore_duplicates_and_partitioning(spark):
    """The number of trips per zip is several times the sketch capacity."""
    pickup_expr = "TIMESTAMP_NTZ '2016-01-01' + make_dt_interval(int(id % 9)) AS tpep_pickup_datetime"
    trips_df = spark.range(300_000).selectExpr(
        "id AS trip_id", pickup_expr, "id % 2 AS pickup_zip", "id % 9000 AS dropoff_zip"
    )
    estimates = estimate_distinct_pickups(trips_df).collect()
    assert all(
        row.distinct_trips == pytest.approx(row.row_count, rel=0.05)
        for row in estimates
    )
    for duplicated_df in (
        trips_df.union(trips_df),
        trips_df.union(trips_df.filter("trip_id % 3 = 0")).repartition(37),
    ):
        assert_same_rows(
            estimate_distinct_pickups(duplicated_df).drop("row_count"),
            [row[:2] + row[3:] for row in estimates],
        )
