"""Test operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, desc, when

from panewright.operators.hierarchy import find_roots
from panewright.operators.joins import as_of_join
from panewright.operators.profiling import infer_types
from panewright.operators.projections import filter_time_range
from panewright.operators.ranking import latest_rows, number_rows
from panewright.operators.splits import report_split, split
from panewright.operators.windows import (
    ends_in_months,
    sliding_features,
    tumbling_features,
    window_month,
)
from tests.support import assert_same_rows, create_df

EPOCH = datetime(1970, 1, 1)


@pytest.mark.parametrize(
    ("length", "slide"), [(3600, 900), (1800, 1800), (3000, 1200), (7, 3)]
)
def test_sliding_features(spark, length, slide):
    rng = random.Random(length)
    seconds = [rng.randrange(-3 * length, 3 * length) for _ in range(200)] + [
        0,
        slide,
        -slide,
    ]
    events = [
        (rng.choice(["a", "b", None]), second, rng.choice([1, 5, None]))
        for second in seconds
    ]
    windows = defaultdict(list)
    for key, second, value in events:
        for start in range(-20 * slide, 20 * slide, slide):
            if start <= second < start + length:
                windows[key, start + length].append(value)
    expected = [
        (
            *window,
            len(values),
            sum(filter(None, values)) or None,
            len(values) - values.count(None),
        )
        for window, values in windows.items()
    ]
    rows = [
        (key, EPOCH + timedelta(seconds=second), value) for key, second, value in events
    ] + [("a", None, 1)]
    df = create_df(spark, "key string, time timestamp_ntz, value int", rows)
    result = sliding_features(
        df, ["key"], "time", ["value"], f"{length} seconds", f"{slide} seconds"
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("year", [1, 1970, 2016, 9999])
def test_month_filter_matches_month_column(spark, year):
    seconds = [
        (dt - EPOCH) // timedelta(seconds=1)
        for dt in (datetime(year, 1, 1), datetime(year, 12, 31))
    ]
    window_ends = [
        second + offset for second in seconds for offset in (-1, 0, 86_399, 86_400)
    ]
    windows_df = create_df(spark, "ts bigint", zip([*window_ends, None])).select(
        "ts", window_month()
    )
    rows = windows_df.collect()
    for month in {row.yyyy_mm for row in rows} - {None}:
        assert_same_rows(
            windows_df.filter(ends_in_months([month])),
            [row for row in rows if row.yyyy_mm == month],
        )


def test_tz_aware_timestamps_are_filtered_and_windowed_as_instants(spark):
    instants = [datetime(2016, 1, 1, hour, tzinfo=timezone.utc) for hour in range(4)]
    df = create_df(spark, "time timestamp", [(instant,) for instant in instants])
    result = tumbling_features(
        df, [], "time", [], "30 minutes", "2016-01-01 01:00", "2016-01-01 03:00"
    )
    assert_same_rows(
        result, [(int(instant.timestamp()) + 1800, 1) for instant in instants[1:3]]
    )


@pytest.mark.parametrize(
    ("column", "start", "end", "days"),
    [
        ("time", "2016-01-02", "2016-01-03", [2]),
        ("time", "2016-01-02", None, [2, 3]),
        ("time", None, datetime(2016, 1, 2), [1]),
        ("time", None, None, [1, 2, 3, None]),
        (None, "2016-01-02", "2016-01-03", [1, 2, 3, None]),
    ],
)
def test_time_range_is_half_open(spark, column, start, end, days):
    df = create_df(
        spark,
        "time timestamp_ntz",
        [*((datetime(2016, 1, day),) for day in (1, 2, 3)), (None,)],
    )
    assert [
        row.time and row.time.day
        for row in filter_time_range(df, column, start, end).collect()
    ] == days


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_as_of_join(spark, block):
    rng = random.Random(block)
    history = {
        (rng.choice("ab"), rng.randrange(-60, 60)): rng.choice([1, 2, 3, None])
        for _ in range(20)
    }
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-70, 99)]))
        for _ in range(300)
    ]
    expected = []
    for key, time in rows:
        candidate_times = [
            ts
            for history_key, ts in history
            if history_key == key and time is not None and ts <= time
        ]
        expected.append(
            (key, time, history[key, max(candidate_times)] if candidate_times else None)
        )
    history_df = create_df(
        spark,
        "key string, time int, value int",
        [(*key, value) for key, value in history.items()],
    )
    result = as_of_join(
        create_df(spark, "key string, time int", rows),
        history_df,
        ["key"],
        "time",
        block,
    )
    assert_same_rows(result, expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 2500, "hot").otherwise("cold")
    )
    expected = [
        (n, "hot", 2499 - n) if n < 2500 else (n, "cold", 2999 - n) for n in range(3000)
    ]
    assert_same_rows(number_rows(df, ["key"], [desc("id")], "number"), expected)


def test_latest_rows_breaks_ties_and_sorts_nulls_last(spark):
    df = create_df(
        spark, "id string, time int", [("a", None), ("c", 2), ("b", 2), ("d", 1)]
    )
    assert [row.id for row in latest_rows(df, "time", "id", n=4).collect()] == [
        "b",
        "c",
        "d",
        "a",
    ]


def test_find_roots_on_random_graph(spark):
    rng = random.Random(3)
    parents = {
        node: rng.choice([None, 999, *[node - 1] * 30, *[rng.randrange(400)] * 4])
        for node in range(400)
    }
    parents |= {500: 501, 501: 502, 502: 500, 503: 500}
    expected = []
    for node in parents:
        root, depth = node, 0
        while parents[root] in parents and depth <= len(parents):
            root, depth = parents[root], depth + 1
        if depth <= len(parents):
            expected.append((node, root, depth))
    assert_same_rows(
        find_roots(
            create_df(spark, "node int, parent int", parents.items()), "node", "parent"
        ),
        expected,
    )


def test_keyed_split_depends_only_on_key_and_seed(spark):
    assignments = dict(split(spark.range(0, 2000, 1, 1), key="id").collect())
    subset_assignments = dict(
        split(spark.range(0, 2000, 3).repartition(7), key="id").collect()
    )
    assert subset_assignments.items() <= assignments.items()
    assert dict(split(spark.range(2000), seed=17, key="id").collect()) != assignments


@pytest.mark.parametrize("key", ["id", None])
def test_split_sizes_match_weights(spark, key):
    counts = report_split(
        split(spark.range(10_000), {"a": 6, "never": 0, "b": 3, "c": 1}, key=key)
    )
    assert counts == pytest.approx({"a": 6000, "b": 3000, "c": 1000}, abs=200)
    assert sum(counts.values()) == 10_000


def test_single_incompatible_value_widens_inferred_type(spark):
    columns = {
        "int": ["1", None, "-2"],
        "bigint": ["1", "2147483648", "3"],
        "double": ["1", "2147483648", "1e3"],
        "date": ["2022-01-01", None, None],
        "boolean": ["true", "FALSE", None],
        "string": ["1", "true", "2"],
    }
    df = create_df(
        spark, ", ".join(f"`{name}` string" for name in columns), zip(*columns.values())
    )
    assert infer_types(df) == {name: name for name in columns}


def test_split_assigns_duplicates_independently_and_is_stable_across_partitioning(
    spark,
):
    input_df = spark.range(50_000).selectExpr("id % 2 AS kind")
    first, second = (
        split(df).groupBy("kind", "split").count().collect()
        for df in (input_df, input_df.repartition(5))
    )
    assert_same_rows(first, second)
    assert [row["count"] for row in first if row.split == "test"] == pytest.approx(
        [5000, 5000], abs=250
    )
