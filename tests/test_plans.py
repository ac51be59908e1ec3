"""Test that the jobs' physical plans scale to large and skewed data."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from panewright.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from panewright.operators.ranking import max_row_per_key
from panewright.plans.fire.als_data import build_training_data
from panewright.plans.taxi.features import PICKUP, PICKUP_TIME
from panewright.plans.taxi.store import upsert_trips
from panewright.queries import bike, experiments, taxi
from panewright.sources.sheets import select_requested_range, tabulate_sheets
from panewright.sources.tables import read_table, repartition_if_needed
from panewright.storage.database import Database
from panewright.storage.keyed_table import KeyedTable, TableSpec
from panewright.streaming.corrections import CorrectedPickups
from tests.support import get_physical_plan, count_read_and_shuffled_rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def get_plan_operators(df) -> list[str]:
    """Return the physical operator names in execution order, assuming the plan has no branches."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def create_skewed_df(spark):
    """Create a DataFrame in which half of the rows have key 0."""
    return spark.range(0, 40_000, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(taxi.dropoff_features_since(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_dropoff_datetime", plan
    )
    assert (
        "ReadSchema: struct<tpep_dropoff_datetime:timestamp_ntz,dropoff_zip:bigint>"
        in plan
    )


def test_scan_pushes_down_date_filter_on_tz_aware_timestamps(spark, odd_dir, tmp_path):
    trips_df = read_table(spark, odd_dir, "taxi_trips")
    trips_df.withColumn(PICKUP_TIME, col(PICKUP_TIME).cast("timestamp")).write.parquet(
        f"{tmp_path}/zoned"
    )
    features_df = PICKUP.compute(
        spark.read.parquet(f"{tmp_path}/zoned"), start="2016-02-01"
    )
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({PICKUP_TIME}",
        get_physical_plan(features_df),
    )


def test_trips_are_aggregated_before_shuffle_and_explode(spark, sample_dir):
    operators = get_plan_operators(taxi.pickup_features_all_time(spark, sample_dir))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Generate")
    )
    assert "Expand" not in operators
    assert operators[::-1].index("Generate") < operators[::-1].index("Exchange")


def test_max_row_per_key_applies_group_limit_before_shuffle(spark):
    operators = get_plan_operators(
        max_row_per_key(create_skewed_df(spark), ["key"], ["id"])
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_latest_run_avoids_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        experiments.latest_run(spark, sample_dir)
    )


def test_filters_do_not_reparse_text(spark, sample_dir):
    assert get_physical_plan(bike.hour_gaps(spark, sample_dir)).count("from_csv(") == 1
    non_null_df = build_training_data(
        read_table(spark, sample_dir, "fire_calls")
    ).dropna()
    assert get_plan_operators(non_null_df).index("Generate") < get_plan_operators(
        non_null_df
    ).index("Filter")


def test_repartitions_only_when_table_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    for df in (
        spark.range(0),
        spark.range(0, 100, 1, 1),
        spark.range(10**6),
        spark.range(0, 10**6, 1, cores + 1),
    ):
        assert repartition_if_needed(df) is df
    assert repartition_if_needed(
        spark.range(0, 10**6, 1, 1), 100
    ).rdd.getNumPartitions() == (cores if cores > 2 else 1)


def test_lookup_broadcast_depends_on_in_memory_size(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "100000"})
    keys_df = spark.range(100).select(col("id").alias("key"))
    assert "BroadcastHashJoin" in get_plan_operators(
        lookup_join(create_skewed_df(spark), keys_df, ["key"])
    )
    compressible_df = keys_df.withColumn("text", repeat(lit("x"), 10_000))
    assert "BroadcastHashJoin" not in get_plan_operators(
        lookup_join(create_skewed_df(spark), compressible_df, ["key"])
    )


def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(SMALL_PARTITIONS_CONF | {BROADCAST_LIMIT_SETTING: "0"})
    lookup_df = spark.range(40_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = (
        lookup_join(create_skewed_df(spark), lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(joined) == 40_000 and all(row.value == -row.key for row in joined)
    assert len({row.task for row in joined if row.key == 0}) >= 4


def test_large_sheet_uses_two_skew_joins_when_broadcast_is_disabled(spark, configure):
    configure(
        SMALL_PARTITIONS_CONF
        | {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    sheet_rows_df = create_skewed_df(spark).selectExpr(
        "key AS sheet_id", "id + 1 AS row_no", "array(string(id)) AS cells"
    )
    requests_df = spark.range(40_000).selectExpr(
        "id AS sheet_id", "'A1:Z' AS read_range"
    )
    result = tabulate_sheets(select_requested_range(sheet_rows_df, requests_df)).rows
    assert len(result.collect()) == 19_999
    assert (
        len(
            re.findall(
                r"^\(\d+\) SortMergeJoin\(skew=true\)",
                get_physical_plan(result),
                re.MULTILINE,
            )
        )
        == 2
    )


def test_large_partition_is_written_by_multiple_tasks(spark, configure, database):
    configure(SMALL_PARTITIONS_CONF)
    df = spark.range(0, 40_000, 1, 8).withColumn("month", lit("2016-01"))
    table = KeyedTable(database, TableSpec("rows", ("id",), "month", ""), df.schema)
    table.merge(df)
    assert table.read().select("_metadata.file_path").distinct().count() >= 4


def create_versioned_table(spark, database, num_rows: int) -> KeyedTable:
    """Create a table with keys in ``range(num_rows)``, all at version 0 in a single month partition."""
    df = to_versioned_rows(spark.range(num_rows), 0)
    table = KeyedTable(database, TableSpec("rows", ("id",), "month", ""), df.schema)
    table.merge_versions(df, ["version"])
    return table


def to_versioned_rows(keys_df, version: int):
    return keys_df.select(
        "id", lit(version).alias("version"), lit("2016-01").alias("month")
    )


def test_merge_versions_scans_batch_once_for_key_range_and_once_in_full(
    spark, database
):
    table = create_versioned_table(spark, database, 1000)
    batch_df = to_versioned_rows(spark.range(100_000).filter("id % 100 = 0"), 1)
    rows_read, _ = count_read_and_shuffled_rows(
        spark, lambda: table.merge_versions(batch_df, ["version"])
    )
    assert rows_read // 100_000 == 2


def test_merge_with_few_matched_keys_shuffles_existing_rows_only_for_rewrite(
    spark, configure, database
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    table = create_versioned_table(spark, database, 200_000)
    batch_df = to_versioned_rows(spark.range(199_990, 240_000), 1)
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: table.merge_versions(batch_df, ["version"])
    )
    assert rows_shuffled == pytest.approx(200_000 + 2 * 40_000, rel=0.01)
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 199_990,
        1: 40_010,
    }


def generate_trips(spark, start_id: int, end_id: int, fare: float):
    """Generate trips with IDs in chronological order, about 10,000 per month."""
    time_expr = "TIMESTAMP_NTZ '2016-01-01' + make_dt_interval(0, 0, 0, id * 260)"
    time_columns = [
        f"{time_expr} AS {name}"
        for name in (PICKUP_TIME, "tpep_dropoff_datetime", "loaded_at")
    ]
    other_columns = [
        f"{fare}D AS fare_amount",
        "1D AS trip_distance",
        "id % 3 AS pickup_zip",
        "id % 3 AS dropoff_zip",
    ]
    return spark.range(start_id, end_id, 1, 2).selectExpr(
        "id AS trip_id", *time_columns, *other_columns
    )


def test_upsert_scans_batch_source_once(spark, database):
    batch_df = generate_trips(spark, 0, 100_000, 5.0).filter(
        "loaded_at < TIMESTAMP_NTZ '2016-01-02'"
    )
    for batch_id in range(2):
        rows_read, _ = count_read_and_shuffled_rows(
            spark, partial(upsert_trips, batch_df, database, batch_id)
        )
        assert rows_read // 100_000 == 1


def test_streaming_features_are_aggregated_and_validated_in_one_shuffle(
    spark, database
):
    batch_df = generate_trips(spark, 0, 5000, 5.0).withColumn(
        "pickup_zip", col("trip_id")
    )
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, partial(CorrectedPickups(batch_df, database).apply, batch_df, 0)
    )
    num_versions = 5000
    num_panes = 5000
    num_windows = 20_000
    assert database.read(PICKUP.table.name).count() == num_windows
    assert rows_shuffled == pytest.approx(
        2 * (num_versions + num_panes + num_windows), rel=0.01
    )


@pytest.mark.parametrize(
    "take_in",
    [
        upsert_trips,
        lambda batch_df, database, batch_id: CorrectedPickups(batch_df, database).apply(
            batch_df, batch_id
        ),
    ],
    ids=["upsert", "stream with corrections"],
)
def test_batch_cost_is_independent_of_history_size(
    spark, configure, record_property, take_in
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure_batch_cost(history_size: int) -> tuple[int, int]:
        database = Database.scratch(spark, "history")
        take_in(generate_trips(spark, -history_size, 0, 5.0), database, 0)
        return count_read_and_shuffled_rows(
            spark, lambda: take_in(generate_trips(spark, -500, 1500, 6.0), database, 1)
        )

    small_history_cost = measure_batch_cost(30_000)
    large_history_cost = measure_batch_cost(300_000)
    record_property("rows read and shuffled", (small_history_cost, large_history_cost))
    assert large_history_cost == pytest.approx(small_history_cost, rel=0.1)
