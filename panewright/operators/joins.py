"""Lookup and as-of joins for large tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    floor,
    isnotnull,
    isnull,
    last,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from panewright.functions.columns import all_not_null, quoted
from panewright.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.panewright.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 192 * 2**20
_BROADCAST_HEAP_FRACTION = 0.05
_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize ``lookup_df``, which must have one row per key, and add a join hint based on its size.

    If its uncompressed size is within the limit (``BROADCAST_LIMIT_SETTING``), it is broadcast to avoid shuffling the
    large table. Otherwise a sort-merge join is used. Materializing makes the lookup a plain shuffle input, which
    adaptive query execution requires to split a skewed key across tasks.
    """
    materialized_df = materialize(lookup_df)
    can_broadcast = _estimate_uncompressed_bytes(materialized_df) <= _broadcast_limit(
        lookup_df.sparkSession
    )
    return (
        broadcast(materialized_df) if can_broadcast else materialized_df.hint("merge")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys``; see :func:`prepare_lookup` for the join strategy."""
    return df.join(prepare_lookup(lookup_df), list(keys), how)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_size: int,
) -> DataFrame:
    """Join each row to the latest ``history_df`` row for its key at or before ``time_col``, with no lookback limit.

    ``time_col`` must be an integer column in both DataFrames, and ``history_df`` must have one row per key and time.
    Matching runs on the distinct keys and times of ``df``, partitioned into blocks of ``block_size`` time units. A task
    sorts one block of one key at a time, and only the last history row from earlier blocks is carried forward.
    """
    value_cols = [name for name in history_df.columns if name not in (*keys, time_col)]
    is_valid = all_not_null(*keys, time_col)
    block_id = floor(col(time_col) / block_size).alias("_block")
    versions_df = history_df.filter(is_valid).select(
        *keys, time_col, block_id, struct(*value_cols).alias("_values")
    )
    probe_df = df.filter(is_valid).select(*keys, time_col, block_id).distinct()
    timeline_df = materialize(
        versions_df.unionByName(probe_df, allowMissingColumns=True)
    )

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        timeline_df.groupBy(*keys, "_block")
        .agg(
            max_by("_values", when(isnotnull("_values"), col(time_col))).alias(
                "_closing"
            )
        )
        .select(
            *keys,
            "_block",
            last("_closing", ignorenulls=True)
            .over(prior_blocks_window)
            .alias("_values"),
        )
        .filter(isnotnull("_values"))
    )
    forward_fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(time_col), isnull("_values"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        timeline_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(
            "_found", last("_values", ignorenulls=True).over(forward_fill_window)
        )
        .filter(isnull("_values"))
        .select(*keys, time_col, "_found.*")
    )
    return lookup_join(df, matches_df, [*keys, time_col])


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. The default is capped by the driver heap, where broadcasts are built."""
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    default_limit = min(
        _DEFAULT_BROADCAST_LIMIT, int(max_heap_bytes * _BROADCAST_HEAP_FRACTION)
    )
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit)))


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in a hash table. File sizes are unreliable, as they can be 1000x smaller."""
    row_bytes_sql = str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    var_width_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    if var_width_cols:
        row_bytes_sql += (
            f" + octet_length(to_json(struct({', '.join(var_width_cols)})))"
        )
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
