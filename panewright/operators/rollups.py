"""Aggregates that support partial (map-side) aggregation, so no single task has to process an entire group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from panewright.functions.columns import ColumnOrName

ROW_COUNT = "row_count"
PERCENTILES = (50, 90, 99)

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
_HLL_SKETCH_BITS = 14
# 2^13 hashes: exact up to that many distinct values, with a standard error of 1.1% above that.
_THETA_SKETCH_BITS = 13


def totals(*columns: str) -> list[Column]:
    """Return ``row_count``, ``<column>_sum`` and ``<column>_count`` aggregates. Unlike means, these are additive."""
    aggregates = [count("*").alias(ROW_COUNT)]
    for column in columns:
        aggregates += [
            F.sum(column).alias(f"{column}_sum"),
            count(column).alias(f"{column}_count"),
        ]
    return aggregates


def mean_from_totals(column: str) -> Column:
    """Compute the mean of ``column`` from its :func:`totals`, or null if it had no non-null values."""
    return try_divide(f"{column}_sum", f"{column}_count")


def daily_rollup(
    df: DataFrame,
    day_col: ColumnOrName,
    means: Sequence[str],
    sums: Sequence[str],
    others: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per day, including null. Each mean or sum keeps the name of its source column."""
    return df.groupBy(day_col).agg(
        *(avg(n).alias(n) for n in means), *(F.sum(n).alias(n) for n in sums), *others
    )


def quantile_rollup(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact ``<column>_count`` and approximate quantiles like ``<column>_p50`` per group, in bounded memory."""
    quantiles = percentile_approx(
        column, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*keys)
        .agg(count(column).alias(f"{column}_count"), quantiles.alias("_quantiles"))
        .withColumns(
            {
                f"{column}_p{percent}": col("_quantiles")[i]
                for i, percent in enumerate(percents)
            }
        )
        .drop("_quantiles")
    )


def hll_sketch(column: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values. Hashing first supports any type and empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_SKETCH_BITS)


def theta_sketch(column: ColumnOrName) -> Column:
    """Build a theta sketch of non-null values for use with :func:`estimate_union_distinct`."""
    return theta_sketch_agg(
        when(isnotnull(column), xxhash64(column)), _THETA_SKETCH_BITS
    )


def estimate_union_distinct(sketch_col: ColumnOrName) -> Column:
    """Return an aggregate expression that unions theta sketches and estimates their distinct count.

    The union retains exactly the smallest hashes across all values, so the estimate depends only on the set of values,
    not on their frequency or order.
    """
    return theta_sketch_estimate(theta_union_agg(sketch_col, _THETA_SKETCH_BITS))
