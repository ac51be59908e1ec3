"""Row-level transformations: time range filters, timestamp parsing and optimizer hints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from panewright.functions.clock import (
    TimestampLike,
    timestamp_ntz_literal,
    parse_datetime,
    to_utc,
    to_utc_ntz,
)
from panewright.functions.columns import quoted


def filter_time_range(
    df: DataFrame,
    time_col: str | None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Filter to rows where ``time_col`` is in ``[start, end)``, in UTC.

    A ``None`` bound is unbounded, and no filter is applied if ``time_col`` is ``None``. The bound literals match the
    column's type to allow predicate pushdown.
    """
    if time_col is None or (start is None and end is None):
        return df
    is_tz_aware = df.select(time_col).dtypes[0][1] == "timestamp"

    def to_literal(bound: TimestampLike) -> Column:
        return (
            lit(to_utc(bound).replace(tzinfo=timezone.utc))
            if is_tz_aware
            else timestamp_ntz_literal(bound)
        )

    start_condition = lit(True) if start is None else col(time_col) >= to_literal(start)
    end_condition = lit(True) if end is None else col(time_col) < to_literal(end)
    return df.filter(start_condition & end_condition)


def with_utc_ntz_timestamps(df: DataFrame) -> DataFrame:
    """Convert every timezone-aware ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    conversions = {
        name: to_utc_ntz(quoted(name))
        for name, data_type in df.dtypes
        if data_type == "timestamp"
    }
    return df.withColumns(conversions) if conversions else df


def parse_datetimes(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Parse string columns as datetimes using one pattern per column. Unparseable values become null."""
    return df.withColumns(
        {
            name: parse_datetime(quoted(name), pattern)
            for name, pattern in patterns.items()
        }
    )


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows, but prevent downstream filters from re-evaluating the expressions in ``df``.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a filter on parsed values
    reparses each row once per condition. Filters cannot be pushed through a generator, and this one supports codegen.
    It also blocks column pruning, so select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance sparse partitions, such as those holding rejected rows, to avoid writing a small file per task."""
    return df.hint("rebalance")
