"""Keyed aggregations over event-time windows.

Windows start at multiples of the slide interval and are end-exclusive. Each is identified by ``ts``, its end time in
Unix seconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    trunc,
    window,
)

from panewright.functions.clock import (
    Duration,
    TimestampLike,
    epoch_seconds,
    from_epoch_seconds,
    month_key,
    to_seconds,
)
from panewright.operators.projections import filter_time_range, with_utc_ntz_timestamps
from panewright.operators.rollups import totals

_WINDOWS_PER_BLOCK = 32


def sliding_features(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    length: Duration,
    slide: Duration,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute ``totals`` of ``value_cols`` per key over sliding windows of ``length`` that start every ``slide``.

    Events are pre-aggregated into non-overlapping panes, and only the panes are replicated to the windows that cover
    them. Each event is therefore processed once, and a hot key is reduced to one row per pane before any shuffle.

    Events are filtered to ``[start, end)``, so windows that span a boundary are partial. Events with a null timestamp
    are dropped, and empty windows produce no rows.
    """
    length_seconds = to_seconds(length)
    slide_seconds = to_seconds(slide)
    if slide_seconds > length_seconds:
        raise ValueError("the slide must not be longer than the window")
    pane_length = f"{math.gcd(length_seconds, slide_seconds)} seconds"
    panes = tumbling_features(df, keys, time_col, value_cols, pane_length, start, end)
    return (
        panes
        if length_seconds == slide_seconds
        else sum_panes(panes, keys, length, slide)
    )


def tumbling_features(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    length: Duration,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute ``totals`` of ``value_cols`` per key and tumbling window of ``length``, for events in ``[start, end)``."""
    return aggregate_panes(
        filter_time_range(df, time_col, start, end),
        keys,
        time_col,
        length,
        totals(*value_cols),
    )


def aggregate_panes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    length: Duration,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate over tumbling windows of ``length``, returning ``keys``, ``ts`` and ``aggregates``."""
    pane_end = window(time_col, f"{to_seconds(length)} seconds").end.alias("ts")
    return (
        with_utc_ntz_timestamps(df)
        .groupBy(*keys, pane_end)
        .agg(*aggregates)
        .withColumn("ts", epoch_seconds("ts"))
    )


def aggregate_windows(
    panes: DataFrame,
    keys: Sequence[str],
    length: Duration,
    slide: Duration,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate ``panes`` into sliding windows, returning ``keys``, ``ts`` and ``aggregates``.

    Panes are repartitioned by key and time block before being exploded into their windows, so the per-window rows are
    never shuffled. Panes near the end of a block are also replicated to the next block, where some of their windows end.
    """
    length_seconds = to_seconds(length)
    slide_seconds = to_seconds(slide)
    ts = col("ts")

    def block_index(seconds: Column) -> Column:
        return floor(seconds / (length_seconds * _WINDOWS_PER_BLOCK))

    blocks = sequence(block_index(ts), block_index(ts + length_seconds - 1))
    offsets = sequence(lit(0), lit(length_seconds - 1), lit(slide_seconds))
    seconds_to_end = pmod(length_seconds - ts, lit(slide_seconds)) + col("_offset")
    return (
        panes.withColumn("_block", explode(blocks))
        .repartition(*keys, "_block")
        .withColumn("_offset", explode(offsets))
        .filter(
            (seconds_to_end < length_seconds)
            & (block_index(ts + seconds_to_end) == col("_block"))
        )
        .withColumn("ts", ts + seconds_to_end)
        .groupBy(*keys, "_block", "ts")
        .agg(*aggregates)
        .drop("_block")
    )


def sum_panes(
    panes: DataFrame, keys: Sequence[str], length: Duration, slide: Duration
) -> DataFrame:
    """Sum every column of ``panes`` except ``keys`` and ``ts`` over sliding windows."""
    sums = [
        F.sum(name).alias(name) for name in panes.columns if name not in (*keys, "ts")
    ]
    return aggregate_windows(panes, keys, length, slide, sums)


def window_month() -> Column:
    """Return the month of the window end as ``yyyy_mm``, the partition column of the feature tables."""
    return month_key(from_epoch_seconds("ts")).alias("yyyy_mm")


def ends_in_months(months: Iterable[str]) -> Column:
    """Return a predicate that is true when :func:`window_month` is in ``months``.

    Spark pushes this filter down to every exploded pane row, so it compares dates to avoid the cost of formatting them.
    """
    month_starts = [lit(month).cast("date") for month in months]
    return trunc(from_epoch_seconds("ts").cast("date"), "month").isin(month_starts)
