"""Deterministic, seeded train/test splits."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from panewright.functions.columns import ColumnOrName, first_match, quoted

TRAIN_TEST = MappingProxyType({"train": 0.8, "test": 0.2})
SEED = 16

_DUPLICATES_PER_BLOCK = 10_000

log = logging.getLogger(__name__)


def uniform_draw(key: ColumnOrName, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a deterministic uniform value in ``[0, 1)``. All null keys get the same value."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def split(
    df: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = SEED,
    key: ColumnOrName | None = None,
) -> DataFrame:
    """Add a ``split`` column that assigns each row a name from ``weights``, with probability proportional to its weight.

    Rows with the same ``key`` get the same split, regardless of row order or changes to other rows. Without a key,
    each row is assigned independently by hashing its values and its index among its duplicates. In both cases the
    result is independent of partitioning.
    """
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(f"weights must not be negative, nor all zero: {dict(weights)}")
    if key is None:
        hashed_df = (
            _number_duplicates(df)
            .withColumn("_draw", uniform_draw(to_json(struct("*")), seed))
            .drop("_copy")
        )
    else:
        hashed_df = df.withColumn("_draw", uniform_draw(key, seed))
    upper_bounds = list(itertools.accumulate(weights.values()))
    conditions = {
        name: col("_draw") < bound / upper_bounds[-1]
        for name, bound in zip(weights, upper_bounds)
    }
    return hashed_df.withColumn("split", first_match(**conditions)).drop("_draw")


def report_split(df: DataFrame) -> dict[str, int]:
    """Log and return the row count of each split assigned by :func:`split`."""
    counts = dict(df.groupBy("split").count().collect())
    log.info("rows per split: %s", counts)
    return counts


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of identical rows.

    Duplicates are counted and then regenerated in blocks, which spreads large groups across tasks to avoid skew.
    """
    columns = [quoted(name) for name in df.columns]
    counts_df = df.groupBy(*columns).agg((count("*") - 1).alias("_last"))
    blocks_df = counts_df.withColumn(
        "_first", explode(sequence(lit(0), "_last", lit(_DUPLICATES_PER_BLOCK)))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indices = sequence(
        "_first", least("_last", col("_first") + _DUPLICATES_PER_BLOCK - 1)
    )
    return blocks_df.repartition(num_partitions, *columns, "_first").select(
        *columns, explode(indices).alias("_copy")
    )
