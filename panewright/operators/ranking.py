"""Latest-row, top-N and row numbering operators that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, spark_partition_id

from panewright.functions.columns import ColumnOrName
from panewright.storage.scratch import materialize


def latest_rows(
    df: DataFrame, time_col: str, tie_break: ColumnOrName, n: int = 1
) -> DataFrame:
    """Return the ``n`` most recent rows by ``time_col``, with nulls last and ties ordered by ``tie_break``."""
    return df.orderBy(desc_nulls_last(time_col), tie_break).limit(n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values. Nulls rank lowest.

    Filtering on the row number lets Spark keep only each task's top row per key before the shuffle.
    """
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_place"
    ).drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, with a one-based rank in ``rank_col``.

    For ``n`` up to 1000, each task shuffles only its local top ``n`` rows per key.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Assign zero-based row numbers within each non-null key, for groups of any size.

    Rows are range-partitioned. Each range is numbered independently and offset by the row count of preceding ranges.
    """
    ranges_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range"))
    counts_df = ranges_df.groupBy(*keys, "_range").count()
    offsets_df = counts_df.select(
        *keys, "_range", (cumulative_count - col("count")).alias("_offset")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    row_index = col("_offset") + local_row_number - 1
    return ranges_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, row_index.alias(output_col)
    )
