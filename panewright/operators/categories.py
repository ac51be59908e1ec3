"""Index encoding for categorical string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnotnull, lit

from panewright.operators.joins import prepare_lookup
from panewright.operators.ranking import number_rows


def category_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and non-null ``category`` for all ``columns`` in one pass."""
    return (
        df.select(
            *columns, (col(weight_col) if weight_col else lit(1)).alias("_weight")
        )
        .unpivot("_weight", list(columns), "column_name", "category")
        .filter(isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(F.sum("_weight").alias("row_count"))
    )


def learn_category_index(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return :func:`category_counts` with a zero-based ``category_index`` per column.

    Categories are ordered by descending frequency, with ties broken by code point.
    """
    order_by = [desc("row_count"), asc("category")]
    indexed_df = number_rows(
        category_counts(df, columns, weight_col),
        ["column_name"],
        order_by,
        "category_index",
    )
    return indexed_df.withColumn("category_index", col("category_index").cast("int"))


class CategoryIndex:
    """The lookup ``table`` from :func:`learn_category_index`, materialized for repeated joins."""

    def __init__(self, table: DataFrame):
        self.table = prepare_lookup(table)

    def sizes(self) -> dict[str, int]:
        """Return the cardinality of each column that has at least one category."""
        return dict(self.table.groupBy("column_name").count().collect())

    def of(self, column: str) -> DataFrame:
        """Return the ``category`` to ``category_index`` mapping for ``column``."""
        return self.table.filter(col("column_name") == column).select(
            "category", "category_index"
        )

    def apply(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_index``, which is null for null and unseen categories. Supports streaming DataFrames."""
        for name in columns:
            df = df.join(self.of(name).toDF(name, f"{name}_index"), name, "left")
        return df
