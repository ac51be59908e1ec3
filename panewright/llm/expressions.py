"""Building blocks for operators that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    col,
    count,
    lit,
    row_number,
    transform,
)

from panewright.functions.columns import ColumnOrName
from panewright.llm.records import WHITE_SPACE, column, unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often ``body`` uses it, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def trim_whitespace(text: ColumnOrName) -> Column:
    """``text`` without the ASCII white space at its ends."""
    return btrim(text, lit(WHITE_SPACE))


def number_rows_by_part(
    rows: DataFrame, group: str, part: str, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number the rows of each ``group`` from 0, by ``part`` and then by ``order_by``. No task sorts more than a part.

    The offsets of the parts are broadcast, so the caller must bound the number of groups and parts. Neither is null.
    """
    offset = unique_column_name(rows, "offset")
    sizes = rows.groupBy(group, part).agg(count("*").alias(offset))
    offsets = sizes.withColumn(
        offset,
        F.sum(offset).over(Window.partitionBy(group).orderBy(part)) - col(offset),
    )
    within_part = row_number().over(Window.partitionBy(group, part).orderBy(*order_by))
    joined = rows.join(broadcast(offsets), [group, part]).select(
        *map(column, rows.columns), offset
    )
    return joined.withColumn(name, col(offset) + within_part - 1).drop(offset)
