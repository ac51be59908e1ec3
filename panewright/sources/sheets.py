"""Convert spreadsheet rows to tables and apply cell updates.

Spreadsheet services return ragged rows because they omit trailing empty cells. These rows are represented as a
DataFrame of ``sheet_id``, ``row_no`` and ``cells``. The first row of a sheet is its header, and shorter rows are
padded. Rows longer than the header have cells that map to no column, so they are returned separately.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    raise_error,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from panewright.functions.cells import (
    cell_at,
    pad_cells,
    parse_cell,
    parse_range,
    slice_used_cells,
)
from panewright.operators.joins import lookup_join
from panewright.operators.projections import block_filter_pushdown

DEFAULT_RANGE = "A1:Z"
DEFAULT_LAST_COLUMN = 26


class EmptySheetError(LookupError):
    """Raised when a sheet has neither a header nor data rows."""


class TabulationResult(NamedTuple):
    """Data rows, split into those that fit the header width and those that exceed it."""

    rows: DataFrame
    long_rows: DataFrame


def read_sheet(
    sheet_rows: DataFrame, sheet_id: int, read_range: str = DEFAULT_RANGE
) -> TabulationResult:
    """Read a range of one sheet as string columns named after its header; see :func:`tabulate_rows`."""
    bounds = (
        sheet_rows.sparkSession.range(1).select(parse_range(lit(read_range))).first()[0]
    )
    if bounds is None:
        raise ValueError(f"not a cell range: {read_range!r}")
    in_range = col("row_no").between(bounds.first_row, bounds.last_row)
    df = sheet_rows.filter((col("sheet_id") == sheet_id) & in_range)
    return tabulate_rows(
        df.withColumn(
            "cells", slice_used_cells("cells", bounds.first_column, bounds.last_column)
        )
    )


def tabulate_rows(
    df: DataFrame,
    order_col: str = "row_no",
    cells_col: str = "cells",
    strict: bool = False,
) -> TabulationResult:
    """Use the first row by ``order_col`` as the header and pad the remaining rows to its width.

    Empty input raises :class:`EmptySheetError`, and header-only input yields an empty table. With ``strict``, a row
    longer than the header raises :class:`ValueError`.
    """
    header_row = df.orderBy(order_col).select(order_col, cells_col).first()
    if header_row is None:
        raise EmptySheetError("the sheet has no rows")
    header = [name or "" for name in header_row[cells_col]]
    data_df = df.filter(col(order_col) > header_row[order_col])
    is_too_long = size(cells_col) > len(header)
    if strict and not data_df.filter(is_too_long).isEmpty():
        raise ValueError(f"some rows have more than the header's {len(header)} cells")
    columns = [
        cell_at(cells_col, index).alias(name) for index, name in enumerate(header)
    ]
    return TabulationResult(
        data_df.filter(~is_too_long).select(*columns), data_df.filter(is_too_long)
    )


def select_default_range(sheet_rows: DataFrame) -> DataFrame:
    """Return all rows, limited to columns A to Z."""
    return sheet_rows.select(
        "sheet_id",
        "row_no",
        slice_used_cells("cells", 1, DEFAULT_LAST_COLUMN).alias("cells"),
    )


def with_bounds(sheets: DataFrame) -> DataFrame:
    """Add the parsed ``read_range`` of each sheet as ``bounds``, which is null if the range is malformed."""
    return sheets.withColumn(
        "bounds", parse_range(coalesce("read_range", lit(DEFAULT_RANGE)))
    )


def select_requested_range(sheet_rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """The rows and cells within each sheet's own ``read_range``. Unlisted sheets and malformed ranges give none."""
    ranges = (
        with_bounds(sheets).filter(isnotnull("bounds")).select("sheet_id", "bounds.*")
    )
    cells = slice_used_cells("cells", col("first_column"), col("last_column"))
    df = lookup_join(sheet_rows, ranges, ["sheet_id"], "inner").filter(
        "row_no BETWEEN first_row AND last_row"
    )
    # Spark would not split skewed partitions in this join if downstream per-sheet steps could reuse its partitioning.
    return block_filter_pushdown(df.select("sheet_id", "row_no", cells.alias("cells")))


def find_headers(df: DataFrame) -> DataFrame:
    """Return each sheet's ``header``, its ``header_row`` number and the last non-empty row as ``last_used_row``."""
    return df.groupBy("sheet_id").agg(
        min_by("cells", "row_no").alias("header"),
        F.min("row_no").alias("header_row"),
        F.max(when(size("cells") > 0, col("row_no"))).alias("last_used_row"),
    )


def select_data_rows(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Join to ``headers`` and keep the rows below each header. Large sheets stay distributed across tasks."""
    return lookup_join(df, headers, ["sheet_id"], "inner").filter("row_no > header_row")


def tabulate_sheets(
    df: DataFrame, headers: DataFrame | None = None
) -> TabulationResult:
    """Add each sheet's ``header`` to its data rows and split them by whether they fit the header width."""
    data_df = select_data_rows(df, find_headers(df) if headers is None else headers)
    is_too_long = size("cells") > size("header")
    return TabulationResult(
        data_df.filter(~is_too_long),
        data_df.filter(is_too_long).select("sheet_id", "row_no", "header", "cells"),
    )


def write_cells(sheet_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` (``sheet_id``, a ``cell`` address such as ``B2``, and ``value``) and return all sheet rows.

    Short rows are padded up to the target cell, missing rows are inserted, and a null value clears the cell. A
    malformed address fails the job. If several updates target the same cell, the maximum value is written.
    """
    address_error = raise_error(format_string("not a cell address: %s", "cell"))
    row_updates = (
        updates.select(
            "sheet_id",
            coalesce(parse_cell("cell"), address_error).alias("place"),
            "value",
        )
        .groupBy("sheet_id", "place.row_no", "place.column_no")
        .agg(coalesce(F.max("value"), lit("")).alias("value"))
        .groupBy("sheet_id", "row_no")
        .agg(
            map_from_entries(collect_list(struct("column_no", "value"))).alias(
                "written"
            )
        )
    )
    padded_cells = pad_cells(coalesce("cells", array()), array_max(map_keys("written")))
    cells = transform(
        padded_cells,
        lambda cell, index: coalesce(try_element_at("written", index + 1), cell),
    )
    return sheet_rows.join(row_updates, ["sheet_id", "row_no"], "full").select(
        "sheet_id",
        "row_no",
        when(isnull("written"), col("cells")).otherwise(cells).alias("cells"),
    )
