"""Column expressions for spreadsheet rows and ranges in A1 notation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from panewright.functions.columns import ColumnOrName, as_column

_RANGE_PATTERN = r"\A([A-Za-z]{1,3})([0-9]+):([A-Za-z]{1,3})([0-9]*)\z"
_CELL_PATTERN = r"\A([A-Za-z]{1,3})([1-9][0-9]{0,17})\z"
_UNBOUNDED_LAST_ROW = 2**63 - 1


def slice_used_cells(
    cells: ColumnOrName, first_column: Column | int, last_column: Column | int
) -> Column:
    """Slice a row (1-based, inclusive), dropping trailing empty cells and replacing nulls with empty strings."""
    sliced = F.slice(cells, first_column, last_column - first_column + 1)
    last_used = array_max(
        transform(sliced, lambda cell, index: when(cell != "", index + 1))
    )
    return transform(
        F.slice(sliced, 1, zeroifnull(last_used)), lambda cell: coalesce(cell, lit(""))
    )


def cell_at(cells: ColumnOrName, index: Column | int) -> Column:
    """Return the cell at the 0-based ``index``, or an empty string if it is out of bounds."""
    return coalesce(get(cells, index), lit(""))


def pad_cells(cells: ColumnOrName, width: Column) -> Column:
    """Right-pad the row with empty strings to ``width`` cells."""
    return concat(cells, array_repeat(lit(""), width - size(cells)))


def parse_range(text: ColumnOrName) -> Column:
    """Parse a range like ``B2:D40`` or ``a1:z`` into a ``<first_column, first_row, last_column, last_row>`` struct.

    Bounds are inclusive. Returns null for malformed input or reversed bounds.
    """
    text = as_column(text)
    first_column, last_column = (
        _column_number(regexp_extract(text, _RANGE_PATTERN, group)) for group in (1, 3)
    )
    first_row, last_row = (
        coalesce(
            regexp_extract(text, _RANGE_PATTERN, group).try_cast("bigint"),
            lit(_UNBOUNDED_LAST_ROW),
        )
        for group in (2, 4)
    )
    bounds = struct(
        first_column.alias("first_column"),
        first_row.alias("first_row"),
        last_column.alias("last_column"),
        last_row.alias("last_row"),
    )
    return when(
        text.rlike(_RANGE_PATTERN)
        & (first_column <= last_column)
        & (first_row <= last_row),
        bounds,
    )


def parse_cell(text: ColumnOrName) -> Column:
    """Parse a cell reference like ``B2`` or ``aa10`` into a ``<row_no, column_no>`` struct, or null if malformed."""
    text = as_column(text)
    position = struct(
        regexp_extract(text, _CELL_PATTERN, 2).try_cast("bigint").alias("row_no"),
        _column_number(regexp_extract(text, _CELL_PATTERN, 1)).alias("column_no"),
    )
    return when(text.rlike(_CELL_PATTERN), position)


def _column_number(letters: Column) -> Column:
    """Convert column letters to a number (A is 1, AA is 27).

    The low five bits of a letter's ASCII code give its position in the alphabet, regardless of case.
    """
    base = len(string.ascii_uppercase)
    return aggregate(
        split(letters, ""),
        lit(0),
        lambda acc, letter: acc * base + F.ascii(letter).bitwiseAND(31),
    )
