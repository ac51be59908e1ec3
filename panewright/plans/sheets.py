"""Jobs that bulk-load spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    isnull,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from panewright.functions.cells import cell_at, pad_cells, parse_cell
from panewright.functions.columns import first_match
from panewright.functions.text import ascii_lower, safe_int
from panewright.operators.projections import compact_partitions
from panewright.plans.chain import Dataset, refresh
from panewright.sources.sheets import (
    TabulationResult,
    find_headers,
    select_default_range,
    select_requested_range,
    tabulate_sheets,
    select_data_rows,
    with_bounds,
    write_cells,
)
from panewright.storage.database import Database
from panewright.storage.scratch import materialize

CELLS = "sheet_cells"
RANGE_ROWS = "sheet_range_rows"
MALFORMED_RANGES = "sheet_malformed_ranges"
PEOPLE = "sheet_people"
STATUS_NOTES = "sheet_status_notes"
ROWS_WITH_STATUS = "sheet_rows_with_status"

_STATUS_PREFIX = "Load status: "
_IS_LOADED = "row_no <= last_used_row AND size(header) > 0"


def load_cells(sheet_rows: DataFrame, database: Database) -> DataFrame:
    """Overwrite and return the cell table: one row per cell of every sheet, labelled with its column header."""
    tables = tabulate_sheets(select_default_range(sheet_rows))
    cells = tables.rows.select(
        "sheet_id", "row_no", "cells", posexplode("header").alias("index", "name")
    ).select(
        "sheet_id",
        "row_no",
        (col("index") + 1).alias("column_no"),
        col("name").alias("column_name"),
        cell_at("cells", col("index")).alias("cell_value"),
    )
    datasets = [
        Dataset(CELLS, "Spreadsheet cells under their header names", lambda: cells),
        _long_rows_dataset(CELLS, tables),
    ]
    return refresh(database, CELLS, datasets)[CELLS]


def load_ranges(
    sheets: DataFrame, sheet_rows: DataFrame, database: Database
) -> DataFrame:
    """Replace the table of the padded rows in each sheet's own ``read_range``, and that of the malformed ranges."""
    tables = tabulate_sheets(select_requested_range(sheet_rows, sheets))
    rows = tables.rows.filter(_IS_LOADED).select(
        "sheet_id",
        "row_no",
        "header",
        pad_cells("cells", size("header")).alias("cells"),
    )
    malformed = with_bounds(sheets).filter(isnull("bounds")).drop("bounds")
    datasets = [
        Dataset(
            RANGE_ROWS, "The rows in each spreadsheet's requested range", lambda: rows
        ),
        Dataset(
            MALFORMED_RANGES,
            "Spreadsheets whose range is malformed or reversed",
            lambda: malformed,
        ),
        _long_rows_dataset(RANGE_ROWS, tables),
    ]
    return refresh(database, RANGE_ROWS, datasets)[RANGE_ROWS]


def union_by_header(sheet_rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Union non-blank rows of sheets with all the lowercase ``names``, ignoring header order, case and padding."""
    rows = select_default_range(sheet_rows)
    normalized_header = transform("header", lambda name: ascii_lower(trim(name)))
    indexes = array(
        *((array_position(normalized_header, name) - 1).cast("int") for name in names)
    )
    headers = (
        find_headers(rows)
        .withColumn("indexes", indexes)
        .filter(array_min("indexes") >= 0)
    )
    columns = [
        cell_at("cells", get("indexes", position)).alias(name)
        for position, name in enumerate(names)
    ]
    return (
        tabulate_sheets(rows, headers)
        .rows.filter(size("cells") > 0)
        .select("sheet_id", "row_no", *columns)
    )


def load_people(sheet_rows: DataFrame, database: Database) -> DataFrame:
    """Overwrite and return the typed table that combines all people sheets."""
    people = union_by_header(sheet_rows, ["name", "age", "location"]).withColumn(
        "age", safe_int("age")
    )
    return refresh(
        database,
        PEOPLE,
        [Dataset(PEOPLE, "People from all spreadsheets", lambda: people)],
    )[PEOPLE]


def build_load_report(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Report whether each requested sheet is a valid table and how many rows are shorter or longer than its header.

    A sheet has at most 27 distinct row lengths, so aggregating by length avoids joining the rows to their header.
    """
    by_length = (
        select_default_range(sheet_rows)
        .groupBy("sheet_id", size("cells").alias("length"))
        .agg(
            count("*").alias("rows"),
            F.min("row_no").alias("top_row"),
            min_by("cells", "row_no").alias("top"),
        )
    )
    sheet_stats = by_length.groupBy("sheet_id").agg(
        min_by("top", "top_row").alias("header"),
        (F.sum("rows") - 1).alias("data_rows"),
        collect_list(struct("length", "rows")).alias("lengths"),
    )
    status = first_match(
        no_data=isnull("header"), header_only=col("data_rows") == 0, table=lit(True)
    )
    distinct_name_count = size(
        array_distinct(transform("header", lambda name: lower(name)))
    )
    bad_header = (
        (size("header") == 0)
        | array_contains("header", "")
        | (distinct_name_count < size("header"))
    )
    report = sheets.join(sheet_stats, "sheet_id", "left").select(
        "sheet_id",
        status.alias("status"),
        array_size("header").alias("column_count"),
        "data_rows",
        expr(
            "aggregate(lengths, 0L, (n, each) -> n + if(each.length < size(header), each.rows, 0)) AS padded_rows"
        ),
        expr(
            "aggregate(lengths, 0L, (n, each) -> n + if(each.length > size(header), each.rows, 0)) AS long_rows"
        ),
        bad_header.eqNullSafe(True).alias("bad_header"),
    )
    return report.fillna(0)


def write_back_status(
    sheets: DataFrame, sheet_rows: DataFrame, database: Database, cell: str
) -> DataFrame:
    """Store all sheets, writing the load status of each requested sheet's range to its ``cell``.

    Returns the ``message``, ``outcome`` and stored ``cell_value`` per requested sheet. The outcome is ``written`` only
    if the cell is empty or holds a previous status. It is ``occupied`` if the cell has other content, and
    ``in_read_range`` if the next load would read the cell as data or its new row as the header. This keeps the job
    idempotent.
    """
    target = sheets.sparkSession.range(1).select(parse_cell(lit(cell))).first()[0]
    if target is None:
        raise ValueError(f"not a cell address: {cell!r}")

    def select_target_cell(rows: DataFrame) -> DataFrame:
        value = cell_at("cells", target.column_no - 1).alias("cell_value")
        return rows.filter(col("row_no") == target.row_no).select("sheet_id", value)

    row_no = lit(target.row_no)
    column_no = lit(target.column_no)
    in_row_range = row_no.between(col("bounds.first_row"), col("bounds.last_row"))
    in_column_range = column_no.between(
        col("bounds.first_column"), col("bounds.last_column")
    )
    outcome = first_match(
        occupied=(col("cell_value") != "")
        & ~col("cell_value").startswith(_STATUS_PREFIX),
        in_read_range=in_row_range & (in_column_range | (row_no < col("header_row"))),
        written=lit(True),
    )
    messages = _build_load_messages(sheets, sheet_rows).join(
        select_target_cell(sheet_rows), "sheet_id", "left"
    )
    notes = messages.select("sheet_id", "message", outcome.alias("outcome"))

    def apply_notes(stored_notes: DataFrame) -> DataFrame:
        updates = stored_notes.filter("outcome = 'written'").withColumns(
            {"cell": lit(cell), "value": col("message")}
        )
        return write_cells(sheet_rows, updates)

    datasets = [
        Dataset(
            STATUS_NOTES,
            f"Each sheet's load status and whether it went into {cell}",
            lambda: notes,
        ),
        Dataset(
            ROWS_WITH_STATUS,
            "All spreadsheet rows, with the load status written in",
            apply_notes,
            (STATUS_NOTES,),
        ),
    ]
    tables = refresh(database, STATUS_NOTES, datasets)
    return (
        tables[STATUS_NOTES]
        .join(select_target_cell(tables[ROWS_WITH_STATUS]), "sheet_id", "left")
        .fillna("")
    )


def _build_load_messages(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return each requested sheet's ``bounds``, ``header_row`` and a status ``message`` for :func:`load_ranges`."""
    rows = select_requested_range(sheet_rows, sheets)
    headers = materialize(find_headers(rows))
    is_too_long = size("cells") > size("header")
    counts = select_data_rows(rows, headers).groupBy("sheet_id")
    counts = counts.agg(
        count_if(~is_too_long & expr(_IS_LOADED)).alias("loaded"),
        count_if(is_too_long).alias("long"),
    )
    summary = format_string(
        "%s rows, %s too long", zeroifnull("loaded"), zeroifnull("long")
    )
    message = concat(
        lit(_STATUS_PREFIX),
        when(isnull("bounds"), "malformed range").otherwise(summary),
    )
    sheet_stats = (
        with_bounds(sheets)
        .join(headers, "sheet_id", "left")
        .join(counts, "sheet_id", "left")
    )
    return sheet_stats.select(
        "sheet_id", "bounds", "header_row", message.alias("message")
    )


def _long_rows_dataset(table_name: str, tables: TabulationResult) -> Dataset:
    comment = "Spreadsheet rows with more cells than their header"
    return Dataset(
        f"{table_name}_too_long", comment, lambda: compact_partitions(tables.long_rows)
    )
