"""Expected results of the spreadsheet queries, in DuckDB SQL."""

import string

from panewright.queries.formats_sql import trimmed_int


def _trim_trailing_cells_sql(rows_sql: str) -> str:
    return f"""
    SELECT sheet_id, row_no,
           list_transform(cells, lambda c: coalesce(c, ''))[
               :coalesce(list_max(list_transform(cells, lambda c, i: CASE WHEN c <> '' THEN i END)), 0)] AS cells
    FROM ({rows_sql})"""


def _with_headers_sql(rows_sql: str) -> str:
    return f"""
    SELECT *, first_value(cells) OVER top_down AS header, row_number() OVER top_down > 1 AS is_data
    FROM ({_trim_trailing_cells_sql(rows_sql)}) WINDOW top_down AS (PARTITION BY sheet_id ORDER BY row_no)"""


def _column_number_sql(letters: str) -> str:
    digits = f"lpad(upper({letters}), 3, '@')"
    return " + ".join(
        f"{26**power} * (ascii({digits}[{3 - power}]) - 64)" for power in range(3)
    )


def _cell_by_name_sql(name: str) -> str:
    return f"coalesce(cells[list_position(names, '{name}')], '')"


_ROWS = _with_headers_sql("SELECT * REPLACE (cells[:26] AS cells) FROM sheet_rows")
_RANGES = f"""
SELECT *, first_column <= last_column AND first_row <= last_row AS is_range FROM (
    SELECT sheet_id, {_column_number_sql("r.c1")} AS first_column, {_column_number_sql("r.c2")} AS last_column,
           try_cast(r.r1 AS double) AS first_row, coalesce(try_cast(r.r2 AS double), 'inf'::double) AS last_row
    FROM (SELECT *, regexp_extract(coalesce(read_range, 'A1:Z'),
                                   '^([A-Za-z]{{1,3}})([0-9]+):([A-Za-z]{{1,3}})([0-9]*)$',
                                   ['c1', 'r1', 'c2', 'r2']) AS r FROM sheets))"""
_REQUESTED_ROWS = f"""
SELECT sheet_id, row_no, cells[first_column:last_column] AS cells FROM sheet_rows JOIN ({_RANGES}) USING (sheet_id)
WHERE is_range AND row_no BETWEEN first_row AND last_row"""

CELLS = f"""
SELECT sheet_id, row_no, column_no, header[column_no] AS column_name, coalesce(cells[column_no], '') AS cell_value
FROM (SELECT *, generate_subscripts(header, 1)::int AS column_no FROM ({_ROWS}))
WHERE is_data AND len(cells) <= len(header)"""

LOAD_REPORT = f"""
SELECT sheet_id, CASE count(row_no) WHEN 0 THEN 'no_data' WHEN 1 THEN 'header_only' ELSE 'table' END AS status,
       coalesce(len(header), 0)::int AS column_count, count(*) FILTER (is_data) AS data_rows,
       count(*) FILTER (len(cells) < len(header)) AS padded_rows,
       count(*) FILTER (len(cells) > len(header)) AS long_rows,
       coalesce(len(header) = 0 OR list_contains(header, '')
                OR list_unique(list_transform(header, lambda n: lower(n))) < len(header), false) AS bad_header
FROM sheets LEFT JOIN ({_ROWS}) USING (sheet_id) GROUP BY sheet_id, header"""

RANGE_ROWS = f"""
SELECT sheet_id, row_no, header, list_resize(cells, len(header), '') AS cells
FROM (SELECT * FROM ({_with_headers_sql(_REQUESTED_ROWS)})
      QUALIFY row_no <= max(row_no) FILTER (len(cells) > 0) OVER (PARTITION BY sheet_id)) kept
WHERE is_data AND len(header) > 0 AND len(kept.cells) <= len(header)"""

PEOPLE = f"""
SELECT sheet_id, row_no, {_cell_by_name_sql("name")} AS name, {trimmed_int(_cell_by_name_sql("age"))} AS age,
       {_cell_by_name_sql("location")} AS location
FROM (SELECT *, list_transform(header, lambda n: translate(trim(n, ' '), '{string.ascii_uppercase}',
                                                           '{string.ascii_lowercase}')) AS names FROM ({_ROWS}))
WHERE is_data AND list_has_all(names, ['name', 'age', 'location']) AND len(cells) BETWEEN 1 AND len(header)"""

STATUS_NOTES = f"""
WITH shapes AS (
    SELECT sheet_id, min(row_no) AS header_row, count(*) FILTER (len(cells) > len(header)) AS too_long
    FROM ({_with_headers_sql(_REQUESTED_ROWS)}) GROUP BY sheet_id),
loads AS (SELECT sheet_id, count(*) AS loaded FROM ({RANGE_ROWS}) GROUP BY sheet_id),
targets AS (SELECT sheet_id, cells[27] AS held FROM sheet_rows WHERE row_no = 1)
SELECT sheet_id,
       'Load status: ' || CASE WHEN is_range
                               THEN coalesce(loaded, 0) || ' rows, ' || coalesce(too_long, 0) || ' too long'
                               ELSE 'malformed range' END AS message,
       CASE WHEN held <> '' AND NOT starts_with(held, 'Load status: ') THEN 'occupied'
            WHEN is_range AND 1 BETWEEN first_row AND last_row
                 AND (27 BETWEEN first_column AND last_column OR header_row > 1) THEN 'in_read_range'
            ELSE 'written' END AS outcome,
       CASE outcome WHEN 'written' THEN message ELSE coalesce(held, '') END AS cell_value
FROM ({_RANGES})
LEFT JOIN shapes USING (sheet_id) LEFT JOIN loads USING (sheet_id) LEFT JOIN targets USING (sheet_id)"""
