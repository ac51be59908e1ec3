"""DuckDB reference SQL for the general-purpose CSV queries."""

from panewright.queries.csv_files import LINE_TABLES, PEOPLE_FIELDS
from panewright.queries.formats_sql import CSV_FIELDS, IS_DATA_LINE, parsed_lines, typed
from panewright.sources.csv import CsvLayout

_PEOPLE_LAYOUT = CsvLayout(dict.fromkeys(PEOPLE_FIELDS, "string"))
_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, file_name, line_no, raw_line, {CSV_FIELDS} AS fields FROM {name}"
    for name in LINE_TABLES
)
_INFERRED_TYPE_CASES = " ".join(
    f"WHEN count({typed('field', data_type)}) = count(*) THEN '{data_type}'"
    for data_type in ("int", "bigint", "double", "date", "boolean")
)

PEOPLE = f"SELECT name, age, location FROM ({parsed_lines('people_csv_lines', _PEOPLE_LAYOUT)})"

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1)::int AS column_no FROM ({_ALL_LINES})),
found AS (
    SELECT source_table, file_name, column_no, CASE {_INFERRED_TYPE_CASES} END AS found_type, count(*) AS found_values
    FROM cells WHERE {IS_DATA_LINE} AND field <> '' GROUP BY ALL)
SELECT source_table, file_name, column_no, field AS column_name, coalesce(found_type, 'string') AS inferred_type,
       coalesce(found_values, 0) AS value_count
FROM cells LEFT JOIN found USING (source_table, file_name, column_no) WHERE line_no = 1"""
