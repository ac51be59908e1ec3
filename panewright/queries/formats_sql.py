"""DuckDB expressions for parsing the text formats of the input tables."""

from __future__ import annotations

from panewright.sources.csv import CsvLayout

_TYPE_REGEXES = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i)true|false",
}
_EXPORT_DATE_REGEX = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda f: CASE WHEN starts_with(f, '"') THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END
)"""
IS_DATA_LINE = "line_no <> 1 AND trim(raw_line, ' ') <> ''"


def typed(expr: str, data_type: str) -> str:
    """Return SQL that casts ``expr`` to ``data_type``, yielding null if it does not match that type's format."""
    if data_type == "string":
        return expr
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_REGEXES[data_type]}') THEN try_cast({expr} AS {data_type}) END"


def trimmed_int(expr: str) -> str:
    """Return SQL that trims spaces from ``expr`` and casts it to an integer."""
    return typed(f"trim({expr}, ' ')", "int")


def parse_export_date(expr: str) -> str:
    """Return SQL that parses a date like ``1/31/2022`` as a timestamp at midnight."""
    return f"CASE WHEN regexp_full_match({expr}, '{_EXPORT_DATE_REGEX}') THEN try_strptime({expr}, '%m/%d/%Y') END"


def parse_export_timestamp(expr: str) -> str:
    """Return SQL that parses a string like ``1/31/2022 9:05:00 PM`` as a timestamp."""
    regex = f"{_EXPORT_DATE_REGEX} (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') THEN try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p') END"


def field_value(layout: CsvLayout, name: str, expr: str) -> str:
    """Return SQL that parses ``expr`` using the type or format of field ``name`` in ``layout``."""
    if name in layout.patterns:
        return (
            parse_export_timestamp(expr)
            if " " in layout.patterns[name]
            else parse_export_date(expr)
        )
    return typed(expr, layout.types[name])


def parsed_lines(table: str, layout: CsvLayout) -> str:
    """Return SQL that parses the CSV data lines in ``table``, adding a ``fields`` list and a typed column per field."""
    field_exprs = {
        name: f"nullif(fields[{position}], '')"
        for position, name in enumerate(layout.names, start=1)
    }
    select_list = ",\n".join(
        f'{field_value(layout, name, expr)} AS "{name}"'
        for name, expr in field_exprs.items()
    )
    return f"SELECT *, {select_list} FROM (SELECT *, {CSV_FIELDS} AS fields FROM {table} WHERE {IS_DATA_LINE})"
