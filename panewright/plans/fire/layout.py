"""Schema of the fire call export, which has one row per unit dispatched to a call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from panewright.functions.clock import elapsed_seconds
from panewright.operators.projections import parse_datetimes
from panewright.sources.csv import CsvLayout

# Datetime formats of the export. Values are wall-clock times without a time zone, and leading zeros are optional.
DATE_FORMAT = "M/d/yyyy"
TIMESTAMP_FORMAT = "M/d/yyyy h:mm:ss a"

# Export columns in file order, each mapped to its data type or datetime format.
FIELDS = {
    "call_number": "int",
    "unit_id": "string",
    "incident_number": "int",
    "call_type": "string",
    "call_date": DATE_FORMAT,
    "watch_date": DATE_FORMAT,
    "received_dt_tm": TIMESTAMP_FORMAT,
    "entry_dt_tm": TIMESTAMP_FORMAT,
    "dispatch_dt_tm": TIMESTAMP_FORMAT,
    "response_dt_tm": TIMESTAMP_FORMAT,
    "on_scene_dt_tm": TIMESTAMP_FORMAT,
    "transport_dt_tm": TIMESTAMP_FORMAT,
    "hospital_dt_tm": TIMESTAMP_FORMAT,
    "call_final_disposition": "string",
    "available_dt_tm": TIMESTAMP_FORMAT,
    "address": "string",
    "city": "string",
    "zipcode_of_incident": "int",
    "battalion": "string",
    "station_area": "string",
    "box": "string",
    "original_priority": "string",
    "priority": "string",
    "final_priority": "int",
    "als_unit": "boolean",
    "call_type_group": "string",
    "number_of_alarms": "int",
    "unit_type": "string",
    "unit_sequence_in_call_dispatch": "int",
    "fire_prevention_district": "string",
    "supervisor_district": "string",
    "neighborhood_district": "string",
    "location": "string",
    "row_id": "string",
}
DATETIME_FORMATS = {
    name: spec
    for name, spec in FIELDS.items()
    if spec in (DATE_FORMAT, TIMESTAMP_FORMAT)
}
LAYOUT = CsvLayout(
    FIELDS | dict.fromkeys(DATETIME_FORMATS, "timestamp_ntz"), DATETIME_FORMATS
)
# A unit's response stages in chronological order. Each stage's timestamp is in the column <stage>_dt_tm.
STAGES = tuple(
    name.removesuffix("_dt_tm")
    for name, spec in FIELDS.items()
    if spec == TIMESTAMP_FORMAT
)

# The stored call table adds a record ID, keeps datetimes as strings, and widens call and incident numbers to bigint.
_STORED_TYPES = (
    FIELDS
    | dict.fromkeys(DATETIME_FORMATS, "string")
    | {"call_number": "bigint", "incident_number": "bigint"}
)
CALL_TABLE_SCHEMA = ", ".join(
    ["record_id bigint", *(f"{name} {dtype}" for name, dtype in _STORED_TYPES.items())]
)

RECEIVED_TIME = "received_dt_tm"
DISPATCH_TIME = "dispatch_dt_tm"


def parse_timestamps(calls: DataFrame, *columns: str) -> DataFrame:
    """Parse the given datetime string columns of the stored call table into timestamps. Defaults to all ten."""
    return parse_datetimes(
        calls, {name: DATETIME_FORMATS[name] for name in columns or DATETIME_FORMATS}
    )


def response_seconds() -> Column:
    """Return the seconds between receiving a call and dispatching the unit."""
    return elapsed_seconds(DISPATCH_TIME, RECEIVED_TIME).alias("response_seconds")
