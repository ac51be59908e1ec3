"""DuckDB reference SQL for the fire export queries."""

from itertools import combinations, pairwise

from panewright.plans.fire.layout import LAYOUT, STAGES
from panewright.queries.formats_sql import field_value, parsed_lines, trimmed_int

RESPONSE_SECONDS = "date_diff('second', received_dt_tm, dispatch_dt_tm)"
EXPORT_LINES = parsed_lines("fire_csv_lines", LAYOUT)
TIMED_CALLS = f"""
SELECT * REPLACE ({", ".join(f"{field_value(LAYOUT, name, name)} AS {name}" for name in LAYOUT.patterns)})
FROM fire_calls"""

_UNPARSABLE_FIELD_NAMES = ", ".join(
    f"CASE WHEN fields[{position}] <> '' AND {name} IS NULL THEN '{name}' END"
    for position, name in enumerate(LAYOUT.names, start=1)
)
_STAGE_SECONDS = ", ".join(
    f"date_diff('second', {previous_stage}_dt_tm, {stage}_dt_tm) AS to_{stage}_seconds"
    for previous_stage, stage in pairwise(STAGES[:-1])
)
_STAGES_OUT_OF_ORDER = " OR ".join(
    f"{later}_dt_tm < {earlier}_dt_tm" for earlier, later in combinations(STAGES, 2)
)

TYPED_EXPORT = (
    f"SELECT * EXCLUDE (file_name, line_no, raw_line, fields) FROM ({EXPORT_LINES})"
)

REJECTED_LINES = f"""
SELECT file_name, line_no, raw_line, len(fields)::int AS field_count,
       CASE WHEN field_count < 34 THEN 'short' WHEN field_count > 34 THEN 'long' ELSE 'bad_value' END AS reason,
       concat_ws(',', {_UNPARSABLE_FIELD_NAMES}) AS bad_columns
FROM ({EXPORT_LINES}) WHERE field_count <> 34 OR bad_columns <> ''"""

DAILY_CALLS = f"""
SELECT call_date::date AS call_date, call_type, count(*) AS unit_count, count(DISTINCT call_number) AS call_count,
       count(*) FILTER (als_unit) AS als_count, avg({RESPONSE_SECONDS}) AS mean_response_seconds
FROM ({EXPORT_LINES}) GROUP BY 1, 2"""

CURRENT_CALLS = f"""
SELECT row_id, file_name, call_type, call_final_disposition, final_priority, als_unit, received_dt_tm
FROM ({EXPORT_LINES}) WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) = 1"""

CALL_SUMMARY = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY record_id NULLS LAST, file_name, line_no) AS place
    FROM ({TIMED_CALLS} UNION ALL BY NAME {EXPORT_LINES})),
kept AS (SELECT * FROM numbered QUALIFY row_id IS NULL OR place = max(place) OVER (PARTITION BY row_id))
SELECT call_number, first(call_type ORDER BY place) FILTER (call_type IS NOT NULL) AS call_type, count(*) AS unit_count,
       count(*) FILTER (als_unit) AS als_count, min(received_dt_tm) AS received_at, max(available_dt_tm) AS cleared_at,
       date_diff('second', received_at, min(on_scene_dt_tm)) AS arrival_seconds,
       first(unit_type ORDER BY on_scene_dt_tm, place) FILTER (on_scene_dt_tm IS NOT NULL) AS first_unit_type,
       date_diff('second', received_at, min(on_scene_dt_tm) FILTER (als_unit)) AS als_arrival_seconds
FROM kept WHERE call_number IS NOT NULL GROUP BY call_number"""

CALLS_BY_MONTH = f"""
SELECT file_name, row_id, call_type, als_unit, received_dt_tm, {RESPONSE_SECONDS} AS response_seconds,
       strftime(received_dt_tm, '%Y-%m') AS yyyy_mm
FROM ({EXPORT_LINES})"""

TIME_PARSE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER (written IS NULL) AS null_count, count(parsed) AS parsed_count,
           count(written) FILTER (parsed IS NULL) AS unreadable_count, min(parsed) AS earliest, max(parsed) AS latest
    FROM (SELECT {name} AS written, {field_value(LAYOUT, name, name)} AS parsed FROM fire_calls)"""
    for name in LAYOUT.patterns
)

STAGE_DURATIONS = f"""
SELECT record_id, {_STAGE_SECONDS}, date_diff('second', received_dt_tm, available_dt_tm) AS total_seconds,
       coalesce({_STAGES_OUT_OF_ORDER}, false) AS out_of_order
FROM ({TIMED_CALLS})"""

STATION_LOAD = f"""
SELECT station, ts, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm, count(*)::int AS unit_count,
       count(DISTINCT call_number)::int AS call_count, (count(*) FILTER (als_unit))::int AS als_count,
       avg({RESPONSE_SECONDS})::float AS mean_response_seconds
FROM (SELECT *, {trimmed_int("station_area")} AS station,
             (floor(epoch(received_dt_tm) / 900)::bigint + unnest([1, 2, 3, 4])) * 900 AS ts
      FROM ({TIMED_CALLS}))
WHERE station IS NOT NULL AND ts IS NOT NULL GROUP BY station, ts"""
