"""DuckDB reference SQL for the advanced life support (ALS) queries that do not need a trained model."""

from panewright.queries.fire_sql import EXPORT_LINES, RESPONSE_SECONDS, TIMED_CALLS
from panewright.queries.formats_sql import trimmed_int

MODEL_ROWS = f"""
SELECT * REPLACE ({trimmed_int("station_area")} AS station_area), {RESPONSE_SECONDS} AS response_seconds,
       als_unit::int AS label,
       CASE WHEN received_dt_tm IS NULL THEN 'undated'
            WHEN received_dt_tm < TIMESTAMP '2022-10-01' THEN 'train' ELSE 'test' END AS split
FROM ({TIMED_CALLS})"""


def _category_index_sql(column: str, table: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, {column} AS category, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::int AS category_index
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""


def _baseline_sql(run_name: str, category_expr: str) -> str:
    return f"""
    SELECT '{run_name}' AS run_name, count(guess) AS n_rows, count(*) - count(guess) AS skipped_rows,
           count(*) FILTER (guess = als_unit) AS correct_rows, avg((guess = als_unit)::int) AS accuracy
    FROM (SELECT *, {category_expr} AS category FROM labelled WHERE split = 'test')
    LEFT JOIN (SELECT {category_expr} AS category, avg(label) > 0.5 AS guess FROM labelled WHERE split = 'train' GROUP BY 1)
    USING (category)"""


def _drift_bins_sql(calls_sql: str) -> str:
    return f"""
    SELECT strftime(received_dt_tm, '%Y-%m') AS yyyy_mm,
           unnest(['call_type', 'unit_type', 'station_area', 'final_priority', 'als_unit', 'response_seconds'])
               AS feature,
           unnest([call_type, unit_type, ({trimmed_int("station_area")})::text, final_priority::text, als_unit::text,
                   floor({RESPONSE_SECONDS} / 60)::bigint::text]) AS bin
    FROM ({calls_sql})"""


TRAINING_FRAME = f"""
SELECT record_id, call_type, station_area, final_priority, number_of_alarms, unit_type, dispatch_dt_tm,
       response_seconds, label
FROM ({MODEL_ROWS})"""

CATEGORY_INDEX = f"{_category_index_sql('call_type', 'fire_calls')} UNION ALL {_category_index_sql('unit_type', 'fire_calls')}"

FEATURE_VECTORS = f"""
WITH calls AS ({MODEL_ROWS}), training AS (SELECT * FROM calls WHERE split = 'train')
SELECT record_id, split,
       [c.category_index, u.category_index, station_area, final_priority, response_seconds]::double[] AS features, label
FROM calls
JOIN ({_category_index_sql("call_type", "training")}) c ON c.category = call_type
JOIN ({_category_index_sql("unit_type", "training")}) u ON u.category = unit_type
WHERE station_area IS NOT NULL AND final_priority IS NOT NULL AND response_seconds IS NOT NULL"""

SKIPPED_ROWS = f"""
WITH calls AS ({MODEL_ROWS}), training AS (SELECT * FROM calls WHERE split = 'train')
SELECT split,
       CASE WHEN label IS NULL THEN 'null_label'
            WHEN call_type IS NULL OR unit_type IS NULL THEN 'null_category'
            WHEN NOT EXISTS (FROM training WHERE training.call_type = calls.call_type)
              OR NOT EXISTS (FROM training WHERE training.unit_type = calls.unit_type) THEN 'unseen_category'
            WHEN station_area IS NULL THEN 'bad_station'
            WHEN final_priority IS NULL THEN 'null_priority'
            WHEN response_seconds IS NULL THEN 'bad_time' ELSE 'used' END AS outcome,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM calls GROUP BY 1, 2"""

FEATURE_DRIFT = f"""
WITH recent AS MATERIALIZED ({_drift_bins_sql(EXPORT_LINES)}),
counted AS (
    SELECT yyyy_mm, feature, bin, count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new) AS old_rows
    FROM (SELECT *, true AS is_new FROM recent
          UNION ALL
          SELECT months.yyyy_mm, feature, bin, false
          FROM ({_drift_bins_sql(TIMED_CALLS)}), (SELECT DISTINCT yyyy_mm FROM recent) months)
    GROUP BY ALL),
compared AS (
    SELECT *, new_rows / sum(new_rows) OVER own - old_rows / nullif(sum(old_rows) OVER own, 0) AS difference
    FROM counted WINDOW own AS (PARTITION BY yyyy_mm, feature))
SELECT yyyy_mm, feature, sum(new_rows)::bigint AS row_count, sum(if(bin IS NULL, new_rows, 0))::bigint AS null_rows,
       sum(if(bin IS NOT NULL AND old_rows = 0, new_rows, 0))::bigint AS unseen_rows, sum(abs(difference)) / 2 AS drift
FROM compared GROUP BY ALL"""

BASELINE_METRICS = f"""
WITH labelled AS (SELECT * FROM ({MODEL_ROWS}) WHERE label IS NOT NULL)
{_baseline_sql("overall", "'all'")}
UNION ALL {_baseline_sql("by_unit_type", "unit_type")}
UNION ALL {_baseline_sql("by_call_type", "call_type")}"""
