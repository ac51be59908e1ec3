"""DuckDB reference SQL for the bike queries."""

from panewright.plans.bike import LAYOUT
from panewright.queries.formats_sql import parsed_lines

RENTALS = parsed_lines("bike_csv_lines", LAYOUT)


def _measures_sql(condition: str = "true") -> str:
    avg_exprs = [
        f'avg("{name}") FILTER ({condition}) AS "{name}"'
        for name in ("temp", "atemp", "hum", "windspeed")
    ]
    return ", ".join([*avg_exprs, f"(sum(cnt) FILTER ({condition}))::bigint AS cnt"])


HOURLY = f"""
SELECT * EXCLUDE (file_name, line_no, raw_line, landed_at, fields), atemp * 2 AS atempx2 FROM ({RENTALS})"""

DAILY = f"SELECT dteday, {_measures_sql()} FROM ({RENTALS}) GROUP BY dteday"

DAILY_WITH_CHANGES = f"""
SELECT dteday, {_measures_sql()},
       CASE WHEN max(landed_at) < TIMESTAMP '2022-10-15' THEN 'unchanged'
            WHEN min(landed_at) >= TIMESTAMP '2022-10-15' THEN 'inserted' ELSE 'updated' END AS change_type
FROM ({RENTALS}) GROUP BY dteday"""

VALIDATED_DAILY = f"""
WITH checked AS (
    SELECT *, coalesce(dteday IS NULL OR area IS NULL OR hr IS NULL OR cnt IS NULL OR cnt < 0
                       OR least("temp", atemp, hum, windspeed) < 0 OR greatest("temp", atemp, hum, windspeed) > 1,
                       false) AS invalid
    FROM ({RENTALS})),
judged AS (
    SELECT *, NOT invalid AND row_number() OVER (
        PARTITION BY invalid, area, dteday, hr ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1 AS kept
    FROM checked)
SELECT dteday, {_measures_sql("kept")}, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (invalid) AS invalid_rows,
       count(*) FILTER (NOT kept AND NOT invalid) AS repeated_rows
FROM judged GROUP BY dteday"""

HOUR_GAPS = f"""
SELECT area, dteday, len(hours) AS line_count,
       list_filter(range(24), lambda h: NOT list_contains(hours, h))::int[] AS missing_hours,
       list_filter(range(24), lambda h: len(list_filter(hours, lambda seen: seen = h)) > 1)::int[] AS repeated_hours
FROM (SELECT area, dteday, list(hr ORDER BY hr) AS hours FROM ({RENTALS})
      WHERE area IS NOT NULL AND dteday IS NOT NULL AND hr BETWEEN 0 AND 23 GROUP BY area, dteday)
WHERE hours <> range(24)"""
