"""Expected results of the taxi queries, in DuckDB SQL."""

_PICKUP_TIME = "tpep_pickup_datetime"
_DROPOFF_TIME = "tpep_dropoff_datetime"


def _floor_epoch_sql(time_expr: str, seconds: int) -> str:
    return f"(floor(epoch({time_expr}) / {seconds}) * {seconds})::bigint"


def _in_range_sql(time_expr: str, start: str, end: str) -> str:
    return f"({time_expr} >= TIMESTAMP '{start}' AND {time_expr} < TIMESTAMP '{end}')"


def _in_january_sql(time_expr: str) -> str:
    return _in_range_sql(time_expr, "2016-01-01", "2016-01-31")


def _new_york_date_sql(time_expr: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {time_expr}))::date"


_WINDOW_MONTH = "strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm"
_IS_WEEKEND = f"(isodow({_new_york_date_sql('make_timestamp(ts * 1000000)')}) >= 6)::int AS dropoff_is_weekend"


def _pickup_features_sql(condition: str = "true", trips: str = "taxi_trips") -> str:
    return f"""
    SELECT pickup_zip AS zip, ts, {_WINDOW_MONTH}, avg(fare_amount)::float AS mean_fare_window_1h_pickup_zip,
           count(*)::int AS count_trips_window_1h_pickup_zip
    FROM (SELECT *, {_floor_epoch_sql(_PICKUP_TIME, 900)} + unnest([900, 1800, 2700, 3600]) AS ts FROM {trips})
    WHERE pickup_zip IS NOT NULL AND ts IS NOT NULL AND {condition}
    GROUP BY pickup_zip, ts"""


def _dropoff_features_sql(condition: str = "true", more: str = "") -> str:
    return f"""
    SELECT dropoff_zip AS zip, ts, {_WINDOW_MONTH}, count(*)::int AS count_trips_window_30m_dropoff_zip,
           {_IS_WEEKEND} {more}
    FROM (SELECT *, {_floor_epoch_sql(_DROPOFF_TIME, 1800)} + 1800 AS ts FROM taxi_trips)
    WHERE dropoff_zip IS NOT NULL AND ts IS NOT NULL AND {condition}
    GROUP BY dropoff_zip, ts"""


def _table_metadata_sql(
    name: str, created: bool, description: str, features_sql: str
) -> str:
    return f"""
    SELECT '{name}' AS table_name, {created} AS created, 'zip,ts' AS primary_keys, 'yyyy_mm' AS partition_columns,
           '{description}' AS description, count(*) AS row_count, count(DISTINCT zip) AS zip_count,
           min(ts)::int AS min_ts, max(ts)::int AS max_ts
    FROM ({features_sql})"""


def _reconciliation_sql(
    name: str, zip_column: str, time_column: str, features_sql: str, count_column: str
) -> str:
    return f"""
    SELECT '{name}' AS feature_table, count(*) AS input_rows, count(*) - count({time_column}) AS null_time_rows,
           count(*) FILTER (NOT {_in_january_sql(time_column)}) AS out_of_range_rows,
           count(*) FILTER ({_in_january_sql(time_column)} AND {zip_column} IS NULL) AS null_zip_rows,
           count({zip_column}) FILTER ({_in_january_sql(time_column)}) AS used_rows,
           (SELECT count(*) FROM ({features_sql})) AS feature_rows,
           (SELECT coalesce(sum({count_column}), 0)::bigint FROM ({features_sql})) AS counted_trips
    FROM taxi_trips"""


def _latest_window_sql(features_sql: str, ts_alias: str) -> str:
    return f"""
    SELECT * EXCLUDE (yyyy_mm) RENAME (ts AS {ts_alias}) FROM (
        SELECT * FROM ({features_sql}) WHERE ts <= epoch(TIMESTAMP '2016-03-01')
        QUALIFY ts = max(ts) OVER (PARTITION BY zip))"""


_JANUARY_PICKUPS = _pickup_features_sql(_in_january_sql(_PICKUP_TIME))
_JANUARY_DROPOFFS = _dropoff_features_sql(_in_january_sql(_DROPOFF_TIME))

PICKUP_FEATURES = _pickup_features_sql()

DROPOFF_FEATURES_SINCE = _dropoff_features_sql(
    f"{_DROPOFF_TIME} >= TIMESTAMP '2016-02-01'"
)

BOTH_FEATURE_TABLES = f"""
SELECT 'trip_pickup_features' AS feature_table, * REPLACE (ts::int AS ts) FROM ({_JANUARY_PICKUPS})
UNION ALL BY NAME
SELECT 'trip_dropoff_features' AS feature_table, * REPLACE (ts::int AS ts) FROM ({_JANUARY_DROPOFFS})"""

MERGED_RANGES = f"""
SELECT * REPLACE (ts::int AS ts) FROM (
    SELECT *, 1 AS run_no FROM ({_JANUARY_PICKUPS})
    UNION ALL
    SELECT *, 2 FROM ({_pickup_features_sql(_in_range_sql(_PICKUP_TIME, "2016-01-16", "2016-02-15"))}))
QUALIFY run_no = max(run_no) OVER (PARTITION BY zip, ts)"""

FEATURES_WITH_DISTANCE = f"""
SELECT * FROM ({_pickup_features_sql(f"{_PICKUP_TIME} < TIMESTAMP '2016-03-01'")}) FULL JOIN (
    SELECT pickup_zip AS zip, ts, {_WINDOW_MONTH}, avg(trip_distance)::float AS mean_distance_window_1h_pickup_zip
    FROM (SELECT *, {_floor_epoch_sql(_PICKUP_TIME, 900)} + unnest([900, 1800, 2700, 3600]) AS ts FROM taxi_trips)
    WHERE pickup_zip IS NOT NULL AND {_PICKUP_TIME} >= TIMESTAMP '2016-02-01' GROUP BY pickup_zip, ts
) USING (zip, ts, yyyy_mm)"""

LATE_TRIP_CHANGES = f"""
SELECT now.*, before.count_trips_window_1h_pickup_zip AS previous_count,
       CASE WHEN before.zip IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM ({PICKUP_FEATURES}) now
LEFT JOIN ({_pickup_features_sql("loaded_at < TIMESTAMP '2016-03-20'")}) before USING (zip, ts)
WHERE now.count_trips_window_1h_pickup_zip IS DISTINCT FROM before.count_trips_window_1h_pickup_zip"""

DROPOFF_FEATURES_WITH_LAST_RUN = _dropoff_features_sql(
    more=""", max(1 + (loaded_at >= TIMESTAMP '2016-01-15')::int + (loaded_at >= TIMESTAMP '2016-02-01')::int
                    + (loaded_at >= TIMESTAMP '2016-03-01')::int) AS last_run"""
)

BACKFILLED_FEATURES = f"""
SELECT * FROM ({PICKUP_FEATURES}) WHERE yyyy_mm <> '2016-02'
UNION ALL
SELECT * FROM ({_pickup_features_sql("fare_amount > 0")}) WHERE yyyy_mm = '2016-02'"""

FEATURE_TABLE_METADATA = f"""
{_table_metadata_sql("trip_pickup_features", False, "Taxi Fares. Pickup Features", _JANUARY_PICKUPS)}
UNION ALL
{_table_metadata_sql("trip_dropoff_features", True, "Taxi Fares. Dropoff Features", _JANUARY_DROPOFFS)}"""

CURRENT_TRIPS = f"""
SELECT *, strftime({_PICKUP_TIME}, '%Y-%m') AS yyyy_mm FROM taxi_trips WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY loaded_at DESC, fare_amount DESC NULLS LAST, {_PICKUP_TIME} DESC NULLS LAST, {_DROPOFF_TIME} DESC NULLS LAST,
             trip_distance DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST) = 1"""

KEY_VIOLATIONS = f"""
SELECT loaded_at::date AS load_date, trip_id, count(*) AS row_count,
       count(DISTINCT ({_PICKUP_TIME}, {_DROPOFF_TIME}, trip_distance, fare_amount, pickup_zip, dropoff_zip)) AS version_count,
       CASE WHEN trip_id IS NULL THEN 'null_key' WHEN version_count = 1 THEN 'repeated_row' ELSE 'conflict' END
           AS problem
FROM taxi_trips GROUP BY load_date, trip_id HAVING trip_id IS NULL OR row_count > 1"""

INPUT_RECONCILIATION = f"""
{_reconciliation_sql("trip_pickup_features", "pickup_zip", _PICKUP_TIME, _JANUARY_PICKUPS, "count_trips_window_1h_pickup_zip")}
UNION ALL
""" + _reconciliation_sql(
    "trip_dropoff_features",
    "dropoff_zip",
    _DROPOFF_TIME,
    _JANUARY_DROPOFFS,
    "count_trips_window_30m_dropoff_zip",
)

TRIPS_WITH_FEATURES = f"""
SELECT trip_id, {_PICKUP_TIME}, {_DROPOFF_TIME}, pickup_zip, dropoff_zip, fare_amount, mean_fare_window_1h_pickup_zip,
       count_trips_window_1h_pickup_zip, count_trips_window_30m_dropoff_zip, dropoff_is_weekend
FROM taxi_trips
LEFT JOIN ({PICKUP_FEATURES}) p ON p.zip = pickup_zip AND p.ts = {_floor_epoch_sql(_PICKUP_TIME, 900)}
LEFT JOIN ({_dropoff_features_sql()}) d ON d.zip = dropoff_zip AND d.ts = {_floor_epoch_sql(_DROPOFF_TIME, 1800)}"""

TRIPS_WITH_LATEST_FEATURES = f"""
SELECT trip_id, {_PICKUP_TIME}, pickup_zip, ts AS feature_ts, seconds - ts AS age_seconds,
       mean_fare_window_1h_pickup_zip, count_trips_window_1h_pickup_zip
FROM (SELECT *, {_floor_epoch_sql(_PICKUP_TIME, 1)} AS seconds FROM taxi_trips) trips
ASOF LEFT JOIN ({PICKUP_FEATURES}) features ON zip = pickup_zip AND seconds >= ts"""

LATEST_ZIP_FEATURES = f"""
SELECT * FROM ({_latest_window_sql(PICKUP_FEATURES, "pickup_ts")})
FULL JOIN ({_latest_window_sql(_dropoff_features_sql(), "dropoff_ts")}) USING (zip)"""

ZERO_FILLED_DROPOFFS = f"""
WITH counted AS ({_JANUARY_DROPOFFS}),
slots AS (
    SELECT zip, epoch(TIMESTAMP '2016-01-01')::bigint + 1800 * unnest(range(1, 1441)) AS ts
    FROM (SELECT DISTINCT zip FROM counted))
SELECT * REPLACE (ts::int AS ts) FROM (
    SELECT zip, ts, {_WINDOW_MONTH},
           coalesce(count_trips_window_30m_dropoff_zip, 0) AS count_trips_window_30m_dropoff_zip, {_IS_WEEKEND}
    FROM slots LEFT JOIN counted USING (zip, ts))"""

TRAILING_PICKUPS = f"""
SELECT pickup_zip AS zip, {_floor_epoch_sql(_PICKUP_TIME, 3600)} + 3600 * ahead AS ts,
       (count(*) FILTER (ahead <= 1))::int AS count_trips_1h, (count(*) FILTER (ahead <= 6))::int AS count_trips_6h,
       count(*)::int AS count_trips_24h, (avg(fare_amount) FILTER (ahead <= 1))::float AS mean_fare_1h,
       (avg(fare_amount) FILTER (ahead <= 6))::float AS mean_fare_6h, avg(fare_amount)::float AS mean_fare_24h
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM taxi_trips)
WHERE pickup_zip IS NOT NULL AND {_PICKUP_TIME} IS NOT NULL GROUP BY zip, ts"""

TRIPS_PER_LOCAL_DAY = f"""
SELECT pickup_zip, {_new_york_date_sql(_PICKUP_TIME)} AS local_date, (isodow(local_date) >= 6)::int AS is_weekend,
       count(*) AS trip_count, avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance,
       sum(fare_amount) AS total_fare
FROM taxi_trips WHERE {_PICKUP_TIME} IS NOT NULL GROUP BY pickup_zip, local_date"""

ON_TIME_DROPOFF_FEATURES = _dropoff_features_sql(
    "loaded_at <= make_timestamp((ts + 7200) * 1000000)"
)

CORRECTED_PICKUP_FEATURES = _pickup_features_sql(trips=f"""(
    SELECT * FROM taxi_trips QUALIFY trip_id IS NULL OR row_number() OVER (
        PARTITION BY trip_id
        ORDER BY loaded_at DESC, fare_amount DESC NULLS LAST, {_PICKUP_TIME} DESC NULLS LAST, pickup_zip DESC NULLS LAST
    ) = 1)""")
