"""DuckDB reference SQL for the experiment queries."""

from panewright.queries.formats_sql import typed

_NEWEST_FIRST = "start_time DESC NULLS LAST, run_id"
_SCORED_RUNS = """
SELECT *, nullif(list_filter(metrics, lambda m: m.name = 'accuracy')[-1].value, 'NaN'::double) AS accuracy,
       list_filter(params, lambda p: p.name = 'max_depth')[-1].value AS depth_text
FROM experiment_runs"""
_FINISHED_RUNS = (
    f"SELECT * FROM ({_SCORED_RUNS}) WHERE status = 'FINISHED' AND accuracy IS NOT NULL"
)

LATEST_RUN = f"""
SELECT * FROM experiment_runs
WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE experiment_name = '/shared/als_unit')
ORDER BY {_NEWEST_FIRST} LIMIT 1"""

FLAT_RUNS = f"""
SELECT run_id, experiment_name, run_name, status, start_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, accuracy,
       {typed("depth_text", "int")} AS max_depth
FROM ({_SCORED_RUNS}) LEFT JOIN experiments USING (experiment_id)"""

LEADERBOARD = f"""
SELECT experiment_id,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, {_NEWEST_FIRST}))::int AS place,
       experiment_name, run_id, run_name, start_time, accuracy
FROM ({_FINISHED_RUNS}) LEFT JOIN experiments USING (experiment_id) QUALIFY place <= 3"""

PARAM_COMPARISON = f"""
WITH entries AS (
    SELECT *, unnest(params) AS entry, generate_subscripts(params, 1) AS entry_no FROM ({_FINISHED_RUNS})),
counting AS (
    SELECT * FROM entries WHERE entry.name IS NOT NULL AND entry.value IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_id, entry.name))
SELECT experiment_id, entry.name AS param_name, entry.value AS param_value, count(*) AS run_count,
       avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
FROM counting GROUP BY 1, 2, 3"""

RUN_TREES = f"""
WITH RECURSIVE members AS (
    SELECT run_id, run_id AS root_run_id, 0 AS steps FROM experiment_runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM experiment_runs)
    UNION ALL
    SELECT child.run_id, root_run_id, steps + 1
    FROM experiment_runs child JOIN members ON child.parent_run_id = members.run_id)
SELECT root_run_id, count(*) AS run_count, max(steps) AS depth,
       first(run_id ORDER BY accuracy DESC, run_id) FILTER (accuracy IS NOT NULL) AS best_run_id,
       max(accuracy) AS best_accuracy
FROM members JOIN ({_SCORED_RUNS}) USING (run_id) GROUP BY root_run_id"""

LATEST_RUN_PER_EXPERIMENT = f"""
SELECT experiment_id, experiment_name, run_id, status, start_time, count(*) OVER experiment AS run_count,
       count(*) FILTER (status = 'FAILED') OVER experiment AS failed_count
FROM experiment_runs LEFT JOIN experiments USING (experiment_id)
WINDOW experiment AS (PARTITION BY experiment_id)
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY {_NEWEST_FIRST}) = 1"""
