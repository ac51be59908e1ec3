"""Reports on logged training runs, from the library's run table or any run history with the same schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from panewright.functions.clock import exact_elapsed_seconds
from panewright.functions.logged import final_metric, final_param
from panewright.functions.text import parse_as
from panewright.operators.hierarchy import find_roots
from panewright.operators.ranking import latest_rows, top_n_per_key


def latest_run(
    runs: DataFrame, experiments: DataFrame, experiment_name: str, view_name: str
) -> DataFrame:
    """Register the named experiment's runs as a temp view and return the most recently started run, if any."""
    matching_experiments = experiments.filter(col("experiment_name") == experiment_name)
    runs.join(matching_experiments, "experiment_id", "left_semi").select(
        *runs.columns
    ).createOrReplaceTempView(view_name)
    return latest_rows(
        runs.sparkSession.table(view_name), "start_time", tie_break="run_id"
    )


def flatten_runs(runs: DataFrame, experiments: DataFrame, view_name: str) -> DataFrame:
    """Register and return a temp view of all runs, with top-level columns for duration, max depth and final accuracy."""
    flattened_df = with_experiment_names(runs, experiments).select(
        "run_id",
        "experiment_name",
        "run_name",
        "status",
        "start_time",
        exact_elapsed_seconds("end_time", "start_time").alias("duration_seconds"),
        final_metric("accuracy").alias("accuracy"),
        parse_as(final_param("max_depth"), "int").alias("max_depth"),
    )
    flattened_df.createOrReplaceTempView(view_name)
    return runs.sparkSession.table(view_name)


def leaderboard(runs: DataFrame, experiments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each experiment's ``top_n`` finished runs by accuracy, breaking ties by latest start time."""
    order_by = [desc("accuracy"), desc_nulls_last("start_time"), asc("run_id")]
    top_runs = top_n_per_key(
        _filter_finished_with_accuracy(runs), ["experiment_id"], order_by, top_n
    )
    return with_experiment_names(top_runs, experiments).select(
        "experiment_id",
        "place",
        "experiment_name",
        "run_id",
        "run_name",
        "start_time",
        "accuracy",
    )


def compare_params(runs: DataFrame) -> DataFrame:
    """Summarize the accuracy of finished runs by experiment, parameter and value.

    Only the last value that a run logged for each parameter is used.
    """
    indexed_params = "transform(params, (entry, position) -> struct(entry.name, position, entry.value))"
    sorted_params = f"sort_array(filter({indexed_params}, entry -> entry.name IS NOT NULL AND entry.value IS NOT NULL))"
    latest_params = "filter(by_name, (entry, i) -> entry.name IS DISTINCT FROM get(by_name, i + 1).name)"
    return (
        _filter_finished_with_accuracy(runs)
        .selectExpr("experiment_id", "accuracy", f"{sorted_params} AS by_name")
        .selectExpr(
            "experiment_id",
            "accuracy",
            f"inline({latest_params}) AS (param_name, position, param_value)",
        )
        .groupBy("experiment_id", "param_name", "param_value")
        .agg(
            count("*").alias("run_count"),
            avg("accuracy").alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        )
    )


def summarize_run_trees(runs: DataFrame) -> DataFrame:
    """Return the run count, depth and most accurate run of each root run's tree."""
    scores = runs.select("run_id", final_metric("accuracy").alias("accuracy"))
    best_run = F.min(when(isnotnull("accuracy"), struct(-col("accuracy"), "run_id")))
    return (
        find_roots(runs, "run_id", "parent_run_id")
        .join(scores, "run_id")
        .groupBy(col("root").alias("root_run_id"))
        .agg(
            count("*").alias("run_count"),
            F.max("depth").cast("int").alias("depth"),
            best_run["run_id"].alias("best_run_id"),
            F.max("accuracy").alias("best_accuracy"),
        )
    )


def explode_run_details(runs: DataFrame) -> DataFrame:
    """Explode ``runs`` into one row per logged param or metric, with its ``kind``, ``name`` and string ``value``."""
    params = runs.select("run_name", lit("param").alias("kind"), inline("params"))
    metrics = runs.select("run_name", lit("metric").alias("kind"), inline("metrics"))
    return params.unionByName(metrics.withColumn("value", col("value").cast("string")))


def with_experiment_names(df: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add ``experiment_name`` by joining on ``experiment_id``. Unmatched rows get null."""
    names = experiments.select("experiment_id", "experiment_name")
    return df.drop("experiment_name").join(names, "experiment_id", "left")


def _filter_finished_with_accuracy(runs: DataFrame) -> DataFrame:
    finished_runs = runs.filter("status = 'FINISHED'").withColumn(
        "accuracy", final_metric("accuracy")
    )
    return finished_runs.filter(isnotnull("accuracy"))
