"""Queries on the history of training runs in ``experiment_runs`` and ``experiments``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panewright.ml.tracking import RUN_SCHEMA
from panewright.plans import experiments
from panewright.sources.tables import read_table
from panewright.storage.database import Database
from panewright.streaming.replay import batch_by_key, replay_rows
from panewright.streaming.runs import LATEST_RUNS_SPEC, start_latest_runs


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the shared ALS experiment's runs as the ``als_unit_runs`` view and return the latest run."""
    return experiments.latest_run(
        _read_runs(spark, data_dir),
        _read_experiments(spark, data_dir),
        "/shared/als_unit",
        "als_unit_runs",
    )


def run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs with a flattened schema and register them as the ``flat_runs`` view."""
    return experiments.flatten_runs(
        _read_runs(spark, data_dir), _read_experiments(spark, data_dir), "flat_runs"
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top three finished runs by accuracy."""
    return experiments.leaderboard(
        _read_runs(spark, data_dir), _read_experiments(spark, data_dir)
    )


def param_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accuracy for each value of every logged parameter."""
    return experiments.compare_params(_read_runs(spark, data_dir))


def family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, depth and best result for each tree of nested runs."""
    return experiments.summarize_run_trees(_read_runs(spark, data_dir))


def latest_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs as an out-of-order stream and return each experiment's latest run and run counts."""
    database = Database.scratch(spark, "experiments")
    start_job = partial(
        start_latest_runs,
        experiments=_read_experiments(spark, data_dir),
        database=database,
    )
    replay_rows(
        _read_runs(spark, data_dir), RUN_SCHEMA, batch_by_key("run_id"), start_job
    )
    return database.read(LATEST_RUNS_SPEC.name).drop(LATEST_RUNS_SPEC.partition_by)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def _read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments")
