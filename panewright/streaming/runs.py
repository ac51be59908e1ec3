"""Streaming aggregation of run records into each experiment's latest run and run counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from panewright.functions.clock import timestamp_ntz_literal
from panewright.plans.experiments import with_experiment_names
from panewright.storage.database import Database
from panewright.storage.keyed_table import KeyedTable, TableSpec
from panewright.streaming.runner import start_foreach_batch

LATEST_RUNS_SPEC = TableSpec(
    "latest_runs",
    ("experiment_id",),
    "bucket",
    "Each experiment's latest run and run counts",
    partition_follows_key=True,
)

_NUM_BUCKETS = 4


def start_latest_runs(
    runs: DataFrame,
    experiments: DataFrame,
    database: Database,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one summary row per experiment. State is also one row per experiment, so no watermark is needed."""
    newest_first = struct(
        isnull("start_time"),
        timestamp_ntz_literal("1970-01-01") - col("start_time"),
        "run_id",
    )
    summaries = runs.groupBy("experiment_id").agg(
        min_by(struct("run_id", "status", "start_time"), newest_first).alias("latest"),
        count("*").alias("run_count"),
        count_if(col("status") == "FAILED").alias("failed_count"),
    )

    def build_updates(df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash("experiment_id"), lit(_NUM_BUCKETS)).alias("bucket")
        enriched = with_experiment_names(df, experiments)
        return enriched.select(
            "experiment_id",
            "experiment_name",
            "latest.*",
            "run_count",
            "failed_count",
            bucket,
        )

    table = KeyedTable(database, LATEST_RUNS_SPEC, build_updates(summaries).schema)
    return start_foreach_batch(
        summaries,
        database,
        LATEST_RUNS_SPEC.name,
        lambda df, _: table.merge(build_updates(df)),
        every,
    )
