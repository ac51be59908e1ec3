"""Training and scoring jobs for the advanced life support (ALS) model."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from panewright import __version__
from panewright.functions.clock import TimestampLike
from panewright.functions.logged import final_metric, final_param
from panewright.ml.evaluation import accuracy
from panewright.ml.model import LABEL, Model
from panewright.ml.tracking import Experiment, Run
from panewright.ml.training import train_tree
from panewright.operators.splits import SEED, TRAIN_TEST, split
from panewright.plans.experiments import explode_run_details
from panewright.plans.fire.als_data import FEATURES, is_training, build_training_data
from panewright.plans.fire.layout import LAYOUT, RECEIVED_TIME
from panewright.sources.csv import read_csv
from panewright.sources.files import list_data_files
from panewright.storage.database import Database
from panewright.storage.scratch import staging

EXPERIMENT = "als_unit"
MAX_DEPTH = 3
PREDICTIONS = "als_predictions"


def run_training_job(
    spark: SparkSession,
    source: str,
    database: Database,
    run_name: str,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Train and evaluate on a random 80/20 split of the CSV data at ``source``, save the model and log the run.

    Returns every row with its ``split`` and ``prediction``, plus the ``run_accuracy`` read back from the run table.
    """
    experiment = Experiment(database, EXPERIMENT)
    split_df = split(build_training_data(read_csv(spark, source, LAYOUT)), seed=seed)
    with database.exclusive("als_training"):
        with experiment.start_run(run_name) as run, staging(split_df) as staged_df:
            run.log_params(
                {
                    "source": source,
                    "seed": seed,
                    "max_depth": max_depth,
                    "train_share": TRAIN_TEST["train"],
                }
            )
            model = train_tree(
                staged_df.filter("split = 'train'"), FEATURES, max_depth, seed
            )
            run.log_model(model)
            prediction = when(isnotnull(LABEL), col("prediction").cast("int"))
            scored_df = model.score(staged_df).select(
                *staged_df.columns, prediction.alias("prediction")
            )
            stored_df = database.materialize(
                "als_training_rows", scored_df, "The rows of the latest training run"
            )
            run.log_metrics(_split_metrics(stored_df))
        run_accuracy = (
            experiment.latest_run().select(final_metric("accuracy")).first()[0]
        )
    return stored_df.withColumn("run_accuracy", lit(run_accuracy).cast("double"))


def train_and_save(
    calls: DataFrame,
    database: Database,
    train_until: TimestampLike,
    max_depth: int = MAX_DEPTH,
) -> str:
    """Train on the calls received before ``train_until``, log the run and return the path of the saved model."""
    with Experiment(database, EXPERIMENT).start_run(
        f"trained until {train_until}"
    ) as run:
        run.log_params({"train_until": train_until, "max_depth": max_depth})
        train_df = build_training_data(calls, RECEIVED_TIME).filter(
            is_training(train_until)
        )
        return run.log_model(train_tree(train_df, FEATURES, max_depth))


def score_calls(calls: DataFrame, model_path: str) -> DataFrame:
    """Score batch or streaming calls with a saved model. Every input row is returned with its scoring ``status``."""
    scored_df = Model.load(calls.sparkSession, model_path).score(
        build_training_data(calls, "record_id", RECEIVED_TIME)
    )
    return scored_df.select(
        "record_id",
        RECEIVED_TIME,
        "status",
        LABEL,
        "probability",
        col("prediction").cast("int"),
    )


def run_batch_scoring(
    calls: DataFrame, database: Database, model_path: str
) -> DataFrame:
    """Overwrite the predictions table with the output of :func:`score_calls` and log scored and skipped row counts."""
    with database.exclusive(PREDICTIONS), Experiment(database, "als_scoring").start_run(
        "batch scoring"
    ) as run:
        run.log_params({"model_path": model_path})
        stored_df = database.materialize(
            PREDICTIONS, score_calls(calls, model_path), "Predicted ALS units"
        )
        is_scored = col("status") == "scored"
        counts = stored_df.agg(
            count_if(is_scored).alias("scored_rows"),
            count_if(~is_scored).alias("skipped_rows"),
        )
        run.log_metrics(counts.first().asDict())
    return stored_df


def run_logged_training(
    calls: DataFrame, database: Database, seed: int = SEED, max_depth: int = MAX_DEPTH
) -> Run:
    """Train on 80% of the calls and log everything needed to inspect the run and reproduce it with :func:`repeat_run`.

    The split is keyed on call number, so it does not depend on the table's physical layout.
    """
    split_df = split(
        build_training_data(calls, "call_number"), seed=seed, key="call_number"
    ).drop("call_number")
    with Experiment(database, EXPERIMENT).start_run("logged training") as run, staging(
        split_df
    ) as staged_df:
        run.log_params(
            {"seed": seed, "max_depth": max_depth, "features": ",".join(FEATURES.names)}
        )
        run.log_params(
            {
                "spark_version": calls.sparkSession.version,
                "library_version": __version__,
            }
        )
        run.log_params(
            {
                "data_fingerprint": staged_df.selectExpr(
                    "sum(CAST(xxhash64(*) AS decimal(38)))"
                ).first()[0]
            }
        )
        start_time = time.monotonic()
        model = train_tree(
            staged_df.filter("split = 'train'"), FEATURES, max_depth, seed
        )
        run.log_metrics({"fit_seconds": time.monotonic() - start_time})
        run.log_model(model)
        run.log_metrics(_split_metrics(model.score(staged_df)))
    return run


def inspect_run(database: Database, run: Run) -> DataFrame:
    """Return one row for each param, metric and model file of a logged run. A file's value is its size."""
    model_files = list_data_files(database.spark, run.model_folder.uri).select(
        lit(run.run_name).alias("run_name"),
        lit("model_file").alias("kind"),
        col("file_path").alias("name"),
        col("file_size").cast("string").alias("value"),
    )
    return explode_run_details(
        Experiment(database, EXPERIMENT).recorded(run)
    ).unionByName(model_files)


def repeat_run(calls: DataFrame, database: Database, run_id: str) -> Run:
    """Retrain with the params of a logged run. A matching ``data_fingerprint`` indicates that the input is unchanged."""
    run_df = Experiment(database, EXPERIMENT).runs().filter(col("run_id") == run_id)
    params = run_df.select(final_param("seed"), final_param("max_depth")).first()
    if params is None or None in tuple(params):
        raise LookupError(f"no run {run_id} with a seed and a depth in {database.name}")
    return run_logged_training(calls, database, *map(int, params))


def _split_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    metrics_by_split = {
        row.split: row.asDict() for row in accuracy(scored_df, ["split"]).collect()
    }
    default_metrics = {"tested_rows": 0, "skipped_rows": 0, "accuracy": None}
    train = metrics_by_split.get("train", default_metrics)
    test = metrics_by_split.get("test", default_metrics)
    return {
        "train_rows": train["tested_rows"],
        "tested_rows": test["tested_rows"],
        "skipped_rows": train["skipped_rows"] + test["skipped_rows"],
        "train_accuracy": train["accuracy"],
        "accuracy": test["accuracy"],
    }
