"""Queries for the model that predicts whether a dispatched unit provides advanced life support (ALS)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panewright.ml.model import LABEL
from panewright.operators.categories import learn_category_index
from panewright.operators.splits import report_split, split
from panewright.plans.fire import als_data, als_jobs, als_studies
from panewright.plans.fire.layout import CALL_TABLE_SCHEMA, DISPATCH_TIME, LAYOUT
from panewright.sources.lines import unpack_to_temp_folder, parse_lines
from panewright.sources.tables import read_table, repartition_if_needed
from panewright.storage.database import Database
from panewright.streaming.fire import STREAMED_PREDICTIONS_TABLE, start_scoring
from panewright.streaming.replay import batch_by_key, replay_rows

TRAIN_UNTIL = "2022-10-01"


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed candidate features and label for every call."""
    return als_data.build_training_data(
        _read_calls(spark, data_dir), "record_id", "number_of_alarms", DISPATCH_TIME
    ).select(
        "record_id",
        "call_type",
        "station_area",
        "final_priority",
        "number_of_alarms",
        "unit_type",
        DISPATCH_TIME,
        "response_seconds",
        LABEL,
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a row-level random 80/20 train/test split and log the row counts."""
    split_calls = split(
        _read_calls(spark, data_dir).select("record_id"), key="record_id"
    )
    report_split(split_calls)
    return split_calls


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an 80/20 train/test split grouped by call, so all units of a call are in the same split."""
    return split(
        _read_calls(spark, data_dir).select("record_id", "call_number"),
        key="call_number",
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the call types and unit types by descending frequency."""
    return learn_category_index(
        _read_calls(spark, data_dir), als_data.FEATURES.categorical
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for every call with no null features or unseen categories."""
    return als_data.build_feature_vectors(_read_calls(spark, data_dir), TRAIN_UNTIL)


def skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls skipped during training and scoring, by reason."""
    return als_data.count_skipped_rows(_read_calls(spark, data_dir), TRAIN_UNTIL)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature and label drift in the new export relative to the stored calls."""
    new_calls = parse_lines(
        repartition_if_needed(read_table(spark, data_dir, "fire_csv_lines")), LAYOUT
    )
    return als_data.compute_feature_drift(new_calls, _read_calls(spark, data_dir))


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree from the export files, save the model and its predictions, and log the run."""
    folder = unpack_to_temp_folder(
        read_table(spark, data_dir, "fire_csv_lines"), LAYOUT.names
    )
    return als_jobs.run_training_job(
        spark, folder, _database(spark), run_name="random 80/20 split"
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a decision tree, then return the scored calls from the predictions table."""
    calls = _read_calls(spark, data_dir)
    database = _database(spark)
    predictions = als_jobs.run_batch_scoring(
        calls, database, als_jobs.train_and_save(calls, database, TRAIN_UNTIL)
    )
    is_training_row = als_data.is_training(TRAIN_UNTIL) & predictions[LABEL].isNotNull()
    scored_calls = predictions.filter("status = 'scored'")
    return scored_calls.select(
        "record_id",
        is_training_row.alias("is_training"),
        LABEL,
        "probability",
        "prediction",
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all calls as a stream with a saved decision tree and return the predictions table."""
    calls = _read_calls(spark, data_dir)
    database = _database(spark)
    model_path = als_jobs.train_and_save(calls, database, TRAIN_UNTIL)
    start_job = partial(start_scoring, database=database, model_path=model_path)
    replay_rows(
        calls.select("record_id", *als_data.INPUT_FIELDS),
        CALL_TABLE_SCHEMA,
        batch_by_key("record_id"),
        start_job,
    )
    return database.read(STREAMED_PREDICTIONS_TABLE).select(
        "record_id", "status", LABEL, "prediction"
    )


def run_autolog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train once and list every parameter, metric and model artifact logged for the run."""
    database = _database(spark)
    return als_jobs.inspect_run(
        database, als_jobs.run_logged_training(_read_calls(spark, data_dir), database)
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of three majority-class baselines."""
    return als_studies.evaluate_baselines(
        _read_calls(spark, data_dir), _database(spark), TRAIN_UNTIL
    )


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's confusion matrix per unit type on a time-based holdout set."""
    return als_studies.evaluate_holdout(_read_calls(spark, data_dir), TRAIN_UNTIL)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained decision tree as a table of human-readable splits."""
    return als_studies.explain_tree(_read_calls(spark, data_dir))


def depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four maximum tree depths using three-fold cross-validation."""
    return als_studies.tune_max_depth(_read_calls(spark, data_dir), _database(spark))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution to accuracy by ablation."""
    return als_studies.ablate_features(
        _read_calls(spark, data_dir), _database(spark), TRAIN_UNTIL
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest model accuracy with monthly retraining."""
    return als_studies.run_monthly_backtest(
        _read_calls(spark, data_dir), _database(spark)
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and accuracy of boosted trees after each of ten iterations."""
    return als_studies.evaluate_boosting(
        _read_calls(spark, data_dir), _database(spark), TRAIN_UNTIL
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_calls")


def _database(spark: SparkSession) -> Database:
    return Database.scratch(spark, "als")
