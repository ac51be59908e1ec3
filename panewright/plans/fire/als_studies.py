"""Evaluation and tuning studies for the advanced life support (ALS) model.

Each study reads the calls once and runs all its trials on pre-aggregated, weighted examples. Trials are logged as
nested runs, and the results are read back from the run table.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, zeroifnull

from panewright.concurrency import map_in_parallel
from panewright.functions.clock import TimestampLike, month_key
from panewright.functions.logged import final_metric, final_param, metric_history
from panewright.ml.evaluation import (
    accuracy,
    boosting_progress,
    confusion_counts,
    majority_baselines,
)
from panewright.ml.model import LABEL, Features
from panewright.ml.rules import tree_rules
from panewright.ml.tracking import Experiment, Run
from panewright.ml.training import (
    TrainingSet,
    aggregate_to_weighted_rows,
    decision_tree,
    train_tree,
    training_set,
)
from panewright.operators.projections import block_filter_pushdown
from panewright.operators.splits import SEED
from panewright.plans.fire.als_data import FEATURES, is_training, build_training_data
from panewright.plans.fire.als_jobs import MAX_DEPTH
from panewright.plans.fire.layout import RECEIVED_TIME, parse_timestamps
from panewright.storage.database import Database
from panewright.storage.scratch import materialize, staging

EXPERIMENT = "als_studies"


def evaluate_baselines(
    calls: DataFrame, database: Database, train_until: TimestampLike
) -> DataFrame:
    """Evaluate three majority-class baselines that a trained model should outperform, logging each as a run."""
    baselines = {
        "overall": lit(""),
        "by_unit_type": col("unit_type"),
        "by_call_type": col("call_type"),
    }
    df = parse_timestamps(calls, RECEIVED_TIME).select(
        *FEATURES.categorical,
        is_training(train_until),
        col("als_unit").cast("int").alias(LABEL),
    )
    results = majority_baselines(
        block_filter_pushdown(df).dropna(subset=["is_training", LABEL]), baselines
    ).collect()
    default_metrics = {
        "n_rows": 0,
        "skipped_rows": 0,
        "correct_rows": 0,
        "accuracy": None,
    }
    metrics = {
        row.run_name: {name: row[name] for name in default_metrics} for row in results
    }
    experiment = Experiment(database, EXPERIMENT)
    with experiment.start_run("baselines") as study:
        for name in baselines:
            with study.start_child(name) as run:
                run.log_params({"train_until": train_until})
                run.log_metrics(metrics.get(name, default_metrics))
    count_cols = _count_columns("n_rows", "skipped_rows", "correct_rows")
    return experiment.recorded(*study.children).select(
        "run_name", *count_cols, _accuracy_column()
    )


def evaluate_holdout(
    calls: DataFrame, train_until: TimestampLike, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute confusion matrix counts and accuracy per unit type on the calls after the training period."""
    examples = materialize(
        _aggregate_examples(calls, FEATURES, is_training(train_until))
    )
    model = train_tree(examples.filter("is_training"), FEATURES, max_depth)
    return confusion_counts(
        model.score(examples.filter("NOT is_training")), ["unit_type"]
    )


def explain_tree(calls: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Train a decision tree on all calls with non-null features and label, and return its splits and row counts."""
    examples = materialize(_aggregate_examples(calls, FEATURES))
    return tree_rules(train_tree(examples, FEATURES, max_depth), examples)


def tune_max_depth(
    calls: DataFrame,
    database: Database,
    depths: Sequence[int] = (1, 3, 5, 8),
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate tree depths. Folds are grouped by call number, and ties are broken by the smallest depth."""
    experiment = Experiment(database, EXPERIMENT)
    fold_col = pmod(zeroifnull("call_number"), lit(num_folds)).alias("fold")
    with (
        experiment.start_run("depth search") as study,
        staging(_aggregate_examples(calls, FEATURES, fold_col)) as examples,
    ):

        def evaluate_fold(fold: int) -> list[float | None]:
            is_holdout = col("fold") == fold
            with training_set(examples.filter(~is_holdout), FEATURES) as train_set:

                def evaluate_depth(depth: int) -> float | None:
                    run = study.start_child(f"depth {depth} fold {fold}")
                    run.log_params({"fold": fold})
                    return _run_trial(
                        run, train_set, examples.filter(is_holdout), depth
                    )

                return map_in_parallel(database.spark, evaluate_depth, depths)

        scores_by_depth = dict(
            zip(
                depths,
                zip(*map_in_parallel(database.spark, evaluate_fold, range(num_folds))),
            )
        )
        best_depth = max(
            sorted(depths),
            key=lambda depth: fmean(
                [s for s in scores_by_depth[depth] if s is not None] or [0]
            ),
        )
        study.log_params({"best_max_depth": best_depth})
    param_cols = [
        final_param(name).cast("int").alias(name) for name in ("max_depth", "fold")
    ]
    trials = experiment.recorded(*study.children).select(
        *param_cols, *_count_columns("train_rows", "tested_rows"), _accuracy_column()
    )
    return trials.withColumn("is_best", col("max_depth") == best_depth)


def ablate_features(
    calls: DataFrame, database: Database, train_until: TimestampLike
) -> DataFrame:
    """Measure the change in test accuracy from dropping each feature or adding the alarm count.

    All trials use the same rows.
    """
    candidates = Features(FEATURES.categorical, (*FEATURES.numeric, "number_of_alarms"))
    feature_sets = {
        "base": FEATURES.names,
        "with_number_of_alarms": candidates.names,
    } | {
        f"without_{dropped}": [name for name in FEATURES.names if name != dropped]
        for dropped in FEATURES.names
    }
    experiment = Experiment(database, EXPERIMENT)
    with (
        experiment.start_run("feature ablation") as study,
        staging(
            _aggregate_examples(calls, candidates, is_training(train_until))
        ) as examples,
        training_set(examples.filter("is_training"), candidates) as train_set,
    ):

        def evaluate_feature_set(name: str) -> float | None:
            holdout_df = examples.filter("NOT is_training")
            return _run_trial(
                study.start_child(name),
                train_set,
                holdout_df,
                MAX_DEPTH,
                feature_sets[name],
            )

        base_accuracy, *_ = map_in_parallel(
            database.spark, evaluate_feature_set, feature_sets
        )
    return experiment.recorded(*study.children).select(
        col("run_name").alias("feature_set"),
        *_count_columns("train_rows", "tested_rows"),
        _accuracy_column(),
        (final_metric("accuracy") - base_accuracy).alias("accuracy_change"),
    )


def run_monthly_backtest(
    calls: DataFrame, database: Database, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each month after the first with a tree trained on all prior months."""
    experiment = Experiment(database, EXPERIMENT)
    month_col = month_key(RECEIVED_TIME).alias("yyyy_mm")
    with (
        experiment.start_run("backtest") as study,
        staging(_aggregate_examples(calls, FEATURES, month_col)) as examples,
    ):

        def evaluate_month(month: str) -> None:
            with training_set(
                examples.filter(col("yyyy_mm") < month), FEATURES
            ) as train_set:
                _run_trial(
                    study.start_child(month),
                    train_set,
                    examples.filter(col("yyyy_mm") == month),
                    max_depth,
                )

        months = sorted(
            row.yyyy_mm for row in examples.select("yyyy_mm").distinct().collect()
        )
        map_in_parallel(database.spark, evaluate_month, months[1:])
    return experiment.recorded(*study.children).select(
        col("run_name").alias("yyyy_mm"),
        *_count_columns("train_rows", "tested_rows"),
        final_metric("skipped_rows").cast("bigint").alias("unseen_rows"),
        _accuracy_column(),
    )


def evaluate_boosting(
    calls: DataFrame,
    database: Database,
    train_until: TimestampLike,
    num_trees: int = 10,
) -> DataFrame:
    """Train gradient-boosted trees and return the training loss and test accuracy after each boosting round."""
    experiment = Experiment(database, EXPERIMENT)
    estimator = GBTClassifier(
        maxIter=num_trees, maxDepth=MAX_DEPTH, stepSize=0.3, seed=SEED
    )
    with (
        experiment.start_run("boosted trees") as run,
        staging(
            _aggregate_examples(calls, FEATURES, is_training(train_until))
        ) as examples,
        training_set(examples.filter("is_training"), FEATURES) as train_set,
    ):
        if not train_set.row_count:
            raise ValueError(
                f"there are no complete calls before {train_until} to train on"
            )
        model = train_set.fit(estimator)
        run.log_params({"train_until": train_until, "max_depth": MAX_DEPTH})
        run.log_pipeline(model.pipeline)
        for step in sorted(boosting_progress(model, examples).collect()):
            run.log_metrics(step.asDict())
    history = arrays_zip(
        *(
            metric_history(name).alias(name)
            for name in ("round_no", "train_log_loss", "accuracy")
        )
    )
    steps = experiment.recorded(run).select(
        *_count_columns("train_rows", "tested_rows"), inline(history)
    )
    return steps.select(
        col("round_no").cast("int"),
        "train_rows",
        "tested_rows",
        "train_log_loss",
        "accuracy",
    )


def _aggregate_examples(
    calls: DataFrame, features: Features, *group_cols: Column
) -> DataFrame:
    """Aggregate calls with non-null features and label into weighted rows by features, label and ``group_cols``."""
    required_cols = [*features.names, LABEL]
    valid_df = build_training_data(
        calls, "call_number", "number_of_alarms", RECEIVED_TIME
    ).dropna(subset=required_cols)
    selected_df = valid_df.select(*required_cols, *group_cols)
    return aggregate_to_weighted_rows(selected_df, selected_df.columns)


def _run_trial(
    run: Run,
    train_set: TrainingSet,
    holdout_df: DataFrame,
    max_depth: int,
    feature_names: Sequence[str] = FEATURES.names,
) -> float | None:
    """Fit and evaluate one decision tree, log it to ``run`` and return its holdout accuracy."""
    with run:
        run.log_params({"max_depth": max_depth, "features": ",".join(feature_names)})
        result = accuracy(
            train_set.fit(decision_tree(max_depth), feature_names).score(holdout_df)
        ).first()
        run.log_metrics({"train_rows": train_set.row_count, **result.asDict()})
    return result.accuracy


def _count_columns(*metric_names: str) -> list[Column]:
    return [final_metric(name).cast("bigint").alias(name) for name in metric_names]


def _accuracy_column() -> Column:
    return final_metric("accuracy").alias("accuracy")
