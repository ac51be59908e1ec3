"""Evaluation metrics for scored rows, which may be pre-aggregated into weighted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    inline,
    lit,
    log1p,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from panewright.ml.model import LABEL, Model
from panewright.ml.training import row_weight


def accuracy(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``accuracy`` over ``tested_rows``. Rows with a null label or prediction count as ``skipped_rows``."""
    is_correct = col("prediction") == col(LABEL)
    tested_count = _weighted_count(scored_df, is_correct.isNotNull())
    return scored_df.groupBy(*keys).agg(
        tested_count.alias("tested_rows"),
        _weighted_count(scored_df, is_correct.isNull()).alias("skipped_rows"),
        try_divide(_weighted_count(scored_df, is_correct), tested_count).alias(
            "accuracy"
        ),
    )


def confusion_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the binary confusion matrix and accuracy per group, ignoring null labels and predictions."""
    valid_df = scored_df.dropna(subset=[LABEL, "prediction"])
    is_positive = col(LABEL) == 1
    pred_positive = col("prediction") == 1
    return valid_df.groupBy(*keys).agg(
        F.sum(row_weight(valid_df)).alias("tested_rows"),
        _weighted_count(valid_df, is_positive).alias("positive_rows"),
        _weighted_count(valid_df, is_positive & pred_positive).alias("true_positives"),
        _weighted_count(valid_df, is_positive & ~pred_positive).alias(
            "false_negatives"
        ),
        _weighted_count(valid_df, ~is_positive & ~pred_positive).alias(
            "true_negatives"
        ),
        _weighted_count(valid_df, ~is_positive & pred_positive).alias(
            "false_positives"
        ),
        (
            _weighted_count(valid_df, is_positive == pred_positive)
            / F.sum(row_weight(valid_df))
        ).alias("accuracy"),
    )


def regression_errors(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Return the number of ``tested_rows``, the mean absolute error and the root mean squared error."""
    error = col(prediction_col) - col(label_col)
    metrics_df = scored_df.agg(
        count(error).alias("tested_rows"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    return metrics_df.first().asDict()


def majority_baselines(df: DataFrame, categories: dict[str, Column]) -> DataFrame:
    """Evaluate one baseline per entry in ``categories``, predicting each category's majority training label.

    ``df`` must have a ``label`` of 0 or 1 and an ``is_training`` flag. Ties predict 0, and test rows with a null or
    unseen category are skipped. Metrics come from per-category counts, which avoids joining predictions back to rows.
    """
    runs = array(
        *(
            struct(lit(n).alias("run_name"), c.alias("category"))
            for n, c in categories.items()
        )
    )
    is_training = col("is_training")
    is_positive = col(LABEL) == 1
    counts_df = (
        df.select("is_training", LABEL, inline(runs))
        .groupBy("run_name", "category")
        .agg(
            count_if(is_training).alias("train"),
            count_if(is_training & is_positive).alias("train_positive"),
            count_if(~is_training).alias("test"),
            count_if(~is_training & is_positive).alias("test_positive"),
        )
    )
    is_seen_sql = "category IS NOT NULL AND train > 0"
    correct_count_sql = (
        "if(2 * train_positive > train, test_positive, test - test_positive)"
    )
    return (
        counts_df.groupBy("run_name")
        .agg(
            expr(f"sum(if({is_seen_sql}, test, 0)) AS n_rows"),
            expr(f"sum(if({is_seen_sql}, 0, test)) AS skipped_rows"),
            expr(f"sum(if({is_seen_sql}, {correct_count_sql}, 0)) AS correct_rows"),
        )
        .withColumn("accuracy", try_divide("correct_rows", "n_rows"))
    )


def boosting_progress(model: Model, df: DataFrame) -> DataFrame:
    """Compute a boosted classifier's ``train_log_loss`` and test ``accuracy`` after each ``round_no``.

    Each tree is applied once. Cumulative sums of the weighted predictions give every round's margin in a single pass.
    """
    booster = model.pipeline.stages[-1]
    scored_df = model.encode(df).filter("status = 'scored'")
    margins = []
    for tree_index, (tree, tree_weight) in enumerate(
        zip(booster.trees, booster.treeWeights)
    ):
        scored_df = tree.transform(scored_df).withColumnRenamed(
            "prediction", f"vote_{tree_index}"
        )
        contribution = col(f"vote_{tree_index}") * tree_weight
        margins.append(margins[-1] + contribution if margins else contribution)
    margins_df = scored_df.select(
        *df.columns, posexplode(array(*margins)).alias("position", "margin")
    )

    is_training = col("is_training")
    is_positive = col(LABEL) == 1
    # Spark's boosted trees compute the probability of label 1 as 1 / (1 + exp(-2 * margin)).
    loss = log1p(exp(col("margin") * when(is_positive, -2).otherwise(2)))
    total_loss = F.sum(when(is_training, loss * row_weight(df)))
    correct_count = _weighted_count(
        df, ~is_training & ((col("margin") > 0) == is_positive)
    )
    return margins_df.groupBy((col("position") + 1).alias("round_no")).agg(
        _weighted_count(df, is_training).alias("train_rows"),
        _weighted_count(df, ~is_training).alias("tested_rows"),
        try_divide(total_loss, _weighted_count(df, is_training)).alias(
            "train_log_loss"
        ),
        try_divide(correct_count, _weighted_count(df, ~is_training)).alias("accuracy"),
    )


def _weighted_count(df: DataFrame, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, row_weight(df))))
