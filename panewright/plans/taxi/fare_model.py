"""Fare prediction from trip distance and the pickup and drop-off feature tables."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
)

from panewright.functions.clock import TimestampLike
from panewright.functions.columns import all_of, is_finite
from panewright.ml.evaluation import regression_errors
from panewright.ml.tracking import Experiment
from panewright.operators.projections import filter_time_range
from panewright.plans.taxi.features import (
    DROPOFF_COUNT,
    DROPOFF_IS_WEEKEND,
    FARE,
    GROUPS,
    PICKUP_COUNT,
    PICKUP_MEAN_FARE,
    PICKUP_TIME,
)
from panewright.plans.taxi.lookups import with_features
from panewright.storage.database import Database
from panewright.storage.scratch import staging

INPUTS = (
    "trip_distance",
    PICKUP_MEAN_FARE,
    PICKUP_COUNT,
    DROPOFF_COUNT,
    DROPOFF_IS_WEEKEND,
)

_PASSTHROUGH_COLUMNS = ("trip_id", PICKUP_TIME, "trip_distance", FARE)
# Huber loss is quadratic for errors up to this many dollars and linear beyond.
_HUBER_DELTA_DOLLARS = 3.0
_IRLS_ITERATIONS = 4


def build_model_inputs(trips: DataFrame) -> DataFrame:
    """Return trips with a finite, positive distance and fare, joined to their features as of pickup time."""
    is_valid = all_of(
        is_finite(name) & (col(name) > 0) for name in ("trip_distance", FARE)
    )
    valid_trips = trips.filter(is_valid & isnotnull(PICKUP_TIME))
    features = {group: group.compute(trips) for group in GROUPS}
    return with_features(valid_trips, features, PICKUP_TIME).select(
        *dict.fromkeys(_PASSTHROUGH_COLUMNS + INPUTS)
    )


def run_fare_model(
    trips: DataFrame, database: Database, train_until: TimestampLike
) -> DataFrame:
    """Train on trips before ``train_until``, store predictions for the remaining trips and log the run."""
    with Experiment(database, "taxi_fare").start_run(
        "linear fare model"
    ) as run, staging(build_model_inputs(trips)) as staged:
        run.log_params({"train_until": train_until, "inputs": ",".join(INPUTS)})
        test_df = filter_time_range(staged, PICKUP_TIME, start=train_until)
        pipeline = _train(filter_time_range(staged, PICKUP_TIME, end=train_until))
        pipeline.save(run.model_folder.uri)
        run.log_pipeline(pipeline)
        predictions = pipeline.transform(test_df).select(
            *_PASSTHROUGH_COLUMNS, "predicted_fare"
        )
        stored = database.materialize(
            "fare_predictions", predictions, f"Predicted fares from {train_until} on"
        )
        run.log_metrics(regression_errors(stored, FARE, "predicted_fare"))
    return stored


def _train(train_df: DataFrame) -> PipelineModel:
    """Fit a linear model with Huber loss by iteratively reweighted least squares, for robustness to fare outliers.

    Distance is left unscaled. The other features are median-imputed and log-scaled with ``asinh``.
    """
    median_exprs = [
        percentile_approx(when(is_finite(name), col(name)), 0.5, 2000).alias(name)
        for name in INPUTS
    ]
    median_rate = percentile_approx(col(FARE) / col("trip_distance"), 0.5, 2000).alias(
        "rate"
    )
    medians = train_df.agg(*median_exprs, median_rate).first()
    if medians.rate is None:
        raise ValueError("there are no trips to train on")
    scaled_exprs = {
        f"scaled_{name}": f"asinh(if(abs({name}) < double('inf'), {name}, {float(medians[name] or 0)!r}D))"
        for name in INPUTS[1:]
    }
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in scaled_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(
            inputCols=["trip_distance", *scaled_exprs], outputCol="features"
        ),
    ]
    examples = PipelineModel(stages).transform(train_df)
    estimator = GeneralizedLinearRegression(
        family="gaussian",
        regParam=1e-6,
        labelCol=FARE,
        weightCol="weight",
        predictionCol="predicted_fare",
    )
    # Downweight distance outliers: their high leverage keeps their residuals small, so Huber loss alone misses them.
    leverage_weight = least(lit(1.0), 10 * medians.trip_distance / col("trip_distance"))
    abs_error = F.abs(col(FARE) - col("predicted_fare"))
    weight = (
        leverage_weight**2
        * _HUBER_DELTA_DOLLARS
        / greatest(abs_error, lit(_HUBER_DELTA_DOLLARS))
    )
    predictions = examples.withColumn(
        "predicted_fare", medians.rate * col("trip_distance")
    )
    for _ in range(_IRLS_ITERATIONS):
        model = estimator.fit(
            predictions.select("features", FARE, weight.alias("weight")).filter(
                "weight > 0"
            )
        )
        predictions = model.transform(examples)
    return PipelineModel([*stages, model])
