"""Training for tree-based models.

Duplicate rows are first aggregated into one weighted example. The raw table is therefore scanned once, and training
iterates over the distinct examples, whose count grows far more slowly than the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from panewright.ml.model import LABEL, WEIGHT, Features, Model
from panewright.operators.categories import CategoryIndex, learn_category_index
from panewright.operators.splits import SEED
from panewright.storage.scratch import staging

_MIN_BINS = 64
_EXAMPLES_PER_PARTITION = 50_000


@dataclass(frozen=True)
class TrainingSet:
    """Weighted examples aggregated from ``row_count`` source rows, reusable across fits."""

    examples: DataFrame
    row_count: int
    untrained: Model
    bins: int

    def fit(
        self, estimator: Estimator, feature_names: Sequence[str] | None = None
    ) -> Model:
        """Fit a Spark ML tree estimator on ``feature_names``, or on all features by default."""
        if not self.row_count:
            return self.untrained
        model = self.untrained
        assembler = VectorAssembler(
            inputCols=[
                model.features.encoded(name)
                for name in feature_names or model.features.names
            ],
            outputCol="features",
            handleInvalid="keep",
        )
        params = {estimator.weightCol: WEIGHT, estimator.maxBins: self.bins}
        fitted_model = estimator.fit(assembler.transform(self.examples), params)
        return replace(model, pipeline=PipelineModel([assembler, fitted_model]))


@contextmanager
def training_set(
    rows: DataFrame, features: Features, classes: int | None = 2
) -> Iterator[TrainingSet]:
    """Yield a cached training set built from the ``rows`` with no missing feature or ``label``.

    ``classes`` is the number of label classes, or ``None`` for regression. Examples are partitioned and sorted by
    value, so the same rows produce the same model regardless of the source table's partitioning or other contents.
    Each category gets its own index and bin.
    """
    columns = [*features.names, LABEL]
    with staging(
        aggregate_to_weighted_rows(rows.dropna(subset=columns), columns)
    ) as weighted_df:
        example_count, row_count = weighted_df.agg(
            count("*"), zeroifnull(F.sum(WEIGHT))
        ).first()
        needs_index = row_count and features.categorical
        index = (
            CategoryIndex(
                learn_category_index(weighted_df, features.categorical, WEIGHT)
            )
            if needs_index
            else None
        )
        cardinalities = index.sizes() if index else {}
        model = Model(features, index)
        train_df = model.with_indexes(weighted_df).repartition(
            example_count // _EXAMPLES_PER_PARTITION + 1, *columns
        )
        train_df = train_df.sortWithinPartitions(*columns)
        for name, cardinality in cardinalities.items():
            index_col = features.encoded(name)
            train_df = train_df.withColumn(
                index_col, col(index_col).cast("double")
            ).withMetadata(index_col, _nominal_metadata(cardinality))
        if classes:
            train_df = train_df.withMetadata(LABEL, _nominal_metadata(classes))
        train_df.persist()
        try:
            yield TrainingSet(
                train_df, row_count, model, max([_MIN_BINS, *cardinalities.values()])
            )
        finally:
            train_df.unpersist()


def decision_tree(max_depth: int = 3, seed: int = SEED) -> DecisionTreeClassifier:
    """Create an unfitted decision tree classifier."""
    return DecisionTreeClassifier(maxDepth=max_depth, seed=seed)


def train_tree(
    rows: DataFrame,
    features: Features,
    max_depth: int = 3,
    seed: int = SEED,
    classes: int = 2,
) -> Model:
    """Fit the category indexes and a decision tree for ``label``, skipping rows with a missing feature or label."""
    with training_set(rows, features, classes) as train_set:
        return train_set.fit(decision_tree(max_depth, seed))


def row_weight(rows: DataFrame) -> Column:
    """Return the ``weight`` column if ``rows`` is pre-aggregated, otherwise a literal 1."""
    return col(WEIGHT) if WEIGHT in rows.columns else lit(1)


def aggregate_to_weighted_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and sum each group's row weights into ``weight``."""
    return rows.groupBy(*columns).agg(F.sum(row_weight(rows)).alias(WEIGHT))


def _nominal_metadata(cardinality: int) -> dict[str, dict[str, object]]:
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
