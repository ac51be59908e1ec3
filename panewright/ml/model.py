"""A fitted model wrapper that scores each row or reports why it could not be scored."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from panewright.functions.columns import all_not_null, first_match
from panewright.operators.categories import CategoryIndex
from panewright.storage.filesystem import StoragePath

LABEL = "label"
WEIGHT = "weight"


@dataclass(frozen=True)
class Features:
    """A model's feature columns: categorical (strings, matched exactly) and numeric."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return self.categorical + self.numeric

    def complete(self) -> Column:
        """Return a condition that is true when no feature is null."""
        return all_not_null(*self.names)

    def encoded(self, name: str) -> str:
        """Return the name of the column that represents feature ``name`` in the feature vector."""
        return f"{name}_index" if name in self.categorical else name


@dataclass(frozen=True)
class Model:
    """A Spark ML pipeline and its category ``index``. Both are ``None`` if there were no training rows."""

    features: Features
    index: CategoryIndex | None = None
    pipeline: PipelineModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``status``, ``prediction`` and, for classifiers, the ``probability`` of label 1. No row is dropped.

        The status is ``null_feature``, ``unseen_category`` or ``scored``; the other two are null for unscored rows.
        Supports streaming DataFrames.
        """
        encoded_df = self.encode(df)
        outputs = dict.fromkeys(("prediction", "probability"), lit(None).cast("double"))
        if self.pipeline:
            encoded_df = self.pipeline.stages[-1].transform(encoded_df)
            outputs["prediction"] = col("prediction")
            if "probability" in encoded_df.columns:
                outputs["probability"] = get(vector_to_array(col("probability")), 1)
        is_scored = col("status") == "scored"
        return encoded_df.select(
            *df.columns,
            "status",
            *(when(is_scored, v).alias(n) for n, v in outputs.items()),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``status`` and the ``features`` vector, with missing values encoded as NaN."""
        if not self.pipeline:
            status = first_match(
                null_feature=~self.features.complete(), unseen_category=lit(True)
            )
            return df.withColumn("status", status)
        encoded_df = self.pipeline.stages[0].transform(self.with_indexes(df))
        is_seen = all_not_null(*map(self.features.encoded, self.features.categorical))
        status = first_match(
            null_feature=~self.features.complete(),
            unseen_category=~is_seen,
            scored=lit(True),
        )
        return encoded_df.select(*df.columns, status.alias("status"), "features")

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add an index column for each categorical feature."""
        return self.index.apply(df, self.features.categorical) if self.index else df

    def save(self, folder: StoragePath) -> None:
        """Save the model and its category index to a new folder."""
        if self.pipeline:
            self.pipeline.save((folder / "pipeline").uri)
        if self.index:
            self.index.table.write.parquet((folder / "categories").uri)
        (folder / "inputs.json").write_text(json.dumps(asdict(self.features)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by :meth:`save`."""
        folder = StoragePath(spark, path)
        feature_config = json.loads((folder / "inputs.json").read_text())
        pipeline_path = folder / "pipeline"
        categories_path = folder / "categories"
        return cls(
            Features(
                tuple(feature_config["categorical"]), tuple(feature_config["numeric"])
            ),
            (
                CategoryIndex(spark.read.parquet(categories_path.uri))
                if categories_path.exists()
                else None
            ),
            PipelineModel.load(pipeline_path.uri) if pipeline_path.exists() else None,
        )
