"""Export a binary decision tree as a table of human-readable split rules."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    shiftright,
    sort_array,
    when,
)

from panewright.ml.model import LABEL, Features, Model
from panewright.ml.training import row_weight
from panewright.sources.tables import from_records
from panewright.storage.scratch import create_scratch_dir

_NODE_SCHEMA = "node_id int, feature string, threshold double, left_indexes array<int>"


@dataclass(frozen=True)
class _Node:
    node_id: int
    feature: str | None = None
    threshold: float | None = None
    left_indexes: list[int] | None = None


def tree_rules(model: Model, df: DataFrame) -> DataFrame:
    """Return one row per tree node with its split rule, row count, positive count and majority label.

    The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``. Rows go left if ``feature`` is at most
    ``threshold`` or is in ``left_categories``. Counts are computed by applying the exported rules to ``df``, excluding
    rows with a missing feature or label.
    """
    nodes = _read_nodes(df.sparkSession, model)
    weight = row_weight(df)
    leaf_counts_df = (
        model.with_indexes(df.dropna(subset=[*model.features.names, LABEL]))
        .groupBy(_predict_leaf(nodes, 1, model.features).alias("leaf"))
        .agg(F.sum(weight).alias("rows"), F.sum(weight * col(LABEL)).alias("positives"))
    )
    path_to_root = array(
        *(shiftright("leaf", level) for level in range(max(nodes).bit_length()))
    )
    node_counts_df = (
        leaf_counts_df.withColumn("node_id", explode(path_to_root))
        .groupBy("node_id")
        .agg(
            F.sum("rows").alias("row_count"), F.sum("positives").alias("positive_count")
        )
    )
    splits_df = from_records(
        df.sparkSession, [asdict(node) for node in nodes.values()], _NODE_SCHEMA
    )
    return (
        _with_category_names(splits_df, model)
        .join(node_counts_df, "node_id", "left")
        .fillna(0, ["row_count", "positive_count"])
        .withColumn(
            "prediction", (2 * col("positive_count") > col("row_count")).cast("int")
        )
    )


def _read_nodes(spark: SparkSession, model: Model) -> dict[int, _Node]:
    """Save the tree and read back one row per node, since Spark only exposes the structure in the saved model."""
    if not model.pipeline:
        return {1: _Node(1)}
    assembler, tree = model.pipeline.stages
    model_path = create_scratch_dir(spark, "tree") / "model"
    tree.save(model_path.uri)
    rows_by_id = {
        row.id: row for row in spark.read.parquet((model_path / "data").uri).collect()
    }
    feature_by_column = {
        model.features.encoded(name): name for name in model.features.names
    }
    feature_names = [feature_by_column[column] for column in assembler.getInputCols()]

    nodes = {}
    stack = [(1, rows_by_id[0])]
    while stack:
        node_id, row = stack.pop()
        nodes[node_id] = _parse_node(node_id, row, feature_names, model.features)
        if row.leftChild >= 0:
            stack += [
                (2 * node_id, rows_by_id[row.leftChild]),
                (2 * node_id + 1, rows_by_id[row.rightChild]),
            ]
    return nodes


def _parse_node(
    node_id: int, row: Row, feature_names: list[str], features: Features
) -> _Node:
    if row.leftChild < 0:
        return _Node(node_id)
    feature = feature_names[row.split.featureIndex]
    left_values = row.split.leftCategoriesOrThreshold
    if feature in features.categorical:
        return _Node(
            node_id, feature, left_indexes=[int(value) for value in left_values]
        )
    return _Node(node_id, feature, threshold=left_values[0])


def _with_category_names(splits_df: DataFrame, model: Model) -> DataFrame:
    """Replace ``left_indexes`` with ``left_categories``, the sorted category names."""
    if not model.index:
        return splits_df.withColumn(
            "left_categories", lit(None).cast("array<string>")
        ).drop("left_indexes")
    exploded_df = splits_df.selectExpr(
        "node_id", "feature AS column_name", "explode(left_indexes) AS category_index"
    )
    decoded_df = exploded_df.join(model.index.table, ["column_name", "category_index"])
    names_df = decoded_df.groupBy("node_id").agg(
        sort_array(collect_list("category")).alias("left_categories")
    )
    return splits_df.join(names_df, "node_id", "left").drop("left_indexes")


def _predict_leaf(nodes: dict[int, _Node], node_id: int, features: Features) -> Column:
    node = nodes[node_id]
    if node.feature is None:
        return lit(node_id)
    value = col(features.encoded(node.feature))
    goes_left = (
        value <= node.threshold
        if node.left_indexes is None
        else value.isin(node.left_indexes)
    )
    left, right = (
        _predict_leaf(nodes, 2 * node_id + offset, features) for offset in (0, 1)
    )
    return when(goes_left, left).otherwise(right)
