"""Root resolution for parent-child hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull

from panewright.storage.scratch import materialize


def find_roots(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node with its ``root`` and ``depth``. Nodes whose ancestor chain ends in a cycle are dropped.

    A root is a node whose parent is null or missing from ``nodes_df``. Uses pointer jumping, so a depth of ``d`` takes
    about ``log2(d)`` iterations, each of which rewrites only the unresolved nodes. Both sides of each join are
    materialized, so adaptive query execution can split partitions skewed by a common ancestor.
    """
    edges_df = nodes_df.select(
        col(node_col).alias("id"), col(parent_col).alias("parent")
    )
    node_ids_df = edges_df.select(col("id").alias("known"))
    # Join parentless nodes on their own ID to avoid skew on the null join key.
    frontier_df = materialize(
        edges_df.join(node_ids_df, coalesce("parent", "id") == col("known"), "left")
        .withColumn("at_root", isnull("parent") | isnull("known"))
        .selectExpr(
            "id",
            "if(at_root, id, parent) AS ancestor",
            "if(at_root, 0L, 1L) AS steps",
            "at_root",
        )
    )
    resolved_df = frontier_df.filter("at_root")
    while _is_progressing(frontier_df):
        pending_df = frontier_df.filter("NOT at_root")
        lookup_df = resolved_df.unionByName(pending_df).toDF(
            "ancestor", "next_ancestor", "next_steps", "next_at_root"
        )
        frontier_df = materialize(
            pending_df.join(lookup_df, "ancestor").selectExpr(
                "id",
                "next_ancestor AS ancestor",
                "steps + next_steps AS steps",
                "next_at_root AS at_root",
            )
        )
        resolved_df = resolved_df.unionByName(frontier_df.filter("at_root"))
    return resolved_df.select("id", "ancestor", "steps").toDF(node_col, "root", "depth")


def _is_progressing(frontier_df: DataFrame) -> bool:
    """Return whether the last iteration resolved some nodes but not all. If it resolved none, only cycles remain."""
    return bool(
        frontier_df.selectExpr("bool_or(at_root) AND NOT bool_and(at_root)").first()[0]
    )
