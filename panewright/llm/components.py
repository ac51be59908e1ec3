"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from panewright.llm.arrays import to_numpy
from panewright.llm.execution import Batches, Columns, Workspace, map_batches

_BATCHES_PER_CHUNK = 50


class UnionFind:
    """Task-local disjoint sets over the rows of one batch. Rows with the same id start in the same set."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def roots(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the root (the smallest id in the set) for each of ``rows``."""
        return self._ids[self._roots[self._nodes[rows]]]

    def roots_of_ids(self, ids: np.ndarray) -> np.ndarray:
        """Return the root (the smallest id in the set) for each of ``ids``, which must be present in the batch."""
        return self._ids[self._roots[np.searchsorted(self._ids, ids)]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the set of each row in ``left`` with that of the corresponding row in ``right``."""
        left = self._nodes[left]
        right = self._nodes[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> Columns:
        """Return a minimal edge list for the sets: one edge from each non-root ``id`` to its ``root``."""
        is_child = self._roots != np.arange(len(self._ids))
        return {"id": self._ids[is_child], "root": self._ids[self._roots[is_child]]}


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``id`` in ``edges`` with its ``root``, the smallest id in its connected component.

    An edge is an ``id`` and a smaller ``root``. In each iteration, a node takes its smallest neighbour as its parent
    and all edges are redirected to parents, which halves path lengths and never adds an edge. To handle skew, the edges
    of a high-degree node are only aggregated, or joined in a way that adaptive query execution can split.
    """
    while True:
        edges = workspace.store(
            map_batches(
                edges.select("id", "root"), _contract_local_links, "id long, root long"
            )
        )
        endpoints = edges.select("id", col("root").alias("parent")).union(
            edges.select("root", lit(None))
        )
        is_leaf = (count("parent") == count("*")) & (F.min("parent") == F.max("parent"))
        is_converged = (count("parent") == 0) | is_leaf
        nodes = workspace.store(
            endpoints.groupBy("id").agg(
                F.min("parent").alias("parent"), is_converged.alias("is_settled")
            )
        )
        parents = nodes.select("id", coalesce("parent", "id").alias("root"))
        if nodes.filter("NOT is_settled").isEmpty():
            return parents
        edges = _relink_to_parents(edges, parents)


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and every other edge to the parents of its endpoints."""
    joined = edges.join(parents.toDF("id", "own"), "id").join(
        parents.toDF("root", "other"), "root"
    )
    src = when(col("own") == col("root"), col("id")).otherwise(col("own"))
    return joined.select(
        greatest(src, "other").alias("id"), least(src, "other").alias("root")
    ).filter("id > root")


def _contract_local_links(batches: Batches) -> Iterator[Columns]:
    """Contract edges within a partition using union-find, before any shuffle."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [to_numpy(batch[name]) for name in ("id", "root") for batch in chunk]
        )
        union_find = UnionFind(endpoints)
        union_find.unite(*np.arange(len(endpoints)).reshape(2, -1))
        yield union_find.links()
