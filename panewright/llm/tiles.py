"""Pairwise comparison within groups of any size, with bounded task sizes and without materializing the pairs.

Each group is split into *blocks*. A *tile* is either one block, compared with itself, or two blocks, compared with each
other. A tile emits only its results: at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from panewright.llm.arrays import concat_ranges, run_offsets, segment_sums, to_numpy
from panewright.llm.components import UnionFind
from panewright.llm.execution import Batches, Columns, Workspace, map_batches

TILE_KEY = ["group", "low_block", "high_block"]

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PIVOT_STRATEGIES = ("smallest", "random")
_LINK_OR_UNMATCHED_SCHEMA = "id long, root long, group long, pivot string"


@dataclass(frozen=True)
class Tiles:
    """Complete tiles in a batch of ``rows``. A tile's low block is ``start:split`` and its high block ``split:end``."""

    rows: pa.RecordBatch
    starts: np.ndarray
    splits: np.ndarray
    ends: np.ndarray


def block_index(num_blocks: Column) -> Column:
    """Hash the row's ``id`` into one of ``num_blocks`` blocks."""
    return pmod(xxhash64("id"), num_blocks)


def replicate_to_tiles(
    members_df: DataFrame, block: Column, num_paired_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its ``block`` with blocks 0 to ``num_paired_blocks - 1``."""
    replicated_df = members_df.withColumn("block", block).withColumn(
        "_partner", explode(sequence(lit(0), num_paired_blocks - 1))
    )
    tile_cols = {
        "low_block": least("block", "_partner"),
        "high_block": greatest("block", "_partner"),
    }
    return replicated_df.withColumns(tile_cols).drop("_partner")


def map_tiles(
    tiled_df: DataFrame,
    kernel: Callable[[Iterator[Tiles]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the tiles and return its output. A two-block tile is skipped if either block is empty."""
    partitioned_df = tiled_df.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block", "id"
    )
    return map_batches(
        partitioned_df, lambda batches: kernel(_iter_complete_tiles(batches)), schema
    )


def link_within_groups(
    members_df: DataFrame,
    block_capacity: Column,
    payload_df: DataFrame,
    prepare: Callable[[pa.RecordBatch], PairPredicate],
    workspace: Workspace,
) -> DataFrame:
    """Return links (``id``, ``root``) with the same connected components as an all-pairs comparison within each group.

    ``members_df`` is a materialized table of ``group`` and ``id``. ``block_capacity`` is an aggregate expression for a
    group's number of members per block. ``payload_df`` has one row per ``id``. ``prepare`` receives rows with their
    payload and returns the match predicate, which takes two arrays of row indices.

    The first pass links each block independently, with two *pivots* replicated to every block: the group's smallest id,
    which is often the original, and a random member, which is likely to be representative. Members connected to the
    same pivot need no further comparison, so a large group of duplicates takes linear time. The second pass picks the
    pivot with fewer *unmatched* members and compares only those members against all others.
    """
    kernel = partial(_link_tile_pairs, prepare)
    group_aggs = [count("*"), block_capacity, F.min("id"), min_by("id", xxhash64("id"))]
    stats_df = workspace.store(
        members_df.groupBy("group")
        .agg(*group_aggs)
        .toDF("group", "size", "capacity", *_PIVOT_STRATEGIES)
    )
    members_df = members_df.select("group", "id")
    first_pass_df = workspace.store(
        map_tiles(
            _blocks_with_pivots(members_df.join(stats_df, "group"), payload_df),
            kernel,
            _LINK_OR_UNMATCHED_SCHEMA,
        )
    )
    links_df = first_pass_df.filter("root IS NOT NULL").select("id", "root")
    unmatched_df = first_pass_df.filter("root IS NULL").drop("root")
    if unmatched_df.isEmpty():
        return links_df

    unmatched_counts = [
        expr(f"struct(count_if(pivot = '{name}') AS loose, '{name}' AS pivot)")
        for name in _PIVOT_STRATEGIES
    ]
    best_pivot_df = (
        unmatched_df.groupBy("group")
        .agg(least(*unmatched_counts).alias("choice"))
        .select("group", "choice.*")
    )
    unresolved_groups_df = workspace.store(
        best_pivot_df.filter("loose > 0").join(stats_df, "group")
    )
    if unresolved_groups_df.isEmpty():
        return links_df
    unmatched_flags_df = unmatched_df.withColumn("is_loose", lit(True))
    flagged_df = members_df.join(unresolved_groups_df, "group").join(
        unmatched_flags_df, ["group", "pivot", "id"], "left"
    )
    return links_df.union(
        map_tiles(
            _tiles_with_unmatched(flagged_df, payload_df),
            kernel,
            _LINK_OR_UNMATCHED_SCHEMA,
        ).select("id", "root")
    )


def _blocks_with_pivots(members_df: DataFrame, payload_df: DataFrame) -> DataFrame:
    """Assign members to blocks and replicate the pivots to every block.

    The pivot columns are set only in a member's own block, and are null for single-block groups.
    """
    num_blocks = ceil(col("size") / col("capacity"))
    block = col("block")
    is_pivot = col("id").isin(*map(col, _PIVOT_STRATEGIES))
    target_blocks = when(is_pivot, sequence(lit(0), num_blocks - 1)).otherwise(
        array(block_index(num_blocks))
    )
    pivot_cols = [
        when((num_blocks > 1) & (block == block_index(num_blocks)), col(name)).alias(
            name
        )
        for name in _PIVOT_STRATEGIES
    ]
    blocked_df = members_df.join(payload_df, "id").withColumn(
        "block", explode(target_blocks)
    )
    return blocked_df.withColumns({"low_block": block, "high_block": block}).select(
        *TILE_KEY, block, *pivot_cols, *payload_df.columns
    )


def _tiles_with_unmatched(members_df: DataFrame, payload_df: DataFrame) -> DataFrame:
    """Assign unmatched members to the first blocks and pair every block with those."""
    num_unmatched_blocks = ceil(col("loose") / col("capacity"))
    num_matched_blocks = ceil((col("size") - col("loose")) / col("capacity"))
    block = when(col("is_loose"), block_index(num_unmatched_blocks)).otherwise(
        num_unmatched_blocks + block_index(num_matched_blocks)
    )
    num_paired_blocks = when(
        col("is_loose"), num_unmatched_blocks + num_matched_blocks
    ).otherwise(num_unmatched_blocks)
    return replicate_to_tiles(
        members_df.join(payload_df, "id"), block, num_paired_blocks
    ).select(*TILE_KEY, "block", *payload_df.columns)


def _link_tile_pairs(
    prepare: Callable[[pa.RecordBatch], PairPredicate], batches: Iterator[Tiles]
) -> Iterator[Columns]:
    """Link matching pairs, advancing one row at a time in all tiles at once and skipping already connected pairs."""
    for tiles in batches:
        union_find = UnionFind(to_numpy(tiles.rows["id"]))
        predicate = prepare(tiles.rows)
        cursors = tiles.starts
        splits = tiles.splits
        ends = tiles.ends
        while len(cursors):
            right_starts = np.where(splits < ends, splits, cursors + 1)
            left = np.repeat(cursors, ends - right_starts)
            right = concat_ranges(right_starts, ends - right_starts)
            is_disconnected = union_find.roots(left) != union_find.roots(right)
            left = left[is_disconnected]
            right = right[is_disconnected]
            is_match = predicate(left, right)
            union_find.unite(left[is_match], right[is_match])
            has_next = cursors + 1 < splits
            cursors = cursors[has_next] + 1
            splits = splits[has_next]
            ends = ends[has_next]
        yield union_find.links()

        for name in set(_PIVOT_STRATEGIES).intersection(tiles.rows.column_names):
            row_indices = np.flatnonzero(to_numpy(tiles.rows[name].is_valid()))
            unmatched_indices = row_indices[
                union_find.roots(row_indices)
                != union_find.roots_of_ids(to_numpy(tiles.rows[name].drop_null()))
            ]
            unmatched_keys = {
                column: tiles.rows[column].take(unmatched_indices)
                for column in ("group", "id")
            }
            yield {**unmatched_keys, "pivot": pa.repeat(name, len(unmatched_indices))}


def _iter_complete_tiles(batches: Batches) -> Iterator[Tiles]:
    """Yield complete tiles, buffering the last tile of each batch because it may continue in the next one."""
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        offsets = run_offsets(*(to_numpy(rows[name]) for name in TILE_KEY))
        if len(offsets) > 2:
            yield _build_tiles(rows[: offsets[-2]], offsets[:-1])
        pending_rows = rows[offsets[-2] :]
    if pending_rows is not None:
        yield _build_tiles(pending_rows, np.array([0, len(pending_rows)]))


def _build_tiles(rows: pa.RecordBatch, offsets: np.ndarray) -> Tiles:
    block, low, high = (
        to_numpy(rows[name]) for name in ("block", "low_block", "high_block")
    )
    starts, ends = offsets[:-1], offsets[1:]
    splits = starts + segment_sums(block == low, offsets)
    has_pairs = (low == high)[starts] | (starts < splits) & (splits < ends)
    return Tiles(rows, starts[has_pairs], splits[has_pairs], ends[has_pairs])
