"""Size-balanced sharding that supports rebalancing without reassigning every record.

Each record is hashed into one of a few thousand *virtual slots*. A small, versioned map assigns slots to shards, and
rebalancing updates that map. Records are processed only with built-in DataFrame functions; the map is computed from
the total size of each slot.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from panewright.llm.execution import write_atomically
from panewright.llm.expressions import number_rows_by_part
from panewright.llm.records import column, unique_column_name
from panewright.storage.filesystem import StoragePath

VIRTUAL_SLOTS = 4096

_VERSION_PREFIX = "version="
_PARTS = 2**16


@dataclass(frozen=True)
class RecordColumns:
    """Names of the ``id`` and ``size`` columns. If ``group`` is set, records with the same group key are co-located."""

    id: str = "doc_id"
    size: str = "size"
    group: str | None = None

    def group_hash(self) -> Column:
        """Return the hash that determines a record's slot. Null is treated as a regular group key."""
        return xxhash64(column(self.group or self.id))

    def own_hash(self) -> Column:
        """Return the per-record hash that distinguishes records within a group."""
        return xxhash64(column(self.size), column(self.id))


@dataclass(frozen=True)
class ShardMap:
    """One ``version`` of the slot-to-shard map: ``owners[slot]`` is the slot's shard, from 0 to ``shards - 1``.

    ``spread`` holds the hashes of groups too large for a single shard. Their records are hashed individually.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    spread: tuple[int, ...] = ()

    def slot(self, columns: RecordColumns) -> Column:
        """Return the virtual slot of each record."""
        group_hash = columns.group_hash()
        slot_hash = when(
            group_hash.isin(list(self.spread)), columns.own_hash()
        ).otherwise(group_hash)
        return pmod(slot_hash, lit(len(self.owners))).cast("int")

    def owner(self, slot: Column) -> Column:
        """Return the shard that owns the virtual ``slot``."""
        return from_json(lit(json.dumps(self.owners)), "array<int>")[slot]


class ShardMapStore:
    """Stores shard maps as a Parquet table of ``virtual_slot`` and ``shard``, partitioned by ``version``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = StoragePath(spark, path)

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self._folder.children()
            if name.startswith(_VERSION_PREFIX)
        )

    def load(self, version: int | None = None) -> ShardMap:
        """Load the given ``version``, defaulting to the latest."""
        matching_versions = [v for v in self.versions() if version in (None, v)]
        if not matching_versions:
            raise LookupError(f"{self._folder} has no such shard map")
        rows = sorted(
            self._spark.read.parquet(
                (self._folder / f"{_VERSION_PREFIX}{matching_versions[-1]}").uri
            ).collect()
        )
        return ShardMap(
            matching_versions[-1],
            rows[0].shards,
            tuple(row.shard for row in rows),
            tuple(rows[0].spread),
        )

    def save(self, shard_map: ShardMap) -> None:
        """Write a new version atomically. Existing versions are never overwritten."""
        slot = col("id").cast("int")
        slots_df = self._spark.range(0, len(shard_map.owners), numPartitions=1)
        map_df = slots_df.select(
            slot.alias("virtual_slot"), shard_map.owner(slot).alias("shard")
        )
        metadata_cols = {
            "shards": lit(shard_map.shards),
            "spread": lit(list(shard_map.spread)).cast("array<long>"),
        }
        write_atomically(
            map_df.withColumns(metadata_cols),
            self._folder,
            f"{_VERSION_PREFIX}{shard_map.version}",
        )


def balance_shards(
    records: DataFrame,
    map_store: ShardMapStore,
    num_shards: int,
    columns: RecordColumns = RecordColumns(),
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.01,
) -> ShardMap:
    """Save and return the next version of the shard map, balanced for the current ``records``.

    The first version fixes the number of ``virtual_slots``, which should be at least 100 per shard. Later versions are
    derived from the latest one; see :func:`rebalance_map`. Null sizes count as 0, and empty input gives a uniform map.
    """
    current_map = (
        map_store.load()
        if map_store.versions()
        else ShardMap(0, 0, (-1,) * virtual_slots)
    )
    total_size = zeroifnull(F.sum(column(columns.size)))
    target_shard_size = records.agg(total_size).first()[0] / max(num_shards, 1)
    group_sizes_df = (
        records.groupBy(columns.group_hash()).agg(total_size).toDF("group", "size")
    )
    oversized_groups = group_sizes_df.filter(
        col("size") > max(target_shard_size, 0)
    ).take(num_shards)
    current_map = replace(
        current_map,
        spread=tuple(
            sorted({*current_map.spread, *(row.group for row in oversized_groups)})
        ),
    )
    slot_sizes = dict(
        records.groupBy(current_map.slot(columns)).agg(total_size).collect()
    )
    new_map = rebalance_map(
        current_map,
        [slot_sizes.get(slot, 0) for slot in range(len(current_map.owners))],
        num_shards,
        tolerance,
    )
    map_store.save(new_map)
    return new_map


def rebalance_map(
    current_map: ShardMap,
    slot_sizes: Sequence[int],
    num_shards: int,
    tolerance: float = 0.01,
) -> ShardMap:
    """Return the next version of ``current_map``, balancing ``slot_sizes`` across ``num_shards`` shards.

    Unassigned slots go, largest first, to the least loaded shard, with ties broken by fewest slots and then by lowest
    shard number. Slots then move from the most loaded shard to the least loaded until their loads are within
    ``tolerance`` of each other. A shard is skipped if no move improves its balance. All other slots keep their shard.
    """
    if not 1 <= num_shards <= len(slot_sizes):
        raise ValueError(
            f"{len(slot_sizes)} virtual slots cannot make {num_shards} shards"
        )
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    unassigned_slots = []
    for slot, owner in enumerate(current_map.owners):
        (slots_by_shard[owner] if 0 <= owner < num_shards else unassigned_slots).append(
            slot
        )
    loads = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted(
        (loads[shard], len(slots_by_shard[shard]), shard) for shard in range(num_shards)
    )
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        shard = load_heap[0][2]
        slots_by_shard[shard].append(slot)
        loads[shard] += slot_sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], len(slots_by_shard[shard]), shard))

    active_shards = list(range(num_shards))
    while active_shards:
        source = max(active_shards, key=loads.__getitem__)
        target = min(active_shards, key=loads.__getitem__)
        imbalance = loads[source] - loads[target]
        if imbalance <= tolerance * loads[target]:
            break
        slot = min(
            slots_by_shard[source],
            key=lambda slot: abs(imbalance - 2 * slot_sizes[slot]),
        )
        if 0 < slot_sizes[slot] < imbalance:
            slots_by_shard[source].remove(slot)
            slots_by_shard[target].append(slot)
            loads[source] -= slot_sizes[slot]
            loads[target] += slot_sizes[slot]
        else:
            active_shards.remove(source)

    owners = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return ShardMap(
        current_map.version + 1,
        num_shards,
        tuple(owners[slot] for slot in range(len(slot_sizes))),
        current_map.spread,
    )


def assign_shards(
    records: DataFrame, shard_map: ShardMap, columns: RecordColumns = RecordColumns()
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``map_version`` and ``position``, a contiguous 0-based index within each shard.

    Each shard is ordered by a per-record hash, so a large group is not concentrated in one task or one read range.
    No row is dropped or split, regardless of size. Ids may be null, and duplicate rows get adjacent positions.
    """
    slot = shard_map.slot(columns)
    bucket_column = unique_column_name(records, "part")
    assignment_cols = {
        "virtual_slot": slot,
        "shard": shard_map.owner(slot),
        "map_version": lit(shard_map.version),
    }
    assignment_cols[bucket_column] = pmod(
        shiftright(columns.own_hash(), 32), lit(_PARTS // shard_map.shards + 1)
    )
    sort_keys = [columns.own_hash(), column(columns.id)]
    return number_rows_by_part(
        records.withColumns(assignment_cols),
        "shard",
        bucket_column,
        sort_keys,
        "position",
    ).drop(bucket_column)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard. Large shards span multiple tasks."""
    sorted_df = assigned_df.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_df.write.partitionBy("shard").parquet(path)
