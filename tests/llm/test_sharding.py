import random
import zlib
from collections import Counter

import pytest

from panewright.llm import queries
from panewright.llm.sharding import (
    RecordColumns,
    ShardMap,
    ShardMapStore,
    assign_shards,
    balance_shards,
    rebalance_map,
    write_shards,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, run_sql

_SLOT_SIZES = [random.Random(slot).randrange(1000, 2000) for slot in range(4096)]
_INITIAL_SHARD_MAP = rebalance_map(ShardMap(0, 0, (-1,) * 4096), _SLOT_SIZES, 8)


def compute_imbalance(shard_map: ShardMap, slot_sizes: list[int]) -> float:
    shard_sizes = [0] * shard_map.shards
    for shard, size in zip(shard_map.owners, slot_sizes):
        shard_sizes[shard] += size
    return (max(shard_sizes) - min(shard_sizes)) * shard_map.shards / sum(slot_sizes)


def get_reassignments(before: ShardMap, after: ShardMap) -> list[tuple[int, int]]:
    return [(old, new) for old, new in zip(before.owners, after.owners) if old != new]


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_adding_shard_moves_only_its_share_of_slots():
    scaled_up = rebalance_map(_INITIAL_SHARD_MAP, _SLOT_SIZES, 9)
    assert (
        compute_imbalance(_INITIAL_SHARD_MAP, _SLOT_SIZES) < 0.001
        and compute_imbalance(scaled_up, _SLOT_SIZES) <= 0.01
    )
    assert {new for _, new in get_reassignments(_INITIAL_SHARD_MAP, scaled_up)} == {
        8
    } and len(get_reassignments(_INITIAL_SHARD_MAP, scaled_up)) <= 4096 / 9


def test_removing_shard_redistributes_its_slots():
    scaled_down = rebalance_map(_INITIAL_SHARD_MAP, _SLOT_SIZES, 7)
    assert {old for old, _ in get_reassignments(_INITIAL_SHARD_MAP, scaled_down)} == {
        7
    } and compute_imbalance(scaled_down, _SLOT_SIZES) <= 0.01


def test_rebalance_moves_slots_only_from_skewed_shards():
    assert not get_reassignments(
        _INITIAL_SHARD_MAP, rebalance_map(_INITIAL_SHARD_MAP, _SLOT_SIZES, 8)
    )
    skewed_sizes = [
        size * (2 if shard == 3 else 1)
        for size, shard in zip(_SLOT_SIZES, _INITIAL_SHARD_MAP.owners)
    ]
    rebalanced = rebalance_map(_INITIAL_SHARD_MAP, skewed_sizes, 8)
    assert {old for old, _ in get_reassignments(_INITIAL_SHARD_MAP, rebalanced)} == {
        3
    } and compute_imbalance(rebalanced, skewed_sizes) <= 0.01


def test_map_versioning_and_shard_writes_with_edge_case_rows(spark, tmp_path):
    edge_cases = [
        (None, 5),
        (None, 6),
        (None, None),
        (-1, None),
        (-2, 0),
        (-3, 10**10),
        (7, 100),
        (7, 100),
    ]
    records_df = with_conflicting_columns(
        create_df(
            spark,
            "doc_id long, size long",
            [*edge_cases, *((doc_id, 100) for doc_id in range(500))],
        )
    )
    store = ShardMapStore(spark, str(tmp_path / "maps"))
    map_v1 = balance_shards(records_df, store, 4, virtual_slots=256)
    map_v2 = balance_shards(records_df, store, 5)
    assert (
        store.versions() == [1, 2]
        and (store.load(1), store.load()) == (map_v1, map_v2)
        and len(map_v2.owners) == 256
    )
    with pytest.raises(FileExistsError):
        store.save(map_v1)

    assigned_df = assign_shards(records_df, map_v2)
    write_shards(assigned_df, str(tmp_path / "shards"))
    rows = assigned_df.collect()
    assert_same_rows([row[:2] for row in rows], records_df.select("doc_id", "size"))
    assert_contiguous_positions([(row.shard, row.position) for row in rows])
    assert_conflicting_columns_preserved(rows)
    oversized_shard = next(row.shard for row in rows if row.size == 10**10)
    other_shard_counts = Counter(
        row.shard for row in rows if row.shard != oversized_shard
    ).values()
    assert (
        len(other_shard_counts) == 4
        and max(other_shard_counts) - min(other_shard_counts) <= 8
    )
    columns = ["doc_id", "size", "shard", "position"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(columns),
        assigned_df.select(columns),
    )


def test_groups_are_colocated_unless_larger_than_a_shard(spark, tmp_path):
    records_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "10 AS size", "if(id % 3 = 0, NULL, id % 1000) AS site"
    )
    store = ShardMapStore(spark, str(tmp_path))
    columns = RecordColumns(group="site")
    balance_shards(records_df, store, 8, columns)
    rows = assign_shards(records_df, store.load(), columns).collect()
    shards_per_site = Counter(
        site for site, _ in {(row.site, row.shard) for row in rows}
    )
    assert shards_per_site.pop(None) == 8 and set(shards_per_site.values()) == {1}
    assert list(Counter(row.shard for row in rows).values()) == pytest.approx(
        [3750] * 8, abs=5
    )
    assert_contiguous_positions([(row.shard, row.position) for row in rows])


def test_empty_table(spark, tmp_path):
    records_df = create_df(spark, "doc_id long, size long", [])
    shard_map = balance_shards(records_df, ShardMapStore(spark, str(tmp_path)), 8)
    assert (
        set(Counter(shard_map.owners).values()) == {512}
        and assign_shards(records_df, shard_map).collect() == []
    )


def test_query_produces_balanced_shards(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    rows = sorted(result_df.collect())
    texts = run_sql(
        sample_dir, "SELECT doc_id, encode(text) FROM documents ORDER BY 1"
    )[1]
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.001 * min(shard_sizes)
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD")
        if operator in get_physical_plan(result_df)
    ]
