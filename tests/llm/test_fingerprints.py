import random

import pytest
import xxhash

from panewright.llm.fingerprints import compare_versions, fingerprint, reconcile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

_VERSIONS_SCHEMA = "old string, new string"


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_paragraphs(text: str | None) -> set[int]:
    lines = {line.strip(" \t\r\v\f") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def test_compare_versions_recovers_diffs_of_any_size(spark):
    rng = random.Random(0)
    random_pairs = [
        [make_paragraphs(rng.sample(range(2 * size), size)) for _ in range(2)]
        for size in range(120)
    ]
    edge_cases = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\nb\na", " b\r\n\na")
    ] * 2
    small_edit = (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001)))
    rewrite = (make_paragraphs(range(3000)), "other")
    versions_df = with_conflicting_columns(
        create_df(
            spark, _VERSIONS_SCHEMA, [*random_pairs, *edge_cases, small_edit, rewrite]
        )
    )
    result_df = compare_versions(versions_df.repartition(4), "old", "new")
    rows = result_df.collect()
    assert len(rows) == 149
    for row in rows:
        old, new = hash_paragraphs(row.old), hash_paragraphs(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert len(row.old_fingerprint.split()) <= 48
    widths = {(row.old, row.new): row.table_width for row in rows}
    assert (widths[small_edit], widths[rewrite]) == (16, 4096)
    assert_conflicting_columns_preserved(rows)
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD")
        if operator in get_physical_plan(result_df)
    ]


def test_reconcile_recovers_small_diffs_from_stored_fingerprints(spark):
    pairs = [
        (make_paragraphs(range(500)), make_paragraphs(range(3, 502))),
        (make_paragraphs(range(200)), None),
        (None, "a"),
    ]
    fingerprints = (
        create_df(spark, _VERSIONS_SCHEMA, pairs)
        .select(fingerprint("old"), fingerprint("new"))
        .collect()
    )
    rows = (
        create_df(spark, _VERSIONS_SCHEMA, [*fingerprints, (None, None)])
        .select(reconcile("old", "new"))
        .collect()
    )
    small_diff, large_diff, insert_diff, empty_diff = (row[0] for row in rows)
    assert small_diff.is_complete and set(small_diff.removed) == hash_paragraphs(
        make_paragraphs(range(3))
    )
    assert set(small_diff.added) == hash_paragraphs(make_paragraphs([500, 501]))
    assert not large_diff.is_complete and set(large_diff.removed) < hash_paragraphs(
        pairs[1][0]
    )
    assert (insert_diff[:3], empty_diff[:3]) == (
        ([], [*hash_paragraphs("a")], True),
        ([], [], True),
    )


def test_empty_table(spark):
    assert (
        compare_versions(create_df(spark, _VERSIONS_SCHEMA, []), "old", "new").collect()
        == []
    )
