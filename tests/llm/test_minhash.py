import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panewright.llm import queries, queries_sql
from panewright.llm.components import connected_components
from panewright.llm.execution import Workspace
from panewright.llm.hamming import HammingIndex, hamming_links
from panewright.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, create_df, count_read_and_shuffled_rows

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cluster_by_brute_force(
    texts: list, shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = []
    for words in (
        split_words(text and text.translate(_ASCII_LOWERCASE_MAP)) for text in texts
    ):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return {
        node: (len(shingle_sets[node]), root)
        for node, root in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    }


def assert_matches_brute_force(
    spark, texts: list, minhash: MinHash
) -> dict[int, tuple[int, int]]:
    rows = near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts)), minhash
    ).collect()
    actual = {row.doc_id: (row.n_shingles, row.component_id) for row in rows}
    assert len(rows) == len(texts) and all(
        row.kept == (row.doc_id == row.component_id) for row in rows
    )
    assert actual == cluster_by_brute_force(
        texts, minhash.shingle_words, round(100 * minhash.similarity)
    )
    return actual


def test_edge_case_texts_and_inclusive_threshold(spark):
    long_text = generate_text("long", 80_000)
    at_threshold = [generate_text("tie", 102), generate_text("tie", 87)]
    below_threshold = [generate_text("below", 102), generate_text("below", 86)]
    short_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b", "b a", "É", "é"]
    texts = [
        *at_threshold,
        *below_threshold,
        *short_texts,
        long_text,
        replace_random_words(long_text, 1, 99),
    ]
    actual = assert_matches_brute_force(spark, texts, MinHash(3, 0.85))
    assert [actual[node][1] for node in range(4)] == [0, 0, 2, 3]


def test_groups_exceeding_block_size(spark, scattered):
    """Cover near-duplicates, pairs mostly just below the threshold, and a transitive chain whose ends do not overlap."""
    near_duplicates = [
        replace_random_words(generate_text("close", 120), seed, 1) for seed in range(30)
    ]
    borderline = [
        replace_random_words(generate_text("borderline", 120), seed, 1 + seed % 3)
        for seed in range(40)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts = [*near_duplicates, *borderline, *chain, *[generate_text("exact", 50)] * 50]
    random.Random(1).shuffle(texts)
    actual = assert_matches_brute_force(spark, texts, MinHash(block_rows=8))
    assert 6 < len({root for _, root in actual.values()}) < 40


@pytest.mark.parametrize(
    "first",
    [generate_text("base", 150), generate_text("base", 115)],
    ids=["original", "outsider"],
)
def test_shuffle_size_scales_linearly_with_duplicate_count(spark, first):
    def count_shuffled_rows(num_copies: int) -> int:
        docs_df = create_documents_df(
            spark,
            [
                first,
                *(
                    replace_random_words(generate_text("base", 150), seed, 1)
                    for seed in range(num_copies)
                ),
            ],
        )
        return count_read_and_shuffled_rows(
            spark, lambda: near_duplicate_groups(docs_df, MinHash(block_rows=8))
        )[1]

    assert count_shuffled_rows(1600) < 4.4 * count_shuffled_rows(400)


def test_drop_near_duplicates_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    extra_rows = [
        (0, text),
        (1, replace_random_words(text, 1, 1)),
        (None, text),
        (None, None),
        (7, other_text),
        (7, other_text),
        (7, generate_text(3, 9)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [text, replace_random_words(text, 1, 1), None, None], extra_rows
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    expected = [
        (0, text),
        (2, None),
        (3, None),
        (None, text),
        (None, None),
        (7, other_text),
        (7, generate_text(3, 9)),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_a_join_key(chunk_errors):
    error_patterns = [
        errors for count in range(6) for errors in combinations(range(13), count)
    ]
    signatures = [
        bytes(position + 100 * (position in errors) for position in range(13))
        for errors in error_patterns
    ]
    base_keys, *variant_keys = (
        HammingIndex(13, 8, 5, chunk_errors).keys(pa.array(signatures)).to_pylist()
    )
    assert all(set(base_keys) & set(keys) for keys in variant_keys)


def test_hamming_join_components_match_brute_force(spark):
    symbols = np.random.default_rng(0).integers(0, 4, (150, 12)).astype("<u2") * 300
    expected_edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if np.count_nonzero(symbols[a] != symbols[b]) <= 4
    ]
    signatures_df = create_df(
        spark, "id long, signature binary", enumerate(row.tobytes() for row in symbols)
    )
    with Workspace() as workspace:
        edges = hamming_links(
            signatures_df, HammingIndex(12, 16, 4), 4, workspace
        ).collect()
    assert expected_edges and find_connected_components(
        range(150), edges
    ) == find_connected_components(range(150), expected_edges)


def test_signature_distance_is_binomial():
    minhash = MinHash(1, 0.8)
    texts = [
        generate_text(seed, num_words) for seed in range(2000) for num_words in (50, 40)
    ]
    signatures = np.array(
        [
            list(signature)
            for signature in minhash.sketch(pa.array(texts))["signature"].to_pylist()
        ]
    )
    distances = np.count_nonzero(signatures[::2] != signatures[1::2], axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.15)
    assert distances.max() <= minhash.index().radius


def test_connected_components_of_path_and_star_graphs(spark, scattered):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(200, 400)),
        (500, 501),
        (500, 501),
    ]
    with Workspace() as workspace:
        edges_df = create_df(
            spark, "id long, root long", [(max(edge), min(edge)) for edge in edges]
        )
        actual = connected_components(edges_df, workspace).collect()
    assert sorted(actual) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.minhash_dedup(spark, sample_dir),
        sample_dir,
        queries_sql.SHINGLE_COMPONENTS_SQL,
    )
