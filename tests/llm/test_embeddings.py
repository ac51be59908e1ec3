import numpy as np
import pytest

from panewright.llm import queries, queries_sql
from panewright.llm.binary_codes import Quantizer, estimate_cosines
from panewright.llm.embeddings import CosineSearch, similar_vector_groups
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, create_df


def create_embeddings_df(spark, rows):
    return create_df(spark, "vec_id long, embedding array<double>", rows)


def generate_unit_vectors(rng, count: int, dims: int) -> np.ndarray:
    vectors = rng.standard_normal((count, dims))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, unit_vectors: np.ndarray, cosine) -> np.ndarray:
    orthogonal = generate_unit_vectors(rng, *unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("dims", [8, 64, 300])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dims):
    rng = np.random.default_rng(0)
    quantizer = Quantizer(dims, 1)
    left = generate_unit_vectors(rng, 1000, dims)
    encoded = [
        quantizer.encode(vectors)
        for vectors in (left, generate_vectors_at_cosine(rng, left, 0.95))
    ]
    errors = (
        np.diag(
            estimate_cosines(*(quantizer.decode(*quantized) for quantized in encoded))
        )
        - 0.95
    )
    z_scores = errors / np.diag(
        quantizer.standard_error(encoded[0][1], encoded[1][1], 0.95)
    )
    assert abs(errors.mean()) < 0.004
    assert z_scores.std() < 1 and np.abs(z_scores).max() < CosineSearch().confidence


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = generate_unit_vectors(rng, 4000, 64)
    cosines = np.where(np.arange(4000) < 3000, 0.950001, 0.949999)[:, None]
    df = create_embeddings_df(
        spark,
        enumerate(
            np.vstack(
                [base_vectors, generate_vectors_at_cosine(rng, base_vectors, cosines)]
            ).tolist()
        ),
    )
    matched_rows = (
        similar_vector_groups(df, CosineSearch(block_rows=128))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 4000 < 3000
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.995 * 6000


def test_skewed_cells_count_each_link_once(spark, scattered):
    rng = np.random.default_rng(2)
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(generate_unit_vectors(rng, 1, 16), 80, axis=0), 0.97
    )
    angles = np.arange(12) * 0.25
    arc = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14)))
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[[0] * 30 + [1]], arc, generate_unit_vectors(rng, 60, 16)]
        )
    )
    adjacency = vectors @ vectors.T >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    search = CosineSearch(miss_rate=1e-7, block_rows=16)
    result_df = similar_vector_groups(
        create_embeddings_df(spark, enumerate(vectors.tolist())), search
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_edge_case_rows_and_inclusive_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    same_direction = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    mixed_dims = [(30, [1.0]), (31, [1.0, 0.0, 0.0]), (32, [24.0, 7.0, 0.0])]
    df = with_conflicting_columns(
        create_embeddings_df(
            spark, [*enumerate(invalid_vectors), *same_direction, *mixed_dims]
        )
    )
    assert sorted(similar_vector_groups(df, CosineSearch(0.96)).collect()) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        (30, 0, 30, True),
        (31, 1, 31, True),
        (32, 1, 31, False),
    ]


def test_empty_table(spark):
    assert similar_vector_groups(create_embeddings_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    """The sample vectors have no near-duplicates, so add perturbed copies of some of them."""
    source_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    perturb_expr = "transform(embedding, part -> float(part + vec_id / 500 * array_max(embedding)))"
    copies_df = source_df.filter("vec_id < 100").selectExpr(
        "vec_id + 1000", perturb_expr, "label"
    )
    source_df.union(copies_df).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.embedding_dedup(spark, str(tmp_path))
    assert 10 < result_df.filter("NOT kept").count() < 100
    assert_matches_sql(result_df, str(tmp_path), queries_sql.COSINE_COMPONENTS_SQL)
