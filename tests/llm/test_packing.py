import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import array_size, zeroifnull

from panewright.llm import queries
from panewright.llm.packing import fill_batches, optimal_boundaries, pack
from tests.llm.corpora import load_tiktoken_encoding, with_conflicting_columns
from tests.support import assert_same_rows, create_df, run_sql


def compute_padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(limit for limit in boundaries if limit >= length)
        for length, count in histogram.items()
    )


def assert_valid_packing(
    rows: list,
    lengths: list[tuple],
    max_length: int,
    num_buckets: int,
    token_budget: int,
) -> None:
    assert Counter(
        (row.doc_id, row.piece, row.token_start, row.n_tokens) for row in rows
    ) == Counter(
        (doc_id, chunk_index, start, min(length - start, max_length))
        for doc_id, length in lengths
        for chunk_index, start in enumerate(range(0, length or 0, max_length))
    )
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), num_buckets)
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(size for size in boundaries if size >= row.n_tokens)
        )
        batches[row.batch_id, row.bucket].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    partial_batch_buckets = []
    for (_, bucket), positions in batches.items():
        assert (
            sorted(positions) == list(range(len(positions)))
            and len(positions) * boundaries[bucket] <= token_budget
        )
        if len(positions) < token_budget // boundaries[bucket]:
            partial_batch_buckets.append(bucket)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_optimal_boundaries_minimize_padding():
    rng = random.Random(0)
    for _ in range(400):
        lengths = rng.sample(range(1, 25), rng.randint(1, 10))
        histogram = {length: rng.choice([1, 1, 2, 7, 10**12]) for length in lengths}
        num_buckets = rng.randint(1, 6)
        candidates = [
            candidate
            for candidate in combinations(lengths, min(num_buckets, len(lengths)))
            if max(lengths) in candidate
        ]
        boundaries = optimal_boundaries(histogram, num_buckets)
        assert len(boundaries) <= num_buckets
        assert compute_padded_size(histogram, boundaries) == min(
            compute_padded_size(histogram, candidate) for candidate in candidates
        )


def test_packs_edge_case_rows_regardless_of_partitioning(spark):
    edge_cases = [
        (-1, None),
        (-2, 0),
        (-3, 64),
        (-4, 65),
        (-5, 100_000),
        (None, 9),
        (None, 9),
        (-6, 70),
        (-6, 70),
        (-6, 3),
    ]
    lengths = [
        *edge_cases,
        *(
            (doc_id, 17 if doc_id % 3 == 0 else doc_id % 90 + 1)
            for doc_id in range(900)
        ),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, n_tokens int", lengths)
    )
    rows = pack(docs_df, "n_tokens", 64, 4, 200).collect()
    assert_valid_packing(rows, lengths, 64, 4, 200)
    assert_same_rows(pack(docs_df.repartition(5), "n_tokens", 64, 4, 200), rows)


def test_batches_are_filled_with_padded_tokens(spark):
    docs_df = create_df(
        spark,
        "doc_id long, token_ids array<int>",
        [(1, [1, 2, 3, 4, 5]), (None, [6, 7]), (3, None)],
    )
    batches = fill_batches(
        pack(docs_df, zeroifnull(array_size("token_ids")) + 1, 4, 2, 8),
        docs_df,
        pad_id=0,
    ).collect()
    assert {
        row.batch_id: sorted(zip(row.lengths, row.token_ids)) for row in batches
    } == {
        0: [(1, [0, 0]), (2, [5, 0])],
        1: [(3, [6, 7, 0, 0]), (4, [1, 2, 3, 4])],
    }


def test_empty_table(spark):
    assert pack(create_df(spark, "doc_id long, n int", []), "n").collect() == []


def test_query_produces_valid_packing(spark, sample_dir):
    encoding = load_tiktoken_encoding()
    texts = run_sql(sample_dir, "SELECT doc_id, text FROM documents")[1]
    lengths = [
        (doc_id, len(encoding.encode_ordinary(text)) + 1) for doc_id, text in texts
    ]
    assert_valid_packing(
        queries.length_buckets(spark, sample_dir).collect(), lengths, 4096, 16, 65536
    )
