import pytest

from panewright.llm import queries
from panewright.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_tiktoken_encoding,
    generate_text,
    with_conflicting_columns,
)
from tests.support import run_sql


def assert_histogram_matches(histogram_df, lengths: list[int]) -> None:
    rows = sorted(histogram_df.collect())
    assert [row.n_tokens for row in rows] == sorted(set(lengths))
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert row.asDict() == {
            "n_tokens": row.n_tokens,
            "n_docs": lengths.count(row.n_tokens),
            "share_at_most": pytest.approx(
                sum(length <= row.n_tokens for length in lengths) / len(lengths)
            ),
            "docs_at_least": len(tail_lengths),
            "tokens_at_least": sum(tail_lengths),
            "truncated_tokens": sum(min(length, row.n_tokens) for length in lengths),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
        }


def test_histogram_truncation_and_quantiles_with_edge_case_rows(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40 * seed) for seed in range(92)),
        generate_text("long", 50_000),
        "tie",
        "tie",
    ]
    encoding = load_tiktoken_encoding()
    lengths = sorted(len(encoding.encode_ordinary(text or "")) for text in texts)
    docs_df = create_documents_df(spark, texts[:-2], [(None, "tie")] * 2)
    histogram_df = length_histogram(
        with_conflicting_columns(docs_df).withColumn("n_tokens", docs_df.doc_id),
        tokenizer,
    )
    assert_histogram_matches(histogram_df, lengths)

    limits = [0, 1, lengths[50], 4096, 10**10]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert truncated_totals(histogram_df, limits).collect() == [
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    quantiles = length_quantiles(histogram_df, [0, 0.07, 0.5, 0.505, 1]).collect()
    assert [row.n_tokens for row in quantiles] == [
        lengths[i] for i in (0, 6, 49, 50, 99)
    ]


def test_empty_table(spark, tokenizer):
    histogram_df = length_histogram(create_documents_df(spark, []), tokenizer)
    assert histogram_df.collect() == []
    assert truncated_totals(histogram_df, [8]).collect() == [(8, 0, 0, 0)]
    assert length_quantiles(histogram_df, [0.5]).collect() == [(0.5, None)]


def test_query_matches_tiktoken(spark, sample_dir):
    texts = [text for (text,) in run_sql(sample_dir, "SELECT text FROM documents")[1]]
    lengths = list(map(len, load_tiktoken_encoding().encode_ordinary_batch(texts)))
    assert_histogram_matches(queries.token_counts(spark, sample_dir), lengths)
