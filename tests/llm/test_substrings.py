from collections import Counter

import pytest

from panewright.llm import queries, queries_sql, substrings
from panewright.llm.execution import Workspace
from panewright.llm.substrings import remove_repeated_passages, find_candidate_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql


def assert_matches_brute_force(rows: list, window: int) -> None:
    tokenized_texts = [split_words(row.text) for row in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for row, words in zip(rows, tokenized_texts):
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert split_words(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row.kept_text == row.text


def test_edge_case_rows(spark, scattered):
    passage = generate_text("passage", 35)
    short_passage = generate_text("short", 34)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 50)} {passage} {generate_text(2, 3)}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"a {short_passage} b",
        f"c {short_passage} d",
        "same " * 35,
        "twice " * 36,
        f"{generate_text(3, 40)} between {generate_text(3, 40)}",
        f"{generate_text('long', 60_000)} {passage}",
    ]
    duplicate_id_rows = [
        (50, generate_text(4, 40)),
        (50, generate_text(4, 40)),
        (50, generate_text(5, 40)),
        (None, passage),
        (None, generate_text(6, 90)),
    ]
    rows = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, texts, duplicate_id_rows))
    ).collect()
    assert len(rows) == len(texts) + len(duplicate_id_rows)
    assert_matches_brute_force(rows, 35)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (12, 2)])
def test_ties_and_random_duplicates_across_many_shards(
    spark, scattered, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(substrings, "_RUNS_PER_SHARD", 16)
    docs_df = create_documents_df(
        spark, [generate_text(seed, seed, vocabulary) for seed in range(80)]
    )
    rows = remove_repeated_passages(docs_df, window).collect()
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)
    assert_matches_brute_force(rows, window)


def test_removes_frequent_passage_but_keeps_frequent_short_phrase(spark):
    passage = generate_text("passage", 60)
    phrase = generate_text("phrase", 30)
    texts = [
        f"{generate_text(seed, 20)} {[passage, phrase, ''][seed % 3]} {generate_text(-seed - 1, 20)}"
        for seed in range(600)
    ]
    rows = remove_repeated_passages(create_documents_df(spark, texts)).collect()
    assert Counter(row.n_removed for row in rows) == {60: 200, 0: 400}
    assert_matches_brute_force(rows, 35)


def test_saturated_sketch_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_WIDTH", 8)
    texts = [generate_text(seed, 80) for seed in (*range(30), 3, 4)]
    assert_matches_brute_force(
        remove_repeated_passages(create_documents_df(spark, texts)).collect(), 35
    )


def test_sketch_filters_out_unique_windows(spark):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 300) for seed in (*range(200), 7)]
    )
    texts_df = docs_df.selectExpr("doc_id AS id", "0 AS version", "text")
    with Workspace() as workspace:
        candidate_counts = {
            row.id: sum(run.length for run in row.runs)
            for row in find_candidate_runs(texts_df, 35, workspace).collect()
        }
    assert candidate_counts.pop(7) == candidate_counts.pop(200) == 266
    assert sum(candidate_counts.values()) < 0.01 * 200 * 266


def test_preserves_bytes_outside_removed_passages(spark):
    rows = remove_repeated_passages(
        create_documents_df(spark, ["é\nx y  z\n\tü ", "x y z"]), 3
    ).collect()
    assert {row.doc_id: row.kept_text for row in rows} == {0: "é\n\n\tü ", 1: ""}


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir),
        sample_dir,
        queries_sql.SUBSTRING_DEDUP_SQL,
    )
