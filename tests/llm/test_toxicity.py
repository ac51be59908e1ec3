import zlib

import pytest

from panewright.llm import queries, toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, run_sql

# These insults are made up for the test.
_INSULTS = ["snorg", "blargh", "zibble", "krüt"]
_LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int, words: int = 25) -> str:
    return " ".join(
        f"{generate_text((seed, part), words, 2000)} {_INSULTS[(seed + part) % 4]}"
        for part in range(2 + seed % 3)
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Train a model on a corpus where a third of the rows are near-duplicates of one toxic text.

    The benign words in that text must not cause other documents to be flagged.
    """
    near_duplicates = [
        replace_random_words(f"{generate_text('copied', 300)} snorg blargh", seed, 1)
        for seed in range(200)
    ]
    benign_texts = [
        generate_text(seed, 10 + seed, 2000) + " kindly" * (seed % 2)
        for seed in range(340)
    ]
    texts = [*map(insulting, range(60)), *near_duplicates, *benign_texts]
    edge_case_labels = [
        (None, 1),
        (700, None),
        (701, 1),
        (702, 7),
        (0, 1),
        (0, 0),
        (999, 1),
    ]
    labels_df = create_df(
        spark,
        _LABEL_SCHEMA,
        [*((doc_id, int(doc_id < 260)) for doc_id in range(600)), *edge_case_labels],
    )
    docs_df = create_documents_df(
        spark, texts, [(700, "a"), (701, None), (702, "b"), (None, "c"), (0, texts[0])]
    )
    return toxicity.train(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_scores_unseen_and_edge_case_texts(spark, model):
    long_text = generate_text("long", 100_000, 2000)
    text_with_toxic_suffix = " ".join([long_text, *map(insulting, range(30))])
    toxic_texts = [
        insulting(100),
        insulting(101).upper(),
        "“Snorg”, BLARGH!",
        text_with_toxic_suffix,
    ]
    benign_texts = [
        *EDGE_CASE_TEXTS,
        generate_text("new", 300, 2000),
        generate_text("copied", 300),
        "snorgle unblargh",
        long_text,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*toxic_texts, *benign_texts], [(None, toxic_texts[0])] * 2
        )
    )
    reloaded_model = toxicity.ToxicityModel.from_json(model.to_json())
    rows = toxicity.score(
        docs_df.withColumn("score", docs_df.text), reloaded_model
    ).collect()
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        benign_texts
    ) + [1, 1]
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert_conflicting_columns_preserved(rows)


def test_toxic_and_benign_terms_both_affect_score(spark, model):
    rows = toxicity.score(
        create_documents_df(spark, ["kindly w1", "w1 w2", "snorg w1", "snorg kindly"]),
        model,
    ).collect()
    polite_score, neutral_score, toxic_score, mixed_score = (row.score for row in rows)
    assert polite_score < neutral_score < toxic_score and mixed_score < toxic_score


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = create_documents_df(
        spark, ["a b", insulting(1), None, generate_text("long", 5000)]
    )
    scored_df = toxicity.score(
        docs_df, toxicity.train(docs_df, create_df(spark, _LABEL_SCHEMA, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * 4


def test_empty_table(spark, model):
    assert toxicity.score(create_documents_df(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = dict(run_sql(large_sample_dir, "SELECT doc_id, toxic FROM labels")[1])
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert len(rows) == 10_000 and all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) >= 0.95
        and true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df, docs_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, sample_dir),
    )
