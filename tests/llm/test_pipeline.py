import pytest

import corpus_pipeline
from panewright.storage.filesystem import StoragePath
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    load_tiktoken_encoding,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_LABEL_SCHEMA = "doc_id long, toxic int"


def write_tables(spark, folder, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, doc_id and f"site {doc_id % 10}", text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_conflicting_columns(create_df(spark, _DOCUMENT_SCHEMA, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    create_df(spark, _LABEL_SCHEMA, labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_applies_all_stages_and_resumes_from_checkpoint(spark, tmp_path, monkeypatch):
    # Nonsense words stand in for toxic terms.
    toxic = {
        doc_id: f"{generate_text(doc_id, 20, 999)} snorg {generate_text(-doc_id, 20, 999)} blargh"
        for doc_id in range(1, 31)
    }
    clean = {doc_id: generate_text(doc_id, 60, 999) for doc_id in range(100, 250)}
    edge_cases = {
        300: None,
        301: "",
        302: generate_text("long", 50_000),
        None: generate_text("no id", 40),
    }
    with_boilerplate = {
        doc_id: f"All rights reserved.\n{generate_text(doc_id, 40)}"
        for doc_id in range(400, 410)
    } | {410: "All rights reserved."}
    duplicates = {
        500: generate_text("copy", 300),
        501: replace_random_words(generate_text("copy", 300), 1, 2),
        502: generate_text("copy", 300),
    }
    with_shared_passage = {
        doc_id: f"{generate_text(doc_id, 100)} {generate_text('quote', 51)}"
        for doc_id in (600, 601)
    } | {602: generate_text("quote", 51)}
    syndicated = dict.fromkeys(
        range(700, 710), f"{generate_text('lead', 60)}\n{generate_text('story', 200)}"
    )
    texts = (
        toxic
        | clean
        | edge_cases
        | with_boilerplate
        | duplicates
        | with_shared_passage
        | syndicated
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in toxic | clean if doc_id != 1]
    input_dir = write_tables(
        spark, tmp_path, [*texts.items(), (100, clean[100])], labels
    )

    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run_with_checkpoints(spark, input_dir, str(tmp_path / "out"))
    checkpoint_files = set((tmp_path / "out").rglob("*.parquet"))
    batches_df = corpus_pipeline.run_with_checkpoints(
        spark, input_dir, str(tmp_path / "out")
    )
    assert checkpoint_files < set((tmp_path / "out").rglob("*.parquet"))

    def assert_stage_output(
        stage_name: str, dropped_ids, updated_texts: dict, duplicate_rows: list[tuple]
    ) -> None:
        for doc_id in dropped_ids:
            del texts[doc_id]
        texts.update(updated_texts)
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage_name))
        rows = stage_df.collect()
        assert (
            stage_df.schema
            == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        )
        assert_same_rows([row[:2] for row in rows], [*texts.items(), *duplicate_rows])
        assert all(row.n_chars == len(row.text or "") for row in rows)
        assert_conflicting_columns_preserved(rows)

    assert_stage_output("toxicity", toxic, {}, [(100, clean[100])])
    assert_stage_output(
        "line_dedup",
        [410],
        {doc_id: generate_text(doc_id, 40) for doc_id in range(400, 410)},
        [(100, clean[100])],
    )
    assert_stage_output("minhash_dedup", [501, 502, *range(701, 710)], {}, [])
    assert_stage_output(
        "substring_dedup",
        [602],
        {doc_id: f"{generate_text(doc_id, 100)} " for doc_id in (600, 601)},
        [],
    )
    encoding = load_tiktoken_encoding()
    token_counts = [
        (doc_id, len(encoding.encode_ordinary(text or "")) + 1)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(batches_df.groupBy("doc_id").sum("n_tokens"), token_counts)


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, paths_exist = [], []

    def spy_stage(spark, docs_df, _):
        input_paths.append(StoragePath(spark, docs_df.inputFiles()[0]))
        paths_exist[:] = [path.exists() for path in input_paths]
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [(1, "text")], [])
        ).count()
        == 1
    )
    assert paths_exist == [True, False, False, True]


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_empty_or_null_only_input(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, [])
    ).count() == len(texts)
