"""Pipeline from raw documents to training batches: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the tables directory, and processes the full output of
the previous stage. All stages except the last preserve the input schema and pass unaffected documents through
unchanged, including those with null, empty or very long text. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from panewright.llm import toxicity
from panewright.llm.execution import Workspace, materialize_result, write_atomically
from panewright.llm.lines import ARTICLE_CHARS, remove_boilerplate
from panewright.llm.minhash import drop_near_duplicates
from panewright.llm.queries import train_toxicity_model, training_batches
from panewright.llm.substrings import remove_repeated_passages
from panewright.session import get_session
from panewright.sources.tables import read_table
from panewright.storage.filesystem import StoragePath


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop toxic documents. Duplicates get the same prediction."""
    scored = toxicity.score(
        docs.select("text", struct("*").alias("given")),
        train_toxicity_model(spark, sf_dir),
    )
    return scored.filter("predicted = 0").select("given.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in eight or more sources, and drop documents that lose all their lines.

    Full articles syndicated across that many sources are not boilerplate. They are retained so that the next stage
    can keep one copy.
    """
    cleaned = remove_boilerplate(
        _prepare_operator_inputs(docs, "source"), article_chars=ARTICLE_CHARS
    )
    return _with_cleaned_text(cleaned, col("n_lines"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% similarity on 5-word shingles), keeping each group's smallest id."""
    return drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 or more words, and drop documents that lose all their words."""
    cleaned = remove_repeated_passages(_prepare_operator_inputs(docs))
    return _with_cleaned_text(cleaned, col("n_words"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training batches. A row without text still contributes its separator token."""
    return training_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("minhash_dedup", drop_near_copies),
    ("substring_dedup", strip_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result goes to ``spark.checkpoint.dir`` as Parquet and is read again.

    It is removed as soon as the next one is complete, so no more than two copies of the corpus are stored at a time.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            with workspace.pop_all():
                docs = workspace.store(stage(spark, docs, sf_dir), is_bulky=True)
        return materialize_result(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``output/<stage>``. Reruns skip completed stages."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = StoragePath(spark, output)
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            write_atomically(stage(spark, docs, sf_dir), output_dir, name)
        docs = spark.read.parquet((output_dir / name).uri)
    return docs


def _prepare_operator_inputs(docs: DataFrame, *inputs: str) -> DataFrame:
    """Select an operator's input columns, nesting the original row in ``given`` to avoid name collisions.

    The nested text is set to null so that it is not stored twice.
    """
    original_row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", *inputs, original_row.alias("given"))


def _with_cleaned_text(cleaned: DataFrame, unit_count: Column) -> DataFrame:
    is_changed = col("n_removed") > 0
    row = col("given").withField("text", col("kept_text"))
    length = when(is_changed, F.length("kept_text")).otherwise(col("given.n_chars"))
    filtered = cleaned.filter(~is_changed | (col("n_removed") < unit_count))
    return filtered.select(row.withField("n_chars", length).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    options = parser.parse_args()
    run_with_checkpoints(get_session("corpus pipeline"), options.tables, options.output)
