"""Corpus token counts, in total and after truncation to a model's context length.

Documents are aggregated by exact length. The resulting histogram and its suffix sums give totals, quantiles and
truncated totals for any limit without another scan. A corpus of ``n`` tokens has at most ``sqrt(2n)`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from panewright.llm.bpe import Tokenizer, token_count
from panewright.llm.execution import Workspace, materialize_result
from panewright.llm.records import column

_LENGTHS_PER_BLOCK = 128


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct tokenized length ``n_tokens``, with:

    - ``n_docs``, the number of documents of that length, and ``share_at_most``, the fraction of that length or shorter;
    - ``docs_at_least`` and ``tokens_at_least``, the number of documents of that length or longer and their token total;
    - ``truncated_tokens``, the size of the corpus if every document is truncated to that length;
    - ``total_docs`` and ``total_tokens``.

    Every row counts as a document, including duplicates, and is tokenized in full. A null or empty text has length 0.
    Other columns are ignored, and empty input gives an empty histogram.
    """
    lengths_df = docs.select(
        token_count(column(text_column), tokenizer).alias("n_tokens")
    )
    with Workspace() as workspace:
        counts_df = workspace.store(
            lengths_df.groupBy("n_tokens").agg(count("*").alias("n_docs"))
        )
        total_docs, total_tokens = counts_df.selectExpr(
            "sum(n_docs)", "sum(n_docs * n_tokens)"
        ).first()
        total_cols = {
            "total_docs": lit(total_docs).cast("long"),
            "total_tokens": lit(total_tokens).cast("long"),
        }
        histogram_df = _with_suffix_sums(counts_df).withColumns(total_cols)
        return materialize_result(
            histogram_df.selectExpr(
                "n_tokens",
                "n_docs",
                "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
                "docs_at_least",
                "tokens_at_least",
                "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
                *total_cols,
            )
        )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs`` (documents over the limit), ``kept_tokens`` and ``lost_tokens`` per ``context_limit``."""
    result_structs = []
    for limit in limits:
        long_doc_count, long_doc_tokens = (
            zeroifnull(F.max(when(col("n_tokens") > limit, col(name))))
            for name in ("docs_at_least", "tokens_at_least")
        )
        lost_tokens = long_doc_tokens - limit * long_doc_count
        kept_tokens = zeroifnull(F.max("total_tokens")) - lost_tokens
        result_structs.append(
            struct(lit(limit).cast("long"), long_doc_count, kept_tokens, lost_tokens)
        )
    result_df = histogram_df.agg(array(*result_structs).alias("answers")).select(
        inline("answers")
    )
    return result_df.toDF(
        "context_limit", "truncated_docs", "kept_tokens", "lost_tokens"
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` that covers that fraction of the documents.

    ``n_tokens`` is null if no length qualifies, as with an empty histogram.
    """
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    result_structs = []
    for probability in probabilities:
        reaches_quantile = cumulative_docs >= lit(Decimal(str(probability))) * col(
            "total_docs"
        )
        result_structs.append(
            struct(
                lit(float(probability)), F.min(when(reaches_quantile, col("n_tokens")))
            )
        )
    return (
        histogram_df.agg(array(*result_structs).alias("answers"))
        .select(inline("answers"))
        .toDF("share", "n_tokens")
    )


def _with_suffix_sums(counts_df: DataFrame) -> DataFrame:
    """Add suffix sums, computed within blocks of lengths and then across blocks.

    The unpartitioned window stays small: even 10^13 tokens produce fewer than 400,000 blocks.
    """
    metrics = {
        "docs_at_least": col("n_docs"),
        "tokens_at_least": col("n_docs") * col("n_tokens"),
    }
    blocked_df = counts_df.withColumn(
        "block", floor(col("n_tokens") / _LENGTHS_PER_BLOCK)
    )
    later_blocks_window = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals_df = blocked_df.groupBy("block").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    block_offsets_df = block_totals_df.withColumns(
        {name: zeroifnull(F.sum(name).over(later_blocks_window)) for name in metrics}
    )
    within_block_window = Window.partitionBy("block").orderBy(desc("n_tokens"))
    suffix_sums = {
        name: col(name) + F.sum(metric).over(within_block_window)
        for name, metric in metrics.items()
    }
    return (
        blocked_df.join(block_offsets_df, "block")
        .withColumns(suffix_sums)
        .drop("block")
    )
