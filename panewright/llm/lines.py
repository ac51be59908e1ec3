"""Boilerplate removal: drop lines that occur on many different sites, such as notices, menus and licences.

Distinct sites per line are estimated with HyperLogLog sketches, built per task and merged in an aggregation. An exact
distinct count runs only for lines whose estimate is within the error margin of the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from panewright.llm.execution import Workspace, materialize_result
from panewright.llm.expressions import let, trim_whitespace
from panewright.llm.records import (
    DOCUMENT_KEY,
    join_results,
    column,
    document_key,
    hash128,
    expand_struct,
)
from panewright.operators.projections import block_filter_pushdown

MIN_SITES = 8
SKETCH_BITS = 12
ARTICLE_CHARS = 500

# Two texts that share this fraction of their content are near duplicates: their Jaccard similarity exceeds 0.8.
_REPRINT_THRESHOLD = 0.9
# A sketch with m registers has a relative standard error of 1.04 / sqrt(m). The margin is six standard errors.
_SKETCH_ERROR_FACTOR = 6 * 1.04


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    article_chars: int | None = None,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, adding ``n_lines``, ``n_removed`` and ``kept_text``.

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines are neither counted nor
    removed. Repeats within one site count once. Each sketch has ``2 ** sketch_bits`` registers; using fewer only sends
    more lines to the exact count.

    A widely reprinted article would be removed from every site. If near-duplicate removal has not run yet, set
    ``article_chars``: a text is left unchanged if it would lose at least that many characters and at least 90% of its
    length.

    All rows are preserved, so empty input gives empty output. A null text has no lines and stays null. Null sites do
    not count towards the threshold, but their documents are still cleaned. Ids may be null or non-unique, and duplicate
    rows do not affect the counts. Texts are never truncated.
    """
    text = column(text_column)
    site = column(site_column)
    site_hash = when(site.isNotNull(), xxhash64(site)).alias("site")
    keyed_docs = docs.select(
        *document_key(id_column, text_column), site_hash, text.alias("text")
    )
    exploded = keyed_docs.select(
        *DOCUMENT_KEY, "site", posexplode(split("text", "\n")).alias("number", "line")
    )
    hashed = exploded.filter(trim_whitespace("line") != "").withColumn(
        "line", hash128(trim_whitespace("line"))
    )
    with Workspace() as workspace:
        lines = workspace.store(hashed, is_bulky=True)
        boilerplate = workspace.store(
            find_boilerplate_lines(lines, min_sites, sketch_bits, workspace)
        )
        matches = lines.join(boilerplate, "line", "left_semi")
        removals = materialize_result(
            matches.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias("numbers"))
        )
    joined, result_column = join_results(docs, removals, id_column, text_column)
    line_numbers = col(result_column)["numbers"]
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: trim_whitespace(line) != ""
    )

    def build_result(cleaned_text: Column) -> Column:
        keep_original = line_numbers.isNull() | _is_reprint(
            text, cleaned_text, article_chars
        )
        return struct(
            zeroifnull(array_size(non_blank_lines)).cast("long").alias("n_lines"),
            when(keep_original, 0)
            .otherwise(array_size(line_numbers))
            .cast("long")
            .alias("n_removed"),
            when(keep_original, text).otherwise(cleaned_text).alias("kept_text"),
        )

    result = let(
        when(line_numbers.isNotNull(), _without_lines(text, line_numbers)), build_result
    )
    # The generator blocks filter pushdown. Without it, every predicate on the result would recompute the text.
    return expand_struct(joined, explode(array(result))).drop(result_column)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, workspace: Workspace
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct sites, with ``n_sites`` and an ``is_exact`` flag."""
    if min_sites < 1:
        raise ValueError(f"min_sites must be at least 1, not {min_sites}")
    margin = 1 + min_sites * _SKETCH_ERROR_FACTOR / 2 ** (sketch_bits / 2)
    line_sites = lines.filter("site IS NOT NULL").select("line", "site")
    estimates = line_sites.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    )
    estimates = workspace.store(estimates.filter(col("n_sites") >= min_sites - margin))
    is_confident = col("n_sites") > min_sites + margin
    # Spark would not split skewed partitions in this join if the aggregation could reuse its partitioning.
    borderline = block_filter_pushdown(
        line_sites.join(estimates.filter(~is_confident), "line", "left_semi")
    )
    exact_counts = borderline.groupBy("line").agg(
        count_distinct("site").alias("n_sites"), lit(True).alias("is_exact")
    )
    approx_counts = estimates.filter(is_confident).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.filter(col("n_sites") >= min_sites))


def _is_reprint(
    text: Column, cleaned_text: Column, article_chars: int | None
) -> Column:
    if article_chars is None:
        return lit(False)
    return length(text) - length(cleaned_text) >= greatest(
        lit(article_chars), _REPRINT_THRESHOLD * length(text)
    )


def _without_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
