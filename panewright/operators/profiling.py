"""Data profiling: null counts, distinct counts, distribution drift, type inference and key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    expr,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from panewright.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    first_match,
    quoted,
)
from panewright.functions.text import VALUE_PATTERNS, matches, parse_as
from panewright.operators.rollups import hll_sketch
from panewright.storage.scratch import materialize

# Sets of types are encoded as bitmasks, so a column's compatible types are the bitwise AND of its values' masks.
_TYPE_BITS = {
    data_type: 1 << position for position, data_type in enumerate(VALUE_PATTERNS)
}


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``row_count`` and ``null_count`` and approximate ``distinct_count`` in one pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count({quoted(name)}) AS null_count"),
            hll_sketch_estimate(hll_sketch(quoted(name))).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def distribution_drift(
    df: DataFrame, baseline_df: DataFrame, period_col: str
) -> DataFrame:
    """Measure the distribution drift of ``df`` for each period and ``feature`` (each column of ``baseline_df``).

    Each distinct value, including null, is its own bin. ``drift`` is the total variation distance: the fraction of the
    period's rows that would have to change bins to match the baseline, or null if the baseline is empty.
    ``unseen_rows`` counts rows whose value is not in the baseline. Both sides are aggregated by bin before the join.
    """
    features = baseline_df.columns
    bins = array(
        *(
            struct(lit(name), col(quoted(name)).cast("string").alias("bin"))
            for name in features
        )
    )
    bin_cols = inline(bins).alias("feature", "bin")
    baseline_hist_df = materialize(
        baseline_df.select(bin_cols).groupBy("feature", "bin").count()
    ).alias("known")
    hist_df = materialize(
        df.select(period_col, bin_cols).groupBy(period_col, "feature", "bin").count()
    ).alias("found")
    baseline_count = (
        baseline_hist_df.filter(col("feature") == features[0])
        .agg(F.sum("count"))
        .first()[0]
    )
    totals_df = (
        hist_df.filter(col("feature") == features[0])
        .groupBy(period_col)
        .sum("count")
        .toDF("_period", "_rows")
    )
    joined_df = hist_df.join(
        baseline_hist_df,
        expr("found.feature = known.feature AND found.bin <=> known.bin"),
        "left",
    )
    count = col("found.count")
    expected_share = zeroifnull("known.count") / lit(baseline_count)
    share_diff = count / col("_rows") - expected_share
    return (
        joined_df.join(totals_df, col(period_col).eqNullSafe(col("_period")))
        .groupBy(period_col, "found.feature")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(isnull("found.bin"), count).otherwise(0)).alias("null_rows"),
            F.sum(
                when(isnotnull("found.bin") & isnull("known.count"), count).otherwise(0)
            ).alias("unseen_rows"),
            F.round(F.sum(when(share_diff < 0, 0.0).otherwise(share_diff)), 12).alias(
                "drift"
            ),
        )
    )


def inferred_type(column: ColumnOrName) -> Column:
    """Return an aggregate expression for the narrowest type compatible with every non-null value in ``column``.

    Falls back to ``string`` if no type matches or there are no non-null values.
    """
    common_mask = bit_and(_compatible_type_mask(as_column(column)))
    narrowest_type = first_match(
        **{name: common_mask.bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()}
    )
    return coalesce(narrowest_type, lit("string"))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Return the :func:`inferred_type` of each column in an all-string DataFrame, without sampling."""
    values_df = df.selectExpr("posexplode(array(*)) AS (position, text)")
    types_by_position = dict(
        values_df.groupBy("position").agg(inferred_type("text")).collect()
    )
    return {
        name: types_by_position.get(position, "string")
        for position, name in enumerate(df.columns)
    }


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would block a merge of ``df``, with their ``row_count``, ``version_count`` and ``problem``.

    ``problem`` is ``null_key``, ``repeated_row`` (exact duplicates) or ``conflict`` (different rows with the same key).
    Grouping by all columns first distributes the versions of a skewed key across tasks.
    """
    violation_type = first_match(
        null_key=~all_not_null(*keys),
        conflict=col("version_count") > 1,
        repeated_row=col("row_count") > 1,
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .withColumn("problem", violation_type)
        .filter(isnotnull("problem"))
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with ``text``.

    The checks are ordered so that most values are tested against at most two patterns.
    """
    is_integer = matches(text, VALUE_PATTERNS["int"])
    integer_mask = (
        when(
            text.try_cast("int").isNotNull(),
            _TYPE_BITS["int"] | _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(
            text.try_cast("bigint").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .otherwise(_TYPE_BITS["double"])
    )
    return (
        when(text.isNull(), None)
        .when(is_integer, integer_mask)
        .when(matches(text, VALUE_PATTERNS["double"]), _TYPE_BITS["double"])
        .when(octet_length(text) > len("yyyy-MM-dd"), 0)
        .when(parse_as(text, "date").isNotNull(), _TYPE_BITS["date"])
        .when(matches(text, VALUE_PATTERNS["boolean"]), _TYPE_BITS["boolean"])
        .otherwise(0)
    )
