"""Length-bucketed batching of training sequences that minimizes padding for a given number of buckets.

Bucket boundaries are chosen by dynamic programming over the length histogram. Each sequence is padded to its bucket's
boundary, and each bucket is split into batches that fit a token budget. Only ids and lengths are shuffled.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from panewright.functions.columns import ColumnOrName, as_column
from panewright.llm.execution import materialize_result
from panewright.llm.expressions import number_rows_by_part
from panewright.llm.records import column

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65536

_PARTS_PER_BUCKET = 4096


def pack(
    docs: DataFrame,
    length: ColumnOrName,
    max_length: int = MAX_LENGTH,
    max_buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Split documents of ``length`` tokens into sequences and assign them to batches. Returns one row per sequence:

    - the id, ``piece``, ``token_start`` and ``n_tokens``: documents over ``max_length`` are split, never truncated;
    - ``bucket`` and ``padded_length``: the smallest of at most ``max_buckets`` boundaries that fits the sequence;
    - ``batch_id`` and ``batch_row``, both consecutive from 0. A batch holds as many padded sequences from one bucket
      as fit in ``token_budget``. Only the last batch of a bucket may be partial.

    Sequences are assigned to batches by a hash of ``seed``, id, length and piece, so the result does not depend on
    input order or partitioning. Documents with a null or zero length produce no sequences. Ids may be null, and
    duplicate rows are packed separately. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= max_length <= token_budget or max_buckets < 1:
        raise ValueError(
            "there must be a bucket, and max_length must lie between 1 and token_budget"
        )
    lengths = materialize_result(
        docs.select(
            column(id_column).alias("id"),
            as_column(length).cast("long").alias("length"),
        )
    )
    starts = sequence(lit(0), col("length") - 1, lit(max_length))
    sequences = lengths.filter("length > 0").select(
        "*", posexplode(starts).alias("piece", "token_start")
    )
    sequences = sequences.withColumn(
        "n_tokens", least(col("length") - col("token_start"), lit(max_length))
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, max_buckets) or [max_length]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    cum_counts = [0] + [
        sum(count for size, count in histogram.items() if size <= boundary)
        for boundary in boundaries
    ]
    batch_counts = [
        -(-(high - low) // batch_size)
        for low, high, batch_size in zip(cum_counts, cum_counts[1:], batch_sizes)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return lit(values).cast("array<long>")[col("bucket")]

    sort_hash = xxhash64(lit(seed), "id", "length", "piece")
    bucket = sum((col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    bucketed = sequences.withColumns(
        {"bucket": bucket, "part": pmod(sort_hash, lit(_PARTS_PER_BUCKET))}
    )
    numbered = number_rows_by_part(
        bucketed, "bucket", "part", [sort_hash, "id", "piece"], "place"
    )
    return numbered.withColumn("capacity", lookup_by_bucket(batch_sizes)).select(
        col("id").alias(id_column),
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket([0, *accumulate(batch_counts)])
            + expr("place DIV capacity")
        ).alias("batch_id"),
        expr("place % capacity").alias("batch_row"),
    )


def fill_batches(
    sequences: DataFrame, encoded: DataFrame, pad_id: int, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per batch from :func:`pack`, with its padded ``token_ids`` and unpadded sequence ``lengths``.

    ``encoded`` provides each document's ``token_ids``; for duplicate ids, the lexicographically smallest list is used.
    Positions past the end of a document, such as a trailing separator, are also filled with ``pad_id``.
    """
    doc_tokens = encoded.groupBy(column(id_column).alias("_id")).agg(
        F.min("token_ids").alias("token_ids")
    )
    joined = sequences.join(
        materialize_result(doc_tokens, is_bulky=True),
        column(id_column).eqNullSafe(col("_id")),
        "left",
    )
    unpadded = F.slice(nvl("token_ids", array()), col("token_start") + 1, "n_tokens")
    padded = concat(
        unpadded,
        array_repeat(
            lit(pad_id), (col("padded_length") - F.size(unpadded)).cast("int")
        ),
    )
    rows = sort_array(
        collect_list(struct("batch_row", "n_tokens", padded.alias("ids")))
    ).alias("rows")
    batches = joined.groupBy("batch_id").agg(rows)
    return batches.selectExpr(
        "batch_id", "rows.ids AS token_ids", "rows.n_tokens AS lengths"
    )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` ascending boundaries that minimize total padding for the length ``histogram``."""
    lengths = [0, *sorted(histogram)]
    cum_counts = list(
        accumulate((histogram[length] for length in lengths[1:]), initial=0)
    )
    costs: list[float] = [0] + [math.inf] * len(histogram)
    backpointers = []
    for _ in range(min(max_buckets, len(histogram))):
        costs, prev_ends = _extend_bucket_costs(costs, lengths, cum_counts)
        backpointers.append(prev_ends)
    boundaries, end = [], len(histogram)
    while end:
        boundaries.append(lengths[end])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _extend_bucket_costs(
    costs: list[float], lengths: list[int], cum_counts: list[int]
) -> tuple[list[float], list[int]]:
    """Add one bucket and return, for each prefix of lengths, its minimum padded size and the previous bucket's end.

    The size is the minimum of ``costs[i] + lengths[end] * (cum_counts[end] - cum_counts[i])`` over ``i < end``. Each
    ``i`` defines a line in ``lengths[end]`` and the slopes decrease, so their lower envelope gives all minima in linear
    time (the convex hull trick).
    """

    def is_dominated(first: int, middle: int, last: int) -> bool:
        scaled_intersection = (costs[last] - costs[first]) * (
            cum_counts[middle] - cum_counts[first]
        )
        return scaled_intersection <= (costs[middle] - costs[first]) * (
            cum_counts[last] - cum_counts[first]
        )

    def cost(start: int, end: int) -> float:
        return costs[start] + lengths[end] * (cum_counts[end] - cum_counts[start])

    envelope: deque[int] = deque()
    prev_ends = [0]
    for end in range(1, len(lengths)):
        if costs[end - 1] < math.inf:
            while len(envelope) > 1 and is_dominated(
                envelope[-2], envelope[-1], end - 1
            ):
                envelope.pop()
            envelope.append(end - 1)
        while len(envelope) > 1 and cost(envelope[1], end) <= cost(envelope[0], end):
            envelope.popleft()
        prev_ends.append(envelope[0])
    return [cost(start, end) for end, start in enumerate(prev_ends)], prev_ends
