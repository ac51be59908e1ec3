"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Grouping all word windows would shuffle many times the corpus size, so a count-min sketch filters most of them out first.

1. Build a local sketch for each batch of texts. A window's cells are determined by its *anchor* (minimizer), the short
   n-gram with the smallest hash in the window. Identical windows have the same anchor, so the sketch can only
   overestimate, and a *run* of about a dozen adjacent windows shares one anchor and needs only one update.
2. Merge the sketches and look up each run's estimated count. The merged sketch grows with the corpus, so it is never
   held in one place: it is split into fixed-size shards, each merged and queried by a single task.
3. Make a second pass over the texts, grouping only the candidate windows to eliminate false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    octet_length,
    posexplode,
    struct,
    zeroifnull,
)

from panewright.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    list_offsets,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    scale_to_range,
    segment_sums,
    to_numpy,
)
from panewright.llm.execution import (
    Batches,
    Columns,
    Workspace,
    arrow_function,
    materialize_result,
    map_batches,
)
from panewright.llm.records import (
    DOCUMENT_KEY,
    join_results,
    column,
    document_key,
    expand_struct,
)
from panewright.llm.words import Words, sequence_hashes

WINDOW = 35

# A shard has two rows of 2^17 counters for about 2^14 runs, giving a false positive rate of about 1 in 70.
_SKETCH_DEPTH = 2
_WIDTH = 2**17
_RUNS_PER_SHARD = 2**14
_BYTES_PER_WORD = 6
# Anchors with at least this estimated count are hot keys, so their windows are not sent to a single partition.
_COMMON_ANCHOR_THRESHOLD = 16

_RUN_SCHEMA = (
    "id long, version long, anchor long, first int, length int, is_common boolean"
)
# Sketches are packed as binary because Spark is very slow to transfer long sequences of null arrays to Python.
_SKETCH_OR_RUN_SCHEMA = f"shard int, cells binary, counts binary, {_RUN_SCHEMA}"
_DIGESTS_SCHEMA = "route long, id long, version long, first int, digests array<long>"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the text with all words in duplicate windows removed.

    Words are split on ASCII whitespace and compared without normalization. A window is ``window`` consecutive words of
    one text. It is a duplicate if the same sequence starts at any other position, in the same text or another, and all
    its occurrences are removed. A passage is removed from its first word through its last; all other bytes are
    preserved. Windows are compared by a 128-bit hash.

    All rows are preserved, and empty input gives empty output. A null text has no words and stays null, and a text with
    fewer than ``window`` words is unchanged. Ids may be null or non-unique; duplicate rows count as duplicate text.
    Texts are processed in full, regardless of length.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    texts = docs.select(
        *document_key(id_column, text_column), column(text_column).alias("text")
    )
    with Workspace() as workspace:
        candidates_df = find_candidate_runs(texts, window, workspace)
        unique_df = _find_unique_windows(
            texts.join(candidates_df, DOCUMENT_KEY), window
        )
        verified_df = materialize_result(
            candidates_df.select(*DOCUMENT_KEY, "runs.first", "runs.length").join(
                unique_df, DOCUMENT_KEY, "left"
            )
        )
    joined_df, result_column = join_results(docs, verified_df, id_column, text_column)
    dedup_udf = arrow_function(
        partial(_remove_repeated_windows, window), _RESULT_SCHEMA
    )
    result_fields = [
        col(result_column)[name] for name in ("first", "length", "cleared")
    ]
    return expand_struct(
        joined_df, dedup_udf(column(text_column), *result_fields)
    ).drop(result_column)


def find_candidate_runs(
    texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return the ``runs`` of windows that the merged sketch flags as possible duplicates, per ``id`` and ``version``."""
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    expected_runs = (
        2 * total_bytes // (_BYTES_PER_WORD * (window - _anchor_words(window) + 2))
    )
    shards = expected_runs // _RUNS_PER_SHARD + 1
    run_struct = struct("anchor", "first", "length", "is_common")
    with Workspace() as sketch_workspace:
        sketched_df = sketch_workspace.store(
            map_batches(
                texts, partial(_build_sketches, window, shards), _SKETCH_OR_RUN_SCHEMA
            ),
            is_bulky=True,
        )
        # Runs whose anchor is already common within their batch skip the lookup, so a hot passage cannot skew a shard.
        lookup_df = sketched_df.filter("is_common IS NOT TRUE").repartition("shard")
        estimated_df = map_batches(
            lookup_df.sortWithinPartitions("shard", isnull("cells")),
            _merge_and_estimate,
            _RUN_SCHEMA,
        )
        runs_df = estimated_df.unionByName(
            sketched_df.filter("is_common").select(*estimated_df.columns)
        )
        return workspace.store(
            runs_df.groupBy(*DOCUMENT_KEY).agg(collect_set(run_struct).alias("runs"))
        )


def _find_unique_windows(candidates_df: DataFrame, window: int) -> DataFrame:
    """Return each document's false positives as ``cleared``. Unlike duplicates, they need no join back to be located."""
    digests_df = map_batches(
        candidates_df, partial(_hash_candidate_windows, window), _DIGESTS_SCHEMA
    ).repartition("route")
    windows_df = digests_df.select(
        "route", *DOCUMENT_KEY, "first", posexplode("digests").alias("step", "digest")
    )
    location_aggs = [F.min(name).alias(name) for name in DOCUMENT_KEY] + [
        F.min(col("first") + col("step")).alias("start")
    ]
    unique_df = (
        windows_df.groupBy("route", "digest")
        .agg(count("*").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )
    return unique_df.groupBy(*DOCUMENT_KEY).agg(collect_list("start").alias("cleared"))


def _anchor_words(window: int) -> int:
    return max(window // 3, 1)


def _find_anchor_runs(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first window and length of each run. Ties between candidate anchors go to the leftmost."""
    ngram_hashes = sequence_hashes(words.hashes(), _anchor_words(window))
    ngrams_per_window = window - _anchor_words(window) + 1
    rolling_min = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span += step
    starts, _ = words.windows(window)
    anchor_positions = rolling_min[starts].astype(np.uint32)
    offsets = run_offsets(anchor_positions)
    return (
        mix64(ngram_hashes[anchor_positions[offsets[:-1]]]),
        starts[offsets[:-1]],
        np.diff(offsets),
    )


def _cells(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's cell index in every row of a sketch shard."""
    return np.stack(
        [
            row * _WIDTH + scale_to_range(mix64(anchors + np.uint64(row)), _WIDTH)
            for row in range(_SKETCH_DEPTH)
        ]
    )


def _window_locations(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> Columns:
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return {
        **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
        "first": starts - words.offsets[row_indices],
    }


def _build_sketches(window: int, shards: int, batches: Batches) -> Iterator[Columns]:
    """For each batch, yield the non-zero cells of its sketch grouped by shard, followed by its runs."""
    for batch in batches:
        words = Words(batch["text"])
        anchors, starts, lengths = _find_anchor_runs(words, window)
        anchor_shards = scale_to_range(anchors, shards)

        global_cells, counts = np.unique(
            anchor_shards * (_SKETCH_DEPTH * _WIDTH) + _cells(anchors),
            return_counts=True,
        )
        cell_shards, cells = np.divmod(global_cells, _SKETCH_DEPTH * _WIDTH)
        offsets = run_offsets(cell_shards)
        yield {
            "shard": cell_shards[offsets[:-1]],
            "cells": binary_array(cells.astype("<u4"), offsets),
            "counts": binary_array(
                np.minimum(counts, _COMMON_ANCHOR_THRESHOLD).astype(np.uint8), offsets
            ),
        }

        _, inverse, anchor_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        runs = {
            "shard": anchor_shards,
            "anchor": anchors,
            "length": lengths,
            "is_common": anchor_counts[inverse] >= _COMMON_ANCHOR_THRESHOLD,
        }
        yield {**runs, **_window_locations(batch, words, starts)}


def _merge_and_estimate(batches: Batches) -> Iterator[Columns]:
    """Merge each shard's sketches, which must precede its runs, and yield the runs with an estimated count above 1."""
    current_shard = None
    counters = np.zeros(_SKETCH_DEPTH * _WIDTH, np.int64)
    for batch in batches:
        shard_ids = to_numpy(batch["shard"])
        is_run = to_numpy(batch["cells"].is_null())
        for start, end in pairwise(run_offsets(shard_ids, is_run)):
            rows = batch[start:end]
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                counters.fill(0)
            if is_run[start]:
                estimates = counters[
                    _cells(to_numpy(rows["anchor"]).view(np.uint64))
                ].min(axis=0)
                candidate_indices = np.flatnonzero(estimates > 1)
                runs = {
                    name: rows[name].take(candidate_indices)
                    for name in (*DOCUMENT_KEY, "anchor", "first", "length")
                }
                yield {
                    **runs,
                    "is_common": estimates[candidate_indices]
                    >= _COMMON_ANCHOR_THRESHOLD,
                }
            else:
                cells = flatten_binary(rows["cells"])[0]
                counts = flatten_binary(rows["counts"])[0]
                np.add.at(counters, cells.view("<u4"), counts.astype(np.int64))


def _hash_candidate_windows(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield the digests of the candidate windows with ``route``, a partition key shared by identical windows.

    A run with a rare anchor is emitted as one row, keyed by the anchor. Other windows are emitted individually, keyed
    by a second hash. Each batch emits at most two copies of those, which is enough to detect a duplicate.
    """
    for batch in batches:
        words = Words(batch["text"])
        word_hashes = words.hashes()
        digests, partition_keys = (
            sequence_hashes(word_hashes, window, seed) for seed in (1, 2)
        )
        anchors, firsts, lengths, is_common = map(
            to_numpy, batch["runs"].flatten().flatten()
        )
        starts = (
            words.offsets[offsets_to_parent_indices(list_offsets(batch["runs"]))]
            + firsts
        )

        common_starts = concat_ranges(starts[is_common], lengths[is_common])
        common_starts = common_starts[
            np.lexsort((digests[common_starts], partition_keys[common_starts]))
        ]
        group_offsets = run_offsets(
            partition_keys[common_starts], digests[common_starts]
        )
        common_starts = common_starts[
            concat_ranges(group_offsets[:-1], np.minimum(np.diff(group_offsets), 2))
        ]

        starts = np.concatenate([starts[~is_common], common_starts])
        lengths = np.concatenate([lengths[~is_common], np.ones_like(common_starts)])
        yield {
            "route": np.concatenate(
                [anchors[~is_common].view(np.uint64), partition_keys[common_starts]]
            ),
            "digests": list_array(
                digests[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
            **_window_locations(batch, words, starts),
        }


def _remove_repeated_windows(
    window: int, texts: pa.Array, firsts: pa.Array, lengths: pa.Array, cleared: pa.Array
) -> Columns:
    words = Words(texts)

    def to_batch_positions(positions: pa.Array) -> np.ndarray:
        values, offsets = flatten_lists(positions)
        return words.offsets[offsets_to_parent_indices(offsets)] + values

    is_duplicate = np.zeros(len(words.starts), bool)
    is_duplicate[
        concat_ranges(to_batch_positions(firsts), flatten_lists(lengths)[0])
    ] = True
    is_duplicate[to_batch_positions(cleared)] = False
    cumulative_duplicates = lengths_to_offsets(is_duplicate)
    is_removed = (
        cumulative_duplicates[1:]
        > cumulative_duplicates[
            np.maximum(np.arange(len(is_duplicate)) + 1 - window, 0)
        ]
    )

    row_indices = offsets_to_parent_indices(words.offsets)
    span_offsets = run_offsets(is_removed, row_indices)
    is_removed_span = is_removed[span_offsets[:-1]]
    first_words = span_offsets[:-1][is_removed_span]
    last_words = span_offsets[1:][is_removed_span] - 1
    byte_lengths = words.ends[last_words] - words.starts[first_words]
    offset_shifts = lengths_to_offsets(byte_lengths)[
        np.searchsorted(first_words, words.offsets)
    ]
    kept_texts = binary_array(
        np.delete(words.data, concat_ranges(words.starts[first_words], byte_lengths)),
        words.text_offsets - offset_shifts,
    )
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
        "kept_text": pc.if_else(
            texts.is_valid(), kept_texts.view(pa.large_string()), None
        ),
    }
