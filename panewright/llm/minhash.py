"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a b-bit MinHash signature per document, and deduplicate documents with identical shingle sets.
2. Group signatures within a given radius into *candidate clusters* using a multi-index Hamming join.
3. Verify the pairs in each cluster against their full shingle sets. Only candidate documents are read a second time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, least, lit, nvl, struct

from panewright.llm.arrays import (
    binary_array,
    flatten_matrix,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_numpy,
)
from panewright.llm.components import connected_components
from panewright.llm.execution import (
    Columns,
    Workspace,
    arrow_function,
    materialize_result,
)
from panewright.llm.hamming import HammingIndex, hamming_links
from panewright.llm.records import column, document_key, unique_column_name
from panewright.llm.tiles import PairPredicate, link_within_groups
from panewright.llm.words import Words, sequence_hashes
from panewright.operators.joins import prepare_lookup

_SKETCH_SCHEMA = "n_shingles long, digest long, signature binary"
_SHINGLES_PER_BLOCK = 2**19


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``similarity``. A signature stores ``bits`` bits of each of ``permutations`` minimum hashes; above a billion
    documents, use 16 bits to keep collisions rare. The search radius is chosen so that the false negative rate for a
    pair exactly at the threshold is at most ``miss_rate``. Tasks compare blocks of up to about ``block_rows`` documents.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    permutations: int = 128
    bits: int = 8
    miss_rate: float = 1e-5
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 1"
            )

    def index(self) -> HammingIndex:
        """Build an index whose radius is the ``1 - miss_rate`` quantile of the binomial distance at the threshold."""
        length = self.permutations
        p_mismatch = (1 - self.similarity) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(length, k) * p_mismatch**k * (1 - p_mismatch) ** (length - k)
            for k in range(length + 1)
        )
        radius = next(
            (k for k, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - self.miss_rate),
            length,
        )
        return HammingIndex(length, self.bits, radius)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array with offsets."""
        words = Words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        starts, window_offsets = words.windows(self.shingle_words)
        window_counts = np.diff(window_offsets)
        offsets = lengths_to_offsets(np.maximum(window_counts, words.counts > 0))
        shingles = np.empty(offsets[-1], np.uint64)
        shingles[concat_ranges(offsets[:-1], window_counts)] = sequence_hashes(
            word_hashes, self.shingle_words
        )[starts]
        for size in range(1, self.shingle_words):
            short_rows = np.flatnonzero(words.counts == size)
            short_row_hashes = word_hashes[
                concat_ranges(words.offsets[short_rows], words.counts[short_rows])
            ]
            shingles[offsets[short_rows]] = sequence_hashes(
                short_row_hashes, size, seed=size
            )[::size]

        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the size, digest and MinHash signature of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty_rows]
        min_hashes = np.zeros((len(texts), self.permutations), np.uint64)
        for i, multiplier in enumerate(
            mix64(np.arange(self.permutations, dtype=np.uint64)).astype(np.uint32) | 1
        ):
            min_hashes[non_empty_rows, i] = np.minimum.reduceat(
                values * multiplier, starts
            )
        symbols = (mix64(min_hashes) >> (64 - self.bits)).astype(
            self.index().symbol_type
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": segment_sums(shingles.view(np.int64), offsets),
            "signature": binary_array(*flatten_matrix(symbols)),
        }

    def similar_enough(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that tests the exact Jaccard similarity of ``text`` for pairs of rows in ``batch``.

        Shingles unique to one row cannot be in any intersection, which gives an upper bound on the overlap. The bound
        prunes pairs that only share a template without computing their intersection.
        """
        shingles, offsets = self.shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        codes = to_numpy(pa.array(shingles).dictionary_encode().indices)
        max_overlap = segment_sums(np.bincount(codes)[codes] > 1, offsets)
        threshold = Fraction(self.similarity).limit_denominator()

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.minimum(max_overlap[left], max_overlap[right])
            candidate_pairs = np.flatnonzero(meets_threshold(overlap, left, right))
            for start, end in pairwise(run_offsets(left[candidate_pairs])):
                left_row = left[candidate_pairs[start]]
                right_rows = right[candidate_pairs[start:end]]
                left_shingles = shingles[offsets[left_row] : offsets[left_row + 1]]
                right_shingles = shingles[
                    concat_ranges(offsets[right_rows], sizes[right_rows])
                ]
                is_shared = (
                    left_shingles.take(
                        np.searchsorted(left_shingles, right_shingles), mode="clip"
                    )
                    == right_shingles
                )
                overlap[candidate_pairs[start:end]] = segment_sums(
                    is_shared, lengths_to_offsets(sizes[right_rows])
                )
            return meets_threshold(overlap, left, right)

        return is_similar


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per id, with ``n_shingles``, ``component_id`` (the component's smallest id), ``kept`` and ``n_rows``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the shingle size is
    treated as a single shingle. Null or blank texts have no shingles and never match. Texts are never truncated, and
    the similarity threshold is inclusive.

    Rows with a null id are dropped. The ``n_rows`` rows that share an id count as one document, represented by the text
    with the smallest hash. Other columns are ignored, and empty input gives empty output.
    """
    docs_with_id = docs.filter(column(id_column).isNotNull())
    texts = docs_with_id.select(
        *document_key(id_column, text_column), column(text_column).alias("text")
    )
    sketched = texts.select(
        "id",
        "version",
        arrow_function(minhash.sketch, _SKETCH_SCHEMA)("text").alias("sketch"),
    )
    per_id = sketched.groupBy("id").agg(
        count("*").alias("n_rows"), F.min(struct("version", "sketch")).alias("one")
    )
    with Workspace() as workspace:
        sketches = workspace.store(
            per_id.select("id", "n_rows", "one.version", "one.sketch.*")
        )
        dedup_key = ["n_shingles", "digest", "signature"]
        per_set = (
            sketches.filter("n_shingles > 0")
            .groupBy(*dedup_key)
            .agg(F.min(struct("id", "version")).alias("one"))
        )
        distinct = workspace.store(per_set.select("one.*", *dedup_key))

        clusters = connected_components(
            hamming_links(distinct, minhash.index(), minhash.block_rows, workspace),
            workspace,
        )
        candidates = workspace.store(
            clusters.join(distinct.select("id", "version", "n_shingles"), "id")
        )
        roots = connected_components(
            _verify_candidates(texts, candidates, minhash, workspace), workspace
        )

        set_roots = workspace.store(
            distinct.join(roots, "id", "left").select(
                *dedup_key, nvl("root", "id").alias("root")
            )
        )
        component_id = nvl("root", "id")
        return materialize_result(
            sketches.join(set_roots, dedup_key, "left").select(
                col("id").alias(id_column),
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("id")).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, minhash, id_column, text_column)
    join_key = unique_column_name(docs, "id")

    def join_groups(condition: str, how: str) -> DataFrame:
        ids = prepare_lookup(
            groups.filter(condition).select(column(id_column).alias(join_key))
        )
        return docs.join(ids, column(id_column) == col(join_key), how)

    deduplicated = join_groups("kept AND n_rows > 1", "left_semi").dropDuplicates(
        [id_column, text_column]
    )
    return join_groups("NOT kept OR n_rows > 1", "left_anti").union(deduplicated)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Verify candidate pairs by exact similarity, using fewer rows per block for clusters with longer documents."""
    rows_per_block = least(
        ceil(_SHINGLES_PER_BLOCK / F.max("n_shingles")), lit(minhash.block_rows)
    )
    members = candidates.withColumnRenamed("root", "group")
    candidate_keys = prepare_lookup(candidates.select("id", "version"))
    payload = (
        texts.join(candidate_keys, ["id", "version"], "left_semi")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
    )
    return link_within_groups(
        members, rows_per_block, payload, minhash.similar_enough, workspace
    )
