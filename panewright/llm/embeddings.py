"""Near-duplicate detection for embeddings by cosine similarity.

1. Quantize each vector to binary codes with correction factors, and deduplicate identical vectors.
2. Bucket the codes by a sample of their bits in several independent LSH tables. Similar vectors agree in most bits and
   so collide in some table. The number of bits and tables is derived from the vector count and the target recall.
3. Within a bucket, compute an unbiased estimate of each cosine from the codes. A pair is a candidate if its upper
   confidence bound reaches the threshold, and is assigned to the first table in which it collides.
4. Fetch only the vectors in candidate pairs, and verify only those pairs, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    forall,
    lit,
    nvl,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from panewright.functions.columns import is_finite
from panewright.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    flatten_lists,
    flatten_matrix,
    mix64,
    concat_ranges,
    run_offsets,
    to_numpy,
)
from panewright.llm.binary_codes import (
    MIN_BITS,
    Quantizer,
    estimate_cosines,
    rescale_vectors,
)
from panewright.llm.components import UnionFind, connected_components
from panewright.llm.execution import (
    Columns,
    Workspace,
    arrow_function,
    materialize_result,
)
from panewright.llm.records import column, hash128
from panewright.llm.tiles import Tiles, block_index, replicate_to_tiles, map_tiles
from panewright.operators.joins import prepare_lookup

_CODE_SCHEMA = "dims int, code binary, factors array<float>"
_HASH_BITS = 2 * MIN_BITS


@dataclass(frozen=True)
class CosineSearch:
    """Configuration for the near-duplicate search.

    Vectors are linked if their cosine similarity is at least ``threshold``. A pair exactly at the threshold shares no
    bucket with probability at most ``miss_rate``, and closer pairs far less often. The confidence bound is
    ``confidence`` standard errors wide. A task compares blocks of up to roughly ``block_rows`` vectors.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-3
    confidence: float = 5.0
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")

    def tables(self, vectors: int) -> np.ndarray:
        """Sample each LSH table's key bit positions, enough to split ``vectors`` rows into buckets of half a block."""
        key_bits = math.ceil(math.log2(max(2 * vectors / self.block_rows, 1)))
        p_flip = math.acos(self.threshold) / math.pi
        distances = range(_HASH_BITS + 1)
        pmf = np.array(
            [
                math.comb(_HASH_BITS, k) * p_flip**k * (1 - p_flip) ** (_HASH_BITS - k)
                for k in distances
            ]
        )
        p_miss = np.array(
            [
                1
                - math.comb(_HASH_BITS - k, key_bits) / math.comb(_HASH_BITS, key_bits)
                for k in distances
            ]
        )
        num_tables = next(
            tables for tables in count(1) if pmf @ p_miss**tables <= self.miss_rate
        )
        rng = np.random.default_rng(self.seed)
        return np.stack(
            [rng.permutation(_HASH_BITS)[:key_bits] for _ in range(num_tables)]
        )


def similar_vector_groups(
    vectors: DataFrame,
    search: CosineSearch = CosineSearch(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per id with ``n_links`` (degree), ``component_id`` (smallest id in its component) and ``kept``.

    The threshold is inclusive, and no pair below it is linked. Vectors that are null, empty or zero, or contain a null
    or non-finite element, are never linked. Dimensions may vary, but only vectors of the same dimension are linked.

    Rows with a null id are dropped. Rows are deduplicated by id, keeping the valid vector with the smallest hash.
    Other columns are ignored, and empty input produces an empty result.
    """
    vector = column(vector_column)
    is_valid = forall(vector, is_finite) & exists(vector, lambda x: x != 0)
    records = vectors.select(
        column(id_column).cast("long").alias("id"),
        when(is_valid, vector).alias("vector"),
    )
    records = records.filter("id IS NOT NULL")
    valid = records.filter("vector IS NOT NULL").withColumn("digest", hash128("vector"))
    encode_udf = arrow_function(
        partial(_encode, _QuantizerCache(search.seed)), _CODE_SCHEMA
    )
    encoded = valid.select("id", "digest", encode_udf("vector").alias("code"))
    with Workspace() as workspace:
        per_id = encoded.groupBy("id").agg(F.min(struct("digest", "code")).alias("one"))
        codes = workspace.store(per_id.select("id", "one.*"))
        per_digest = codes.groupBy("digest").agg(
            F.count("*").alias("copies"), F.min(struct("id", "code")).alias("one")
        )
        distinct_codes = workspace.store(
            per_digest.select("digest", "copies", "one.id", "one.code.*")
        )

        tile_links = workspace.store(
            _find_tile_links(
                distinct_codes, valid.dropDuplicates(["id", "digest"]), search
            )
        )
        roots = connected_components(tile_links.filter("id > root"), workspace)
        degrees = tile_links.groupBy("id").agg(F.sum("partners").alias("partners"))
        components = distinct_codes.join(roots, "id", "left").join(
            degrees, "id", "left"
        )
        components = components.selectExpr(
            "digest",
            "nvl(root, id) AS root",
            "nvl(partners, 0) + copies - 1 AS n_links",
        )
        linked = codes.select("id", "digest").join(
            workspace.store(components.filter("n_links > 0")), "digest"
        )

        component_id = nvl("root", "id")
        return materialize_result(
            records.select("id")
            .distinct()
            .join(linked, "id", "left")
            .select(
                col("id").alias(id_column),
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("id")).alias("kept"),
            )
        )


def _find_tile_links(
    distinct_codes: DataFrame, vectors: DataFrame, search: CosineSearch
) -> DataFrame:
    """Return the local ``root`` and neighbour count (``partners``, including duplicates) per tile and linked ``id``."""
    candidate_filter = _CandidateFilter(search, search.tables(distinct_codes.count()))
    buckets = arrow_function(candidate_filter.cell_lists, "array<long>")("dims", "code")
    members = distinct_codes.drop("digest", "copies").select(
        "*", posexplode(buckets).alias("table", "group")
    )
    sizes = members.groupBy("group").agg(
        ceil(F.count("*") / search.block_rows).alias("blocks")
    )
    num_blocks = nvl("blocks", lit(1))
    tiled = replicate_to_tiles(
        members.join(prepare_lookup(sizes.filter("blocks > 1")), "group", "left"),
        block_index(num_blocks),
        num_blocks,
    )
    candidates = map_tiles(
        tiled, candidate_filter.suspects, tiled.schema.toNullable().toDDL()
    )
    with_vectors = candidates.join(
        distinct_codes.select("id", "digest", "copies"), "id"
    ).join(vectors, ["id", "digest"])
    return map_tiles(
        with_vectors.drop("digest"),
        candidate_filter.confirm,
        "id long, root long, partners long",
    )


class _QuantizerCache(dict):
    """Quantizers keyed by vector dimension, created lazily within a task."""

    def __init__(self, seed: int):
        super().__init__()
        self._seed = seed

    def __missing__(self, dims: int) -> Quantizer:
        return self.setdefault(dims, Quantizer(int(dims), self._seed))


def _encode(quantizers: _QuantizerCache, vectors: pa.Array) -> Columns:
    values, offsets = flatten_lists(vectors)
    dims = np.diff(offsets)
    order = np.argsort(dims, kind="stable")
    codes = []
    factors = np.empty((len(dims), 2), np.float32)
    for start, end in pairwise(run_offsets(dims[order])):
        rows = order[start:end]
        matrix = rescale_vectors(
            values[concat_ranges(offsets[rows], dims[rows])]
            .reshape(len(rows), -1)
            .astype(np.float64)
        )
        run_codes, factors[rows] = quantizers[matrix.shape[1]].encode(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
        codes.append(binary_array(*flatten_matrix(run_codes)))
    ordered_codes = pa.concat_arrays(codes).take(np.argsort(order))
    return {
        "dims": dims,
        "code": ordered_codes,
        "factors": list_array(*flatten_matrix(factors)),
    }


class _CandidateFilter:
    """Executor-side filtering and verification. Both passes derive pairs from a tile's codes to avoid shuffling pairs."""

    def __init__(self, search: CosineSearch, tables: np.ndarray):
        self._search = search
        self._tables = tables
        self._quantizers = _QuantizerCache(search.seed)

    def cell_lists(self, dims: pa.Array, codes: pa.Array) -> pa.Array:
        """Return each code's bucket keys, one per LSH table."""
        return list_array(*flatten_matrix(self._cells(dims, codes)))

    def suspects(self, batches: Iterator[Tiles]) -> Iterator[Columns]:
        """Yield the rows that belong to a candidate pair in their tile."""
        for rows, left, right in self._candidates(batches):
            is_candidate = np.zeros(len(rows), bool)
            is_candidate[left] = is_candidate[right] = True
            yield dict(zip(rows.column_names, rows.filter(is_candidate).columns))

    def confirm(self, batches: Iterator[Tiles]) -> Iterator[Columns]:
        """Verify candidate pairs by computing cosine similarity from the full vectors."""
        for rows, left, right in self._candidates(batches):
            matrix = rescale_vectors(
                flatten_lists(rows["vector"])[0]
                .reshape(len(rows), -1)
                .astype(np.float64)
            )
            squared_norms = np.einsum("ij,ij->i", matrix, matrix)
            dot_products = np.empty(len(left))
            for start, end in pairwise(run_offsets(left)):
                dot_products[start:end] = matrix[right[start:end]] @ matrix[left[start]]
            is_linked = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= self._search.threshold
            )
            left, right = left[is_linked], right[is_linked]

            ids = to_numpy(rows["id"])
            copies = to_numpy(rows["copies"])
            degrees = np.zeros(len(rows), np.int64)
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_find = UnionFind(ids)
            union_find.unite(left, right)
            linked = np.flatnonzero(degrees)
            yield {
                "id": ids[linked],
                "root": union_find.roots(linked),
                "partners": degrees[linked],
            }

    def _cells(self, dims: pa.Array, codes: pa.Array) -> np.ndarray:
        data, offsets = flatten_binary(codes)
        bits = np.unpackbits(
            data[offsets[:-1, None] + np.arange(_HASH_BITS // 8)], axis=1
        )
        weights = 1 << np.arange(self._tables.shape[1], dtype=np.uint64)
        dims_hash = mix64(to_numpy(dims).astype(np.uint64))
        buckets = [
            mix64(dims_hash + np.uint64(i)) + bits[:, table] @ weights
            for i, table in enumerate(self._tables)
        ]
        return np.stack(buckets, axis=1)

    def _candidates(
        self, batches: Iterator[Tiles]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each tile that has candidate pairs, with the left and right row indices of those pairs."""
        for tiles in batches:
            for start, split, end in zip(tiles.starts, tiles.splits, tiles.ends):
                rows = tiles.rows[start:end]
                left, right = self._within_bound(rows, split - start)
                if len(left):
                    for prior_buckets in self._cells(rows["dims"], rows["code"]).T[
                        : rows["table"][0].as_py()
                    ]:
                        is_new = prior_buckets[left] != prior_buckets[right]
                        left, right = left[is_new], right[is_new]
                if len(left):
                    yield rows, left, right

    def _within_bound(
        self, rows: pa.RecordBatch, split: int
    ) -> tuple[np.ndarray, np.ndarray]:
        quantizer = self._quantizers[rows["dims"][0].as_py()]
        threshold = self._search.threshold
        factors = flatten_lists(rows["factors"])[0].reshape(-1, 2)
        decoded = quantizer.decode(
            flatten_binary(rows["code"])[0].reshape(len(rows), -1), factors
        )
        right_start = split if split < len(rows) else 0
        margins = self._search.confidence * quantizer.standard_error(
            factors[:split], factors[right_start:], threshold
        )
        left, right = np.nonzero(
            estimate_cosines(decoded[:, :split], decoded[:, right_start:]) + margins
            >= threshold
        )
        right += right_start
        return left[left < right], right[left < right]
