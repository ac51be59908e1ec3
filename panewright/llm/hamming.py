"""An exact Hamming-distance self-join of signatures using multi-index hashing."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, xxhash64

from panewright.llm.arrays import flatten_binary, list_array, flatten_matrix, mix64
from panewright.llm.execution import Workspace, arrow_function
from panewright.llm.tiles import PairPredicate, link_within_groups

_KEYS_PER_TASK = 2**20


@dataclass(frozen=True)
class HammingIndex:
    """Blocking keys for signatures of ``length`` symbols of ``bits`` bits. Signatures within ``radius`` share a key.

    A signature is split into enough chunks that, by the pigeonhole principle, some chunk has at most ``chunk_errors``
    mismatches. Each combination of mismatch positions produces one key: the chunk with those symbols excluded.
    """

    length: int
    bits: int
    radius: int
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 16:
            raise ValueError(f"a symbol has 1 to 16 bits, not {self.bits}")
        if self.length // self.chunks <= self.chunk_errors:
            raise ValueError(
                f"a radius of {self.radius} leaves nothing of {self.length} symbols to index"
            )

    @property
    def chunks(self) -> int:
        """The minimum chunk count that guarantees some chunk has at most ``chunk_errors`` of ``radius`` mismatches."""
        return math.ceil((self.radius + 1) / (self.chunk_errors + 1))

    @property
    def symbol_type(self) -> np.dtype:
        """The NumPy dtype used to store a signature's symbols."""
        return np.dtype("u1" if self.bits <= 8 else "<u2")

    def kept_places(self) -> list[list[int]]:
        """Return the symbol positions that make up each key."""
        chunks = np.array_split(np.arange(self.length), self.chunks)
        return [
            list(positions)
            for chunk in chunks
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]

    def keys(self, signatures: pa.Array) -> pa.Array:
        """Compute the list of blocking keys for each signature."""
        symbol_hashes = mix64(
            self._symbols(signatures).T
            + (np.arange(self.length, dtype=np.uint64)[:, None] << 16)
        )
        keys = [
            symbol_hashes[positions].sum(axis=0) for positions in self.kept_places()
        ]
        return list_array(*flatten_matrix(np.stack(keys, axis=1)))

    def within_radius(self, rows: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that checks whether two rows' signatures differ in at most ``radius`` symbols."""
        symbols = self._symbols(rows["signature"])
        return (
            lambda left, right: np.count_nonzero(
                symbols[left] != symbols[right], axis=1
            )
            <= self.radius
        )

    def _symbols(self, signatures: pa.Array) -> np.ndarray:
        return (
            flatten_binary(signatures)[0]
            .view(self.symbol_type)
            .reshape(-1, self.length)
        )


def hamming_links(
    signatures: DataFrame, index: HammingIndex, block_rows: int, workspace: Workspace
) -> DataFrame:
    """Return edges (``id``, ``root``) that connect all pairs of ``signatures`` within the radius, and nothing else.

    ``signatures`` must be materialized, with a unique ``id`` and a binary ``signature``. Only the keys are shuffled in
    full. Each bucket then picks a representative by hash, and buckets with the same representative form one group. A
    signature is therefore shuffled only a few times, regardless of how many keys it shares with its duplicates.
    """
    # Partition explicitly: a task's keys must fit in its hash table and far exceed the input size Spark partitions by.
    num_partitions = signatures.count() * len(index.kept_places()) // _KEYS_PER_TASK + 1
    repartitioned = signatures.select("id", "signature").repartition(num_partitions)
    keys = repartitioned.select(
        "id",
        explode(arrow_function(index.keys, "array<long>")("signature")).alias("key"),
    )
    bucket_stats = keys.groupBy("key").agg(
        count("*").alias("size"), F.min(xxhash64("id")).alias("group")
    )
    buckets = workspace.store(bucket_stats.filter("size > 1").drop("size"))
    members = workspace.store(
        keys.join(buckets.hint("merge"), "key").select("group", "id").distinct()
    )
    payload = signatures.select("id", "signature")
    return link_within_groups(
        members, lit(block_rows), payload, index.within_radius, workspace
    )
