"""Byte-pair encoding (BPE) merges using a min-heap over a linked list of bytes. Runs on executors.

Each piece starts as a linked list of its bytes, and a heap holds the merge rank of each adjacent pair. The
lowest-ranked pair, leftmost on ties, is merged repeatedly until no pair forms a vocabulary token.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from panewright.llm.arrays import (
    flatten_binary,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from panewright.llm.perfect_hash import PerfectHash

# Pieces shorter than one of these widths are padded to it and merged in vectorized batches.
_ROW_WIDTHS = (8, 16, 32, 64)
_CELLS_PER_CHUNK = 2**17
# Sentinel for a missing token. Greater than every valid rank.
_NO_RANK = 2**24


class BpeMerger:
    """Applies BPE merges using the ``ranks`` of a vocabulary, which must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if max(ranks.values(), default=0) >= _NO_RANK or any(
            bytes([value]) not in ranks for value in range(256)
        ):
            raise ValueError(
                f"a vocabulary must have all 256 bytes, and ranks below {_NO_RANK}"
            )
        self._ranks = dict(ranks)
        self._byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [(_NO_RANK, _NO_RANK, _NO_RANK)] + [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged_ranks = np.array(merges, np.int32).T
        keys = _pair_keys(left, right)
        self._pairs = PerfectHash(keys)
        slot_order = np.argsort(self._pairs.slots(keys))
        self._pair_keys = keys[slot_order]
        self._pair_ranks = merged_ranks[slot_order]
        self._byte_pair_ranks = self._merged(
            np.repeat(self._byte_ranks, 256), np.tile(self._byte_ranks, 256)
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each byte string as a list of token ranks."""
        buckets = np.searchsorted(
            _ROW_WIDTHS, np.diff(flatten_binary(pieces)[1]), "right"
        )
        chunks = []
        for bucket, width in enumerate(_ROW_WIDTHS):
            bucket_pieces, step = (
                pieces.filter(buckets == bucket),
                _CELLS_PER_CHUNK // width,
            )
            chunks += [
                self._merge_rows(bucket_pieces[i : i + step], width)
                for i in range(0, len(bucket_pieces), step)
            ]
        long_pieces = pieces.filter(buckets == len(_ROW_WIDTHS)).to_pylist()
        chunks.append(
            pa.array(
                [self._merge_long(piece) for piece in long_pieces], pa.list_(pa.int32())
            )
        )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_RANK`` if the pair cannot be merged."""
        keys = _pair_keys(left, right)
        slots = self._pairs.slots(keys)
        return np.where(
            self._pair_keys[slots] == keys, self._pair_ranks[slots], _NO_RANK
        )

    def _merge_rows(self, pieces: pa.Array, width: int) -> pa.Array:
        """Merge short pieces as a vectorized batch, one per row. Every row ends with at least one padding cell."""
        data, offsets = flatten_binary(pieces)
        rows = np.arange(len(pieces))
        cells = np.arange(len(pieces) * width)
        occupied_cells = concat_ranges(rows * width, np.diff(offsets))
        tokens, pair_ranks = np.full((2, len(cells)), _NO_RANK, np.int32)
        tokens[occupied_cells] = self._byte_ranks[data]
        byte_pair_ranks = self._byte_pair_ranks[
            data[:-1].astype(np.int64) << 8 | data[1:]
        ]
        pair_ranks[occupied_cells[:-1]] = np.where(
            np.diff(occupied_cells) == 1, byte_pair_ranks, _NO_RANK
        )
        next_index, prev_index = cells + 1, cells - 1
        heaps = _TournamentHeaps(pair_ranks.reshape(-1, width))
        while len(rows := heaps.not_exhausted(rows)):
            merged_ranks, positions = heaps.lowest(rows)
            left = rows * width + positions
            right, before = next_index[left], prev_index[left]
            after = next_index[right]
            tokens[left], tokens[right] = merged_ranks, _NO_RANK
            next_index[left], prev_index[after] = after, left
            heaps.update(rows, right, _NO_RANK)
            heaps.update(rows, left, self._merged(merged_ranks, tokens[after]))
            heaps.update(rows, before, self._merged(tokens[before], merged_ranks))
        is_token = tokens != _NO_RANK
        return list_array(
            tokens[is_token],
            lengths_to_offsets(is_token.reshape(-1, width).sum(axis=1)),
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a single piece of any length. Uses lazy deletion: stale heap entries are skipped when popped."""
        size = len(piece)
        next_index = list(range(1, size + 2))
        prev_index = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := next_index[start]) < size:
                rank = self._ranks.get(piece[start : next_index[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, next_index[middle]))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_index[start] == middle and next_index[middle] == end:
                next_index[start], next_index[middle], prev_index[end] = end, 0, start
                push_pair(prev_index[start])
                push_pair(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_index[:size])
            if end
        ]


class _TournamentHeaps:
    """One min-heap per row of ``ranks``, stored as a tournament tree to support in-place rank updates.

    The leaves are the cells, and each internal node holds the minimum of its two children. Each value packs a rank with
    the cell's position in the low bits, so ties resolve to the leftmost cell.
    """

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._height = self._width.bit_length() - 1
        levels = [ranks << self._height | np.arange(self._width, dtype=np.int32)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self._nodes = np.hstack([levels[0], *levels]).ravel()

    def not_exhausted(self, rows: np.ndarray) -> np.ndarray:
        """Return the subset of ``rows`` that still have a mergeable pair."""
        return rows[self.lowest(rows)[0] != _NO_RANK]

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each of ``rows`` and its position within the row."""
        roots = self._nodes[rows * (2 * self._width) + 1]
        return roots >> self._height, roots & (self._width - 1)

    def update(
        self, rows: np.ndarray, cells: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Update the rank of one cell in each of ``rows``. Position -1 wraps to the row's trailing padding cell."""
        positions = cells & (self._width - 1)
        row_offsets = rows * (2 * self._width)
        nodes = positions + self._width
        values = ranks << self._height | positions.astype(np.int32)
        for _ in range(self._height):
            flat_indices = row_offsets + nodes
            self._nodes[flat_indices] = values
            values = np.minimum(values, self._nodes[flat_indices ^ 1])
            nodes >>= 1
        self._nodes[row_offsets + 1] = values


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)
