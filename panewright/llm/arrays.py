"""NumPy and Arrow helpers for code that runs on executors.

Ragged arrays are stored as flat values and ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit ``values``."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map 64-bit ``hashes`` to integers in ``[0, size)`` using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings)), np.uint64, len(strings)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_numpy(array: pa.Array) -> np.ndarray:
    """Convert ``array`` to NumPy, copying only when necessary."""
    return array.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert ``values`` to Arrow, reinterpreting uint64 hashes as int64 because Spark has no unsigned types."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def flatten_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets, treating nulls as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one byte string per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty."""
    return to_numpy(lists.flatten()), list_offsets(lists)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of ``lists`` into their flattened values, treating null lists as empty."""
    return lengths_to_offsets(to_numpy(lists.value_lengths().fill_null(0)))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), to_arrow(values))


def flatten_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``matrix`` into values and row offsets."""
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
