"""Word tokenization and n-gram hashing for batches of texts. Runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panewright.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_binary,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_numpy,
)
from panewright.llm.records import WHITE_SPACE


class Words:
    """A batch of ``texts`` split into words, the maximal runs of bytes not in ``separators``. Null texts have no words.

    Words are indexed across the whole batch, and ``offsets`` marks each text's range of words. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``text_offsets`` marks each text's byte range in ``data``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE.encode()):
        self.data, self.text_offsets = flatten_binary(texts)
        word_byte_table = bytes(value not in separators for value in range(256))
        self._in_word = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        encoded = binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return hash_strings(encoded.dictionary)[to_numpy(encoded.indices)]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word sliding window within a text, and each text's window offsets."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), lengths_to_offsets(
            window_counts
        )


def sequence_hashes(word_hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive words. Different seeds give independent hashes."""
    hashes = mix64(word_hashes + np.uint64(seed))
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes
