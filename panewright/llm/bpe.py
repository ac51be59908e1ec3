"""Byte-level BPE encoding and decoding with a ranked vocabulary, as in ``.tiktoken`` files.

Text is split into pre-tokens, which are encoded in two stages. A minimal perfect hash looks up those that are already
in the vocabulary, and the rest go through byte-pair merging. Each distinct word is encoded once per batch, and no
shuffle is needed.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from panewright.functions.columns import ColumnOrName
from panewright.llm.arrays import (
    binary_array,
    flatten_binary,
    hash_strings,
    list_array,
    list_offsets,
    flatten_lists,
    to_numpy,
)
from panewright.llm.execution import arrow_function
from panewright.llm.merging import BpeMerger
from panewright.llm.perfect_hash import PerfectHash
from panewright.llm.records import column

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16. tiktoken does not recognize them and splits them like punctuation.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    + "]"
)
_PATTERN_WITHOUT_NEWER = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{_NEWER}]", SPLIT_PATTERN
)

_SPACE = 0x20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Tokenizer:
    """A BPE tokenizer built from a token-to-rank mapping. Ranks are also token ids. Its methods run on executors."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._merger = BpeMerger(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)],
            pa.large_binary(),
        )
        keys = hash_strings(pa.array(list(ranks), pa.binary()))
        self._whole = PerfectHash(keys)
        self._slot_ranks = np.array(list(ranks.values()), np.int32)[
            np.argsort(self._whole.slots(keys))
        ]

    @classmethod
    def load(cls, name: str = DEFAULT_RANKS, folder: str | None = None) -> Tokenizer:
        """Load a file with one Base64 token and rank per line from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        lines = filter(
            None, map(bytes.split, Path(folder, name).read_bytes().splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = flatten_binary(texts)
        boundaries = _word_boundaries(data, text_offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        return _concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            np.searchsorted(boundaries, text_offsets),
        )

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a byte string of little-endian unsigned 32-bit token ids."""
        ids, offsets = flatten_lists(self.encode(texts))
        return binary_array(ids.astype("<u4"), offsets)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        return self.encode(texts).value_lengths()

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list or packed byte string of token ids to bytes."""
        if pa.types.is_list(encoded.type):
            ids = to_numpy(encoded.flatten().fill_null(-1))
            offsets = list_offsets(encoded)
        else:
            data, byte_offsets = flatten_binary(encoded)
            if (byte_offsets % 4).any():
                raise ValueError("packed ids take four bytes each")
            ids, offsets = data.view("<u4"), byte_offsets // 4
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        data, token_offsets = flatten_binary(self._tokens.take(valid_ids))
        return binary_array(data, token_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Words that can be split again are pre-tokenized together to avoid a regex call per word."""
        data, offsets = flatten_binary(words)
        is_separable = np.isin(offsets, _word_starts(data), kind="table")
        is_separable[:-1] &= np.diff(offsets) > 1
        is_separable[0] = False
        pieces = _pre_tokenize(
            binary_array(data, offsets[~is_separable]).view(pa.large_string())
        )
        dict_encoded = pieces.dictionary_encode()
        piece_offsets = np.searchsorted(flatten_binary(pieces)[1], offsets)
        return _concat_lists(
            self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices),
            piece_offsets,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token. The perfect hash returns a token for any input, so hits are verified byte for byte."""
        candidate_ids = self._slot_ranks[self._whole.slots(hash_strings(pieces))]
        is_miss = to_numpy(pc.not_equal(self._tokens.take(candidate_ids), pieces))
        id_lists = [
            list_array(candidate_ids, np.arange(len(pieces) + 1)),
            self._merger.merge(pieces.filter(is_miss)),
        ]
        indices = np.where(
            is_miss, len(pieces) + np.cumsum(is_miss) - 1, np.arange(len(pieces))
        )
        return pa.concat_arrays(id_lists).take(indices)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` as an integer array or, if ``packed``, as binary holding little-endian 32-bit integers.

    Every row is kept and encoded independently, without truncation or deduplication. Null or empty text yields no ids.
    Special tokens are not supported and are encoded as ordinary text. Invalid UTF-8 is replaced with U+FFFD.
    """
    kernel, ddl = (
        (tokenizer.encode_packed, "binary")
        if packed
        else (tokenizer.encode, "array<int>")
    )
    return docs.withColumn(
        "token_ids", arrow_function(kernel, ddl)(make_valid_utf8(column(text_column)))
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column from ids in either :func:`encode` format. The bytes may end mid-character.

    Null or empty input decodes to empty bytes. Individual null or out-of-vocabulary ids are skipped.
    """
    return docs.withColumn(
        "decoded", arrow_function(tokenizer.decode, "binary")(column(ids_column))
    )


def token_count(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Count the tokens that :func:`encode` would produce, without transferring the ids out of the Python worker."""
    return arrow_function(tokenizer.count, "long")(make_valid_utf8(text))


def _pre_tokenize(texts: pa.Array) -> pa.Array:
    """Split texts into pre-tokens. Without post-Unicode 16 characters, the plain pattern is equivalent and faster."""
    has_newer_chars = pc.any(pc.match_substring_regex(texts, _NEWER)).as_py()
    pattern = regex.compile(
        _PATTERN_WITHOUT_NEWER if has_newer_chars else SPLIT_PATTERN
    )
    pieces = chain.from_iterable(map(pattern.findall, to_numpy(texts)))
    return pa.array(list(pieces), pa.large_string()).view(pa.large_binary())


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces followed by non-whitespace. These start a pre-token regardless of what precedes them."""
    spaces = np.flatnonzero((data[:-1] == _SPACE) & (data[1:] > _SPACE))
    return spaces[~np.isin(data[spaces + 1], _MULTIBYTE_SPACE_LEAD_BYTES)]


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_word_starts(data)] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return list_array(lists.flatten(), list_offsets(lists)[offsets])
