"""Synthetic test corpora and reference implementations for the corpus operators."""

from __future__ import annotations

import base64
import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Pre-tokenization regex for GPT-2-style vocabularies.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "one", "naïve café 東京 🙂\x00\x1c"]
# Names the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "count",
    "group",
    "given",
    "row",
    "_findings",
    "_fields",
    "_offset",
    "_id",
    "_old",
    "a.b",
]


def generate_text(seed: object, num_words: int, vocab_size: int = 10**9) -> str:
    """Generate ``num_words`` random words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential IDs from 0, plus ``extra_rows`` with explicit IDs."""
    return create_df(
        spark, "doc_id long, text string", [*enumerate(texts), *extra_rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def load_tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
