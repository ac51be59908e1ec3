import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import regex

from panewright.llm import bpe, queries
from panewright.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    load_tiktoken_encoding,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, run_sql

_TEXT_FRAGMENTS = [
    *" " * 12,
    *"\n\t\r\x1c\x85\xa0 　'.,-09aAbsté東🙂«—",
    "'ll",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
]
# A letter and a digit added after Unicode 16.
_TEXT_FRAGMENTS += ["\ua7ce", "\U00011de0"]


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 70_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * np.uint64(2**32 + 1)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken(name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(20_000)
    ]
    merge_ties = [
        unit * count
        for unit in ("a", " ", "\n", "ab", "=", "0", "é")
        for count in range(140)
    ]
    long_pretokens = [
        "".join(rng.choices(string.ascii_lowercase, k=size))
        for size in (*range(130), 20_000)
    ]
    texts = [*random_texts, *merge_ties, *long_pretokens]
    tokenizer = bpe.Tokenizer.load(name)
    reference = load_tiktoken_encoding(name)
    for batch in (texts, *(random_texts[i : i + 2] for i in range(0, 400, 2))):
        ids = tokenizer.encode(pa.array(batch))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in batch]
        assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in batch]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(tokenizer):
    """An apostrophe after a letter or digit starts the token ``'s``. Otherwise it is grouped with the preceding character."""
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = [f"{character}'s" for character in characters]
    reference = load_tiktoken_encoding()
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ]


def test_encodes_exact_vocabulary_match_unreachable_by_merges():
    tokenizer = bpe.Tokenizer(
        {**{bytes([value]): value for value in range(256)}, b"abc": 300}
    )
    assert tokenizer.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [300],
        [97, 98, 99, 100],
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizer, packed):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, generate_text("long", 100_000)],
        [(None, "twice"), (None, "twice")],
    )
    encoded_df = bpe.encode(
        with_conflicting_columns(docs_df).withColumn("token_ids", docs_df.doc_id),
        tokenizer,
        packed=packed,
    )
    rows = bpe.decode(encoded_df, tokenizer).collect()
    assert len(rows) == 8 and all(
        row.decoded == (row.text or "").encode() for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([31373, None, -1, 50256, 995],)],
    )
    assert [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()] == [
        b"",
        b"",
        b"hello world",
    ]


def test_empty_table(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_query_encodes_once_and_matches_tiktoken(spark, sample_dir):
    expected, encoding = [], load_tiktoken_encoding()
    for doc_id, text in run_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    )[1]:
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count(
        "run_kernel("
    ) == 2 and "Exchange" not in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == expected
