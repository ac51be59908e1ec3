"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic)
and ``embeddings`` (vec_id, embedding). The vocabulary is loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    nvl,
    octet_length,
    regexp_replace,
    sha2,
    xxhash64,
)

from panewright.llm import bpe, sharding, toxicity
from panewright.llm.embeddings import similar_vector_groups
from panewright.llm.execution import materialize_result
from panewright.llm.expressions import trim_whitespace
from panewright.llm.lines import remove_boilerplate
from panewright.llm.minhash import MinHash, near_duplicate_groups
from panewright.llm.packing import pack
from panewright.llm.substrings import remove_repeated_passages
from panewright.llm.token_counts import length_histogram
from panewright.sources.tables import read_table
from panewright.storage.scratch import create_scratch_dir

SHARDS = 8


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words.

    The remaining words are joined with single spaces before hashing.
    """
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = regexp_replace(
        trim_whitespace(nvl("kept_text", lit(""))), r"\s{2,}|[\t-\r]", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, counting each text plus a separator.

    Identical texts go to the same shard unless their combined size exceeds one shard.
    """
    text = nvl("text", lit("")).cast("binary")
    metadata = [
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    ]
    records = materialize_result(
        read_table(spark, data_dir, "documents").select(
            "doc_id", *metadata, xxhash64(text).alias("copies")
        )
    )
    columns = sharding.RecordColumns(group="copies")
    map_store = sharding.ShardMapStore(
        spark, create_scratch_dir(spark, "shard_maps").uri
    )
    return sharding.assign_shards(
        records, sharding.balance_shards(records, map_store, SHARDS, columns), columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component at a cosine similarity of at least 0.95."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.Tokenizer.load()
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in eight or more sources from every document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "kept_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the model from :func:`train_toxicity_model` and flag those in the holdout set."""
    scored = toxicity.score(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to batches with :func:`training_batches`."""
    return training_batches(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of encoded lengths, with the totals, quantile and truncated total at each length."""
    return length_histogram(
        read_table(spark, data_dir, "documents"), bpe.Tokenizer.load()
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles and a Jaccard similarity of at least 0.85."""
    minhash = MinHash(shingle_words=3, similarity=0.85)
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash
    ).drop("n_rows")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def training_batches(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens, using 16 buckets and a budget of 65,536 tokens per batch.

    Each document ends with a separator token.
    """
    return pack(docs, bpe.token_count("text", bpe.Tokenizer.load()) + 1)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
