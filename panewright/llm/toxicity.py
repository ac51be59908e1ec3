"""Compression-based toxicity classification, using one dictionary for toxic text and one for ordinary text.

Each text is split into windows, and zstandard compresses every window with both dictionaries. The *saving* is the
number of bytes the toxic dictionary saves over the ordinary one. A logistic regression, fitted on the training sample,
converts the number of windows that reach each of several thresholds into a probability.

Two techniques make the compressed length sensitive to a single toxic word among thirty ordinary ones. First, every word
is encoded as a 16-byte code, so a match always covers a whole word and saves about the same number of bytes. Second,
each dictionary holds its class's most discriminative words, since the most frequent words are the same in both classes.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    substring,
    xxhash64,
)

from panewright.llm.arrays import (
    list_array,
    flatten_matrix,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from panewright.llm.execution import Workspace, arrow_function
from panewright.llm.minhash import MinHash
from panewright.llm.records import column
from panewright.llm.words import Words

MAX_EXAMPLES = 30_000
WINDOW_WORDS = 32

# A dictionary match saves 9 to 15 bytes. These thresholds correspond to one ordinary word and one to three toxic words.
_SAVING_THRESHOLDS = (-6, 6, 18, 30)
_DICTIONARY_WORDS = 8192
# A word is added to a dictionary only if it is at least this many times as frequent in that class as in the other.
_MIN_RATIO = 20
# Number of words allowed to pass the significance test by chance.
_CHANCE_WORDS = 50
_NUM_BANDS = 16
_BAND_SYMBOLS = 4
_RIDGE_PENALTY = 0.03

_CODE_BYTES = 16
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
# Latin-1, general and CJK punctuation ranges.
_MULTIBYTE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Zstandard stores a window uncompressed unless compression saves enough. Zero padding ensures that it always does.
_PADDING = bytes(32)
_DICTIONARY_MARGIN = b"\x01" * _CODE_BYTES


@dataclass(frozen=True)
class ToxicityModel:
    """The contents of the ``toxic`` and ``ordinary`` dictionaries, and the logistic regression ``weights``."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def to_json(self) -> str:
        """Serialize the model to a JSON string of at most 600 KB."""
        return json.dumps(
            {
                "toxic": self.toxic.hex(),
                "ordinary": self.ordinary.hex(),
                "weights": self.weights,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model from the output of :meth:`to_json`."""
        data = json.loads(text)
        return cls(
            bytes.fromhex(data["toxic"]),
            bytes.fromhex(data["ordinary"]),
            tuple(data["weights"]),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by a hash of the id.

    Labels other than 0 and 1, null ids and null texts are ignored, and an id with both labels is treated as toxic. Exact
    and near duplicates count once, so a heavily duplicated text cannot dominate a dictionary. If the sample is empty or
    has no toxic examples, the model never predicts toxic.
    """
    labels_df = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    labels_df = (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels_df = broadcast(
        labels_df.orderBy(xxhash64("id"), "id").limit(max_examples)
    )
    sample_df = (
        docs.select(column(id_column).alias("id"), column(text_column).alias("text"))
        .dropna()
        .join(sampled_labels_df, "id")
    )
    with Workspace() as workspace:
        sample_df = workspace.store(
            sample_df.groupBy("id", "label").agg(
                make_valid_utf8(F.min("text")).alias("text")
            )
        )
        examples_df = sample_df.join(
            broadcast(workspace.store(_deduplicate_examples(sample_df))),
            "id",
            "left_semi",
        )
        word_hash = explode(
            array_distinct(arrow_function(_word_hash_lists, "array<long>")("text"))
        )
        class_counts = [
            count_if(col("label") == label).alias(name)
            for label, name in enumerate(("ordinary", "toxic"))
        ]
        doc_freq_df = workspace.store(
            examples_df.select("label", word_hash.alias("code"))
            .groupBy("code")
            .agg(*class_counts)
        )
        toxic = _build_dictionary(doc_freq_df, "toxic", "ordinary")
        ordinary = _build_dictionary(doc_freq_df, "ordinary", "toxic")
        features_udf = arrow_function(
            partial(_feature_lists, toxic, ordinary), "array<double>"
        )
        training_rows = sorted(
            examples_df.select(features_udf("text"), "label")
            .limit(max_examples)
            .collect()
        )
    return ToxicityModel(toxic, ordinary, _calibrate(training_rows))


def score(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 if the score is at least 0.5, else 0.

    The score depends only on the full text, ignoring case and punctuation. All rows are preserved and scored
    independently, so identical texts get identical scores. A null text is scored as an empty string.
    """
    predict_udf = arrow_function(partial(_predict_probabilities, model), "double")
    scored_df = docs.withColumn(
        "score", predict_udf(make_valid_utf8(column(text_column)))
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Return the ids of examples that share no MinHash band with an example of the same label and a smaller id."""
    signatures_df = sample_df.select(
        "id",
        "label",
        arrow_function(MinHash().sketch, "signature binary")("text").alias("sketch"),
    )
    bands = [
        substring("sketch.signature", 1 + band * _BAND_SYMBOLS, _BAND_SYMBOLS)
        for band in range(_NUM_BANDS)
    ]
    bands_df = signatures_df.select(
        "id", "label", posexplode(array(*bands)).alias("band", "symbols")
    )
    min_ids_df = bands_df.groupBy("label", "band", "symbols").agg(
        F.min("id").alias("id")
    )
    return (
        min_ids_df.groupBy("id").count().filter(col("count") == _NUM_BANDS).select("id")
    )


def _build_dictionary(
    doc_freq_df: DataFrame, target_class: str, other_class: str
) -> bytes:
    """Build a dictionary of the most discriminative word codes for ``target_class``, ranked by log-likelihood ratio.

    The highest-ranked codes go last, where they are cheapest to reference.
    """
    vocab_size, target_total, other_total = doc_freq_df.agg(
        count("*"), F.sum(target_class), F.sum(other_class)
    ).first()
    if not target_total or not other_total:
        return b""

    def log_likelihood_term(class_name: str, class_total: int) -> Column:
        expected = (col(target_class) + col(other_class)) * (
            class_total / (target_total + other_total)
        )
        return col(class_name) * log(greatest(class_name, lit(1)) / expected)

    scored_df = doc_freq_df.withColumn(
        "evidence",
        log_likelihood_term(target_class, target_total)
        + log_likelihood_term(other_class, other_total),
    )
    meets_min_ratio = (
        col(target_class) / target_total >= _MIN_RATIO * col(other_class) / other_total
    )
    significant_df = scored_df.filter(
        meets_min_ratio
        & (col("evidence") >= math.log(max(vocab_size / _CHANCE_WORDS, _MIN_RATIO)))
    )
    top_words = (
        significant_df.orderBy(desc("evidence"), "code")
        .limit(_DICTIONARY_WORDS)
        .collect()
    )
    return _encode_word_hashes(
        np.array([row.code for row in reversed(top_words)], np.int64).view(np.uint64)
    )


def _calibrate(examples: list[tuple[list[float], float]]) -> tuple[float, ...]:
    """Fit a ridge logistic regression with Newton's method. An empty text is added as an extra ordinary example."""
    features = np.array(
        [
            _extract_features(b"", b"", pa.array([""]))[0],
            *(features for features, _ in examples),
        ]
    )
    labels = np.array([0.0, *(label for _, label in examples)])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = _logistic(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + _RIDGE_PENALTY * weights
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-6:
            return tuple(weights.tolist())
        weights = next_weights


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _split_words(texts: pa.Array) -> Words:
    return Words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _MULTIBYTE_SEPARATORS, " ")),
        _SEPARATORS,
    )


def _encode_word_hashes(word_hashes: np.ndarray) -> bytes:
    return np.stack([word_hashes, mix64(word_hashes)], axis=1).astype("<u8").tobytes()


def _word_hash_lists(texts: pa.Array) -> pa.Array:
    words = _split_words(texts)
    return list_array(words.hashes(), words.offsets)


def _compressed_lengths(windows: list[bytes], dictionary_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=18,
        chain_log=18,
        min_match=6,
        strategy=zstandard.STRATEGY_DFAST,
    )
    padded_content = _DICTIONARY_MARGIN + dictionary_content + _DICTIONARY_MARGIN
    dictionary = zstandard.ZstdCompressionDict(
        padded_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _extract_features(toxic: bytes, ordinary: bytes, texts: pa.Array) -> np.ndarray:
    """Return each text's features: intercept, length, and the count and fraction of windows reaching each threshold."""
    words = _split_words(texts)
    encoded_words = _encode_word_hashes(words.hashes())
    window_counts = -(-words.counts // WINDOW_WORDS)
    offsets = lengths_to_offsets(window_counts)
    row_indices = offsets_to_parent_indices(offsets)
    starts = words.offsets[row_indices] + WINDOW_WORDS * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    ends = np.minimum(starts + WINDOW_WORDS, words.offsets[row_indices + 1])
    spans = zip((_CODE_BYTES * starts).tolist(), (_CODE_BYTES * ends).tolist())
    windows = [_PADDING + encoded_words[start:end] + _PADDING for start, end in spans]
    savings = _compressed_lengths(windows, ordinary) - _compressed_lengths(
        windows, toxic
    )

    features = [np.ones(len(texts)), np.log1p(words.counts)]
    for threshold in _SAVING_THRESHOLDS:
        hit_counts = segment_sums(savings / threshold >= 1, offsets)
        features += [
            np.log1p(hit_counts),
            np.sqrt(hit_counts / (words.counts / WINDOW_WORDS + 1)),
        ]
    return np.stack(features, axis=1)


def _feature_lists(toxic: bytes, ordinary: bytes, texts: pa.Array) -> pa.Array:
    return list_array(*flatten_matrix(_extract_features(toxic, ordinary, texts)))


def _predict_probabilities(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    return _logistic(
        (_extract_features(model.toxic, model.ordinary, texts) * model.weights).sum(
            axis=1
        )
    )
