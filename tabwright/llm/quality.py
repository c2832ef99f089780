"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shape features capture
language-independent signals that words alone miss: all caps, attached symbols, keyword lists and
repeated words. Each binary feature is scaled by its log-count ratio between the classes, and a
hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm import batches
from tabwright.llm.frames import select_id_and_text, sample_labels
from tabwright.storage import checkpoint

# Word n-grams hash to the first 2**WORD_BITS feature indices, and shape n-grams to the rest.
WORD_BITS, SHAPE_BITS = 20, 16
N_FEATURES = (1 << WORD_BITS) + (1 << SHAPE_BITS)
LONGEST_WORD_GRAM, LONGEST_SHAPE_GRAM = 2, 4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Slope of the margin-to-score sigmoid, chosen so that support vectors at -1 and 1 score 0.02 and 0.98.
MARGIN_SLOPE = 4.0
# Class of a word's first or last byte: letters and non-ASCII map to "a", digits to "0", others to themselves.
BYTE_CLASSES = np.fromiter(
    re.sub(rb"\d", b"0", re.sub(rb"[A-Za-z\x80-\xff]", b"a", bytes(range(256)))),
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model: per-feature log-count ``ratios`` and ``weights``, plus a ``bias`` term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1. Null or empty text has no n-grams and is scored by the bias alone."""
        return batches.map_texts(self._scores, "double", text)

    def transform(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``) without a shuffle."""
        scored_df = docs.withColumn("score", self.score(F.col("text")))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self.score(F.col("text")) >= threshold)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = extract_ngram_features(texts)
        values = _normalize_features(text_indices, features, self.ratios)
        margins = (
            np.bincount(text_indices, values * self.weights[features], len(texts))
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(MARGIN_SLOPE * margins / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = 20_000,
    max_ngrams: int = 8_000_000,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    The training set is sampled by id hash and limited to ``max_rows`` full documents, or fewer if they
    reach ``max_ngrams`` n-grams. Only hashed n-grams are collected to the driver, and text is the only
    model input. Invalid labels are ignored (see ``sample_labels``), and duplicate ids count once. With
    no labelled documents, every text scores 0.5.
    """
    features_col = batches.map_texts(_encode_features, "binary", F.col("text")).alias(
        "features"
    )
    labelled_df = select_id_and_text(docs).join(
        F.broadcast(sample_labels(labels, max_rows)), "doc_id"
    )
    sample_df = checkpoint(
        labelled_df.select(F.xxhash64("doc_id").alias("rank"), "label", features_col)
        .groupBy("rank", "label")
        .agg(F.max("features").alias("features"))
    )
    sizes = (
        sample_df.select("rank", F.expr("octet_length(features) div 4 AS size"))
        .toArrow()
        .sort_by("rank")
    )
    train_slice = next(
        batches.slice_by_weight(sizes["size"].to_numpy(), max_ngrams), slice(0)
    )
    max_rank = max(sizes["rank"][train_slice].to_pylist(), default=0)
    train_table = sample_df.filter(F.col("rank") <= max_rank).toArrow().sort_by("rank")

    rows = [
        np.frombuffer(features.as_buffer(), "<u4")
        for features in train_table["features"]
    ]
    signs = 2.0 * train_table["label"].to_numpy() - 1
    ratios = compute_log_count_ratios(rows, signs)
    values = [
        _normalize_features(np.zeros(len(row), int), row, ratios).astype(np.float32)
        for row in rows
    ]
    weights, bias = dual_coordinate_descent(rows, values, signs, N_FEATURES, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def compute_log_count_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Return each feature's log ratio of smoothed frequency in positive versus negative rows, or 0 if unseen."""
    counts = np.zeros((2, N_FEATURES), np.float32)
    for row, sign in zip(rows, signs):
        counts[int(sign > 0), row] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + 1
    log_prob_neg, log_prob_pos = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[seen] = log_prob_pos - log_prob_neg
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by minimising half the squared norm plus ``cost`` times the total hinge loss.

    The bias is treated as a constant feature. Each step solves exactly for the dual variable of one row.
    The solver converges when no projected gradient exceeds ``tolerance``. Between full passes, only the
    support vectors are visited.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(value @ value) + 1 for value in values]
    rng, full_pass = np.random.default_rng(0), True
    for _ in range(max_passes):
        max_violation = 0.0
        for index in rng.permutation(len(rows) if full_pass else np.flatnonzero(duals)):
            gradient = signs[index] * (weights[rows[index]] @ values[index] + bias) - 1
            step = (
                min(max(duals[index] - gradient / hessian_diag[index], 0.0), cost)
                - duals[index]
            )
            if step:
                max_violation = max(max_violation, abs(step) * hessian_diag[index])
                duals[index] += step
                weights[rows[index]] += step * signs[index] * values[index]
                bias += step * signs[index]
        if full_pass and max_violation <= tolerance:
            break
        full_pass = max_violation <= tolerance
    return weights, float(bias)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs, sorted, as two parallel arrays."""
    words, text_indices = batches.split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    hashes = batches.hash_words(vocabulary)
    is_repeat = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    shapes = 2 * _encode_word_shapes(vocabulary)[codes] + is_repeat

    keys = []
    ngram_specs = (
        (hashes[codes], LONGEST_WORD_GRAM, WORD_BITS, 0),
        (shapes, LONGEST_SHAPE_GRAM, SHAPE_BITS, 1),
    )
    for tokens, max_n, bits, namespace in ngram_specs:
        ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
        prefixes = text_indices << 32 | namespace << WORD_BITS
        for offset in range(max_n):
            ngram_hashes = (
                ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 29 ^ tokens[offset:]
            ) * HASH_MULTIPLIER
            same_text = text_indices[: len(ngram_hashes)] == text_indices[offset:]
            keys.append(
                (prefixes[offset:] | (ngram_hashes >> (64 - bits)).view(np.int64))[
                    same_text
                ]
            )
    pairs = batches.sorted_unique(np.concatenate(keys))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Pack each word's first-byte class, last-byte class and uppercase flag into an integer."""
    lengths = batches.byte_lengths(words)
    content = np.frombuffer(batches.join_bytes(words), np.uint8)
    ends = np.cumsum(lengths)
    is_upper = pc.ascii_is_upper(words).to_numpy(zero_copy_only=False)
    return (
        BYTE_CLASSES[content[ends - lengths]] << 9
        | BYTE_CLASSES[content[ends - 1]] << 1
        | is_upper
    )


def _normalize_features(
    text_indices: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the feature ratios, L2-normalised per text for words and shapes separately so neither dominates."""
    values = ratios[features].astype(np.float64)
    groups = 2 * text_indices + (features >> WORD_BITS)
    return (
        values
        / np.sqrt(np.maximum(np.bincount(groups, values * values), 1e-12))[groups]
    )


def _encode_features(texts: pa.Array) -> pa.Array:
    text_indices, features = extract_ngram_features(texts)
    return batches.pack_int32_arrays(
        features, np.bincount(text_indices, minlength=len(texts))
    )
