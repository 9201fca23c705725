"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A document's raw score (``merit``) is a linear function of its full-text features. The probability
that it is preferred to another document is the logistic function of their score difference, so
fitting reduces to logistic regression on feature differences. Raw scores have no natural zero, so
the classification threshold is set at a quantile.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    xxhash64,
)

from limnoflow.llm.tables import doc_id
from limnoflow.llm.tasks import row_udf, text_bytes

_TRIGRAM_BITS = 9
# Byte classes: lowercase, uppercase, digit, space, line feed, sentence punctuation, other ASCII
# and non-ASCII.
_BYTE_CLASS_MEMBERS = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b" ",
    b"\n",
    b".,",
    range(128),
    range(256),
)
_BYTE_CLASSES = np.argmax(
    [[byte in members for members in _BYTE_CLASS_MEMBERS] for byte in range(256)],
    axis=1,
)
_N_STATISTICS = 15
_N_FEATURES = _N_STATISTICS + (1 << _TRIGRAM_BITS)
# Regularize the many trigram features more strongly than the few summary statistics.
_TRIGRAM_WEIGHT = 0.1
_MIN_SPREAD = 0.01
_MAX_NEWTON_STEPS = 30
_SCORE_BIN_RESOLUTION = 1 << 10


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model: feature ``weights`` and the feature vector that scores 0 (``centre``)."""

    weights: np.ndarray
    centre: np.ndarray

    def merit(self, text: bytes) -> float | None:
        """Return the log-odds that the text is preferred to an average one, or None if it is blank."""
        return (
            float((extract_text_features(text) - self.centre) @ self.weights)
            if text.strip()
            else None
        )


def extract_text_features(text: bytes) -> np.ndarray:
    """Extract byte-class fractions, word and line statistics, and hashed byte-trigram frequencies."""
    data = np.frombuffer(text, np.uint8)
    class_fractions = np.bincount(
        _BYTE_CLASSES, np.bincount(data, minlength=256)
    ) / max(len(data), 1)
    words, lines = text.split(), text.split(b"\n")
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    repetition_stats = [
        sum(map(operator.eq, words, words[1:])) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        max(len(words) - 2 - len(set(zip(words, words[1:], words[2:]))), 0) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    word_stats = [
        len(word_counts) / n_words,
        math.log(n_words),
        math.log1p(len(text) / n_words),
    ]
    trigrams = np.ndarray(
        len(text), "<u4", text.lower() + b"    ", strides=(1,)
    ) << np.uint32(8)
    buckets = (trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TRIGRAM_BITS)
    frequencies = np.bincount(buckets, minlength=1 << _TRIGRAM_BITS) / max(len(data), 1)
    return np.concatenate(
        [class_fractions, repetition_stats, word_stats, frequencies * 8],
        dtype=np.float32,
    )


def build_preference_pairs(
    labels: DataFrame, label_col: str, max_per_class: int = 4096, rivals: int = 4
) -> DataFrame:
    """Build preference pairs of a ``winner`` with label 1 and a ``loser`` with label 0.

    Up to ``max_per_class`` documents per label are sampled by id hash, and each is paired with the
    opposite class at least ``rivals`` times. Null ids and other label values are excluded.
    """
    valid_labels = labels.select(doc_id(), col(label_col).alias("label")).dropna()

    def sample_ids(value: int) -> list[int]:
        ids = valid_labels.where(col("label") == value).select("doc_id").distinct()
        return [
            row.doc_id for row in ids.orderBy(xxhash64("doc_id")).take(max_per_class)
        ]

    positives = sample_ids(1)
    negatives = sample_ids(0)
    indices = range(
        max(len(positives), len(negatives)) if positives and negatives else 0
    )
    pairs = [
        (positives[i % len(positives)], negatives[(i + k) % len(negatives)])
        for i in indices
        for k in range(rivals)
    ]
    return labels.sparkSession.createDataFrame(pairs, "winner long, loser long")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 16_384,
    ridge: float = 1e-2,
) -> QualityRanker:
    """Fit a ranker on preference pairs of ``winner`` and ``loser`` document ids.

    Up to ``max_pairs`` pairs are sampled by hash, and only their features are collected to the
    driver. Pairs that reference an unknown document are ignored. If no pairs remain, every score
    is 0. Rows with the same id are deduplicated by keeping the smallest feature vector.
    """
    valid_pairs = preferences.select("winner", "loser").dropna()
    pairs = valid_pairs.orderBy(xxhash64("winner", "loser")).take(max_pairs)
    ids = docs.sparkSession.createDataFrame(
        [(i,) for i in set().union(*pairs)], "doc_id long"
    )
    sample = (
        docs.select(doc_id(), "text")
        .join(broadcast(ids), "doc_id")
        .select(
            "doc_id",
            row_udf(extract_text_features, "array<float>")(text_bytes()).alias(
                "features"
            ),
        )
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    index_by_id = {
        identifier: index
        for index, identifier in enumerate(sample["doc_id"].to_pylist())
    }
    pair_indices = np.array(
        [
            (index_by_id[a], index_by_id[b])
            for a, b in pairs
            if a in index_by_id and b in index_by_id
        ]
    )
    if not len(pair_indices):
        return QualityRanker(np.zeros(_N_FEATURES), np.zeros(_N_FEATURES))
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    scale = 1 / np.maximum(features.std(axis=0), _MIN_SPREAD)
    scale[_N_STATISTICS:] *= _TRIGRAM_WEIGHT
    differences = (features[pair_indices[:, 0]] - features[pair_indices[:, 1]]) * scale
    return QualityRanker(
        _minimise_logistic_loss(differences, ridge) * scale, features.mean(axis=0)
    )


def score_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return each row's ``doc_id`` and full-text raw score (``merit``), without a shuffle.

    Null or blank texts get a null ``merit`` and are excluded from quantiles. Duplicate rows and
    rows with a null id are scored like any other. Extra columns are ignored regardless of their
    names, and empty input returns an empty result.
    """
    return docs.select(
        doc_id(), row_udf(ranker.merit, "double")(text_bytes()).alias("merit")
    )


def fit_rejection_rate(scores: DataFrame, label_col: str) -> float:
    """Return the fraction of rows to reject, lowest ``merit`` first, that best matches the labels.

    Rows with a null label count only towards the fraction. Ties between cutoffs are broken by the
    widest score gap. If no row has label 0, nothing is rejected.
    """
    label_counts = [count_if(col(label_col) == value) for value in (0, 1)]
    counts, bin_mins, bin_maxes, negatives, positives = _build_score_histogram(
        scores, *label_counts
    )
    if not negatives.any():
        return 0.0
    errors = np.cumsum([0, *(positives - negatives)])
    gaps = np.array([0, *(bin_mins[1:] - bin_maxes[:-1]), 0])
    return float(counts[: np.lexsort((-gaps, errors))[0]].sum() / counts.sum())


def compute_score_threshold(scores: DataFrame, rejection_rate: float) -> float:
    """Return the ``merit`` threshold at quantile ``rejection_rate``, midway between adjacent scores.

    Tied rows fall on the same side of the threshold. Empty input returns 0.
    """
    counts, bin_mins, bin_maxes = _build_score_histogram(scores)
    if not len(counts):
        return 0.0
    cumulative_counts = np.cumsum([0, *counts])
    cutoff_index = int(
        np.abs(cumulative_counts - rejection_rate * cumulative_counts[-1]).argmin()
    )
    return (
        float(
            [bin_mins[0] - 1, *bin_maxes][cutoff_index]
            + [*bin_mins, bin_maxes[-1] + 1][cutoff_index]
        )
        / 2
    )


def classify_documents(
    scores: DataFrame, threshold: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] that equals ``pass_mark`` at ``threshold``, and a ``predicted`` label.

    Rows with a null ``merit`` score 0.
    """
    log_odds = col("merit") - threshold + math.log(pass_mark / (1 - pass_mark))
    normalized = scores.withColumn(
        "score", coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
    )
    return normalized.withColumn("predicted", (col("score") >= pass_mark).cast("int"))


def _build_score_histogram(scores: DataFrame, *extra_aggregates: Column) -> np.ndarray:
    """Return the count, min and max ``merit``, and ``extra_aggregates`` per bin, in ascending order.

    Bins are about 0.001 wide near 0 and wider in the tails, so there are only a few thousand.
    """
    aggregates = [count("*"), F.min("merit"), F.max("merit"), *extra_aggregates]
    score_bin = floor(asinh("merit") * _SCORE_BIN_RESOLUTION)
    histogram = scores.dropna(subset="merit").groupBy(score_bin).agg(*aggregates)
    return np.array(sorted(histogram.collect())).reshape(-1, 1 + len(aggregates)).T[1:]


def _minimise_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise mean log(1 + exp(-differences @ weights)) plus an L2 penalty with Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features, np.float32)
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = ridge * weights - error_probs @ differences / n_pairs
        weighted = (
            differences * np.sqrt(error_probs * (1 - error_probs) / n_pairs)[:, None]
        )
        step = np.linalg.solve(
            weighted.T @ weighted + ridge * np.eye(n_features), gradient
        )
        weights -= step
        if gradient @ step < 1e-8:
            break
    return weights.astype(np.float64)
