"""Tests for Bradley-Terry ranking: held-out accuracy, ordering, thresholds and edge cases."""

import math
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from limnoflow.llm import quality_ranker, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    to_sorted_tuples,
    make_prose,
    words,
    write_corpus,
)


def make_noisy_prose(seed, noise_rate):
    """Generate prose with junk characters appended to each word with probability ``noise_rate``."""
    rng = random.Random(seed)
    return " ".join(
        word + "#$%" * (rng.random() < noise_rate) for word in words(seed, 200)
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    true_labels = dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))
    rows = queries.quality_ranking(spark, sample_dir).collect()
    assert len(rows) == 1000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_learns_total_order_from_adjacent_preference_pairs(spark):
    docs = make_documents_df(
        spark, [(i, make_noisy_prose(i, i % 5 / 5)) for i in range(100)]
    )
    pairs = [(i, i + 1) for i in range(100) if i % 5 < 4] + [(0, None), (0, 777)]
    ranker = quality_ranker.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner int, loser int")
    )
    held_out_merits = [
        ranker.merit(make_noisy_prose("new", level / 5).encode()) for level in range(5)
    ]
    assert held_out_merits == sorted(held_out_merits, reverse=True)


def test_merits_and_threshold_match_gradient_descent_and_exact_quantile(spark):
    texts = [make_noisy_prose(i, i / 40) for i in range(40)]
    pairs = [(i, j) for i in range(40) for j in (i + 3, i + 11) if j < 40] + [
        (30, 29),
        (9, 2),
    ]
    features = np.array(
        [quality_ranker.extract_text_features(text.encode()) for text in texts], float
    )
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 0.01
    )
    features[:, 15:] *= 0.1
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(features.shape[1])
    for _ in range(5000):
        residuals = 1 / (1 + np.exp(differences @ weights))
        weights += 0.3 * (residuals @ differences / len(pairs) - 0.01 * weights)
    expected = features @ weights

    docs = make_documents_df(spark, with_doc_ids(texts))
    ranker = quality_ranker.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner int, loser int")
    )
    scored_df = quality_ranker.score_documents(docs, ranker)
    actual = sorted(
        quality_ranker.classify_documents(
            scored_df, quality_ranker.compute_score_threshold(scored_df, 0.3)
        ).collect()
    )
    assert [row.merit for row in actual] == pytest.approx(expected, abs=0.01)
    assert [row.predicted for row in actual] == list(
        expected > np.quantile(expected, 0.3)
    )


def test_training_sample_size_is_bounded(spark):
    labels_df = spark.range(1000).selectExpr(
        "id AS doc_id", "int(id % 10 > 0) AS quality"
    )
    pairs = quality_ranker.build_preference_pairs(
        labels_df, "quality", 20, rivals=3
    ).collect()
    assert len(set(pairs)) == 60 and all(
        winner % 10 and not loser % 10 for winner, loser in pairs
    )


@pytest.mark.parametrize(
    "share, n_passing", [(0.0, 10), (0.3, 7), (0.45, 7), (0.6, 3), (1.0, 0)]
)
def test_quantile_threshold_does_not_split_ties(spark, share, n_passing):
    merits = [-900.0, -2.0, -1.0, 0.5, 0.5, 0.5, 0.5, 3.0, 4.0, 900.0]
    scored_df = spark.createDataFrame([(merit,) for merit in merits], "merit double")
    classified_df = quality_ranker.classify_documents(
        scored_df, quality_ranker.compute_score_threshold(scored_df, share), 0.7
    )
    assert [row.predicted for row in classified_df.collect()] == [0] * (
        10 - n_passing
    ) + [1] * n_passing


def test_rejection_rate_is_robust_to_label_noise(spark):
    labels = [0, 0, 1, 0, 0, None, None, 1, 1, 0, 1, 1, 0, 1, 1, 0, 1, 1, None, 1]
    rows = [(float(i + 5 * (i >= 6)), label) for i, label in enumerate(labels)]
    scored_df = spark.createDataFrame(rows, "merit double, quality int")
    assert quality_ranker.fit_rejection_rate(scored_df, "quality") == 6 / 20


def test_handles_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path):
    rows = [(i + 100, make_noisy_prose(i, i % 2)) for i in range(40)]
    rows += [*with_doc_ids(EDGE_CASE_TEXTS), (None, make_prose(1)), rows[0]]
    held_out = {doc: zlib.crc32(b"%d" % doc) % 4 == 2 for doc in range(100, 140)}
    results = []
    for flip in (0, 1):
        labels = [
            (doc, (doc + 1 + flip * is_held_out) % 2)
            for doc, is_held_out in held_out.items()
        ]
        corpus_dir = write_corpus(
            tmp_path / str(flip), rows, [*labels, (None, 1), (1, None), (999, 0)]
        )
        results.append(queries.quality_ranking(spark, corpus_dir).collect())
    assert to_sorted_tuples(results[0]) == to_sorted_tuples(results[1]) and len(
        results[0]
    ) == len(rows)
    assert all(
        0 <= row.score <= 1 and math.isfinite(row.merit or 0) for row in results[0]
    )
    scores = {row.doc_id: row.score for row in results[0]}
    assert {row.doc_id for row in results[0] if row.merit is None} == {0, 1, 2, 3}
    assert [scores[blank_doc_id] for blank_doc_id in range(4)] == [0] * 4
    assert scores[None] >= 0.7 > scores[101]


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "a"), (3, "b")], [(1, 1), (3, 1)])]
)
def test_all_documents_pass_without_preference_pairs(spark, tmp_path, rows, labels):
    predictions = queries.quality_ranking(
        spark, write_corpus(tmp_path, rows, labels)
    ).collect()
    assert [row.predicted for row in predictions] == [1] * len(rows)
