"""Tests for language identification: held-out accuracy, mixed-language text and edge cases."""

import pickle
import random
import zlib
from itertools import combinations
from operator import itemgetter
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest

from limnoflow.llm import queries
from limnoflow.llm.language_id import (
    identify_languages,
    filter_by_language,
    hash_ngrams,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    to_sorted_tuples,
    make_prose,
    write_corpus,
)

UNKNOWN_LANGUAGE_TEXT = "これは学習されていない言語の文章です。" * 5


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_prose(i, 200, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "dd"),
        (None, UNKNOWN_LANGUAGE_TEXT, None),
    ]
    return train_language_model(make_documents_df(spark, rows + invalid_rows))


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, make_prose(i), "leak" if zlib.crc32(b"%d" % i) % 4 == 2 else "aa")
        for i in range(20)
    ]
    predictions = queries.language_id(spark, write_corpus(tmp_path, rows)).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "aa"),
        (False, "aa"),
    }


@pytest.mark.parametrize("n_words", [(300, 0, 0), (100, 300, 0), (200, 40, 150)])
def test_predicts_language_proportions_of_mixed_text(model, n_words):
    segments = {
        lang: make_prose("new", n, lang) for lang, n in zip(SYLLABLES, n_words) if n
    }
    text = " ".join(segments.values())
    proportions = {
        lang: len(segment.encode()) / len(text.encode())
        for lang, segment in segments.items()
    }
    top_lang, score, mixture = model.predict(text, penalty=2.0)
    assert dict(mixture) == pytest.approx(proportions, abs=0.03)
    assert (top_lang, score) == mixture[0] and top_lang == max(
        proportions, key=proportions.get
    )


def test_penalty_controls_detection_of_minority_language(model):
    text = f"{make_prose('new', 300)} {make_prose('new', 4, 'bb')}"
    assert [len(model.predict(text, penalty)[2]) for penalty in (2.0, 100.0)] == [2, 1]


def test_handles_edge_case_rows(spark, model):
    no_letter_rows = [(1, None), (2, ""), (3, " 12 !? 😀 ²")]
    identifiable_rows = [
        (None, "KA"),
        (5, make_prose(1, 200_000, "cc")),
        *[(6, make_prose(2, 3, "bb"))] * 2,
    ]
    docs = make_documents_df(
        spark, [*no_letter_rows, *identifiable_rows, (7, UNKNOWN_LANGUAGE_TEXT)]
    )
    predictions = identify_languages(docs, model).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1:3] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in predictions[3:7]] == ["aa", "cc", "bb", "bb"]
    assert predictions[7].lang_pred in model.languages and predictions[7].score < 0.1
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(identifiable_rows)
    assert [
        row.doc_id for row in filter_by_language(docs, model, wanted=["bb"]).collect()
    ] == [6, 6]


def test_breaks_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert train_language_model(docs).predict("same text", 2.0)[:2] == ("yy", 1.0)


def find_best_language_subset(text, penalty=2.0):
    """Run EM on every subset of languages and return the proportions of the best penalized fit.

    ``None`` represents the unknown language and is omitted from the result.
    """
    ngrams, likelihoods = hash_ngrams(text), {}
    for lang in SYLLABLES:
        train_ngrams = np.concatenate(
            [hash_ngrams(make_prose(i, 200, lang)) for i in range(20)]
        )
        counts = np.bincount(train_ngrams, minlength=1 << 18)
        likelihoods[lang] = 0.01 + 0.99 * counts[ngrams] / counts.mean()
    likelihoods[None], fits = np.ones(len(ngrams)), []
    for subset in (c for size in range(1, 5) for c in combinations(likelihoods, size)):
        matrix, weights = np.array([likelihoods[c] for c in subset]), np.ones(
            len(subset)
        )
        for _ in range(300):
            weights = (weights[:, None] * matrix / (weights @ matrix)).mean(axis=1)
        score = np.log(weights @ matrix).sum() - penalty * np.log1p(len(ngrams)) * len(
            subset
        )
        fits.append(
            (score, {lang: weight for lang, weight in zip(subset, weights) if lang})
        )
    return max(fits, key=itemgetter(0))[1]


@pytest.mark.parametrize(
    "sizes", [(60, 0, 0, 0), (9, 90, 0, 0), (40, 30, 20, 0), (0, 50, 6, 1)]
)
def test_mixture_matches_exhaustive_subset_search(model, sizes):
    segments = [make_prose("new", n, lang) for lang, n in zip(SYLLABLES, sizes)]
    text = " ".join([*segments, UNKNOWN_LANGUAGE_TEXT * sizes[3]])
    assert dict(model.predict(text, 2.0)[2]) == pytest.approx(
        find_best_language_subset(text), abs=0.005
    )


def make_synthetic_text(language, seed):
    """Generate text in a synthetic language. All such languages share a few stop words."""
    rng = random.Random(language)
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(30)] + [
        "the",
        "of",
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=150))


@pytest.mark.parametrize("max_entries", [1 << 23, 100_000])
def test_model_size_is_bounded_with_hundreds_of_languages(spark, max_entries):
    rows = [
        (n, make_synthetic_text(n, seed), f"l{n}")
        for n in range(400)
        for seed in range(3)
    ]
    lang_model = train_language_model(make_documents_df(spark, rows), max_entries)
    assert np.count_nonzero(lang_model.common) + len(lang_model.boosts) <= max_entries
    assert len(lang_model.common) > 1 and len(pickle.dumps(lang_model)) < 6 << 20
    assert all(
        lang_model.predict(make_synthetic_text(n, "new"), 2.0)[0] == f"l{n}"
        for n in range(400)
    )
    prediction = lang_model.predict(
        f"{make_synthetic_text(7, 1)} {make_synthetic_text(7, 2)} {make_synthetic_text(399, 1)}",
        2.0,
    )
    assert dict(prediction[2][:2]) == pytest.approx(
        {"l7": 2 / 3, "l399": 1 / 3}, abs=0.03
    )


def test_handles_empty_input(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []
    assert empty_model.predict("words", 2.0) == ("und", 0.0, [])
