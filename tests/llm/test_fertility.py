"""Tests for word counts (against SQL), token metrics (against the tokenizers) and outlier bands."""

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from limnoflow.llm import queries
from limnoflow.llm.fertility import (
    DEFAULT_THRESHOLDS,
    FertilityScorer,
    token_entropy,
    compute_word_counts,
)
from limnoflow.llm.vocabularies import (
    build_tiktoken_tokenizer,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_doc_ids,
    make_prose,
    run_reference_sql,
    words,
    write_corpus,
)
from tests.llm.passages import ALPHABETS, PASSAGES, make_gibberish
from tests.support import assert_same_rows

MARGINS = {
    "chars_per_piece": (0.5, 0.8),
    "chars_per_token": (0.4, 0.8),
    "fallback_share": (math.inf, 0.1),
    "token_entropy": (0.05, math.inf),
}


def reference_keep_flags(rows):
    """Compute the expected ``kept`` flag for each scored row in plain Python."""

    def noise_factor(row):
        return math.sqrt(max(150 / row["n_pieces"], 1))

    def passes_thresholds(row):
        if row["base_failed"] or not row["script"]:
            return False
        thresholds = DEFAULT_THRESHOLDS.get(
            row["lang"], DEFAULT_THRESHOLDS[row["script"]]
        )
        return row["fallback_share"] <= thresholds.fallback_share and all(
            row[metric] * math.sqrt(noise_factor(row)) >= getattr(thresholds, metric)
            for metric in ("chars_per_token", "token_entropy")
        )

    def is_in_band(row, group, metric):
        q1, median, q3 = np.quantile(
            [round(r[metric], 2) for r in group], [0.25, 0.5, 0.75]
        )
        spread = min(median - q1, q3 - median)
        scale = noise_factor(row) * math.sqrt(1 + 10 / len(group))
        below, above = (
            spread + scale * max(6 * spread, min_margin)
            for min_margin in MARGINS[metric]
        )
        return median - below <= row[metric] <= median + above

    groups = defaultdict(list)
    for row in filter(passes_thresholds, rows):
        groups[row["lang"] or row["script"]].append(row)
    return [
        passes_thresholds(r)
        and all(is_in_band(r, groups[r["lang"] or r["script"]], m) for m in MARGINS)
        for r in rows
    ]


def run_and_compare_with_sql(spark, data_dir):
    actual = queries.fertility_rules(spark, data_dir).toArrow()
    expected = run_reference_sql(queries.WORD_COUNTS_SQL, data_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    assert actual["kept"].to_pylist() == reference_keep_flags(actual.to_pylist())
    return {row["doc_id"]: row for row in actual.to_pylist()}


def test_sample_documents(spark, sample_dir):
    rows_by_id = run_and_compare_with_sql(spark, sample_dir)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    junk, clean = (
        [rows_by_id[r["doc_id"]] for r in labels if r["quality"] == q] for q in (0, 1)
    )
    assert np.mean([row["kept"] for row in junk]) < 0.1
    assert np.mean([row["kept"] for row in clean if not row["base_failed"]]) > 0.99


def test_edge_case_texts(spark, tmp_path):
    ngram = "a b c d e"
    filler = [f"w{i}" for i in range(40)]
    texts = [f"{ngram} {' '.join(filler[:n])} {ngram}" for n in (40, 39)]
    texts += [
        " ".join(filler[:10]),
        " ".join(filler[:9]),
        "x\n \n \nx\nx\r\n<#>\nx",
        "o " * 6,
    ]
    rows_by_id = run_and_compare_with_sql(
        spark, write_corpus(tmp_path, with_doc_ids(texts + EDGE_CASE_TEXTS))
    )
    assert [rows_by_id[doc_id]["base_failed"] for doc_id in range(4)] == [
        False,
        True,
        False,
        True,
    ]


def test_metrics_match_full_text_tokenization():
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path("piece_bpe_32k.model")
    )
    ranks = read_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    text = f"{make_prose(1, 8, 'cc')} ꧁ ꧂"
    [actual] = (
        FertilityScorer(model.serialized_model_proto(), ranks)
        .measure(pa.array([text]))
        .to_pylist()
    )
    pieces, [tokens] = model.encode(text), build_tiktoken_tokenizer(ranks).encode(
        pa.array([text])
    )
    entropy = -sum(
        math.log2(pieces.count(piece) / len(pieces)) for piece in pieces
    ) / len(pieces)
    assert actual["chars_per_piece"] == (len(text) + 1) / len(pieces)
    assert actual["chars_per_token"] == len(text) / len(tokens)
    assert actual["fallback_share"] == 6 / len(pieces)
    assert actual["token_entropy"] == pytest.approx(entropy / math.log2(len(pieces)))
    assert actual["script"] == "Cyrillic"


def test_entropy_does_not_depend_on_length():
    assert [token_entropy(np.arange(n) % 8) for n in (64, 64_000)] == [0.5, 0.5]


def test_bands_are_computed_per_language_and_script(spark, tmp_path):
    rows = [
        (None, make_prose(i, 200, lang), lang)
        for lang in ("aa", "cc")
        for i in range(30)
    ]
    rows += [
        (1, make_prose(99, 200, "cc"), None),
        (1, make_prose(99, 200, "cc"), None),
        (2, " | ".join(words(2, 200)), "aa"),
        (3, " | ".join(words(3, 200)), "rare"),
        (4, "꧁ ".join(words(4, 200)), "aa"),
        (5, " | ".join(f"λ{i}" for i in range(200)), "aa"),
    ]
    actual = queries.fertility_rules(spark, write_corpus(tmp_path, rows)).collect()
    reasons = {row.doc_id: row.out_of_band for row in actual if not row.kept}
    assert len(actual) == len(rows) and reasons.keys() == {2, 3, 4, 5}
    assert "token_entropy" in reasons[2] and "fallback_share" in reasons[4]


def test_keeps_only_prose_when_gibberish_dominates_corpus(spark, tmp_path):
    prose_rows = [(make_prose(i, 200), "aa") for i in range(40)]
    prose_rows += [(text, lang) for lang, text in PASSAGES.items()]
    prose_rows += [(PASSAGES[lang], None) for lang in ("ru", "zh", "ar", "am")]
    junk_rows = [(make_gibberish("Ethiopic", seed), "aa") for seed in range(30)]
    for alphabet in ALPHABETS.keys() - {"Ethiopic"}:
        lang_counts = {"aa": 30, None: 5, f"only {alphabet}": 30, f"one {alphabet}": 1}
        junk_rows += [
            (make_gibberish(alphabet, seed), lang)
            for lang, n in lang_counts.items()
            for seed in range(n)
        ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(prose_rows + junk_rows)]
    rows_by_id = run_and_compare_with_sql(spark, write_corpus(tmp_path, rows))
    assert sorted(doc_id for doc_id, row in rows_by_id.items() if row["kept"]) == list(
        range(len(prose_rows))
    )


@given(
    st.lists(st.sampled_from(["a", "b ", "é#", " ", "\n", "a b a b a ", "\xa0"])).map(
        "".join
    )
)
def test_word_counts_match_reference(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" ")]
    ngrams = [tokens[i : i + 5] for i in range(len(tokens) - 4)]
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    counts = len(tokens), len("".join(tokens)), text.count("#")
    assert compute_word_counts(text) == (
        *counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_empty_table(spark, tmp_path):
    assert queries.fertility_rules(spark, write_corpus(tmp_path, [])).collect() == []
