"""Tests for source divergence against SQL and pure Python reference implementations."""

import re
from collections import Counter, defaultdict

import numpy as np

from limnoflow.llm import queries
from limnoflow.llm.source_divergence import (
    compute_source_divergence,
    smoothed_rates,
    build_term_stripes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    make_prose,
    run_reference_sql,
)
from tests.support import assert_same_rows

CONFLICTING_COLUMNS = (
    "doc_id term sources counts block part item value rank n_terms pos col".split()
)


def table(spark, rows):
    docs = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).coalesce(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def reference_divergence(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        lowercased = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        source_rates = {
            source: compute_smoothed_rates(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        baseline_rates = compute_smoothed_rates(
            sum(sources.values(), Counter()), vocabulary
        )
        for source, p in source_rates.items():
            pairs = {
                s: sum(compute_chi_square_terms(p, q).values())
                for s, q in source_rates.items()
                if s != source
            }
            terms = {
                t: f
                for t, f in compute_chi_square_terms(p, baseline_rates).items()
                if sources[source][t]
            }
            terms = {
                term: value
                for term, value in terms.items()
                if p[term] > baseline_rates[term]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                top_items = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, n)
                    for n, item in enumerate(top_items, 1)
                )


def compute_smoothed_rates(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def compute_chi_square_terms(p, q):
    return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}


def test_sample_documents_match_reference_sql(spark, sample_dir):
    actual = queries.source_divergence(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(queries.SOURCE_DIVERGENCES_SQL, sample_dir)
    )


def test_handles_edge_case_rows_with_many_spills_and_blocks(cramped_spark):
    rows = [("aa", f"site {min(n % 12, 7)}", make_prose(n, 60)) for n in range(60)]
    rows += [
        (None, source, text)
        for source in (None, "", "É", "z")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [("aa", "silent", None), ("lone", "only", "a b a"), ("lone", "only", "A-b")]
    rows += [("termless", source, "123 once" + source) for source in "abc"]
    rows += [("ties", "x", "é z ｚ 😀 b a c d")] * 2 + [
        ("ties", "y", "other other")
    ] * 2
    result_df = compute_source_divergence(
        table(cramped_spark, rows), 2, 5, spill_entries=300, block_entries=400
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        reference_divergence(rows, 2, 5)
    )


def test_term_stripes_count_document_and_term_frequencies(spark):
    rows = [("l", "a", "X x y"), ("l", "b", "x"), ("l", "a", "x")] * 3
    stripe_rows = build_term_stripes(table(spark, rows)).collect()
    stripes = {
        row.term: (row.n_documents, dict(zip(row.sources, row.counts)))
        for row in stripe_rows
    }
    assert stripes == {"x": (9, {"a": 9, "b": 3}), "y": (3, {"a": 3})}


def test_smoothed_rates_are_exact_for_trillions_of_words():
    counts = [0, 9_223_372_035, 9_223_372_036, 10**13 - 1]
    total = 3 * 10**13
    expected = [1 + 10**9 * (count + 1) // total for count in counts]
    assert smoothed_rates(np.array(counts), np.full(4, total)).tolist() == expected
    assert [smoothed_rates(np.array([count]), total)[0] for count in counts] == expected


def test_handles_empty_input(spark):
    assert compute_source_divergence(table(spark, [])).collect() == []
