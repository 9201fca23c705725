"""Tests for substring deduplication against a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from limnoflow.llm import queries
from limnoflow.llm.radix_sort import group_equal_suffixes
from limnoflow.llm.suffix_dedup import (
    find_duplicate_spans,
    remove_duplicate_spans,
    repeated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    to_sorted_tuples,
    make_prose,
)


def reference_duplicate_spans(rows, length):
    """Return the duplicate byte spans to remove, keyed by document ID."""
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        doc_spans = spans.setdefault(doc_id, [])
        for offset in range(len(data) - length + 1):
            window = data[offset : offset + length]
            if window in seen:
                start = (
                    doc_spans.pop()[0]
                    if doc_spans and doc_spans[-1][1] >= offset
                    else offset
                )
                doc_spans.append((start, offset + length))
            seen.add(window)
    return spans


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def collect_duplicate_spans(docs, length, **options):
    rows = repeated_spans(docs, length, **options).collect()
    return {row.doc_id: list(zip(row.starts, row.ends)) for row in rows}


@given(st.text("ab\0", min_size=20, max_size=300), st.integers(1, 20))
def test_group_equal_suffixes_returns_repeated_windows_in_sorted_order(text, depth):
    data = text.encode()
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    order, group_starts = group_equal_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in order] == repeated
    assert [windows[order[i]] for i in group_starts] == sorted(set(repeated))


def test_sample_documents_match_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = []
    for doc_id, spans in reference_duplicate_spans(texts.items(), 100).items():
        size = len(texts[doc_id].encode())
        remaining = remove_spans(texts[doc_id], spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc_id, size, size - len(remaining), len(spans), digest))
    assert to_sorted_tuples(
        queries.suffix_dedup(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("length, hot_anchor", [(1, 2048), (12, 5), (21, 2048)])
def test_two_letter_alphabet_matches_reference(cramped_spark, length, hot_anchor):
    rng = random.Random(length)
    rows = with_doc_ids(
        "".join(rng.choices("aé", k=rng.randrange(400))) for _ in range(40)
    )
    expected = {
        doc: spans
        for doc, spans in reference_duplicate_spans(rows, length).items()
        if spans
    }
    assert (
        collect_duplicate_spans(
            make_documents_df(cramped_spark, rows), length, hot_anchor=hot_anchor
        )
        == expected
    )


@pytest.mark.parametrize("hot_anchor", [100, 10**9], ids=["split", "sorted in slices"])
def test_finds_passages_shared_by_most_documents(spark, hot_anchor):
    line = make_prose("line", 12)
    passage = make_prose("passage", 40)
    rows = [
        (
            -i,
            f"{make_prose(i, 9)} {line} {make_prose(i % 50, 9)} {passage if i % 3 else ''}",
        )
        for i in range(3000)
    ]
    expected = {
        doc: spans
        for doc, spans in reference_duplicate_spans(rows, 100).items()
        if spans
    }
    assert (
        collect_duplicate_spans(
            make_documents_df(spark, rows), 100, hot_anchor=hot_anchor
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    shared = make_prose(1, 60)
    boundary_texts = [
        shared[:99],
        shared[:100],
        shared[1:100],
        shared[100:],
        "b" * 100,
        "c" * 101,
    ]
    rows = with_doc_ids(
        [
            shared,
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1][5:],
            "ab" * 40_000,
        ]
    )
    spans = reference_duplicate_spans(rows, 100)
    expected = [(doc, spans[doc], remove_spans(text, spans[doc])) for doc, text in rows]
    expected += [expected[0], (None, [], shared.encode())]
    docs = make_documents_df(spark, [*rows, rows[0], (None, shared)])
    result = find_duplicate_spans(docs).collect()
    actual = [
        (doc.doc_id, [*map(tuple, removed_spans)], remaining)
        for doc, removed_spans, remaining in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert [bool(spans[doc]) for doc in range(7)] == [
        False,
        False,
        True,
        False,
        True,
        False,
        True,
    ]


def test_span_removal_preserves_utf8_boundaries_and_columns(spark):
    shared = make_prose(2, 40)
    other = make_prose(3, 40)
    rows = [
        (1, f"é{shared}é"),
        (2, f"x©{shared}èy"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    docs = make_documents_df(spark, [*rows, (6, f"1{other}"), (6, f"2{other}")])
    deduped_df = remove_duplicate_spans(docs)
    assert deduped_df.columns == docs.columns
    actual = to_sorted_tuples(deduped_df.select("doc_id", "text", "left").collect())
    assert [row[:2] for row in actual[:4]] == [rows[0], (2, "xy"), (4, None), (5, "")]
    assert sorted(len(row[1]) for row in actual[4:]) == [1, 1 + len(other)]
    assert {row[2] for row in actual} == {"extra"}


def test_handles_empty_input(spark):
    assert find_duplicate_spans(make_documents_df(spark, [])).collect() == []
