"""Tests for the Patricia trie and exact deduplication, checked against a dict and reference SQL."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from limnoflow.llm import queries
from limnoflow.llm.exact_dedup import (
    PatriciaTrie,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    run_reference_sql,
)
from tests.support import assert_same_rows

LONG_TEXT = EDGE_CASE_TEXTS[-1]
LEAST, GREATEST = -(2**63), 2**63 - 1


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1).map(str.encode), st.none() | st.integers())
    ),
    st.integers(0, 5000),
)
def test_trie_preserves_all_keys_across_spills(entries, max_bytes):
    trie = PatriciaTrie()
    spilled = []
    expected = defaultdict(list)
    for key, doc_id in entries:
        expected[key].append(doc_id)
        trie.insert(key, doc_id)
        spilled += trie.spill(max_bytes)
        assert trie.n_bytes <= max_bytes
    for entry in spilled:
        trie.insert(*entry)
    assert sorted(trie.spill()) == sorted(
        (key, min((i for i in doc_ids if i is not None), default=None), len(doc_ids))
        for key, doc_ids in expected.items()
    )


def test_sample_documents(spark, sample_dir):
    expected = run_reference_sql(queries.TEXT_OWNERS_SQL, sample_dir)
    assert_same_rows(queries.exact_dedup(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("trie_bytes", [0, 1 << 26])
def test_edge_case_rows_and_hot_key(cramped_spark, trie_bytes):
    cases = [
        (1, None, 2, 2),
        (2, "", 2, 2),
        (3, " ", 3, 1),
        (LEAST, "Lake É", GREATEST, 3),
        (GREATEST, "lAKE É", GREATEST, 3),
        (None, "lake É", GREATEST, 3),
        (4, "lake é", 4, 1),
        (5, LONG_TEXT, 5, 2),
        (5, LONG_TEXT, 5, 2),
        (6, LONG_TEXT + ".", 6, 1),
        (None, "no owner", None, 1),
        *((doc_id, "hot", 999, 900) for doc_id in range(100, 1000)),
    ]
    docs_df = make_documents_df(cramped_spark, [case[:2] for case in cases])
    actual = find_exact_duplicates(
        docs_df, "largest", fold_case=True, trie_bytes=trie_bytes
    ).collect()
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in cases
    ]
    assert to_sorted_tuples(row[:4] for row in actual) == to_sorted_tuples(expected)


def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs_df = make_documents_df(
        spark, [(2, "a"), (1, "a"), (1, "a"), (1, "b"), (3, "A"), *[(None, "c")] * 2]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(row[:2] for row in deduped_df.collect()) == [
        (1, "a"),
        (1, "b"),
        (3, "A"),
        (None, "c"),
    ]


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
