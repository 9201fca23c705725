"""Tests that best-fit packing places every token exactly once, in the lowest-cost sequences."""

import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from limnoflow.llm import queries
from limnoflow.llm.packing import CAPACITIES, best_fit, pack_sequences, token_counts
from limnoflow.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_tiktoken_encoder,
    with_doc_ids,
    to_sorted_tuples,
)

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def reference_packing(sizes):
    capacities, loads, placements = [], [], []
    for i, size in enumerate(sizes):
        candidate_bins = [
            b for b, load in enumerate(loads) if load + size <= capacities[b]
        ]
        if not candidate_bins:
            unit_costs = {
                c: COSTS[c] / min(c, sum(sizes[i:])) for c in COSTS if c >= size
            }
            candidate_bins = [len(loads)]
            capacities.append(min(unit_costs, key=unit_costs.get))
            loads.append(0)
        best_bin = min(candidate_bins, key=lambda b: capacities[b] - loads[b])
        placements.append((best_bin, loads[best_bin]))
        loads[best_bin] += size
    return [
        (b, offset, min(c for c in COSTS if c >= loads[b])) for b, offset in placements
    ]


def check_packing_utilization(rows, capacities):
    """Assert that each sequence is contiguous with minimal capacity, and return the utilization."""
    total_tokens = total_capacity = 0
    sorted_rows = sorted(
        rows, key=lambda row: (row.sequence_id, row.sequence_offset, row.n_tokens)
    )
    for (_, capacity), chunks in groupby(
        sorted_rows, lambda row: (row.sequence_id, row.capacity)
    ):
        load = 0
        for chunk in chunks:
            assert chunk.sequence_offset == load
            load += chunk.n_tokens
        assert capacity == min(c for c in capacities if c >= load)
        total_tokens = total_tokens + load
        total_capacity = total_capacity + capacity
    return total_tokens / total_capacity


@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_brute_force_reference(sizes):
    assert best_fit(sizes, COSTS) == reference_packing(sizes)


def test_best_fit_opens_cheapest_capacity_and_downsizes_bins():
    expected = [(0, 0, 16), (1, 0, 8), (0, 12, 16), (1, 5, 8), (2, 0, 4)]
    assert best_fit([12, 5, 4, 3, 3], COSTS) == expected
    assert best_fit([3, 6], COSTS) == [(0, 0, 4), (1, 0, 8)]


def test_packs_edge_case_rows_exactly_once_regardless_of_row_order(spark):
    rng = random.Random(0)
    edge_cases = [
        (-1, None),
        (-2, 0),
        (-3, -7),
        (None, 9),
        (-4, 32),
        (-4, 32),
        (-5, 5001),
    ]
    lengths = [*edge_cases, *((doc, rng.randint(1, 20)) for doc in range(600))]
    expected = [
        (doc, start // 16, start, min(max(n or 0, 0) - start, 16))
        for doc, n in lengths
        for start in range(0, max(n or 0, 1), 16)
    ]

    def pack(doc_lengths):
        df = spark.createDataFrame(doc_lengths, "doc_id long, n_tokens int")
        return pack_sequences(
            df.selectExpr("*", "1 AS shard"), [16, 4, 8], COSTS.get, 100
        ).collect()

    rows = pack(lengths)
    assert to_sorted_tuples(row[:4] for row in rows) == to_sorted_tuples(expected)
    assert to_sorted_tuples(rows) == to_sorted_tuples(pack(lengths[::-1]))
    assert check_packing_utilization(rows, COSTS) > 0.9


def test_token_counts_match_tiktoken_on_edge_case_rows(spark):
    ranks_file = resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    reference_encoder = make_tiktoken_encoder(read_ranks(ranks_file))
    rows = with_doc_ids(EDGE_CASE_TEXTS)
    expected = [
        (doc, len(reference_encoder.encode_ordinary(text or "")) + 1)
        for doc, text in rows
    ]
    assert to_sorted_tuples(
        token_counts(make_documents_df(spark, rows), ranks_file).collect()
    ) == to_sorted_tuples(expected)
    assert (
        pack_sequences(token_counts(make_documents_df(spark, []), ranks_file)).collect()
        == []
    )


def test_packs_sample_documents_with_little_padding(spark, sample_dir):
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in rows}) == 1000
        and len({row.capacity for row in rows}) > 2
    )
    assert check_packing_utilization(rows, CAPACITIES) > 0.99
