"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from limnoflow.llm import near_dedup, prefix_filter, queries
from limnoflow.llm.components import connected_components
from limnoflow.llm.lsh_forest import ForestConfig, ForestHasher, find_candidate_pairs
from limnoflow.llm.near_dedup import find_near_duplicates
from limnoflow.llm.parity import build_parity_bitmap, find_candidate_matches
from limnoflow.llm.prefix_filter import (
    crossing_candidates,
    build_set_sketches,
    find_spanning_edges,
)
from limnoflow.llm.shingles import SimilarityConfig
from limnoflow.llm.tables import save
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_doc_ids,
    to_sorted_tuples,
    make_prose,
    words,
)


def make_shingles(text, size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def find_similar_pairs(shingle_sets):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if set_a
        and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b))
        and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_near_dedup(rows, shingle_size):
    shingle_sets = [(doc, make_shingles(text, shingle_size)) for doc, text in rows]
    roots = reference_connected_components(
        find_similar_pairs([entry for entry in shingle_sets if entry[0] is not None])
    )
    return to_sorted_tuples(
        (doc, len(s), roots.get(doc, doc), roots.get(doc, doc) == doc)
        for doc, s in shingle_sets
    )


def make_near_duplicates(seed, count, max_edits):
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = words(seed, 150)
        for pos in rng.sample(range(150), rng.randint(0, max_edits)):
            tokens[pos] = f"edit{rng.randrange(30)}"
        texts.append(" ".join(tokens))
    return texts


def test_sample_documents_match_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert to_sorted_tuples(
        queries.near_dedup(spark, sample_dir).collect()
    ) == reference_near_dedup(rows, 4)


def test_handles_large_clusters_chains_and_edge_case_rows(cramped_spark):
    sliding_windows = [
        " ".join(words("chain", 600)[start : start + 100])
        for start in range(0, 300, 10)
    ]
    distinct_words = [f"w{i}" for i in range(104)]
    at_threshold = [" ".join(distinct_words[:n]) for n in (104, 84)] + [
        " ".join(distinct_words[21:])
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é"]
    texts = [
        *make_near_duplicates(1, 400, 8),
        *sliding_windows,
        *at_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    duplicate_id_rows = [
        (-1, make_prose(1)),
        (-1, make_prose(2)),
        (-2, make_prose(2)),
        (-3, make_prose(1)),
        (-3, make_prose(1)),
    ]
    rows = [*with_doc_ids(texts), *duplicate_id_rows, (None, make_prose(1))]
    result_df = find_near_duplicates(
        make_documents_df(cramped_spark, rows), forest=ForestConfig(partners=1)
    )
    assert to_sorted_tuples(
        result_df.drop("text_hash").collect()
    ) == reference_near_dedup(rows, 5)


def test_connects_many_small_cliques_with_linear_comparisons(spark, monkeypatch):
    variants = [
        f"{make_prose(3, 200)} variant{n} {make_prose(n, 8)}" for n in range(150)
    ]
    texts = [
        make_prose(3, 200),
        *(f"{text} copy{n}" for text in variants for n in range(4)),
    ]
    original_confirm = near_dedup._confirm
    comparison_counts = []

    def confirm_spy(candidates, *args):
        comparison_counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    assert (
        find_near_duplicates(make_documents_df(spark, with_doc_ids(texts)))
        .where("kept")
        .count()
        == 1
    )
    assert sum(comparison_counts) <= 3 * len(texts)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_hash_collision_rate_matches_jaccard_similarity():
    hasher = ForestHasher(2000, seed=0)
    similarity = SimilarityConfig(words=1)
    texts = (
        " ".join(map(str, numbers)).encode()
        for numbers in (range(900), range(100, 1000))
    )
    (regions, tails), (other_regions, other_tails) = map(
        hasher, map(similarity.hashes, texts)
    )
    assert abs(np.mean(regions == other_regions) - 0.8**4) < 0.03
    assert abs(np.mean(tails.view(np.uint8) == other_tails.view(np.uint8)) - 0.8) < 0.02
    assert (1 - 0.8**4) ** ForestConfig().n_trees(80) < ForestConfig().miss_rate


def test_splits_oversized_region_into_small_leaves(spark):
    rows = [(7, (doc // 4) << 56 | doc, doc, 40) for doc in range(40)]
    members_df = spark.createDataFrame(
        rows, "region long, tail long, doc_id long, size long"
    )
    pairs = set(
        map(
            tuple, find_candidate_pairs(members_df, ForestConfig(partners=99)).collect()
        )
    )
    leaf_pairs = {(a, b) for a, b in combinations(range(40), 2) if a // 4 == b // 4}
    assert pairs == leaf_pairs | {(a, b) for a in range(39) for b in (a + 1, 39)}


@pytest.mark.parametrize("comparisons_per_row", [0, 64], ids=["by join", "in blocks"])
def test_exact_filter_keeps_all_cross_component_edges_with_few_false_positives(
    spark, monkeypatch, comparisons_per_row
):
    monkeypatch.setattr(prefix_filter, "_COMPARISONS_PER_ROW", comparisons_per_row)
    monkeypatch.setattr(prefix_filter, "_BLOCK_LOAD", 100_000)
    # The text lengths straddle a boundary at which the bitmap width changes.
    texts = [
        text.rsplit(" ", 14 + n % 9)[0]
        for n, text in enumerate(make_near_duplicates(2, 300, 10))
    ]
    components = [min(doc % 12, 6) for doc in range(300)]
    rows = [(doc, text.encode()) for doc, text in enumerate(texts)]
    sketches_df = build_set_sketches(
        spark.createDataFrame(rows, "doc_id long, text binary"), SimilarityConfig()
    )
    sketches_df = save(
        sketches_df.selectExpr("*", "least(doc_id % 12, 6) AS component_id")
    )
    tiles = defaultdict(list)
    for row in crossing_candidates(sketches_df, 80).collect():
        tiles[row[:3]].append(row[3:])
    hashes, candidate_pairs = [
        SimilarityConfig().hashes(text) for _, text in rows
    ], set()
    for blocks, doc_ids in map(np.transpose, tiles.values()):
        sizes, bitmaps = zip(
            *((len(hashes[doc]), build_parity_bitmap(hashes[doc])) for doc in doc_ids)
        )
        for index, matches in find_candidate_matches(
            np.array(sizes), bitmaps, blocks, 80
        ):
            candidate_pairs |= {
                pair
                for other in doc_ids[matches]
                for pair in permutations([doc_ids[index], other])
            }
    candidate_pairs = {
        (a, b) for a, b in candidate_pairs if components[a] != components[b]
    }
    edges = find_similar_pairs(
        [(doc, make_shingles(text, 5)) for doc, text in enumerate(texts)]
    )
    cross_edges = {(a, b) for a, b in edges if components[a] != components[b]}
    cross_edges |= {(b, a) for a, b in cross_edges}
    assert cross_edges <= candidate_pairs and 1000 < len(candidate_pairs) < 1.2 * len(
        cross_edges
    )


def test_templated_pages_yield_few_candidates_without_missing_edges(spark, monkeypatch):
    rng = random.Random(0)
    template = words("template", 3000)
    choices = [[rng.randrange(2) for _ in range(231)] for _ in range(200)]
    for n_changes in (80, 82, 83, 84, 86):
        changed = set(rng.sample(range(1, 231), n_changes))
        choices.append(
            [choice ^ (pos in changed) for pos, choice in enumerate(choices[n_changes])]
        )
    rows = with_doc_ids(
        " ".join(
            w if pos % 13 else f"{w}-{page_choices[pos // 13]}"
            for pos, w in enumerate(template)
        )
        for page_choices in choices
    )
    candidate_counts = []

    def candidates_spy(*args):
        candidates_df = save(crossing_candidates(*args))
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(near_dedup, "crossing_candidates", candidates_spy)
    actual = (
        find_near_duplicates(make_documents_df(spark, rows), SimilarityConfig(words=4))
        .drop("text_hash")
        .collect()
    )
    assert to_sorted_tuples(actual) == reference_near_dedup(rows, 4)
    assert (
        sum(not row.kept for row in actual) >= 3
        and 0 < sum(candidate_counts) < len(rows) / 4
    )


def test_each_tile_emits_only_spanning_tree_edges(spark):
    cliques = [f"{make_prose(4, 200)} {make_prose(clique, 12)}" for clique in range(2)]
    rows = with_doc_ids(
        f"{text} copy{n}".encode() for text in cliques for n in range(40)
    )
    texts_df = spark.createDataFrame(rows, "doc_id long, text binary")
    sketches_df = save(
        build_set_sketches(texts_df, SimilarityConfig()).selectExpr(
            "*", "doc_id AS component_id"
        )
    )
    candidates_df = save(crossing_candidates(sketches_df, 80))
    edges = find_spanning_edges(
        candidates_df, sketches_df, SimilarityConfig()
    ).collect()
    tiles = candidates_df.groupBy("crowd", "low", "high").count().collect()
    assert reference_connected_components(edges) == dict.fromkeys(range(80), 0)
    assert len(edges) == sum(tile["count"] - 1 for tile in tiles) < 2 * 80


@pytest.mark.parametrize(
    "session", ["spark", "cramped_spark"], ids=["in a task", "by jobs"]
)
def test_connected_components_handles_paths_hubs_and_self_loops(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(800, 1000)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    result_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = [
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
