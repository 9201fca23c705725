"""Near-duplicate detection with a MinHash LSH forest, verifying every match on the full shingle sets.

Documents with identical shingle sets are deduplicated first. The forest then generates candidate
pairs from each document's longest-common-prefix neighbours, and the closest few are verified. This
takes linear work regardless of the size of a duplicate group, and connects most of the group. For
forest regions that still contain multiple components, an exact prefix filter finds the edges
between them. A match is therefore missed only if its two documents share no region in any tree.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, first

from limnoflow.llm.components import connected_components, with_component_id
from limnoflow.llm.lsh_forest import (
    ForestConfig,
    ForestHasher,
    find_candidate_pairs,
    find_shared_regions,
)
from limnoflow.llm.prefix_filter import (
    crossing_candidates,
    build_set_sketches,
    find_spanning_edges,
)
from limnoflow.llm.shingles import SimilarityConfig
from limnoflow.llm.tables import (
    doc_id,
    with_join_hint,
    filter_kept_docs,
    save,
    text_hash,
)
from limnoflow.llm.tasks import row_udf, text_bytes


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Group documents into connected components by full-text similarity.

    Texts that are null or contain no words never match. Rows with the same id are treated as one
    document that can match through any of their texts, and each produces an output row. Rows with
    a null id never match and are kept. Extra columns are ignored regardless of their names, and
    empty input returns an empty result.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        the group), ``kept`` (whether ``doc_id`` equals ``component_id``) and ``text_hash``.
    """
    sketches = save(_compute_sketches(docs, similarity, forest))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sketches = save(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("regions", "tails")),
        )
    )
    canonical_docs = distinct_sketches.where("copies > 1").select(
        "digest", col("doc_id").alias("original")
    )
    duplicate_edges = valid_sketches.join(
        with_join_hint(save(canonical_docs)), "digest"
    ).select("doc_id", "original")

    texts = docs.select(doc_id(), text_bytes().alias("text"))
    region_members = find_shared_regions(distinct_sketches)
    verified_edges = _confirm(
        find_candidate_pairs(region_members, forest), texts, similarity
    )
    components = connected_components(verified_edges.union(duplicate_edges))

    unresolved_docs = save(
        texts.join(
            with_join_hint(_find_docs_in_mixed_regions(region_members, components)),
            "doc_id",
        )
    )
    components = _merge_linked_components(components, unresolved_docs, similarity)

    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    labeled_sketches = with_component_id(sketches, components)
    return labeled_sketches.select(
        "doc_id", "n_shingles", "component_id", is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each :func:`find_near_duplicates` group."""
    return filter_kept_docs(docs, find_near_duplicates(docs, similarity, forest))


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, forest: ForestConfig
) -> DataFrame:
    hasher = ForestHasher(forest.n_trees(similarity.percent), forest.seed)

    def compute_sketch(text: bytes) -> tuple:
        hashes = similarity.hashes(text)
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), *hasher(hashes)

    schema = "n_shingles long, digest binary, regions array<long>, tails array<long>"
    sketches = docs.select(
        doc_id(), text_hash(), row_udf(compute_sketch, schema)(text_bytes()).alias("s")
    )
    return sketches.select("doc_id", "text_hash", "s.*")


def _merge_linked_components(
    components: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge the components that are connected by a similar pair of documents in ``texts``."""
    if texts.isEmpty():
        return components
    sketches = save(
        with_component_id(build_set_sketches(texts, similarity), components)
    )
    spanning_edges = find_spanning_edges(
        crossing_candidates(sketches, similarity.percent), sketches, similarity
    )
    return connected_components(components.union(spanning_edges))


def _confirm(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose texts are similar. Only candidate texts are shuffled."""
    pairs = save(candidates)
    if pairs.isEmpty():
        return pairs
    candidate_ids = save(pairs.select(explode(array("one", "other")).alias("doc_id")))
    candidate_texts = save(
        texts.join(with_join_hint(candidate_ids), "doc_id", "left_semi").distinct()
    )
    left_texts = candidate_texts.toDF("one", "ours")
    right_texts = candidate_texts.toDF("other", "theirs")
    text_pairs = pairs.join(left_texts, "one").join(right_texts, "other")
    is_similar = row_udf(similarity.links, "boolean")("ours", "theirs")
    return save(
        text_pairs.select("one", "other", is_similar.alias("linked"))
        .where("linked")
        .drop("linked")
    )


def _find_docs_in_mixed_regions(
    region_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the ids of documents in regions that contain more than one component."""
    labeled_members = with_component_id(region_members, components)
    is_mixed = F.min("component_id") < F.max("component_id")
    mixed_regions = save(
        labeled_members.groupBy("region").agg(is_mixed.alias("mixed")).where("mixed")
    )
    unresolved_members = labeled_members.join(
        with_join_hint(mixed_regions), "region", "left_semi"
    )
    return save(unresolved_members.select("doc_id").distinct())
