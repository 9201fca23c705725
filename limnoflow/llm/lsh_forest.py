"""LSH forest over MinHash signatures (Bawa, Condie and Ganesan 2005).

Each tree sorts documents by its own label of twelve MinHash values, so similar documents share long
prefixes. A label is stored as two integers: the *region*, a bucket key hashed from the first four
values, and the *tail*, a sort key within the region that packs one byte of each of the other eight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftrightunsigned,
    stack,
    struct,
    when,
    xxhash64,
)

from limnoflow.llm.tables import with_join_hint, save
from limnoflow.llm.tasks import mix_hash64

_REGION_DEPTH = 4
_TAIL_DEPTH = 8
_SHINGLES_PER_BATCH = 512
_ROWS_PER_SLICE = 1024


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. Only ``miss_rate`` and ``seed`` can affect which matches are found.

    Attributes:
        miss_rate: Probability that a pair exactly at the similarity threshold shares no region in
            any tree (the false negative rate).
        leaf_size: Maximum documents per leaf. Regions are split until their nodes fit this limit.
        partners: Number of nearest candidates each document is initially compared with.
    """

    miss_rate: float = 5e-6
    leaf_size: int = 8
    partners: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.miss_rate < 1 or self.leaf_size < 2 or self.partners < 1:
            raise ValueError(f"not a usable forest: {self}")

    def n_trees(self, threshold_pct: int) -> int:
        """Return the number of trees needed to meet the miss rate at a Jaccard threshold (in %)."""
        tree_miss_rate = max(1 - (threshold_pct / 100) ** _REGION_DEPTH, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))


class ForestHasher:
    """Computes each tree's MinHash label for a set of shingle hashes."""

    def __init__(self, n_trees: int, seed: int) -> None:
        shape = (n_trees * (_REGION_DEPTH + _TAIL_DEPTH), 1)
        self._factors = (
            np.random.default_rng(seed).integers(0, 1 << 32, shape, np.uint32) | 1
        )
        self._trees = mix_hash64(np.arange(n_trees, dtype=np.uint64))

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the region and tail for each tree. Region keys are distinct across trees."""
        shingles = hashes.astype(np.uint32) | 1
        min_hashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = self._factors * shingles[start : start + _SHINGLES_PER_BATCH]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        signatures = mix_hash64(min_hashes.astype(np.uint64)).reshape(
            len(self._trees), -1
        )
        regions = self._trees
        for depth in range(_REGION_DEPTH):
            regions = mix_hash64(regions) + signatures[:, depth]
        tails = signatures[:, _REGION_DEPTH:].astype(np.uint8).view(np.int64).ravel()
        return regions.view(np.int64), tails


def find_shared_regions(hashed_df: DataFrame) -> DataFrame:
    """Return ``region``, ``tail``, ``doc_id`` and ``size`` for regions with multiple documents.

    ``hashed_df`` must have ``doc_id`` and the :class:`ForestHasher` arrays ``regions``, ``tails``.
    """
    labels_df = hashed_df.select(
        "doc_id", inline(arrays_zip("regions", "tails")).alias("region", "tail")
    )
    sizes_df = (
        labels_df.groupBy("region").agg(count("*").alias("size")).where("size > 1")
    )
    return save(labels_df.join(with_join_hint(save(sizes_df)), "region"))


def find_candidate_pairs(members_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Pair each document with the candidates that share the longest prefixes across all trees.

    Documents in regions larger than a leaf are also paired with the region's centre. Otherwise,
    small cliques of closer near-duplicates would stay disconnected from each other.

    Returns:
        Distinct (``one``, ``other``) pairs. Each document contributes at most ``config.partners``
        neighbours and one centre.
    """
    neighbors_df = _find_neighbor_pairs(members_df, config.leaf_size).withColumn(
        "is_centre", lit(False)
    )
    centers_df = _pair_with_region_centers(members_df, config.leaf_size).withColumn(
        "is_centre", lit(True)
    )
    candidates_df = (
        neighbors_df.union(centers_df).where("doc_id != partner").repartition("doc_id")
    )
    scores_df = candidates_df.groupBy("doc_id", "is_centre", "partner").sum("depth")
    window = Window.partitionBy("doc_id", "is_centre").orderBy(
        desc("sum(depth)"), "partner"
    )
    ranked_df = scores_df.withColumn("place", row_number().over(window))
    max_rank = when(col("is_centre"), 1).otherwise(config.partners)
    pair_cols = least("doc_id", "partner").alias("one"), greatest(
        "doc_id", "partner"
    ).alias("other")
    return ranked_df.where(col("place") <= max_rank).select(*pair_cols).distinct()


def _common_prefix_length(tail: Column, other_tail: Column) -> Column:
    """Return the common prefix length of two labels in one region, or null if either is null."""
    diff_bits = tail.bitwiseXOR(other_tail)
    prefix_matches = (
        shiftrightunsigned(diff_bits, 8 * byte) == 0 for byte in range(_TAIL_DEPTH)
    )
    return sum((flag.cast("int") for flag in prefix_matches), lit(_REGION_DEPTH))


def _find_neighbor_pairs(members_df: DataFrame, leaf_size: int) -> DataFrame:
    """Pair each document with its neighbours in sort order and all other documents in its leaf.

    A document's leaf is its shallowest ancestor node with at most ``leaf_size`` documents, so
    leaves are deeper where the tree is dense. Very large regions are salted into random slices
    that are sorted separately.
    """
    salt = pmod(xxhash64("region", "doc_id"), ceil(col("size") / _ROWS_PER_SLICE))
    window = Window.partitionBy("region", "slice").orderBy("tail", "doc_id")
    lead_cols = [
        lead(struct("doc_id", "tail"), k).over(window) for k in range(1, leaf_size)
    ]
    overflow_depth = _common_prefix_length(col("tail"), col("beyond"))
    max_overflow_depth = F.max(overflow_depth).over(window.rowsBetween(-leaf_size, 0))
    depth = _common_prefix_length(col("tail"), col("next.tail"))
    pairs_df = (
        members_df.withColumn("slice", salt)
        .withColumns(
            {"beyond": lead("tail", leaf_size).over(window), "all": array(*lead_cols)}
        )
        .withColumn("leaf_depth", coalesce(max_overflow_depth + 1, lit(_REGION_DEPTH)))
        .select(
            "doc_id", "tail", "leaf_depth", posexplode("all").alias("skipped", "next")
        )
        .where(
            isnotnull("next") & ((col("skipped") == 0) | (depth >= col("leaf_depth")))
        )
    )
    symmetric_pairs = stack(
        lit(2), "doc_id", "next.doc_id", depth, "next.doc_id", "doc_id", depth
    )
    return pairs_df.select(symmetric_pairs.alias("doc_id", "partner", "depth"))


def _pair_with_region_centers(members_df: DataFrame, leaf_size: int) -> DataFrame:
    """Pair each document in a region larger than ``leaf_size`` with that region's centre.

    The centre is the member whose oversized regions have the largest total size across all trees.
    Edited copies are closer to their original than to each other, so this picks the original.
    """
    oversized_df = members_df.where(col("size") > leaf_size)
    total_region_size = F.sum("size").over(Window.partitionBy("doc_id"))
    center_id = F.max(struct("company", "doc_id"))["doc_id"].alias("partner")
    centers_df = save(
        oversized_df.withColumn("company", total_region_size)
        .groupBy("region")
        .agg(center_id)
    )
    return oversized_df.join(with_join_hint(centers_df), "region").select(
        "doc_id", "partner", lit(_REGION_DEPTH)
    )
