"""Prefix-filter similarity join that finds edges between components, skipping pairs within one.

When all sets are sorted in the same global order, two similar sets share a shingle within roughly
their first fifth (Xiao et al. 2008). Sorting rare shingles first keeps almost all boilerplate out
of the prefix, so most documents have few candidates. Pages generated from one template have no rare
shingles, so nearly all of their pairs are candidates. Such a cluster (the ``crowd`` column) is
hash-partitioned into blocks, and a task processes a *tile*: a single block or a pair of blocks. It
first compares the small parity bitmaps. Only documents with a candidate match then have their text
shuffled, once per tile, and two texts are compared only while they are in different components.

All bounds are exact: the filters allow some false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from limnoflow.llm.parity import build_parity_bitmap, find_candidate_matches
from limnoflow.llm.shingles import SimilarityConfig
from limnoflow.llm.tables import with_join_hint, save
from limnoflow.llm.tasks import WorkerSingleton, map_rows, row_udf

_NUM_COUNTERS = 1 << 20
# Target number of shingles per block, which also bounds the block's bitmap size in bytes.
_BLOCK_LOAD = 1 << 22
_MIN_LOAD = 1 << 11
# Approximate number of bitmap comparisons that cost as much as one joined row.
_COMPARISONS_PER_ROW = 64
_TILE_KEY = ["crowd", "low", "high"]
_TILE_ASSIGNMENT_SCHEMA = "crowd long, low long, high long, block long, doc_id long"
_SKETCH_COLUMNS = ["doc_id", "component_id", "size", "parity"]


def build_set_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct ``doc_id`` and binary ``text`` with its ``size``, ``prefix`` and ``parity``."""
    frequencies = _compute_shingle_frequencies(docs, similarity)
    shared_frequencies = WorkerSingleton(docs.sparkSession, lambda: frequencies)
    sketch_udf = row_udf(
        lambda text: _build_sketch(
            similarity.hashes(text), shared_frequencies.get(), similarity.percent
        ),
        "size long, prefix array<long>, parity binary",
    )
    return (
        docs.withColumn("set", sketch_udf("text"))
        .select("doc_id", "text", "set.*")
        .distinct()
    )


def crossing_candidates(sketches: DataFrame, percent: int) -> DataFrame:
    """Assign documents to tiles so that every similar cross-component pair shares a tile.

    Args:
        sketches: Materialized output of :func:`build_set_sketches`, with ``component_id`` added.

    Returns:
        The tile key (``crowd`` and the ``low`` and ``high`` blocks), with the ``block`` and
        ``doc_id`` of each document that has a candidate match in that tile.
    """
    entries = _get_candidate_prefix_entries(sketches, percent)
    entries = entries.drop("crowd").join(
        with_join_hint(_cluster_shingles(entries)), "shingle"
    )
    load = greatest(F.max("size"), lit(_MIN_LOAD)).alias("load")
    members = save(
        entries.groupBy("crowd", "component_id", "doc_id").agg(
            load, F.sum("rivals").alias("met")
        )
    )
    cluster_stats = with_join_hint(save(_summarize_clusters(members)))
    dense_members = members.join(cluster_stats, "crowd").where("dense")
    sparse_entries = entries.join(
        cluster_stats.where("NOT dense"), "crowd", "left_semi"
    )
    assignments = _assign_block_tiles(dense_members).union(
        _assign_pair_tiles(sparse_entries, percent)
    )
    return _map_tiles(
        assignments,
        sketches.select(_SKETCH_COLUMNS),
        partial(_filter_tile_candidates, percent),
        _TILE_ASSIGNMENT_SCHEMA,
    )


def find_spanning_edges(
    candidates: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges (``one``, ``other``) forming a spanning forest of each tile's components.

    Each tile produces fewer edges than it has components.
    """
    texts = sketches.select(*_SKETCH_COLUMNS, "text")
    return _map_tiles(
        candidates,
        texts,
        partial(_find_tile_spanning_edges, similarity),
        "one long, other long",
    )


def _suffices(overlap: Column, total_size: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= total_size * percent


def _get_candidate_prefix_entries(sketches: DataFrame, percent: int) -> DataFrame:
    """Return prefix entries that could be the first shared shingle of a similar cross-component pair."""
    entries = sketches.select(
        "doc_id",
        "component_id",
        "size",
        posexplode("prefix").alias("position", "shingle"),
    ).withColumn("rest", col("size") - col("position"))
    # A set can be the smaller of a pair first matching at this shingle only if enough shingles remain.
    size_if_smaller = when(
        _suffices(col("rest"), 2 * col("size"), percent), col("size")
    )
    shared_shingles = (
        entries.groupBy("shingle", "component_id")
        .agg(count("*").alias("n"), F.min(size_if_smaller).alias("smallest"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n_components"),
            F.min("smallest").alias("smallest"),
            F.max(struct("n", "component_id"))["component_id"].alias("majority"),
            F.min(xxhash64("component_id")).alias("crowd"),
        )
        .where("n_components > 1 AND smallest IS NOT NULL")
    )
    candidate_entries = entries.join(
        with_join_hint(save(shared_shingles)), "shingle"
    ).where(_suffices(col("rest"), col("size") + col("smallest"), percent))
    return save(candidate_entries.drop("position", "n_components", "smallest"))


def _cluster_shingles(entries: DataFrame) -> DataFrame:
    """Give each shingle the minimum cluster label within two hops, and count its ``rivals``.

    ``rivals`` is the number of the shingle's entries outside its majority component. Densely
    connected documents get the same label, while long chains are split. No pair is lost in either
    case, because every document that contains a shingle joins that shingle's cluster.
    """
    min_label = F.min("crowd").alias("crowd")
    component_labels = save(entries.groupBy("component_id").agg(min_label))
    return save(
        entries.drop("crowd")
        .join(with_join_hint(component_labels), "component_id")
        .groupBy("shingle")
        .agg(min_label, expr("count_if(component_id != majority) AS rivals"))
        .where("rivals > 0")
    )


def _summarize_clusters(members: DataFrame) -> DataFrame:
    """Return each cluster's ``largest`` component, block counts and whether tiling is cheaper than a join.

    Every cross-component pair has a document outside the largest component. That component, which
    may be most of the corpus, therefore gets its own blocks, which are never compared to each other.
    """
    largest = F.max(struct("n", "component_id", "load"))
    comparisons = F.sum("n").cast("double") * (F.sum("n") - largest["n"])
    return (
        members.groupBy("crowd", "component_id")
        .agg(
            count("*").alias("n"),
            F.sum("load").alias("load"),
            F.sum("met").alias("met"),
        )
        .groupBy("crowd")
        .agg(
            largest["component_id"].alias("largest"),
            ceil((F.sum("load") - largest["load"]) / _BLOCK_LOAD).alias("outer"),
            ceil(largest["load"] / _BLOCK_LOAD).alias("inner"),
            (comparisons <= _COMPARISONS_PER_ROW * F.sum("met")).alias("dense"),
        )
    )


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to one tile for every block in its cluster that it must be compared with."""
    n_outer = col("outer")
    n_inner = col("inner")
    doc_hash = xxhash64("doc_id")
    is_inner = col("component_id") == col("largest")
    block = when(is_inner, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.withColumn("block", block)
        .withColumn("facing", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(*_TILE_KEY, "block", "doc_id")
    )


def _assign_pair_tiles(entries: DataFrame, percent: int) -> DataFrame:
    """Assign each candidate pair in a sparse cluster to its own tile."""
    minority_entries = entries.where("component_id != majority").alias("a")
    matched_entries = minority_entries.join(entries.alias("b"), "shingle").where(
        (col("a.component_id") != col("b.component_id"))
        & _suffices(least("a.rest", "b.rest"), col("a.size") + col("b.size"), percent)
    )
    pairs = matched_entries.selectExpr(
        "sort_array(array(a.doc_id, b.doc_id)) AS ends"
    ).distinct()
    return pairs.selectExpr(
        "xxhash64(ends)", "-1 low", "-1 high", "-1 block", "explode(ends)"
    )


def _map_tiles(
    assignments: DataFrame,
    sketches: DataFrame,
    tile_fn: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``tile_fn`` per tile with the tile key, the block column and each column of ``sketches``."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile, tile_rows in groupby(rows, lambda row: row[: len(_TILE_KEY)]):
            yield from tile_fn(
                tile, *zip(*(row[len(_TILE_KEY) :] for row in tile_rows))
            )

    tiled_sketches = assignments.join(sketches, "doc_id").select(
        *_TILE_KEY, "block", *sketches.columns
    )
    return map_rows(
        tiled_sketches.repartition(*_TILE_KEY).sortWithinPartitions(_TILE_KEY),
        process_partition,
        schema,
    )


def _filter_tile_candidates(
    percent: int, tile: tuple, *columns: tuple
) -> Iterable[tuple]:
    blocks, ids, components, sizes = map(np.array, columns[:-1])
    is_candidate = np.zeros(len(ids), bool)
    for probe, candidates in find_candidate_matches(
        sizes, columns[-1], blocks, percent
    ):
        if len(candidates := candidates[components[candidates] != components[probe]]):
            is_candidate[probe] = is_candidate[candidates] = True
    return {
        (*tile, *assignment)
        for assignment in zip(blocks[is_candidate].tolist(), ids[is_candidate].tolist())
    }


def _find_tile_spanning_edges(
    similarity: SimilarityConfig, _tile: tuple, *columns: tuple
) -> Iterator[tuple]:
    (blocks, ids, components, sizes), (bitmaps, texts) = (
        map(np.array, columns[:-2]),
        columns[-2:],
    )
    get_hashes = cache(lambda index: similarity.hashes(texts[index]))
    for probe, candidates in find_candidate_matches(
        sizes, bitmaps, blocks, similarity.percent
    ):
        for candidate in candidates[components[candidates] != components[probe]]:
            if (
                components[candidate] != components[probe]
                and similarity.hashes_link(get_hashes(probe), get_hashes(candidate))
                and similarity.links(texts[probe], texts[candidate])
            ):
                components[components == components[candidate]] = components[probe]
                yield ids[probe], ids[candidate]


def _compute_shingle_frequencies(
    docs: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Estimate each shingle's document frequency using a fixed number of hashed counters."""
    count_partition = partial(_count_shingles, similarity)
    totals = (
        map_rows(
            docs.select("text"), count_partition, "counter array<long>, n array<long>"
        )
        .select(inline(arrays_zip("counter", "n")))
        .groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    frequencies = np.zeros(_NUM_COUNTERS, np.float32)
    frequencies[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _count_shingles(
    similarity: SimilarityConfig, rows: Iterator[tuple[bytes]]
) -> Iterator[tuple]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for (text,) in rows:
        counts[similarity.hashes(text) % _NUM_COUNTERS] += 1
    nonzero_indices = np.flatnonzero(counts)
    yield nonzero_indices, counts[nonzero_indices]


def _build_sketch(hashes: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple:
    """Return a set's size, prefix (its rarest shingles) and parity bitmap."""
    rarest_first = hashes[
        frequencies[hashes % _NUM_COUNTERS].argsort(kind="stable")
    ].view(np.int64)
    max_mismatches = len(hashes) * (100 - percent) // 100
    return len(hashes), rarest_first[: max_mismatches + 1], build_parity_bitmap(hashes)
