"""Cluster nearby lakes that mix and stratify on the same days."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from limnoflow.functions.geometry import (
    chord_km,
    distance,
    to_ecef,
    forward_neighbor_cells,
    grid_cell_id,
)
from limnoflow.operators.joins import join_lookup
from limnoflow.sizes import estimate_task_count
from limnoflow.sources.folders import materialize

_LAKES_PER_BLOCK = 256
_STORED_BYTES_PER_TASK = 1 << 20


def lake_groups(
    observations: DataFrame,
    sites: DataFrame,
    max_km: float = 50.0,
    min_days: int = 10,
    min_agreement: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Assign each observed lake a group ID (the group's minimum ``site_id``) and a link count.

    Two lakes are linked if they are within ``max_km``, share at least ``min_days`` observed days,
    and have the same mixed flag on at least ``min_agreement`` of those days. A group is a connected
    component of the resulting graph.

    Only lakes in the same or adjacent grid cells are compared, each pair once, and lakes with the
    same position and history are deduplicated into one node. Each task counts the links it finds
    and emits only enough edges to preserve connectivity, so the full edge list of a dense region
    is never materialized or shuffled.
    """
    position = to_ecef(col("latitude"), col("longitude"))
    eligible_position = when(col("n_days") >= min_days, position)
    site_histories = _build_history_bitsets(observations).join(sites, "site_id")
    lakes = materialize(
        site_histories.select("site_id", "history", eligible_position.alias("at"))
    )
    nodes = materialize(
        lakes.dropna(subset="at")
        .groupBy("at", "history")
        .agg(F.min("site_id").alias("node"), count("*").alias("n_lakes"))
    )
    n_shared, n_matching = _compare_histories(col("history"), col("other.history"))
    meets_agreement = (
        n_matching * min_agreement.denominator >= n_shared * min_agreement.numerator
    )
    local_components = materialize(
        _find_neighbour_pairs(nodes, chord_km(max_km))
        .where((n_shared >= min_days) & meets_agreement)
        .selectExpr("node", "n_lakes", "other.node AS to", "other.n_lakes AS n")
        .mapInArrow(_find_local_components, "node string, parent string, n_others long")
    )
    roots = connected_components(
        local_components.where("node != parent").select("node", "parent")
    )
    degrees = local_components.groupBy("node").agg(F.sum("n_others").alias("n_others"))
    n_duplicates, n_others = (
        coalesce(n, lit(0)) for n in (col("n_lakes") - 1, "n_others")
    )
    labelled_nodes = nodes.join(roots, "node", "left").join(degrees, "node", "left")
    assignments = materialize(
        lakes.join(labelled_nodes, ["at", "history"], "left").select(
            "site_id",
            coalesce("parent", "node", "site_id").alias("group_id"),
            (n_duplicates + n_others).alias("n_links"),
        )
    )
    group_sizes = assignments.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_lookup(assignments, group_sizes, ["group_id"]).select(
        "site_id", "group_id", "group_size", "n_links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``parent`` to point at the component's minimum node.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). The number of
    iterations is logarithmic in the longest path, and no step collects a node's adjacency list.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        grandparents = edges.groupBy(node.alias("parent")).agg(
            F.min(parent).alias("least")
        )
        large_star = materialize(
            edges.join(grandparents, "parent", "left")
            .select(node, coalesce(min_parent, parent).alias("parent"))
            .distinct()
        )
        child = when(parent == min_parent, node).otherwise(parent)
        edges = materialize(
            large_star.join(
                large_star.groupBy(node).agg(F.min(parent).alias("least")), "node"
            )
            .select(child.alias("node"), min_parent.alias("parent"))
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one parent and that no child is also a parent."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    is_violation = bool_or(col("role") == "node") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_violation.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def _build_history_bitsets(observations: DataFrame) -> DataFrame:
    """Encode each lake's observed and mixed days as bitsets, in blocks of 64 days."""
    day = unix_date("obs_date")
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(day, lit(64)))
    bitsets = struct(
        bit_or(bit).alias("seen"), bit_or(bit * col("mixed")).alias("mixed")
    )
    return (
        observations.groupBy("site_id", shiftright(day, 6).alias("block"))
        .agg(bitsets.alias("bits"))
        .groupBy("site_id")
        .agg(
            sort_array(collect_list(struct("block", "bits"))).alias("history"),
            F.sum(bit_count("bits.seen")).alias("n_days"),
        )
    )


def _find_neighbour_pairs(nodes: DataFrame, radius_km: float) -> DataFrame:
    """Return each pair of nodes within ``radius_km`` once, with the second in an ``other`` struct.

    Dense grid cells are salted into blocks to limit skew.
    """
    cell_size = lit(1.001 * radius_km)
    position = col("at")
    indexed_nodes = nodes.withColumn("cell", grid_cell_id(position, cell_size))
    n_blocks = ceil(count("*") / _LAKES_PER_BLOCK)
    cells = materialize(indexed_nodes.groupBy("cell").agg(n_blocks.alias("n")))
    candidates = nodes.select(
        posexplode(forward_neighbor_cells(position, cell_size)).alias("step", "cell"),
        struct("*").alias("other"),
    )
    replicated = candidates.join(cells, "cell").withColumn(
        "block", explode(sequence(lit(1), "n"))
    )
    salted = indexed_nodes.join(cells, "cell").withColumn(
        "block", pmod(xxhash64("node"), "n") + 1
    )
    n_tasks = estimate_task_count(nodes, _STORED_BYTES_PER_TASK)
    left, right = (
        side.repartition(n_tasks, "cell", "block") for side in (salted, replicated)
    )
    is_canonical_pair = (col("step") > 0) | (col("node") < col("other.node"))
    within_radius = distance(position, col("other.at")) <= radius_km
    return left.join(right, ["cell", "block"]).where(is_canonical_pair & within_radius)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch of edges, yield each node's component minimum and number of linked lakes."""
    for edges in batches:
        encoded = pa.concat_arrays([edges["node"], edges["to"]]).dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        src = sort_order.argsort()[encoded.indices.to_numpy()]
        dst = np.roll(src, len(edges))
        n_others = np.bincount(src, np.concatenate([edges["n"], edges["n_lakes"]]))
        labels = np.arange(len(sort_order))
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, labels[src], labels[dst])
            while (labels != labels[labels]).any():
                labels = labels[labels]
        node_ids = encoded.dictionary.take(sort_order)
        yield pa.record_batch(
            {
                "node": node_ids,
                "parent": node_ids.take(labels),
                "n_others": n_others.astype(np.int64),
            }
        )


def _compare_histories(left: Column, right: Column) -> tuple[Column, Column]:
    """Count the days observed in both histories, and those on which their mixed flags match."""

    def count_days(mask_fn: Callable[[Column, Column], Column]) -> Column:
        block_counts = map_zip_with(
            map_from_entries(left),
            map_from_entries(right),
            lambda _, x, y: coalesce(bit_count(mask_fn(x, y)), lit(0)),
        )
        return aggregate(map_values(block_counts), lit(0), lambda acc, n: acc + n)

    def shared_mask(x: Column, y: Column) -> Column:
        return x.seen.bitwiseAND(y.seen)

    def matching_mask(x: Column, y: Column) -> Column:
        return shared_mask(x, y).bitwiseAND(bitwise_not(x.mixed.bitwiseXOR(y.mixed)))

    return count_days(shared_mask), count_days(matching_mask)
