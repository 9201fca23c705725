"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from limnoflow.llm.tables import with_join_hint, save
from limnoflow.llm.tasks import Batches, map_batches
from limnoflow.sizes import is_small


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest ID reachable from it.

    Nodes that are the smallest in their component are omitted. ``edge_list`` must have exactly two
    columns, the endpoints of each edge. In each iteration, a node's parent is its smallest
    neighbour. The edge to that parent is redirected to the grandparent, and the node's other edges
    are redirected to the parents of their endpoints (Liu and Tarjan 2019). This halves path lengths
    without increasing the edge count, and a high-degree node's edges are aggregated but never
    collected.

    Each iteration runs two Spark jobs. A graph small enough to broadcast is processed in one task.
    """
    edges = save(_orient_edges(edge_list, *edge_list.columns, lit(True)))
    if is_small(edges):
        return save(
            map_batches(
                edges.coalesce(1),
                _find_local_components,
                "doc_id long, component_id long",
            )
        )
    while not edges.where("moved").isEmpty():
        distinct_edges = edges.select("high", "low").distinct()
        parents = with_join_hint(save(edges.groupBy("high").agg(F.min("low"))))
        with_parents = distinct_edges.join(
            parents.toDF("high", "above_high"), "high"
        ).join(parents.toDF("low", "above_low"), "low", "left")
        is_parent_edge = col("low") == col("above_high")
        src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        dst = coalesce("above_low", "low")
        edges = save(
            _orient_edges(
                with_parents, src, dst, ~is_parent_edge | isnotnull("above_low")
            )
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component_id`` column. A document with no edges forms its own component."""
    joined = df.join(with_join_hint(components), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_local_components(batches: Batches) -> Batches:
    endpoints = [
        [batch[name].to_numpy() for name in ("high", "low")] for batch in batches
    ]
    ids, (high, low) = np.unique_inverse(
        np.hstack([np.empty((2, 0), np.int64), *endpoints])
    )
    parents = np.arange(len(ids))
    while len(high):
        np.minimum.at(parents, high, low)
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        root_edges = np.sort([parents[high], parents[low]], axis=0)
        low, high = root_edges[:, root_edges[0] != root_edges[1]]
    non_root = ids != ids[parents]
    yield pa.record_batch(
        {"doc_id": ids[non_root], "component_id": ids[parents[non_root]]}
    )


def _orient_edges(
    df: DataFrame, src: Column | str, dst: Column | str, changed: Column
) -> DataFrame:
    high = greatest(src, dst).alias("high")
    low = least(src, dst).alias("low")
    return df.select(high, low, changed.alias("moved")).where("high > low")
