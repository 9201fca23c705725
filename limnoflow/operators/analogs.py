"""Nearest-neighbour search for days at other lakes that resemble each lake's latest day."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    element_at,
    explode,
    lit,
)

from limnoflow.functions.arrays import array_sum
from limnoflow.functions.geometry import distance, grid_cell_id, nearest_cells
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.observations import (
    PLAUSIBLE_TEMPERATURE_RANGE,
    value_at_day_offset,
)
from limnoflow.schemas import SITE_DAY_KEY
from limnoflow.sources.folders import materialize

_ANALOG_KEY = ["analog_site", "analog_date"]


def find_analog_days(
    observations: DataFrame, k: int = 5, horizon: int = 3, min_cell_size: float = 1e-4
) -> DataFrame:
    """Return the ``k`` nearest days at other lakes, with outcomes, for each lake's latest day.

    Each day is a 3D point of top, mean and bottom temperature. The search is exact and uses a
    multi-resolution grid whose cell size doubles from ``min_cell_size`` degrees. A first pass
    samples a few days per cell to bound each lake's search radius. A second pass scans all cells
    within that radius, using a finer grid where the data is denser. Days with identical
    coordinates are pruned to a few representatives.
    """
    temperatures = col("temperatures")
    mean = array_sum(temperatures) / F.size(temperatures)
    days = materialize(
        observations.select(
            *SITE_DAY_KEY,
            array(temperatures[0], mean, element_at(temperatures, -1)).alias("point"),
            value_at_day_offset(col("mixed"), horizon).alias("mixed_later"),
            F.max("obs_date").over(Window.partitionBy("site_id")).alias("latest"),
        )
    )
    latest_days = days.where(col("obs_date") == col("latest")).select(
        *SITE_DAY_KEY, "point"
    )
    candidates = days.dropna(subset="mixed_later").select(
        col("site_id").alias("analog_site"),
        col("obs_date").alias("analog_date"),
        col("point").alias("analog_point"),
        "mixed_later",
    )

    min_temp, max_temp = PLAUSIBLE_TEMPERATURE_RANGE
    n_levels = math.ceil(math.log2(2 * (max_temp - min_temp) / min_cell_size)) + 1
    cell_sizes = lit([min_cell_size * 2**level for level in range(n_levels)])
    cell_size = col("size")
    grid_index = (
        materialize(_prune_candidates(candidates, "analog_point", k))
        .withColumn("size", explode(cell_sizes))
        .withColumn("cell", grid_cell_id(col("analog_point"), cell_size))
        .drop("size")
    )

    probe_cells = materialize(
        _explode_search_cells(latest_days.withColumn("size", explode(cell_sizes)))
    )
    probed_candidates = join_lookup(
        grid_index, probe_cells.select("cell").distinct(), ["cell"], "left_semi"
    )
    sampled_pairs = probe_cells.join(
        _prune_candidates(probed_candidates, "cell", k), "cell"
    )
    search_radii = (
        _select_nearest(_compute_distances(sampled_pairs).distinct(), k)
        .groupBy(*SITE_DAY_KEY, "point")
        .agg(F.max("distance").alias("reach"))
    )
    covering_sizes = F.filter(cell_sizes, lambda size: size > 2 * col("reach"))
    queries = search_radii.withColumn(
        "size", coalesce(array_min(covering_sizes), array_max(cell_sizes))
    )
    pairs = _compute_distances(
        join_lookup(grid_index, materialize(_explode_search_cells(queries)), ["cell"])
    )
    return _select_nearest(pairs.where(col("distance") <= col("reach")), k).select(
        "site_id", "position", "obs_date", *_ANALOG_KEY, "distance", "mixed_later"
    )


def _prune_candidates(candidates: DataFrame, group_col: str, k: int) -> DataFrame:
    """Keep enough days per group that ``k`` remain, if available, after excluding any one lake."""
    per_lake = _top_n_per_group(
        candidates, [group_col, "analog_site"], ["analog_date"], k
    )
    return _top_n_per_group(
        per_lake, [group_col], ["position", "analog_site"], 2 * k
    ).drop("position")


def _explode_search_cells(queries: DataFrame) -> DataFrame:
    cells = nearest_cells(col("point"), col("size"))
    return queries.withColumn("cell", explode(cells)).drop("size")


def _compute_distances(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(col("analog_site") != col("site_id"))
        .withColumn("distance", distance(col("point"), col("analog_point")))
        .drop("cell", "analog_point")
    )


def _select_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return _top_n_per_group(pairs, ["site_id"], ["distance", *_ANALOG_KEY], k)


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).where(col("position") <= n)
