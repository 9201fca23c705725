"""Reshape temperature profiles into wide tables, a regular depth grid and depth summaries."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from limnoflow.functions.arrays import let
from limnoflow.functions.text import depth_column_name
from limnoflow.operators.ranking import with_ranks
from limnoflow.operators.readings import order_keys_site_first
from limnoflow.schemas import MEMBER_KEY, PROFILE_KEY, RUN_KEY


def order_by_time(df: DataFrame) -> DataFrame:
    """Sort profile rows so that each member's time series is contiguous and ascending."""
    return df.orderBy(*MEMBER_KEY, "datetime", "variable")


def pivot_profiles(profiles: DataFrame, depths: Iterable[float]) -> DataFrame:
    """Pivot to the wide format used by lake analysis tools, with one ``wtr_<depth>`` column per depth."""
    depth_cols = [
        _temperature_by_depth()[depth].alias(
            f"wtr_{np.format_float_positional(depth, trim='-')}"
        )
        for depth in sorted({depth + 0.0 for depth in depths})
    ]
    return order_by_time(profiles.select(*PROFILE_KEY, *depth_cols))


def pivot_labelled_profiles(profiles: DataFrame) -> DataFrame:
    """Pivot without a fixed depth list, aligning ``temperatures`` to each member's depth ``labels``."""
    grids = collect_set("levels.depth_m").over(
        Window.partitionBy(order_keys_site_first(MEMBER_KEY))
    )
    is_complete = size("depths") == size("grid")
    null_padded = let(
        _temperature_by_depth(),
        lambda lookup: transform("grid", lambda depth: lookup[depth]),
    )
    return (
        profiles.withColumn("grids", grids)
        .withColumn("grid", sort_array(array_distinct(flatten("grids"))))
        .select(
            *PROFILE_KEY,
            transform("grid", depth_column_name).alias("labels"),
            when(is_complete, col("temperatures"))
            .otherwise(null_padded)
            .alias("temperatures"),
        )
    )


def regrid(profiles: DataFrame) -> DataFrame:
    """Resample each profile to the whole metres within its depth range by linear interpolation."""
    top = col("top")
    depth = col("metre").cast("double")
    first_metre = ceil(top)
    last_metre = coalesce(ceil("bottom") - 1, floor(top))
    level, upper_temp = col("level"), col("upper")
    interpolated = upper_temp + (col("lower") - upper_temp) * (depth - top) / (
        col("bottom") - top
    )
    return (
        profiles.select("*", posexplode("depths").alias("level", "top"))
        .select(
            *PROFILE_KEY,
            top,
            get("depths", level + 1).alias("bottom"),
            get("temperatures", level).alias("upper"),
            get("temperatures", level + 1).alias("lower"),
        )
        .withColumn(
            "metre",
            explode(when(first_metre <= last_metre, sequence(first_metre, last_metre))),
        )
        .select(
            *PROFILE_KEY,
            depth.alias("depth_m"),
            when(depth == top, upper_temp).otherwise(interpolated).alias("temperature"),
            (depth != top).alias("interpolated"),
        )
    )


def summarize_depth_levels(profiles: DataFrame, *, few_depths: bool) -> DataFrame:
    """Count profiles per run, site and depth, numbering the depths from the surface down."""
    site_run_key = [*RUN_KEY, "site_id"]
    counts_df = (
        profiles.select(*site_run_key, explode("levels.depth_m").alias("depth_m"))
        .groupBy(*site_run_key, "depth_m")
        .agg(count("*").alias("n_profiles"))
    )
    return with_ranks(
        counts_df, site_run_key, ["depth_m"], small_groups=few_depths
    ).select(
        *site_run_key,
        "depth_m",
        (col("rank") + 1).cast("int").alias("level"),
        "n_profiles",
    )


def _temperature_by_depth() -> Column:
    return map_from_arrays("depths", "temperatures")
