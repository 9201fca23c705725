"""Metrics for the strength and depth of water column stratification.

Functions take forecast or observed profiles as rows with a ``site_id`` and the arrays ``depths``
and ``temperatures``. ``keys`` lists the columns that uniquely identify a profile.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from limnoflow.functions.arrays import interpolate, let
from limnoflow.functions.formulas import Formulas, with_formulas
from limnoflow.functions.physics import (
    GRAVITY,
    HEAT_CAPACITY,
    metalimnion,
    thermocline_depth,
    thermocline_depths,
    water_density,
)
from limnoflow.operators.basins import Basins, Moments, slice_index_above
from limnoflow.schemas import PROFILE_KEY
from limnoflow.settings import Physics

_ROUNDING_TOLERANCE = 1e-9
_MIN_LAYER_AREA = 1e-6

Quantity = Callable[[Column], Column]


def with_thermocline(profiles: DataFrame, physics: Physics = Physics()) -> DataFrame:
    """Add ``thermocline_m`` to each profile."""
    return profiles.withColumn("thermocline_m", _thermocline(physics))


def compute_stability(
    profiles: DataFrame,
    basins: Basins,
    keys: Sequence[str] = PROFILE_KEY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute Schmidt ``stability`` in J/m2 (Idso, 1973), passing through the ``keep`` columns.

    Stability is the work needed to mix the lake per unit surface area: the sum of each slice's
    weight times its depth below the centre of volume. It is negative when denser water lies on
    top, and null if the profile has no readings or no valid depth-area curve.
    """
    breakpoints_df = _explode_breakpoints(
        basins.attach(profiles), basins, water_density
    )
    return breakpoints_df.groupBy(*keys).agg(
        _stability_aggregate(basins.step).alias("stability"),
        *[F.max(name).alias(name) for name in keep],
    )


def compute_profile_metrics(
    profiles: DataFrame,
    basins: Basins,
    physics: Physics = Physics(),
    keys: Sequence[str] = PROFILE_KEY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute ``stability`` and ``thermocline_m`` for each profile in a single pass."""
    return compute_stability(
        with_thermocline(profiles, physics), basins, keys, ["thermocline_m", *keep]
    )


def compute_layer_temperatures(
    profiles: DataFrame,
    basins: Basins,
    physics: Physics = Physics(),
    keys: Sequence[str] = PROFILE_KEY,
) -> DataFrame:
    """Compute volume-weighted temperatures above and below the thermocline, for profiles with one."""
    df = basins.attach(with_thermocline(profiles, physics))
    df = df.withColumn("boundary", col("thermocline_m") + _ROUNDING_TOLERANCE)
    df = _explode_breakpoints(
        basins.with_moments_below(df, "boundary", "lower"), basins, _identity
    )
    lake, lower, below = (
        Moments.named(prefix) for prefix in ("lake", "lower", "below")
    )

    lake_term = _weighted_contribution(below.area, below.first)
    is_lower = col("depth") > col("boundary")
    lower_term = when(is_lower, lake_term).otherwise(
        _weighted_contribution(lower.area, lower.first)
    )
    totals_df = df.groupBy(*keys).agg(
        F.max(when(col("surface_area").isNotNull(), col("thermocline_m"))).alias(
            "split"
        ),
        F.max(get("temperatures", 0)).alias("top"),
        F.max(lake.area - lower.area).alias("upper_area"),
        F.max(lower.area).alias("lower_area"),
        F.sum(lake_term - lower_term).alias("upper_excess"),
        F.sum(lower_term).alias("lower_excess"),
    )

    def layer_mean(layer: str) -> Column:
        area = col(f"{layer}_area")
        excess = col(f"{layer}_excess")
        return when(area >= _MIN_LAYER_AREA, col("top") + excess / area)

    return totals_df.where(col("split").isNotNull()).select(
        *keys,
        col("split").alias("thermocline_m"),
        layer_mean("upper").alias("upper_temp"),
        layer_mean("lower").alias("lower_temp"),
        (col("upper_area") / (col("upper_area") + col("lower_area"))).alias(
            "upper_share"
        ),
    )


def heat_content(
    profiles: DataFrame, basins: Basins, keys: Sequence[str] = PROFILE_KEY
) -> DataFrame:
    """Compute each profile's volume-weighted mean temperature and heat content above 0 C in MJ/m2.

    Each slice extends half a step above and below its depth, so the parts of the first and last
    slices that fall above the surface or below the lake bed are subtracted.
    """
    lake = Moments.named("lake")
    below = Moments.named("below")
    surface_area = col("surface_area")
    last_depth, last_area, remaining_depth = basins.last_slice()
    below_bed_area = last_area * (0.5 - remaining_depth / basins.step)
    edge_corrections = [(lit(0.0), surface_area / 2), (last_depth, below_bed_area)]
    profile_cols = col("depths"), col("temperatures")
    heat_correction = sum(
        area * interpolate(*profile_cols, depth) for depth, area in edge_corrections
    )
    corrected_df = basins.attach(profiles).withColumns(
        {
            "water_area": lake.area - sum(area for _, area in edge_corrections),
            "base": get("temperatures", 0) * lake.area - heat_correction,
        }
    )
    weighted_temp_sum = F.max("base") + F.sum(
        _weighted_contribution(below.area, below.first)
    )
    return (
        _explode_breakpoints(corrected_df, basins, _identity)
        .groupBy(*keys)
        .agg(
            try_divide(weighted_temp_sum, F.max("water_area")).alias("mean_temp"),
            (
                weighted_temp_sum * (HEAT_CAPACITY * basins.step) / F.max(surface_area)
            ).alias("heat_mj_m2"),
        )
    )


def metalimnion_bounds(
    profiles: DataFrame, physics: Physics = Physics(), keys: Sequence[str] = PROFILE_KEY
) -> DataFrame:
    """Compute the top and bottom depths of the metalimnion, dropping profiles without one."""
    bounds = metalimnion(col("depths"), col("temperatures"), physics)
    return profiles.select(*keys, inline(array(bounds))).dropna(subset="top_m")


def compute_buoyancy_frequency(
    profiles: DataFrame,
    keys: Sequence[str] = PROFILE_KEY,
    inversion_threshold: float = 0.01,
) -> DataFrame:
    """Compute each profile's maximum squared buoyancy frequency in 1/s2, and its depth.

    ``n_inversions`` counts the layers that are denser on top by more than ``inversion_threshold``
    kg/m3.
    """
    depths = col("depths")

    def summarize_layers(density: Column) -> Column:
        def layer_n2(lower_depth: Column, i: Column) -> Column:
            step = density[i + 1] - density[i]
            return (
                try_divide(lit(GRAVITY), density[i]) * step / (lower_depth - depths[i])
            )

        inversions = F.filter(
            density, lambda upper, i: upper - get(density, i + 1) > inversion_threshold
        )
        return struct(
            transform(F.slice(depths, 2, size(depths)), layer_n2).alias("n2"),
            size(inversions).alias("n_inversions"),
        )

    peak_position = array_position("layers.n2", array_max("layers.n2")).cast("int")
    layers = let(transform("temperatures", water_density), summarize_layers)
    return profiles.withColumn("layers", layers).select(
        *keys,
        size("layers.n2").alias("n_layers"),
        array_max("layers.n2").alias("max_n2"),
        ((get(depths, peak_position - 1) + get(depths, peak_position)) / 2).alias(
            "depth_m"
        ),
        "layers.n_inversions",
    )


def compute_thermocline_sensitivity(
    profiles: DataFrame,
    min_gradients: Sequence[float] = (0.05, 0.1, 0.2, 0.5),
    physics: Physics = Physics(),
) -> DataFrame:
    """Compute the mean thermocline depth per model and site for each minimum gradient."""
    depths_by_gradient = thermocline_depths(
        col("depths"), col("temperatures"), lit(list(min_gradients)), physics
    )
    return (
        profiles.select("model_id", "site_id", inline(depths_by_gradient))
        .groupBy("model_id", "site_id", "min_gradient")
        .agg(
            count("*").alias("n_profiles"),
            avg("seasonal_m").alias("mean_depth"),
            count_if(col("seasonal_m") > col("primary_m")).alias("n_seasonal"),
            avg("primary_m").alias("mean_primary_depth"),
        )
    )


def compute_stability_change(
    profiles: DataFrame, old: Basins, new: Basins
) -> DataFrame:
    """Summarize the change in stability per site when ``new`` depth-area curves replace ``old``."""
    is_new = col("is_new")
    stability = col("stability")
    change = col("new") - col("old")
    return (
        compute_stability(profiles, old.beside(new, "is_new"), [*PROFILE_KEY, "is_new"])
        .groupBy(*PROFILE_KEY)
        .agg(
            F.max(when(~is_new, stability)).alias("old"),
            F.max(when(is_new, stability)).alias("new"),
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("n_profiles"),
            count_if(col("old").isNull() & col("new").isNotNull()).alias("n_gained"),
            avg(change).alias("mean_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )


@cache
def _thermocline(physics: Physics) -> Column:
    return thermocline_depth(col("depths"), col("temperatures"), physics)


@cache
def _stability_aggregate(step: float) -> Column:
    """Return an aggregate that computes stability from the breakpoints of a density profile."""
    below = Moments.named("below")
    lake = Moments.named("lake")
    centroid = try_divide(lake.first, lake.area)
    moment = _weighted_contribution(
        below.first - centroid * below.area, below.second - centroid * below.first
    )
    stability = F.sum(moment * (GRAVITY * step) / col("surface_area"))
    return when(F.abs(stability) < _ROUNDING_TOLERANCE, 0.0).otherwise(stability)


def _identity(temperature: Column) -> Column:
    return temperature


def _explode_breakpoints(
    df: DataFrame, basins: Basins, quantity: Quantity
) -> DataFrame:
    """Explode to one row per reading, with its contribution to ``quantity`` below its ``depth``.

    A piecewise linear profile equals its top value plus ``jump + bend * (x - depth)`` for each
    reading above depth ``x``, where ``bend`` is the change in slope at the reading. A layer thinner
    than a slice can be too steep to sum accurately. Since it contains at most one slice, it is
    modelled as two jumps instead: one at its top to that slice's value, and the remainder at its
    bottom. Each row includes the ``below`` moments at its depth. A profile with no readings yields
    a single row with a null ``depth``.
    """
    exploded_df = df.select("*", posexplode_outer("depths").alias("level", "depth"))
    exploded_df = with_formulas(
        exploded_df, _breakpoint_formulas(quantity, basins.step)
    )
    return basins.with_moments_below(exploded_df, "depth", "below")


@cache
def _breakpoint_formulas(quantity: Quantity, step: float) -> Formulas:
    level, zero = col("level"), lit(0.0)
    prev_depth = get("depths", level - 1)
    depth = col("depth")
    next_depth = get("depths", level + 1)
    delta_above = col("value") - col("value_above")
    delta_below = col("value_below") - col("value")

    def slope(delta: Column, top: Column, bottom: Column) -> Column:
        return when(bottom - top >= step, delta / (bottom - top)).otherwise(zero)

    def slice_fraction(top: Column, bottom: Column) -> Column:
        slice_depth = least((slice_index_above(top, step) + 1.0) * step, bottom)
        return when(bottom - top < step, (slice_depth - top) / (bottom - top))

    jumps = delta_above * (
        1.0 - slice_fraction(prev_depth, depth)
    ), delta_below * slice_fraction(depth, next_depth)
    offsets = {"value_above": -1, "value": 0, "value_below": 1}
    return (
        {name: quantity(get("temperatures", level + i)) for name, i in offsets.items()},
        {
            "bend": slope(delta_below, depth, next_depth)
            - slope(delta_above, prev_depth, depth),
            "jump": coalesce(jumps[0], zero) + coalesce(jumps[1], zero),
        },
    )


def _weighted_contribution(weight: Column, weighted_depth: Column) -> Column:
    """Return a reading's term in a weighted sum, given the sums of ``w`` and ``x * w`` below it."""
    return col("jump") * weight + col("bend") * (weighted_depth - col("depth") * weight)
