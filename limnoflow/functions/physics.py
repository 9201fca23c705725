"""Freshwater density, thermocline and metalimnion calculations for a single profile.

A profile is two equal-length arrays with no nulls: strictly ascending depths in metres, and the
corresponding temperatures in degrees Celsius. Layer ``i`` lies between readings ``i`` and
``i + 1``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from limnoflow.functions.arrays import index_of_max, let
from limnoflow.settings import Physics

GRAVITY = 9.81  # m/s2
HEAT_CAPACITY = 4.186  # Volumetric heat capacity of water, MJ/(m3 K)


def water_density(temperature: Column) -> Column:
    """Return freshwater density in kg/m3, following Martin and McCutcheon (1999)."""
    delta_t = temperature - 3.9863
    expansion = try_divide(
        (temperature + 288.9414) * (delta_t * delta_t),
        508929.2 * (temperature + 68.12963),
    )
    return 1000.0 * (1.0 - expansion)


def is_mixed(density_diff: Column, cutoff: Column | float) -> Column:
    """Return 1 if top and bottom density differ by strictly less than ``cutoff``, else 0."""
    return (F.abs(density_diff) < cutoff).cast("int")


def thermocline_depth(
    depths: Column, temperatures: Column, physics: Physics = Physics()
) -> Column:
    """Return the thermocline depth in metres, following Read et al. (2011).

    The primary thermocline lies in the layer with the steepest density gradient. The seasonal
    thermocline lies in the deepest layer whose gradient is a strong local peak, if that is deeper.
    Returns null for a profile with fewer than three readings or a narrow temperature range.
    """

    def compute_depth(z: Column, gradients: Column) -> Column:
        layer_idx = index_of_max(gradients)
        if physics.seasonal:
            peaks = _find_peak_layers(gradients, lit(physics.min_gradient), physics)
            layer_idx = greatest(layer_idx, array_max(peaks))
        return _interpolate_layer_depth(z, gradients, layer_idx)

    return _when_stratified(depths, temperatures, physics, compute_depth)


def thermocline_depths(
    depths: Column,
    temperatures: Column,
    min_gradients: Column,
    physics: Physics = Physics(),
) -> Column:
    """Return an array of primary and seasonal thermocline depths for each of ``min_gradients``."""

    def find_candidates(z: Column, gradients: Column) -> Column:
        peaks = array_compact(
            _find_peak_layers(gradients, array_min(min_gradients), physics)
        )
        return transform(
            concat(array(index_of_max(gradients)), peaks),
            lambda layer_idx: struct(
                _interpolate_layer_depth(z, gradients, layer_idx).alias("depth"),
                gradients[layer_idx].alias("gradient"),
            ),
        )

    def build_variant(candidates: Column, min_gradient: Column) -> Column:
        above_threshold = F.filter(
            candidates, lambda candidate: candidate.gradient > min_gradient
        )
        return struct(
            min_gradient.alias("min_gradient"),
            candidates[0].depth.alias("primary_m"),
            greatest(candidates[0].depth, array_max(above_threshold.depth)).alias(
                "seasonal_m"
            ),
        )

    def build_variants(candidates: Column) -> Column:
        return when(
            candidates.isNotNull(),
            transform(min_gradients, lambda g: build_variant(candidates, g)),
        )

    return let(
        _when_stratified(depths, temperatures, physics, find_candidates), build_variants
    )


def metalimnion(
    depths: Column, temperatures: Column, physics: Physics = Physics()
) -> Column:
    """Return ``top_m`` and ``bottom_m`` of the contiguous steep layers around the steepest one.

    A layer is steep if its gradient exceeds ``physics.min_gradient``. Returns null for a profile
    with no thermocline or no steep layer.
    """

    def compute_bounds(z: Column, gradients: Column, steepest_idx: Column) -> Column:
        def find_low_gradient_layers(
            index_filter: Callable[[Column], Column],
        ) -> Column:
            return transform(
                gradients,
                lambda g, i: when((g <= physics.min_gradient) & index_filter(i), i),
            )

        top_idx = coalesce(
            array_max(find_low_gradient_layers(lambda i: i < steepest_idx)) + 1, lit(0)
        )
        bottom_idx = coalesce(
            array_min(find_low_gradient_layers(lambda i: i > steepest_idx)),
            size(gradients),
        )
        return when(
            gradients[steepest_idx] > physics.min_gradient,
            struct(z[top_idx].alias("top_m"), z[bottom_idx].alias("bottom_m")),
        )

    def find_metalimnion(z: Column, gradients: Column) -> Column:
        return let(
            index_of_max(gradients),
            lambda steepest_idx: compute_bounds(z, gradients, steepest_idx),
        )

    return _when_stratified(depths, temperatures, physics, find_metalimnion)


def _when_stratified(
    depths: Column,
    temperatures: Column,
    physics: Physics,
    body: Callable[[Column, Column], Column],
) -> Column:
    """Return ``body(depths, gradients)`` if the profile can have a thermocline, else null."""

    def compute_gradients(z: Column, density: Column) -> Column:
        return transform(
            F.slice(z, 2, size(z)),
            lambda next_depth, i: (density[i + 1] - density[i]) / (next_depth - z[i]),
        )

    densities = transform(temperatures, water_density)
    temperature_range = array_max(temperatures) - array_min(temperatures)
    return when(
        (size(depths) >= 3) & (temperature_range >= physics.min_temperature_range),
        let(
            depths,
            lambda z: let(
                let(densities, lambda rho: compute_gradients(z, rho)),
                lambda g: body(z, g),
            ),
        ),
    )


def _find_peak_layers(
    gradients: Column, min_gradient: Column, physics: Physics
) -> Column:
    """Map each layer to its index if its gradient is a strong local peak, otherwise to null."""

    def find_peaks(threshold: Column) -> Column:
        def index_if_peak(gradient: Column, i: Column) -> Column:
            above = get(gradients, i - 1)
            below = get(gradients, i + 1)
            return when(
                (gradient > threshold) & (gradient > above) & (gradient >= below), i
            )

        return transform(gradients, index_if_peak)

    return let(
        greatest(min_gradient, physics.peak_fraction * array_max(gradients)), find_peaks
    )


def _interpolate_layer_depth(z: Column, gradients: Column, layer_idx: Column) -> Column:
    """Interpolate a depth in a layer, weighted towards the neighbour with the closer gradient."""

    def compute_weighted_depth(i: Column) -> Column:
        top, bottom = z[i], z[i + 1]
        top_weight = try_divide(
            top - get(z, i - 1), gradients[i] - get(gradients, i - 1)
        )
        bottom_weight = try_divide(bottom - top, gradients[i] - get(gradients, i + 1))
        weighted_depth = try_divide(
            top * top_weight + bottom * bottom_weight, top_weight + bottom_weight
        )
        return coalesce(weighted_depth, (top + bottom) / 2)

    return let(layer_idx, compute_weighted_depth)
