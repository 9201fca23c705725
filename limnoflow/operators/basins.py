"""Closed-form sums over a lake's volume, without materialising its depth grid.

Stability and layer temperatures are sums over thin horizontal slices at depths ``0, step,
2 * step, ...``, each weighted by the lake's area at that depth. A profile of ten readings can span
hundreds of slices. Because both the area and the profile are piecewise linear, the sums have a
closed form that needs only the *moments* below each reading: the sums of ``A``, ``x * A`` and
``x * x * A`` over the slices at depth ``x`` with area ``A``. The results match the
slice-by-slice sum, at a constant cost per reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from limnoflow.functions.arrays import count_less_than
from limnoflow.functions.formulas import Formulas, with_formulas
from limnoflow.operators.bathymetry import filter_valid_points
from limnoflow.operators.joins import join_lookup, prune_lookup
from limnoflow.schemas import LAKE_ISSUE_KEY
from limnoflow.settings import Physics
from limnoflow.sizes import is_small
from limnoflow.sources.folders import materialize

# Keeps a depth such as 0.3 on the grid although 0.3 / 0.1 is just under 3 in floating point.
_GRID_TOLERANCE = 1e-9
# Shuffle size of one basin shape segment, expressed as a number of readings.
_READINGS_PER_SEGMENT = 3


class Moments(NamedTuple):
    """Sums of ``A``, ``x * A`` and ``x * x * A`` over a set of slices."""

    area: Column
    first: Column
    second: Column

    @classmethod
    def named(cls, prefix: str) -> Moments:
        """Return the moments stored in the columns or struct fields that start with ``prefix``."""
        return cls(*[col(f"{prefix}_{name}") for name in cls._fields])

    def as_columns(self, prefix: str) -> dict[str, Column]:
        """Return the moments keyed by the prefixed column names that :meth:`named` reads."""
        return {f"{prefix}_{name}": value for name, value in self._asdict().items()}

    def plus(self, other: Moments) -> Moments:
        """Add two sets of moments, treating nulls (no slices) as zero."""
        zero = lit(0.0)
        return Moments(
            *[coalesce(a, zero) + coalesce(b, zero) for a, b in zip(self, other)]
        )


@dataclass(frozen=True)
class Basins:
    """Reservoir bathymetry, the lake-to-``reservoir`` mapping, and the slice thickness."""

    bathymetry: DataFrame
    lakes: DataFrame
    step: float
    readings: DataFrame | None = None
    issues: DataFrame | None = None

    @classmethod
    def of(
        cls, bathymetry: DataFrame, sites: DataFrame, physics: Physics = Physics()
    ) -> Basins:
        """Create the basins for the configured ``sites``."""
        soundings = bathymetry.select("reservoir", "depth_m", "sa_m2")
        return cls(soundings, sites.select("site_id", "reservoir"), physics.grid_step)

    def for_readings(self, readings: DataFrame) -> Basins:
        """Return a copy configured for profiles built from ``readings``.

        The lakes in use are found by scanning the readings, to avoid aggregating profiles twice.
        """
        return replace(self, readings=readings, issues=None)

    def for_issues(self, issues: DataFrame) -> Basins:
        """Return a copy configured for profiles partitioned by lake and issue time.

        ``issues`` lists each such pair with its ``n_readings``. Shapes too large to broadcast can
        then be shuffled to match that partitioning, which avoids reshuffling the profiles.
        """
        return replace(self, readings=issues, issues=issues)

    def beside(self, other: Basins, flag_col: str) -> Basins:
        """Union two versions of each lake for a single pass; ``flag_col`` is true for ``other``."""

        def union_with_flag(left: DataFrame, right: DataFrame) -> DataFrame:
            combined = left.withColumn(flag_col, lit(False)).union(
                right.withColumn(flag_col, lit(True))
            )
            return combined.withColumn(
                "reservoir", concat(col(flag_col).cast("string"), "reservoir")
            )

        bathymetry = union_with_flag(self.bathymetry, other.bathymetry)
        lakes = union_with_flag(self.lakes, other.lakes)
        return replace(self, bathymetry=bathymetry, lakes=lakes)

    def are_few(self) -> bool:
        """Return whether the inputs are small enough to build all shapes without pruning first."""
        return is_small(self.bathymetry) and is_small(self.lakes)

    def shapes_for(self, profiles: DataFrame) -> DataFrame:
        """Return one shape per lake with a valid curve, pruned to ``profiles`` for large inputs."""
        active_sites = profiles if self.readings is None else self.readings
        if self.are_few():
            shapes = _build_basin_shapes(self.bathymetry, self.lakes, self.step)
            if not is_small(shapes):
                shapes = materialize(shapes)
            return (
                shapes
                if is_small(shapes)
                else prune_lookup(shapes, active_sites, "site_id")
            )
        lakes = prune_lookup(self.lakes, active_sites, "site_id")
        reservoirs = lakes.select("reservoir").distinct()
        soundings = join_lookup(self.bathymetry, reservoirs, ["reservoir"], "left_semi")
        return materialize(_build_basin_shapes(soundings, lakes, self.step))

    def attach(self, profiles: DataFrame) -> DataFrame:
        """Join each profile to its lake's shape and add the whole-lake moments as ``lake_*``.

        If the deepest reading is below the curve, an extrapolated segment (``pit_*``) tapers to
        zero area at that depth. Profiles of lakes with no valid curve get a null ``surface_area``.
        """
        shapes = self.shapes_for(profiles)
        if self._cheaper_to_send(shapes):
            shapes_per_issue = join_lookup(
                self.issues.select(*LAKE_ISSUE_KEY), shapes, ["site_id"]
            )
            joined = profiles.join(shapes_per_issue, LAKE_ISSUE_KEY, "left")
        else:
            joined = join_lookup(profiles, shapes, ["site_id"], "left")
        return with_formulas(joined, _pit_formulas(self.step))

    def describe(self, profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the basin dimensions used for each profile, or nulls without a valid curve."""
        lake_moments = Moments.named("lake")
        surface_area = col("surface_area")
        metrics = {
            "surface_m2": surface_area,
            "max_depth_m": greatest("bed_depth", array_max("depths")),
            "volume_m3": lake_moments.area * self.step,
            "centre_depth_m": try_divide(lake_moments.first, lake_moments.area),
        }
        return self.attach(profiles).select(
            *keys,
            *[
                when(surface_area > 0, value).alias(name)
                for name, value in metrics.items()
            ],
        )

    def last_slice(self) -> tuple[Column, Column, Column]:
        """Return the deepest slice's depth, area and height above the bottom.

        Requires the columns added by :meth:`attach`.
        """
        is_extrapolated = col("pit_last") > col("bed_last")
        depth = greatest("bed_last", "pit_last") * self.step
        curve_area = try_element_at("segments", lit(-1)).last_area
        max_depth = greatest("bed_depth", array_max("depths"))
        return (
            depth,
            when(is_extrapolated, col("pit_last_area")).otherwise(curve_area),
            max_depth - depth,
        )

    def with_moments_below(
        self, shaped_profiles: DataFrame, depth: str, prefix: str
    ) -> DataFrame:
        """Add the moments of the slices strictly below the column ``depth``, under ``prefix``."""
        formulas = _moments_below_formulas(depth, prefix, self.step)
        return with_formulas(shaped_profiles, formulas).drop("_above", "_segment")

    def _cheaper_to_send(self, shapes: DataFrame) -> bool:
        """Return whether replicating shapes per issue is cheaper than shuffling the profiles."""
        if self.issues is None or is_small(shapes):
            return False
        shuffle_cost = size("segment_ends") * _READINGS_PER_SEGMENT
        issue_costs = self.issues.join(
            shapes.select("site_id", shuffle_cost.alias("weight")), "site_id"
        )
        return bool(issue_costs.agg(F.sum("weight") <= F.sum("n_readings")).first()[0])


def slice_index_above(depth: Column, step: float) -> Column:
    """Return the index of the deepest slice at or above ``depth``, or -1 if there is none."""
    nearest = rint(depth / step)
    return greatest(nearest - (nearest * step > depth).cast("double"), lit(-1.0))


def _build_basin_shapes(
    bathymetry: DataFrame, lakes: DataFrame, step: float
) -> DataFrame:
    """Split each depth-area curve into linear segments and sum the moments below each one."""
    return (
        with_formulas(_downsample_curves(bathymetry, step), _segment_formulas(step))
        .groupBy("reservoir")
        .agg(*_shape_aggregates())
        .where(col("surface_area") > 0)
        .join(lakes, "reservoir")
        .drop("reservoir")
    )


def _downsample_curves(bathymetry: DataFrame, step: float) -> DataFrame:
    """Keep the first and last curve point between adjacent slices, breaking ties by largest area.

    No other point affects a slice's area, so the output size is bounded by the lake's depth
    regardless of sampling density.
    """
    depth = col("depth_m")
    shallowest = F.max(struct((-depth).alias("height"), "sa_m2"))
    first_point = struct(
        (-shallowest.height).alias("depth_m"), shallowest.sa_m2.alias("sa_m2")
    )
    return (
        filter_valid_points(bathymetry)
        .groupBy("reservoir", slice_index_above(depth, step))
        .agg(array(first_point, F.max(struct(depth, "sa_m2"))).alias("ends"))
        .select("reservoir", inline(array_distinct("ends")))
    )


@cache
def _segment_formulas(step: float) -> Formulas:
    """Build formulas for the segment ending at each curve point and the moments in and below it."""
    depth, area = col("depth_m"), col("sa_m2")
    bottom_up_window = Window.partitionBy("reservoir").orderBy(depth.desc())
    below_window = bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    depth_above = lead(depth).over(bottom_up_window)
    area_above = lead(area).over(bottom_up_window)
    is_deepest = lag(depth).over(bottom_up_window).isNull()
    end_idx = when(is_deepest, _last_slice_index(depth, step)).otherwise(
        slice_index_above(depth, step)
    )
    last_idx, slope = col("last"), col("slope")
    segment_moments = _segment_moments(
        col("n_slices"), last_idx, col("last_area"), slope, step
    )
    moments_below = Moments(
        *[F.sum(moment).over(below_window) for moment in Moments.named("own")]
    )
    return (
        {
            "last": end_idx,
            "n_slices": end_idx - slice_index_above(depth_above, step),
            "slope": coalesce((area - area_above) / (depth - depth_above), lit(0.0)),
        },
        {"last_area": area + slope * least(last_idx * step - depth, lit(0.0))},
        segment_moments.as_columns("own"),
        moments_below.as_columns("below"),
    )


@cache
def _shape_aggregates() -> Sequence[Column]:
    depth = col("depth_m")
    area = col("sa_m2")
    has_slices = col("n_slices") > 0
    segment = struct("last", "last_area", "slope", *Moments.named("below"))
    totals = Moments(*[F.sum(moment) for moment in Moments.named("own")])
    return (
        sort_array(collect_list(when(has_slices, segment))).alias("segments"),
        sort_array(collect_list(when(has_slices, col("last")))).alias("segment_ends"),
        F.max(depth).alias("bed_depth"),
        max_by(area, depth).alias("bed_area"),
        F.max(when(depth == 0, area)).alias("surface_area"),
        *[total.alias(name) for name, total in totals.as_columns("curve").items()],
    )


@cache
def _pit_formulas(step: float) -> Formulas:
    bed_depth = col("bed_depth")
    max_reading_depth = try_element_at("depths", lit(-1))
    last_slice_offset = least(col("pit_last") * step - max_reading_depth, lit(0.0))
    return (
        {
            "bed_last": _last_slice_index(bed_depth, step),
            "pit_last": _last_slice_index(max_reading_depth, step),
            "pit_slope": when(
                max_reading_depth > bed_depth,
                col("bed_area") / (bed_depth - max_reading_depth),
            ),
        },
        {"pit_last_area": col("pit_slope") * last_slice_offset},
        Moments.named("curve").plus(_pit_moments(lit(-1.0), step)).as_columns("lake"),
    )


@cache
def _moments_below_formulas(depth: str, prefix: str, step: float) -> Formulas:
    above_idx = col("_above")
    segment = col("_segment")
    last_idx = segment["last"]
    partial_moments = _segment_moments(
        last_idx - above_idx, last_idx, segment.last_area, segment.slope, step
    )
    moments = partial_moments.plus(Moments.named("_segment.below")).plus(
        _pit_moments(above_idx, step)
    )
    return (
        {"_above": slice_index_above(col(depth), step)},
        {"_segment": get("segments", count_less_than(col("segment_ends"), above_idx))},
        moments.as_columns(prefix),
    )


def _pit_moments(above_idx: Column, step: float) -> Moments:
    last_idx = col("pit_last")
    n_slices = greatest(last_idx - greatest(above_idx, col("bed_last")), lit(0.0))
    return _segment_moments(
        n_slices, last_idx, col("pit_last_area"), col("pit_slope"), step
    )


def _last_slice_index(depth: Column, step: float) -> Column:
    return floor(depth / step + _GRID_TOLERANCE).cast("double")


def _segment_moments(
    n: Column, last_idx: Column, last_area: Column, slope: Column, step: float
) -> Moments:
    """Return the moments of ``n`` slices ending at ``last_idx``; ``slope`` is area per metre."""
    half_height = (n - 1.0) * (step / 2)
    mean_depth = last_idx * step - half_height
    mean_area = last_area - slope * half_height
    variance = (n * n - 1.0) * (step * step / 12)
    covariance = slope * variance
    return Moments(
        n * mean_area,
        n * (mean_depth * mean_area + covariance),
        n
        * (
            (mean_depth * mean_depth + variance) * mean_area
            + 2.0 * mean_depth * covariance
        ),
    )
