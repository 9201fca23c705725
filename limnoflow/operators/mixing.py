"""Compute top-to-bottom lake mixing: per-member flags, ensemble probabilities and turnover times.

A member's top and bottom boundaries are the minimum and maximum depth of its entire forecast.
They are not chosen per timestamp, so if either is missing at a timestamp, the mixed flag is
unknown rather than derived from other depths.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from limnoflow.functions.physics import is_mixed, water_density
from limnoflow.operators.basins import Basins
from limnoflow.operators.readings import VERSION_ORDER, order_keys_site_first
from limnoflow.operators.stratification import compute_profile_metrics
from limnoflow.schemas import ENSEMBLE_KEY, ISSUE_KEY, MEMBER_KEY, PROFILE_KEY
from limnoflow.settings import Physics

MEMBER_TIME_KEY = [*MEMBER_KEY, "datetime"]


def get_depth_bounds(readings: DataFrame) -> DataFrame:
    """Return each member's ``top`` and ``bottom`` depth as two rows labelled by ``location``."""
    return (
        readings.groupBy(*MEMBER_KEY)
        .agg(F.min("depth_m").alias("top"), F.max("depth_m").alias("bottom"))
        .unpivot(MEMBER_KEY, ["top", "bottom"], "location", "depth_m")
    )


def get_boundary_levels(readings: DataFrame) -> DataFrame:
    """Reduce each profile to two ``levels``: its current shallowest and deepest readings.

    Map-side aggregation keeps only these two, so intermediate depths are never shuffled.
    """
    shallowest = F.max(struct((-col("depth_m")).alias("height"), *VERSION_ORDER))
    top = struct(
        (-shallowest.height).alias("depth_m"),
        *[shallowest[n].alias(n) for n in VERSION_ORDER],
    )
    bottom = F.max(struct("depth_m", *VERSION_ORDER))
    return readings.groupBy(order_keys_site_first(PROFILE_KEY)).agg(
        array(top, bottom).alias("levels")
    )


def get_profile_boundaries(readings: DataFrame) -> DataFrame:
    """Return the depth and temperature at the top and bottom of each profile."""
    levels = col("levels")
    return (
        get_boundary_levels(readings)
        .withColumns(_boundary_columns(levels[0], levels[1]))
        .drop("levels")
    )


def compute_metrics_with_boundaries(
    profiles: DataFrame, basins: Basins, physics: Physics = Physics()
) -> DataFrame:
    """Compute stability and thermocline per profile, with :func:`get_profile_boundaries` columns."""
    boundary_cols = _boundary_columns(element_at("levels", 1), element_at("levels", -1))
    return compute_profile_metrics(
        profiles.withColumns(boundary_cols), basins, physics, keep=list(boundary_cols)
    )


def compute_metrics_with_flags(
    profiles: DataFrame, basins: Basins, physics: Physics = Physics()
) -> DataFrame:
    """Compute each profile's stability and thermocline, and its member's ``mixed`` flag at that time.

    ``votes`` marks one representative profile for each row of :func:`mixed_flags`. A member's
    profiles are built in the same partition, so computing its flags here avoids the shuffle that
    would be needed after the profiles are materialized.
    """
    metrics_agg = collect_list(struct("variable", "stability", "thermocline_m")).alias(
        "metrics"
    )
    timesteps = member_times(
        compute_metrics_with_boundaries(profiles, basins, physics), metrics_agg
    )
    is_representative = col("at_boundary") & (
        col("variable") == array_min("metrics.variable")
    )
    return (
        _with_mixed(timesteps, physics)
        .select("*", inline("metrics"))
        .select(
            *PROFILE_KEY,
            "stability",
            "thermocline_m",
            "mixed",
            is_representative.alias("votes"),
        )
    )


def get_boundary_readings(readings: DataFrame) -> DataFrame:
    """Return the current readings at each member's top or bottom, labelled by ``location``."""
    boundary_structs = [
        struct(
            lit(end).alias("location"),
            col(f"{end}_depth").alias("depth_m"),
            col(f"{end}_temperature").alias("prediction"),
            col(f"at_{end}").alias("reached"),
        )
        for end in ("top", "bottom")
    ]
    unpivoted = _mark_boundaries(get_profile_boundaries(readings)).select(
        *PROFILE_KEY, inline(array(*boundary_structs))
    )
    return unpivoted.where("reached").drop("reached")


def member_times(boundaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per member and time, with the member's top and bottom densities.

    A density is null if its reading is missing, null, or present for both temperature variables.
    ``at_boundary`` is false for times with no reading at either depth. Any ``extra_aggs`` are
    computed over the one or two profiles at that time.
    """
    return (
        _mark_boundaries(boundaries)
        .groupBy(*MEMBER_TIME_KEY)
        .agg(
            _density_at("top").alias("top_density"),
            _density_at("bottom").alias("bottom_density"),
            bool_or(col("at_top") | col("at_bottom")).alias("at_boundary"),
            count("*").alias("n_variables"),
            *extra_aggs,
        )
    )


def find_times_with_both_variables(timesteps: DataFrame) -> DataFrame:
    """Find member times with two temperature profiles, which can make the mixed flag null."""
    return timesteps.where(col("n_variables") > 1).select(*MEMBER_TIME_KEY)


def compute_boundary_densities(timesteps: DataFrame) -> DataFrame:
    """Return the top and bottom densities and their difference (bottom minus top)."""
    return timesteps.where("at_boundary").select(
        *MEMBER_TIME_KEY,
        "top_density",
        "bottom_density",
        (col("bottom_density") - col("top_density")).alias("density_diff"),
    )


def mixed_flags(timesteps: DataFrame, physics: Physics = Physics()) -> DataFrame:
    """Compute ``mixed`` per member and time: 1, 0, or null if a boundary density is unknown."""
    return _with_mixed(compute_boundary_densities(timesteps), physics).select(
        *MEMBER_TIME_KEY, "mixed"
    )


def mixed_fraction(flag: Column) -> Column:
    """Return the mean of ``flag``, or null if any flag is null; ``avg`` would silently skip nulls."""
    return when(count(flag) == count("*"), F.sum(flag) / count("*"))


def compute_ensemble_probability(flags: DataFrame) -> DataFrame:
    """Compute the fraction of each ensemble's members that are mixed, as ``prediction``."""
    return flags.groupBy(*ENSEMBLE_KEY).agg(
        mixed_fraction(col("mixed")).alias("prediction")
    )


def sweep_density_cutoffs(
    timesteps: DataFrame, cutoffs: Sequence[float] = (0.02, 0.05, 0.1, 0.2, 0.5)
) -> DataFrame:
    """Compute each ensemble's mixing ``probability`` at every density cutoff in one aggregation."""
    cutoff_aggs = [
        struct(
            lit(float(cutoff)).alias("cutoff"),
            mixed_fraction(is_mixed(col("density_diff"), cutoff)).alias("probability"),
        )
        for cutoff in cutoffs
    ]
    return (
        compute_boundary_densities(timesteps)
        .groupBy(*ENSEMBLE_KEY)
        .agg(array(*cutoff_aggs).alias("sweep"))
        .select(*ENSEMBLE_KEY, inline("sweep"))
    )


def compute_consensus(probabilities: DataFrame) -> DataFrame:
    """Average the models with equal weight, using each one's latest non-null issue of the day."""
    target_key = ["site_id", "reference_date", "datetime"]
    return (
        probabilities.where(col("prediction").isNotNull())
        .groupBy(*target_key, "model_id")
        .agg(max_by("prediction", "reference_datetime").alias("prediction"))
        .groupBy(*target_key)
        .agg(
            count("*").alias("n_models"),
            avg("prediction").alias("probability"),
            F.min("prediction").alias("lowest"),
            F.max("prediction").alias("highest"),
        )
    )


def forecast_turnover(flags: DataFrame) -> DataFrame:
    """Compute each issue's turnover probability and timing for members that start stratified.

    Members are first counted per turnover time, so the median only needs to sort distinct times.
    """
    turned_at = col("turned_at")
    issue_window = Window.partitionBy(*ISSUE_KEY)
    cumulative_count = F.sum("count").over(
        issue_window.orderBy(turned_at.asc_nulls_last())
    )
    n_at_risk = F.sum("count")
    n_turned = F.sum(col("count") * turned_at.isNotNull().cast("int"))
    return (
        flags.where(col("mixed").isNotNull())
        .groupBy(*MEMBER_KEY)
        .agg(
            min_by("mixed", "datetime").alias("mixed_at_start"),
            F.min(when(col("mixed") == 1, col("datetime"))).alias("turned_at"),
        )
        .where(col("mixed_at_start") == 0)
        .groupBy(*ISSUE_KEY, turned_at)
        .count()
        .withColumn(
            "half_turned", 2 * cumulative_count >= F.sum("count").over(issue_window)
        )
        .groupBy(*ISSUE_KEY)
        .agg(
            n_at_risk.alias("n_at_risk"),
            n_turned.alias("n_turned"),
            (n_turned / n_at_risk).alias("probability"),
            F.min(turned_at).alias("earliest_time"),
            F.min(when(col("half_turned"), turned_at)).alias("median_time"),
        )
    )


def build_watch_list(
    turnovers: DataFrame, sites: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank the ``top_n`` lakes by turnover probability per issue date, pooling all models' members."""
    rank_window = Window.partitionBy("reference_date").orderBy(
        desc("probability"), desc("n_at_risk"), "site_id"
    )
    return (
        turnovers.groupBy("reference_date", "site_id")
        .agg(
            F.sum("n_at_risk").alias("n_at_risk"),
            (F.sum("n_turned") / F.sum("n_at_risk")).alias("probability"),
            F.min("earliest_time").alias("earliest_time"),
        )
        .where(col("probability") > 0)
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .join(sites, "site_id", "left")
        .select(
            "reference_date",
            "position",
            "site_id",
            "site_name",
            "n_at_risk",
            "probability",
            "earliest_time",
        )
    )


def check_metric_consistency(
    profiles: DataFrame, basins: Basins, physics: Physics = Physics()
) -> DataFrame:
    """Cross-tabulate the mixed flag with the thermocline and stability of the same profiles."""
    mixed = col("mixed")
    state = (
        when(mixed == 1, "mixed").when(mixed == 0, "stratified").otherwise("unknown")
    )
    return (
        compute_metrics_with_flags(profiles, basins, physics)
        .groupBy(
            "model_id",
            "site_id",
            state.alias("state"),
            col("thermocline_m").isNotNull().alias("has_thermocline"),
        )
        .agg(
            count("*").alias("n_profiles"),
            avg("stability").alias("mean_stability"),
            F.max("stability").alias("max_stability"),
        )
    )


def _boundary_columns(top: Column, bottom: Column) -> dict[str, Column]:
    return {
        "top_depth": top.depth_m,
        "top_temperature": top.prediction,
        "bottom_depth": bottom.depth_m,
        "bottom_temperature": bottom.prediction,
    }


@cache
def _density_at(end: str) -> Column:
    at_boundary = col(f"at_{end}")
    temperature = F.max(when(at_boundary, col(f"{end}_temperature")))
    return when(count_if(at_boundary) == 1, water_density(temperature))


def _with_mixed(timesteps: DataFrame, physics: Physics) -> DataFrame:
    density_diff = col("bottom_density") - col("top_density")
    return timesteps.withColumn("mixed", is_mixed(density_diff, physics.density_cutoff))


def _mark_boundaries(boundaries: DataFrame) -> DataFrame:
    member_window = Window.partitionBy(order_keys_site_first(MEMBER_KEY))
    return boundaries.withColumns(
        {
            "at_top": col("top_depth") == F.min("top_depth").over(member_window),
            "at_bottom": col("bottom_depth")
            == F.max("bottom_depth").over(member_window),
        }
    )
