"""Impute an ensemble member's bottom temperature from shallower readings and other members.

The estimate is based on the *anchor*, the deepest valid reading above the bottom. If other members
(peers) have both readings at that time, the estimate is their mean bottom temperature plus a
fitted fraction of this member's anchor anomaly. Otherwise it is the anchor plus the mean
anchor-to-bottom difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    element_at,
    floor,
    lit,
    try_divide,
    try_element_at,
    when,
)

from limnoflow.functions.physics import is_mixed, water_density
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.mixing import MEMBER_TIME_KEY, mixed_fraction
from limnoflow.operators.readings import order_keys_site_first
from limnoflow.schemas import ENSEMBLE_KEY, ISSUE_KEY, MEMBER_KEY, PROFILE_KEY
from limnoflow.settings import Physics

_DEPTH_PAIR_KEY = ["site_id", "anchor_depth", "bottom_depth"]
_PEER_GROUP_KEY = [*ISSUE_KEY, "variable", "datetime", "anchor_depth", "bottom_depth"]

# Model values outside this range (degrees Celsius) are treated as numerical spikes.
_VALID_TEMPERATURE_RANGE = (-5.0, 45.0)
_MICRODEGREES_PER_DEGREE = 1_000_000
_PRIOR_VARIATION = 1.0


def build_bottom_cases(profiles: DataFrame) -> DataFrame:
    """Return profiles with a reading ``above`` the member's bottom depth, and any ``actual`` bottom value."""
    member_window = Window.partitionBy(order_keys_site_first(MEMBER_KEY))
    bottom_depth = F.max(array_max("levels.depth_m")).over(member_window)
    deepest = element_at("levels", -1)
    upper_levels = F.filter(
        "levels",
        lambda level: (level.depth_m < col("bottom_depth"))
        & level.prediction.isNotNull(),
    )
    valid_levels = F.filter(
        "upper", lambda level: level.prediction.between(*_VALID_TEMPERATURE_RANGE)
    )
    level_above = try_element_at("upper", lit(-1))
    return (
        profiles.withColumn("bottom_depth", bottom_depth)
        .withColumn("upper", upper_levels)
        .withColumn(
            "anchor", coalesce(try_element_at(valid_levels, lit(-1)), level_above)
        )
        .select(
            *PROFILE_KEY,
            "bottom_depth",
            col("anchor.depth_m").alias("anchor_depth"),
            col("anchor.prediction").alias("anchor"),
            level_above.prediction.alias("above"),
            when(deepest.depth_m == col("bottom_depth"), deepest.prediction).alias(
                "actual"
            ),
        )
        .where(col("above").isNotNull())
    )


def with_peer_means(cases: DataFrame) -> DataFrame:
    """Add leave-one-out means of the anchor and bottom temperature across members at each time.

    Sums use integer microdegrees, so subtracting a member's own value leaves no rounding error.
    """
    is_valid = _has_valid_temperatures()
    contributions = {
        "n": when(is_valid, 1).otherwise(0),
        "anchors": when(
            is_valid, floor(col("anchor") * _MICRODEGREES_PER_DEGREE)
        ).otherwise(0),
        "bottoms": when(
            is_valid, floor(col("actual") * _MICRODEGREES_PER_DEGREE)
        ).otherwise(0),
    }
    totals = cases.groupBy(*_PEER_GROUP_KEY).agg(
        *[F.sum(v).alias(name) for name, v in contributions.items()]
    )
    peer_sums = {
        name: col(name) - own_value for name, own_value in contributions.items()
    }
    return join_lookup(cases, totals, _PEER_GROUP_KEY).select(
        *cases.columns,
        try_divide(
            peer_sums["anchors"], peer_sums["n"] * _MICRODEGREES_PER_DEGREE
        ).alias("peer_anchor"),
        try_divide(
            peer_sums["bottoms"], peer_sums["n"] * _MICRODEGREES_PER_DEGREE
        ).alias("peer_bottom"),
    )


def fit_depth_pairs(cases: DataFrame) -> DataFrame:
    """Fit the mean temperature difference (``step``) and ``coupling`` per lake and depth pair.

    Coupling is the regression slope of a member's bottom anomaly on its anchor anomaly. It is
    shrunk towards 1 when there is little variation between members.
    """
    anchor_anomaly = col("anchor") - col("peer_anchor")
    bottom_anomaly = col("actual") - col("peer_bottom")

    def sum_with_prior(variation: Column) -> Column:
        return coalesce(F.sum(variation), lit(0.0)) + _PRIOR_VARIATION

    return (
        with_peer_means(cases)
        .where(_has_valid_temperatures())
        .groupBy(*_DEPTH_PAIR_KEY)
        .agg(
            count("*").alias("n_train"),
            avg(col("actual") - col("anchor")).alias("step"),
            (
                sum_with_prior(anchor_anomaly * bottom_anomaly)
                / sum_with_prior(anchor_anomaly**2)
            ).alias("coupling"),
        )
    )


def estimate_bottom_temperatures(
    cases: DataFrame, coefficients: DataFrame
) -> DataFrame:
    """Compute an ``estimate`` for every case without using that case's own ``actual`` value."""
    anomaly = col("anchor") - col("peer_anchor")
    estimate = coalesce(
        col("peer_bottom") + coalesce("coupling", lit(1.0)) * anomaly,
        col("anchor") + col("step"),
        col("anchor"),
    )
    return join_lookup(
        with_peer_means(cases), coefficients, _DEPTH_PAIR_KEY, "left"
    ).select(*PROFILE_KEY, "above", "actual", estimate.alias("estimate"))


def impute_mixing_probability(
    member_times: DataFrame, estimates: DataFrame, physics: Physics = Physics()
) -> DataFrame:
    """Compute each ensemble's mixing ``probability``, imputing missing bottom readings.

    ``n_imputed`` counts the imputed members. Known probabilities are unchanged. The probability
    stays null if a top reading is missing or there are two temperature variables.
    """
    imputed_densities = (
        estimates.where(col("actual").isNull())
        .groupBy(*MEMBER_TIME_KEY)
        .agg(water_density(F.max("estimate")).alias("filled"))
    )
    imputed_density = when(col("n_variables") == 1, col("filled"))
    density_diff = coalesce("bottom_density", imputed_density) - col("top_density")
    return (
        member_times.where("at_boundary")
        .join(imputed_densities, MEMBER_TIME_KEY, "left")
        .groupBy(*ENSEMBLE_KEY)
        .agg(
            mixed_fraction(is_mixed(density_diff, physics.density_cutoff)).alias(
                "probability"
            ),
            count("*").alias("n_members"),
            count(imputed_density).alias("n_imputed"),
        )
    )


def _has_valid_temperatures() -> Column:
    return col("anchor").between(*_VALID_TEMPERATURE_RANGE) & col("actual").between(
        *_VALID_TEMPERATURE_RANGE
    )
