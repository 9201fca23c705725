"""Queries that compute physical metrics from forecast profiles or reshape the profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from limnoflow.functions import physics
from limnoflow.operators import (
    bathymetry,
    members,
    mixing,
    readings,
    reshape,
    stratification,
)
from limnoflow.operators.basins import Basins
from limnoflow.operators.submissions import map_model_ids
from limnoflow.plans.dataset import Dataset
from limnoflow.schemas import PROFILE_KEY, READING_KEY
from limnoflow.settings import DEFAULT_SETTINGS, Settings
from limnoflow.sizes import group_fits_in_task
from limnoflow.sources.folders import materialize
from limnoflow.sources.uploads import parse_bathymetry_files


def water_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the freshwater density for each forecast temperature, in kg/m3."""
    latest_df = readings.get_latest_versions(
        Dataset(spark, data_dir, settings).eligible
    )
    density = physics.water_density(col("prediction"))
    return latest_df.select(*READING_KEY, "prediction", density.alias("density"))


def schmidt_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute Schmidt stability, the energy needed to mix each forecast profile, in J/m2.

    Lakes without a hypsographic curve get null stability and are listed in ``sites_without_curve``.
    """
    data = Dataset(spark, data_dir, settings)
    data.store(
        "sites_without_curve",
        bathymetry.find_sites_without_curve(data.bathymetry, data.sites),
    )
    return data.measure(stratification.compute_stability)


def thermocline_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the seasonal thermocline depth of each forecast profile."""
    data = Dataset(spark, data_dir, settings)
    thermocline_df = stratification.with_thermocline(data.profiles, data.physics)
    return thermocline_df.select(*PROFILE_KEY, "thermocline_m")


def mixed_binary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each member and time as mixed if its top and bottom densities are nearly equal.

    Times that have both temperature variables are listed in ``times_with_both_variables``.
    """
    data = Dataset(spark, data_dir, settings)
    member_times = materialize(data.member_times)
    data.store(
        "times_with_both_variables", mixing.find_times_with_both_variables(member_times)
    )
    return mixing.mixed_flags(member_times, data.physics)


def depth_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the minimum and maximum depth over each member's entire forecast, in long format."""
    return mixing.get_depth_bounds(Dataset(spark, data_dir, settings).eligible)


def boundary_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top and bottom density for each member and time, in wide format."""
    return mixing.compute_boundary_densities(
        Dataset(spark, data_dir, settings).member_times
    )


def layer_temperatures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the volume-weighted temperature above and below each profile's thermocline."""
    data = Dataset(spark, data_dir, settings)
    return data.measure(
        partial(stratification.compute_layer_temperatures, physics=data.physics)
    )


def heat_content(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each forecast profile's heat content and its temperature if fully mixed."""
    data = Dataset(spark, data_dir, settings)
    return data.measure(stratification.heat_content)


def metalimnion_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the top and bottom depth of each profile's metalimnion, for intake placement."""
    data = Dataset(spark, data_dir, settings)
    return stratification.metalimnion_bounds(data.profiles, data.physics)


def buoyancy_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each profile's maximum squared buoyancy frequency and its density inversions."""
    return stratification.compute_buoyancy_frequency(
        Dataset(spark, data_dir, settings).profiles
    )


def thermocline_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the sensitivity of thermocline depth to the minimum density gradient."""
    data = Dataset(spark, data_dir, settings)
    return stratification.compute_thermocline_sensitivity(
        data.profiles, physics=data.physics
    )


def mixing_cutoff_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mixing probability across a range of density cutoffs."""
    data = Dataset(spark, data_dir, settings)
    return map_model_ids(
        mixing.sweep_density_cutoffs(data.member_times), data.model_map
    )


def metric_consistency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-check the three metrics to detect mixed lakes with a thermocline or high stability."""
    data = Dataset(spark, data_dir, settings)
    return data.measure(partial(mixing.check_metric_consistency, physics=data.physics))


def resurvey_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute how uploaded bathymetry would change each lake's stability, to plan republishing."""
    data = Dataset(spark, data_dir, settings)
    uploaded = materialize(parse_bathymetry_files(data.uploads("bathymetry_files")))
    curves = materialize(bathymetry.get_latest_curves(uploaded))
    affected_sites = materialize(data.sites.join(curves, "reservoir", "left_semi"))
    scope = readings.Scope(affected_sites, data.model_map)
    eligible = readings.filter_eligible_rows(data.stored_archive, scope)
    return stratification.compute_stability_change(
        readings.profiles(eligible),
        old=data.forecaster.basins.for_readings(eligible),
        new=Basins.of(curves, data.sites, data.physics),
    )


def pivot_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each member's forecast into a wide time-by-depth table, with its labels as an array.

    For one column per selected depth, use ``operators.reshape.pivot_profiles``.
    """
    return reshape.pivot_labelled_profiles(Dataset(spark, data_dir, settings).profiles)


def regrid_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample all profiles onto a common one-metre depth grid."""
    return reshape.regrid(Dataset(spark, data_dir, settings).profiles)


def distinct_sites_depths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the distinct lakes in each run and the forecast depths for each lake."""
    data = Dataset(spark, data_dir, settings)
    depths_fit_in_task = group_fits_in_task(data.scoped_archive, "depth")
    return reshape.summarize_depth_levels(data.profiles, few_depths=depths_fit_in_task)


def apply_per_member(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute smoothed surface temperature per member, as an example of a grouped-map metric.

    To apply a custom metric, use ``operators.members.apply_per_member``.
    """
    profiles = Dataset(spark, data_dir, settings).profiles
    return members.apply_per_member(
        profiles, members.smooth_surface, members.SMOOTHED_SURFACE_SCHEMA
    )
