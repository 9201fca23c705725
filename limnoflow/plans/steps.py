"""Intermediate results of the scheduled job, for tracing the lineage of a published value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnoflow.operators import mixing, readings, reshape, runs
from limnoflow.plans.dataset import Dataset
from limnoflow.schemas import PROFILE_KEY
from limnoflow.settings import DEFAULT_SETTINGS, Settings


def filter_temperature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all versions of the in-scope temperature forecasts, before deduplication."""
    return Dataset(spark, data_dir, settings).eligible


def distinct_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct model and issue date pairs that have temperature forecasts."""
    return runs.get_distinct_runs(Dataset(spark, data_dir, settings).eligible)


def missing_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the available runs that have not been published, per product."""
    data = Dataset(spark, data_dir, settings)
    return runs.find_missing_runs(
        runs.get_distinct_runs(data.eligible), data.published_runs, data.model_map
    )


def empty_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the runs due today that have no readings yet and would be skipped."""
    data = Dataset(spark, data_dir, settings)
    return runs.find_empty_runs(data.eligible, data.model_map, settings.today)


def select_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the readings that the next catch-up job would process."""
    data = Dataset(spark, data_dir, settings)
    finished_runs = runs.collect_finished_runs(data.published_runs, settings.today)
    pending = runs.select_pending(data.stored_archive, finished_runs)
    return readings.get_latest_versions(
        readings.filter_eligible_rows(pending, data.scope)
    )


def align_daily_mean_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each profile's archive timestamp and the aligned timestamp used for publishing."""
    profiles = (
        Dataset(spark, data_dir, settings).eligible.select(*PROFILE_KEY).distinct()
    )
    return profiles.withColumn("aligned_datetime", readings.aligned_time())


def order_by_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's profiles in ascending time order."""
    profiles = Dataset(spark, data_dir, settings).profiles
    return reshape.order_by_time(
        profiles.select(*PROFILE_KEY, "depths", "temperatures")
    )


def attach_bathymetry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the surface area, depth, volume and centre of volume used for profile stability."""
    data = Dataset(spark, data_dir, settings)
    return data.measure(lambda profiles, basins: basins.describe(profiles, PROFILE_KEY))


def join_boundary_depths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's top and bottom readings, which determine its mixed flag."""
    return mixing.get_boundary_readings(Dataset(spark, data_dir, settings).eligible)


def ensemble_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of mixed members in each ensemble, using the archive's model IDs."""
    return mixing.compute_ensemble_probability(
        Dataset(spark, data_dir, settings).mixed_flags
    )


def union_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all three metrics for all runs in one submission table, without writing CSV files."""
    return Dataset(spark, data_dir, settings).submissions
