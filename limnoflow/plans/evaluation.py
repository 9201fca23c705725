"""Queries for buoy observations and forecast verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnoflow.operators import analogs, observations, trajectories, verification
from limnoflow.operators import lake_groups as districts
from limnoflow.plans.dataset import Dataset
from limnoflow.settings import DEFAULT_SETTINGS, Settings
from limnoflow.sources.folders import materialize


def observed_daily_temperature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily mean temperature profiles from buoy data and quarantine invalid readings."""
    data = Dataset(spark, data_dir, settings)
    data.store(
        "rejected_readings", observations.rejected_readings(data.table("buoy_readings"))
    )
    return data.daily_temperatures


def observed_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the observed daily stability, thermocline depth and mixed flag to ``targets``."""
    data = Dataset(spark, data_dir, settings)
    return data.store("targets", data.observed.drop("n_readings"))


def stratification_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each lake's observed history into contiguous mixed and stratified periods."""
    return observations.find_spells(Dataset(spark, data_dir, settings).observed)


def analog_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find five analogs in other lakes for each lake's latest day, and whether mixing followed."""
    return analogs.find_analog_days(Dataset(spark, data_dir, settings).measured)


def lake_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group nearby lakes that mix in sync, so turnover in one is an early warning for the rest."""
    data = Dataset(spark, data_dir, settings)
    return districts.lake_groups(data.measured, data.sites)


def temperature_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ensemble mean temperature errors against buoy data by model, lake and lead time."""
    return verification.compute_temperature_errors(
        Dataset(spark, data_dir, settings).temperature_pairs
    )


def trajectory_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the energy score of each temperature ensemble across all depths and times."""
    data = Dataset(spark, data_dir, settings)
    return trajectories.compute_energy_scores(
        data.profiles, data.measured, settings.blocks
    )


def forecast_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score published metric forecasts and write the scores partitioned by variable and model."""
    data = Dataset(spark, data_dir, settings)
    return data.store("scores", data.scores, ["variable", "model_id"])


def skill_by_lead(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's score by lead time and compare it with a persistence baseline."""
    data = Dataset(spark, data_dir, settings)
    targets = materialize(data.targets)
    return verification.compute_skill_by_lead(data.scores_against(targets), targets)


def model_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the published models per metric, accounting for differences in lake and day coverage."""
    return verification.build_leaderboard(Dataset(spark, data_dir, settings).scores)


def mixing_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each model's published mixing probabilities with the observed mixing frequency."""
    return verification.compute_reliability(
        Dataset(spark, data_dir, settings).mixing_scores
    )


def rank_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute rank histograms to detect underdispersion or bias in published stability ensembles."""
    data = Dataset(spark, data_dir, settings)
    return verification.compute_rank_histogram(data.current, data.targets)


def mixing_alignment_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether a model's mixing probability better matches observations one day earlier."""
    data = Dataset(spark, data_dir, settings)
    return verification.check_time_alignment(data.mixing_probability, data.measured)


def turnover_notice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's warning lead time, in days, for each observed turnover."""
    data = Dataset(spark, data_dir, settings)
    return verification.turnover_notice(data.published_probabilities, data.measured)


def bootstrap_brier_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's Brier score, clustered by lake."""
    scores = Dataset(spark, data_dir, settings).mixing_scores
    return verification.bootstrap_brier(scores, lakes_per_block=settings.blocks.lakes)
