"""Queries that fit models on historical data, store them and apply them to later forecasts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from limnoflow.learning import (
    blending,
    imputation,
    intervals,
    probability,
    regimes,
    temperature,
)
from limnoflow.operators import readings, stratification, verification
from limnoflow.operators.basins import Basins
from limnoflow.operators.submissions import map_model_ids
from limnoflow.plans.dataset import Dataset
from limnoflow.schemas import ENSEMBLE_KEY, MEMBER_KEY, PROFILE_KEY
from limnoflow.session import run_concurrently
from limnoflow.settings import DEFAULT_SETTINGS, Settings
from limnoflow.sizes import repartition_by_keys, group_fits_in_task
from limnoflow.sources.folders import materialize


def temperature_bias_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a linear temperature correction per model and lake, and evaluate it on holdout runs."""
    data = Dataset(spark, data_dir, settings)
    pairs = materialize(data.temperature_pairs)
    corrections = data.store(
        "corrections",
        temperature.fit_linear_corrections(pairs, settings.training_cutoff),
    )
    return temperature.evaluate_linear_corrections(
        pairs, corrections, settings.training_cutoff
    )


def bias_corrected_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute stability and thermocline depth for holdout runs from bias-corrected temperatures."""
    data = Dataset(spark, data_dir, settings)
    linear_fits = temperature.fit_linear_corrections(
        _get_training_pairs(data), settings.training_cutoff
    )
    corrections = data.store("corrections", linear_fits)
    keys = [*PROFILE_KEY, "corrected"]

    def compute_corrected_metrics(profiles: DataFrame, basins: Basins) -> DataFrame:
        corrected = temperature.correct_profiles(profiles, corrections)
        return stratification.compute_profile_metrics(
            corrected, basins, data.physics, keys
        )

    return data.forecaster.measure(
        _filter_holdout_runs(data.eligible, settings), compute_corrected_metrics
    )


def calibrated_profile_ensembles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Calibrate the mean and spread of the holdout ensembles and recompute both products.

    The output uses the submission schema, so it can be published and scored like raw forecasts.
    """
    data = Dataset(spark, data_dir, settings)
    pairs = materialize(_get_training_pairs(data))
    linear_fits = materialize(
        temperature.fit_linear_corrections(pairs, settings.training_cutoff)
    )
    corrections, offsets = data.store_all(
        corrections=temperature.fit_spread_factors(pairs, linear_fits),
        depth_offsets=temperature.fit_depth_offsets(pairs, linear_fits),
    )
    small_ensembles = data.small_ensembles
    versions = repartition_by_keys(
        _filter_holdout_runs(data.eligible, settings),
        ENSEMBLE_KEY if small_ensembles else MEMBER_KEY,
    )
    holdout_df = readings.get_latest_versions(versions)
    calibrated = temperature.calibrate_members(
        holdout_df if small_ensembles else materialize(holdout_df),
        corrections,
        offsets,
        small_ensembles=small_ensembles,
    )
    return data.forecaster.both_products(data.store("calibrated_readings", calibrated))


def calibration_skill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the scores of the calibrated and raw ensembles on the holdout period."""
    data = Dataset(spark, data_dir, settings)
    raw, calibrated, targets = run_concurrently(
        spark,
        lambda: data.forecaster.both_products(
            _filter_holdout_runs(data.eligible, settings)
        ),
        lambda: calibrated_profile_ensembles(spark, data_dir, settings),
        lambda: materialize(
            data.targets.where(col("obs_date") >= settings.training_cutoff)
        ),
    )
    small_ensembles = group_fits_in_task(data.scoped_archive)
    score = partial(verification.scores, truth=targets, small_ensembles=small_ensembles)
    return verification.compare_scores(score(raw), score(calibrated))


def mixing_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a calibration for each model's mixing probability and apply it to holdout runs."""
    data = Dataset(spark, data_dir, settings)
    coefficients = probability.fit_calibration(
        data.mixing_scores, settings.training_cutoff
    )
    holdout_df = _filter_holdout_runs(data.published_probabilities, settings)
    return probability.calibrate(holdout_df, data.store("coefficients", coefficients))


def mixing_baseline_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict mixing probability three days ahead with a baseline fitted on buoy data only."""
    data = Dataset(spark, data_dir, settings)
    observed_profiles = data.measured
    cutoff = settings.training_cutoff
    model = data.store(
        "baseline", probability.fit_baseline(observed_profiles, cutoff, data.physics)
    )
    holdout_df = observed_profiles.where(col("obs_date") >= cutoff)
    return probability.predict_baseline(holdout_df, model, data.physics)


def model_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit per-lake weights for blending the models' mixing probabilities against buoy data."""
    return blending.fit_blend_weights(Dataset(spark, data_dir, settings).mixing_scores)


def stability_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit 80% prediction intervals for observed stability from underdispersed ensembles."""
    data = Dataset(spark, data_dir, settings)
    ensembles = intervals.summarize_stability_ensembles(data.current)
    margins = intervals.fit_margins(ensembles, data.observed, settings.training_cutoff)
    holdout_df = _filter_holdout_runs(ensembles, settings)
    return intervals.predict_intervals(holdout_df, data.store("margins", margins))


def impute_bottom_temperature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a model for imputing a member's bottom temperature and apply it to holdout runs."""
    data = Dataset(spark, data_dir, settings)
    cases, imputation_model = _fit_bottom_imputation(data)
    return imputation.estimate_bottom_temperatures(
        _filter_holdout_runs(cases, settings), imputation_model
    )


def imputed_mixing_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mixing probability for every run, imputing missing bottom readings."""
    data = Dataset(spark, data_dir, settings)
    cases, imputation_model = _fit_bottom_imputation(data)
    estimates = imputation.estimate_bottom_temperatures(cases, imputation_model)
    imputed_df = imputation.impute_mixing_probability(
        data.member_times, estimates, data.physics
    )
    return map_model_ids(imputed_df, data.model_map)


def profile_regimes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster all forecast profiles into six thermal regimes and store the centroids."""
    data = Dataset(spark, data_dir, settings)
    features = materialize(regimes.extract_profile_features(data.profiles))
    model = regimes.fit_regimes(features)
    data.store("centres", model.table(spark))
    return model.assign(features)


def _get_training_pairs(data: Dataset) -> DataFrame:
    return data.temperature_pairs.where(col("obs_date") < data.settings.training_cutoff)


def _fit_bottom_imputation(data: Dataset) -> tuple[DataFrame, DataFrame]:
    cases = materialize(imputation.build_bottom_cases(data.profiles))
    training_df = cases.where(col("reference_date") < data.settings.training_cutoff)
    return cases, data.store("gaps", imputation.fit_depth_pairs(training_df))


def _filter_holdout_runs(df: DataFrame, settings: Settings) -> DataFrame:
    return df.where(col("reference_date") >= settings.training_cutoff)
