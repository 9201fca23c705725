"""Streaming jobs that process all available files and then stop.

Rerunning a job with the same output directory resumes it from its checkpoint. If the settings
specify an ``interval``, the job keeps polling for new files instead of stopping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from limnoflow.operators.ledger import compute_slice_checksums
from limnoflow.plans.dataset import Dataset
from limnoflow.settings import DEFAULT_SETTINGS, Settings
from limnoflow.streaming import archive, buoys, ledger


def stream_physical_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update stability and thermocline forecasts as archive files arrive."""
    data = Dataset(spark, data_dir, settings)
    source = data.stored_archive
    output_dir = data.output("live_physical_metrics")
    return archive.physical_metrics_job(source, data.forecaster, output_dir).run(
        settings.interval
    )


def stream_mixing_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update the mixing probability as members and corrections arrive."""
    data = Dataset(spark, data_dir, settings)
    source = data.stored_archive
    output_dir = data.output("live_mixing_probability")
    job = archive.mixing_probability_job(source, data.mixing_forecaster, output_dir)
    return job.run(settings.interval)


def stream_run_arrivals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize archive deliveries to detect when a run arrives or is redelivered."""
    data = Dataset(spark, data_dir, settings)
    source = data.stored_archive
    output_dir = data.output("live_run_arrivals")
    return archive.run_arrivals_job(source, output_dir).run(settings.interval)


def stream_submission_inbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge uploads into the ledger as they arrive and return checksums of the uploaded slices."""
    data = Dataset(spark, data_dir, settings)
    source = data.stream("submission_files")
    output_dir = data.output("live_inbox")
    job = ledger.inbox_job(source, data.copy_ledger(), output_dir, data.project)
    return compute_slice_checksums(job.run(settings.interval).dropna(subset="file_id"))


def stream_observed_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the buoy stream into daily metrics, quarantining readings over 72 hours late."""
    data = Dataset(spark, data_dir, settings)
    source = data.stream("buoy_readings")
    output_dir = data.output("live_observed_metrics")
    job = buoys.observed_metrics_job(
        source, data.forecaster.basins, output_dir, data.physics
    )
    return job.run(settings.interval)


def stream_mixing_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Raise an alert when a model first predicts a lake is mixed; clear it when it no longer does."""
    data = Dataset(spark, data_dir, settings)
    source = data.stored_ledger
    output_dir = data.output("live_mixing_alerts")
    return (
        ledger.alerts_job(source, output_dir, data.project)
        .run(settings.interval)
        .drop("obs_date")
    )


def stream_mixing_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score mixing probabilities as soon as both the forecast and observations are available."""
    data = Dataset(spark, data_dir, settings)
    sources = data.stored_ledger, data.stream("buoy_readings")
    job = ledger.scores_job(
        *sources, data.output("live_mixing_scores"), data.project, data.physics
    )
    return job.run(settings.interval).drop("obs_date")
