"""Streaming jobs that write to or read from the ledger: upload inbox, mixing alerts and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from limnoflow import schemas
from limnoflow.functions.dates import utc_date
from limnoflow.jobs.publish import open_quarantine_table, publish_uploads
from limnoflow.operators import ledger, observations, verification
from limnoflow.products import MIXED
from limnoflow.schemas import SITE_DAY_KEY
from limnoflow.session import run_concurrently
from limnoflow.settings import Physics, Project
from limnoflow.sources.files import Table
from limnoflow.sources.folders import materialize
from limnoflow.sources.ledger import Ledger
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.streaming.buoys import open_valid_readings
from limnoflow.streaming.runner import Feed, StreamJob, get_feed_session


def inbox_job(
    uploads_df: DataFrame,
    ledger_table: Ledger,
    folder: str,
    project: Project = Project(),
) -> StreamJob:
    """Build a job that validates incoming uploads and merges accepted ones into the ledger."""
    quarantine_table = open_quarantine_table(
        uploads_df.sparkSession, f"{folder}/rejected_files"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        publish_uploads(batch_df, ledger_table, quarantine_table, project)

    return StreamJob([uploads_df], process_batch, ledger_table, folder)


def alerts_job(published: Feed, folder: str, project: Project = Project()) -> StreamJob:
    """Build a job that incrementally updates mixing alerts.

    A late-arriving forecast issue can retract an existing alert, so every series affected by a
    batch is recomputed from its history. Tables are partitioned by the forecast's target date.
    """
    spark = get_feed_session(published)
    history_table = _open_probability_versions(spark, f"{folder}/history")
    result_table = PartitionedTable(
        spark, f"{folder}/alerts", schemas.ALERTS, ["obs_date"], "site_id"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_versions_df = _get_probability_versions(batch_df, project)
        series_keys_df = materialize(
            new_versions_df.select(*SITE_DAY_KEY, "model_id", "datetime").distinct()
        )
        probabilities_df = ledger.get_mixing_probabilities(
            new_versions_df.unionByName(history_table.read_slices(series_keys_df))
        )
        alerts_df = ledger.find_mixing_alerts(probabilities_df).withColumn(
            "obs_date", _forecast_date()
        )
        run_concurrently(
            spark,
            lambda: result_table.replace_slices(alerts_df, series_keys_df),
            lambda: history_table.append(new_versions_df),
        )

    return StreamJob(
        [_filter_mixing_forecasts(published, project)],
        process_batch,
        result_table,
        folder,
        [history_table],
    )


def scores_job(
    published: Feed,
    buoy_df: DataFrame,
    folder: str,
    project: Project = Project(),
    physics: Physics = Physics(),
) -> StreamJob:
    """Build a job that updates mixing Brier scores as forecasts or readings arrive or change.

    Spark's stream-stream joins cannot retract rows. Instead, both streams feed a single query, and
    every lake and day affected by either stream is rescored from the two history tables.
    """
    spark = get_feed_session(published)
    forecast_history = _open_probability_versions(spark, f"{folder}/forecast_history")
    reading_history = open_valid_readings(spark, f"{folder}/reading_history")
    result_table = PartitionedTable(
        spark, f"{folder}/scores", schemas.MIXING_SCORES, ["obs_date"], "site_id"
    )

    def process_batch(
        new_forecasts_df: DataFrame, new_readings_df: DataFrame, _batch_id: int
    ) -> None:
        new_versions_df = _get_probability_versions(new_forecasts_df, project)
        batch_keys_df = new_versions_df.select(SITE_DAY_KEY).union(
            new_readings_df.select(SITE_DAY_KEY)
        )
        affected_keys_df = materialize(batch_keys_df.distinct())
        versions_df = new_versions_df.unionByName(
            forecast_history.read_slices(affected_keys_df)
        )
        readings_df = new_readings_df.unionByName(
            reading_history.read_slices(affected_keys_df)
        )
        scores_df = verification.mixing_scores(
            ledger.get_mixing_probabilities(versions_df),
            observations.build_daily_profiles(
                observations.daily_temperatures(readings_df), physics
            ),
        ).withColumn("obs_date", _forecast_date())
        run_concurrently(
            spark,
            lambda: result_table.replace_slices(scores_df, affected_keys_df),
            lambda: forecast_history.append(new_versions_df),
            lambda: reading_history.append(new_readings_df),
        )

    feeds = [
        _filter_mixing_forecasts(published, project),
        observations.get_valid_readings(buoy_df),
    ]
    return StreamJob(
        feeds, process_batch, result_table, folder, [forecast_history, reading_history]
    )


def _open_probability_versions(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, schemas.PROBABILITY_VERSIONS, ["obs_date"])


def _filter_mixing_forecasts(published: Table, project: Project) -> Table:
    return ledger.filter_by_project(published, project).where(col("variable") == MIXED)


def _get_probability_versions(published_df: DataFrame, project: Project) -> DataFrame:
    versions_df = ledger.get_metric_versions(published_df, project).where(
        ledger.is_mixing_probability()
    )
    return versions_df.withColumn("obs_date", _forecast_date())


def _forecast_date() -> Column:
    return utc_date(col("datetime"))
