"""Streaming job that processes the live buoy feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from limnoflow import schemas
from limnoflow.functions.dates import utc_date
from limnoflow.operators import observations
from limnoflow.operators.basins import Basins
from limnoflow.schemas import SITE_DAY_KEY
from limnoflow.session import run_concurrently
from limnoflow.settings import Physics
from limnoflow.sources.folders import materialize
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.streaming.runner import StreamJob


def open_valid_readings(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the valid buoy readings table. Duplicates share a date partition and count only once."""
    return PartitionedTable(spark, path, schemas.VALID_READINGS, ["obs_date"])


def open_late_readings(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the deduplicated table of readings that arrived too late to be included."""
    return PartitionedTable(spark, path, schemas.LATE_READINGS, ["received_month"])


def observed_metrics_job(
    buoy_df: DataFrame,
    basins: Basins,
    folder: str,
    physics: Physics = Physics(),
    late_hours: int = 72,
) -> StreamJob:
    """Build a job that updates each lake's daily metrics and stores late readings separately.

    Lateness is determined from a reading's own event and arrival timestamps. A watermark would
    depend on data received from other lakes, making the result sensitive to file order.
    """
    spark = buoy_df.sparkSession
    history_table = open_valid_readings(spark, f"{folder}/history")
    late_table = open_late_readings(spark, f"{folder}/late_readings")
    result_table = PartitionedTable(
        spark, f"{folder}/metrics", schemas.DAILY_METRICS, ["obs_date"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        is_late = observations.is_late(late_hours)
        received_month = trunc(utc_date(col("received_at")), "month")
        late_df = (
            batch_df.where(is_late)
            .distinct()
            .withColumn("received_month", received_month)
        )
        valid_df = observations.get_valid_readings(batch_df.where(~is_late))
        affected_keys_df = materialize(valid_df.select(*SITE_DAY_KEY).distinct())
        daily_df = observations.daily_temperatures(
            valid_df.unionByName(history_table.read_slices(affected_keys_df))
        )
        profiles_df = observations.build_daily_profiles(daily_df, physics)
        metrics_df = observations.compute_daily_metrics(profiles_df, basins, physics)
        run_concurrently(
            spark,
            lambda: result_table.replace_slices(metrics_df, affected_keys_df),
            lambda: late_table.replace_slices(
                late_df, late_df.select("received_month", "reading_id")
            ),
            lambda: history_table.append(valid_df),
        )

    return StreamJob([buoy_df], process_batch, result_table, folder, [history_table])
