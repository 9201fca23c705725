"""Streaming jobs that process forecast archive files as they arrive.

Archive rows can arrive arbitrarily late, so a watermark cannot bound a state store of readings.
Jobs that need earlier readings keep them in a history table instead, grouped into profiles. History
and result tables are partitioned by run and lake bucket, and each batch reads and rewrites only the
affected partitions. Appending a batch twice is safe because duplicates do not change the results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, pmod, unix_micros
from pyspark.sql.types import IntegerType, StructField, StructType

from limnoflow import schemas
from limnoflow.functions.numeric import finite_or_null
from limnoflow.operators import mixing, readings
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.stratification import compute_profile_metrics
from limnoflow.operators.submissions import Forecaster, map_model_ids
from limnoflow.products import PHYSICAL_METRICS
from limnoflow.schemas import ISSUE_KEY, PROFILE_KEY, RUN_KEY
from limnoflow.session import run_concurrently
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import HadoopFolder, materialize
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.streaming.runner import Feed, StreamJob, get_feed_session

_BUCKET_COLUMN = "lake_bucket"
_MAX_BUCKETS = 256


def physical_metrics_job(
    archive: Feed, forecaster: Forecaster, folder: str, lakes_per_bucket: int = 4096
) -> StreamJob:
    """Build a job that updates stability and thermocline depth for changed profiles only."""
    spark = get_feed_session(archive)
    bucket = _assign_lake_bucket(forecaster, folder, lakes_per_bucket)
    history_table = _open_bucketed_table(spark, f"{folder}/history", schemas.PROFILES)
    result_table = _open_bucketed_table(
        spark, f"{folder}/metrics", schemas.METRIC_FORECASTS
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_readings_df = forecaster.eligible(batch_df)
        affected_keys_df = new_readings_df.select(*PROFILE_KEY, bucket).distinct()
        history_df = readings.explode_levels(
            history_table.read_slices(affected_keys_df)
        )
        profiles_df = materialize(
            readings.profiles(new_readings_df.unionByName(history_df))
        )
        metrics_df = compute_profile_metrics(
            profiles_df, forecaster.basins, forecaster.physics
        )
        output_df = forecaster.product(PHYSICAL_METRICS, metrics_df).select("*", bucket)
        replace_keys_df = forecaster.as_published(
            profiles_df.select(*PROFILE_KEY, bucket)
        )
        run_concurrently(
            spark,
            lambda: result_table.replace_slices(output_df, replace_keys_df),
            lambda: history_table.append(profiles_df.select("*", bucket)),
        )

    feed = _filter_archive_feed(archive, forecaster)
    return StreamJob(
        [feed],
        process_batch,
        result_table,
        folder,
        [history_table],
        bookkeeping=[_BUCKET_COLUMN],
    )


def mixing_probability_job(
    archive: Feed, forecaster: Forecaster, folder: str, lakes_per_bucket: int = 4096
) -> StreamJob:
    """Build a job that incrementally updates mixing probabilities.

    A single new depth can shift an ensemble member's bottom depth, changing or removing any of its
    time steps. Every forecast issue affected by a batch is therefore replaced in full. An interior
    reading can never become a profile's top or bottom, so the history stores only boundary levels.
    """
    spark = get_feed_session(archive)
    bucket = _assign_lake_bucket(forecaster, folder, lakes_per_bucket)
    history_table = _open_bucketed_table(spark, f"{folder}/history", schemas.PROFILES)
    result_table = _open_bucketed_table(
        spark, f"{folder}/probabilities", schemas.MIXING_FORECASTS
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        boundaries_df = mixing.get_boundary_levels(forecaster.eligible(batch_df))
        new_profiles_df = materialize(boundaries_df.select("*", bucket))
        issue_keys_df = materialize(
            new_profiles_df.select(*ISSUE_KEY, _BUCKET_COLUMN).distinct()
        )
        history_df = join_lookup(
            history_table.read_partitions(issue_keys_df),
            issue_keys_df,
            ISSUE_KEY,
            "left_semi",
        )
        output_df = forecaster.mixing_probability(
            readings.explode_levels(new_profiles_df.unionByName(history_df))
        )
        replace_keys_df = map_model_ids(issue_keys_df, forecaster.model_map)
        run_concurrently(
            spark,
            lambda: result_table.replace_slices(
                output_df.select("*", bucket), replace_keys_df
            ),
            lambda: history_table.append(new_profiles_df),
        )

    feed = _filter_archive_feed(archive, forecaster)
    return StreamJob(
        [feed],
        process_batch,
        result_table,
        folder,
        [history_table],
        bookkeeping=[_BUCKET_COLUMN],
    )


def run_arrivals_job(archive: Feed, folder: str, gap_minutes: int = 60) -> StreamJob:
    """Build a job that sessionizes each run's arrivals into bursts, split on gaps over the limit.

    Each batch is pre-aggregated into time spans too short to contain such a gap. These are merged
    with the stored bursts of the affected runs only, so a late row can bridge two bursts. Each run
    records the last batch ID applied to it, so a replayed batch is never counted twice.
    """
    result_table = PartitionedTable(
        get_feed_session(archive), f"{folder}/bursts", schemas.BURSTS, RUN_KEY
    )
    gap_micros = gap_minutes * 60_000_000

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        span = floor(unix_micros("pub_datetime") / gap_micros).alias("span")
        spans_df = materialize(
            batch_df.groupBy(*RUN_KEY, span).agg(
                F.min("pub_datetime").alias("first_at"),
                F.max("pub_datetime").alias("last_at"),
                count("*").alias("n_rows"),
                count_if(finite_or_null(col("prediction")).isNull()).alias("n_missing"),
            )
        )
        result_table.recover()
        existing_df = result_table.read_partitions(spans_df)
        unprocessed_df = spans_df.join(
            existing_df.where(col("batch") == batch_id), RUN_KEY, "left_anti"
        )
        merged_df = _merge_spans(
            existing_df.unionByName(unprocessed_df, allowMissingColumns=True),
            gap_micros,
        )
        result_table.replace_partitions(merged_df.withColumn("batch", lit(batch_id)))

    return StreamJob(
        [archive], process_batch, result_table, folder, bookkeeping=["batch"]
    )


def _filter_archive_feed(archive: Feed, forecaster: Forecaster) -> Feed:
    if isinstance(archive, FileTable):
        return forecaster.scope.narrow(archive)
    return archive.where(readings.is_temperature())


def _merge_spans(spans_df: DataFrame, gap_micros: int) -> DataFrame:
    run_window = Window.partitionBy(*RUN_KEY).orderBy("first_at")
    previous_end = F.max("last_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "begins", unix_micros("first_at") - unix_micros(previous_end) > gap_micros
        )
        .withColumn("burst", count_if("begins").over(run_window))
        .groupBy(*RUN_KEY, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(name).alias(name) for name in ("n_rows", "n_missing")],
        )
    )


def _assign_lake_bucket(
    forecaster: Forecaster, folder: str, lakes_per_bucket: int
) -> Column:
    """Hash each lake to a bucket. The bucket count is fixed on first start from the lake count."""
    marker_folder = HadoopFolder(
        forecaster.model_map.sparkSession, f"{folder}/n_buckets"
    )
    if not marker_folder.names():
        n_buckets = math.ceil(forecaster.scope.sites.count() / lakes_per_bucket)
        marker_folder.touch(str(min(max(n_buckets, 1), _MAX_BUCKETS)))
    return pmod(F.hash("site_id"), lit(int(marker_folder.names()[0]))).alias(
        _BUCKET_COLUMN
    )


def _open_bucketed_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    bucketed_schema = StructType([*schema, StructField(_BUCKET_COLUMN, IntegerType())])
    return PartitionedTable(spark, path, bucketed_schema, [*RUN_KEY, _BUCKET_COLUMN])
