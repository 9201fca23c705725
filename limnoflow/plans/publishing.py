"""Queries that generate the two products and publish generated or uploaded data to the ledger."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from limnoflow.functions.dates import is_before
from limnoflow.jobs import catch_up as scheduled
from limnoflow.jobs.publish import open_quarantine_table, publish_uploads
from limnoflow.jobs.repair import repair
from limnoflow.operators.bathymetry import find_sites_without_curve
from limnoflow.operators.ledger import compute_checksums, compute_slice_checksums
from limnoflow.operators.submissions import format_published
from limnoflow.plans.dataset import Dataset
from limnoflow.products import MIXED_BINARY, PHYSICAL_METRICS, PRODUCTS, Product
from limnoflow.schemas import LEDGER_PARTITION_COLUMNS, PUBLISHED, RUN_KEY
from limnoflow.session import run_concurrently
from limnoflow.settings import DEFAULT_SETTINGS, Settings
from limnoflow.sources.folders import materialize, scratch_tables
from limnoflow.sources.ledger import COMMON_PARTITION_COLUMNS, open_ledger
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.sources.submission_csv import (
    describe_submission_files,
    file_name,
    write_submission_files,
)

_CHECKSUM_COLUMNS = ["n_rows", "n_sites", "n_values", "abs_total"]


def physical_metrics_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each member's stability and thermocline depth as one CSV per model and issue date.

    Lakes without a hypsographic curve get null stability and are listed in ``sites_without_curve``.
    """
    data = Dataset(spark, data_dir, settings)
    metrics_df, _ = data.store_all(
        physical_metrics=data.physical_metrics,
        sites_without_curve=find_sites_without_curve(data.bathymetry, data.sites),
    )
    write_submission_files(metrics_df, PHYSICAL_METRICS, data.output("submissions"))
    return metrics_df


def mixing_probability_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each lake's mixing probability as one CSV per model and issue date."""
    data = Dataset(spark, data_dir, settings)
    probability_df = data.store("mixing_probability", data.mixing_probability)
    write_submission_files(probability_df, MIXED_BINARY, data.output("submissions"))
    return probability_df


def physical_metrics_catch_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish today's and any missing stability and thermocline runs, and return their rows."""
    data = Dataset(spark, data_dir, settings)
    result = scheduled.catch_up(
        data.stored_archive,
        data.copy_ledger(),
        data.forecaster,
        settings.today,
        data.output("submissions"),
        [PHYSICAL_METRICS],
    )
    return result.rows[PHYSICAL_METRICS]


def mixing_probability_catch_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish today's and any missing mixing probability runs, and return their rows."""
    data = Dataset(spark, data_dir, settings)
    result = scheduled.catch_up(
        data.stored_archive,
        data.copy_ledger(),
        data.mixing_forecaster,
        settings.today,
        data.output("submissions"),
        [MIXED_BINARY],
    )
    return result.rows[MIXED_BINARY]


def catch_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish pending runs of both products and return checksums for each ledger partition."""
    data = Dataset(spark, data_dir, settings)
    ledger = data.copy_ledger()
    archive = data.stored_archive
    with scratch_tables(spark):
        outbox = data.output("submissions")
        result = scheduled.catch_up(
            archive, ledger, data.forecaster, settings.today, outbox
        )
    rewritten = result.partitions(data.project).withColumn("rewritten", lit(True))
    return (
        compute_checksums(ledger.read(), LEDGER_PARTITION_COLUMNS)
        .join(rewritten, LEDGER_PARTITION_COLUMNS, "left")
        .fillna({"rewritten": False})
        .select(*LEDGER_PARTITION_COLUMNS, "rewritten", *_CHECKSUM_COLUMNS)
    )


def catch_up_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the scheduled job on an empty ledger: backfill two days ago, skip a day, run today.

    Each execution reads only the archive rows that had arrived by the end of its day.
    """
    data = Dataset(spark, data_dir, settings)
    ledger = open_ledger(spark, data.output("ledger"))
    outbox = data.output("submissions")
    partition_dfs = []
    for day in (settings.today - timedelta(days=2), settings.today):
        snapshot_df = data.scoped_archive.where(
            is_before(col("pub_datetime"), day + timedelta(days=1))
        )
        with scratch_tables(spark):
            result = scheduled.catch_up(
                snapshot_df, ledger, data.forecaster, day, outbox
            )
        partition_dfs.append(
            result.partitions(data.project).withColumn("day", lit(day))
        )
    keys = ["variable", *RUN_KEY]
    written_partitions = reduce(DataFrame.unionByName, partition_dfs)
    last_published = written_partitions.groupBy(*keys).agg(
        F.max("day").alias("published_on")
    )
    return last_published.join(compute_checksums(ledger.read(), keys), keys)


def deliver_missing_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export runs missing from an externally managed ledger to an outbox and list the files.

    The ledger is ``public_ledger`` in the output directory. If it does not exist, it is created
    from ``published_forecasts`` with the public layout, which is not partitioned by issue date.
    """
    data = Dataset(spark, data_dir, settings)
    ledger = PartitionedTable(
        spark, data.output("public_ledger"), PUBLISHED, COMMON_PARTITION_COLUMNS
    )
    if not ledger.exists():
        ledger.create(data.published)
    with scratch_tables(spark):
        result = scheduled.export_pending_runs(
            data.stored_archive,
            ledger.path,
            data.forecaster,
            settings.today,
            data.output("outbox"),
        )
    manifest_df = (
        result.report.withColumn("file_name", file_name(col("product")))
        .withColumnRenamed("model_id", "submission_model_id")
        .join(data.model_map, "submission_model_id")
        .select("file_name", "product", *RUN_KEY, "reason")
    )
    file_summary_df = describe_submission_files(spark, result.folder)
    return manifest_df.join(file_summary_df.drop("header"), "file_name")


def repair_published_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute missing and stale lakes in published runs and merge them into the ledger."""
    data = Dataset(spark, data_dir, settings)
    return repair(data.stored_archive, data.copy_ledger(), data.forecaster)


def publish_submissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge valid uploads into the ledger and return checksums for each ledger slice."""
    data = Dataset(spark, data_dir, settings)
    ledger = data.copy_ledger()
    quarantine = open_quarantine_table(spark, data.output("rejected_files"))
    publish_uploads(data.uploads("submission_files"), ledger, quarantine, data.project)
    return compute_slice_checksums(ledger.read())


def write_submission_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the latest published forecasts as CSV, then read the files back and summarize them."""
    data = Dataset(spark, data_dir, settings)
    output_dir = data.output("submissions")
    with scratch_tables(spark):
        latest_df = materialize(data.current)

        def export_product(product: Product) -> None:
            submission_df = format_published(latest_df, product, data.project)
            write_submission_files(submission_df, product, output_dir)

        run_concurrently(
            spark, *[partial(export_product, product) for product in PRODUCTS]
        )
    return describe_submission_files(spark, output_dir)
