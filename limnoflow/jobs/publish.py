"""Publish uploaded submissions to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from limnoflow.functions.dates import utc_date
from limnoflow.operators import validation
from limnoflow.schemas import LEDGER_SLICE_KEY, REJECTED_FILES
from limnoflow.session import run_concurrently
from limnoflow.settings import Project
from limnoflow.sources.folders import materialize, scratch_tables
from limnoflow.sources.ledger import Ledger
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.sources.uploads import parse_submission_files


def open_quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the quarantine table, which stores each rejected file with its rejection ``status``."""
    return PartitionedTable(spark, path, REJECTED_FILES, ["received_month"])


def publish_uploads(
    files: DataFrame,
    ledger: Ledger,
    quarantine: PartitionedTable,
    project: Project = Project(),
) -> None:
    """Validate ``files``, quarantine the rejected ones, and upsert the rest into the ledger.

    An upload replaces only the lakes it contains, and only where nothing newer is published.
    New runs and lakes are append-only; a file is rewritten only if it contains a replaced row.
    """
    ledger.recover()
    with scratch_tables(ledger.spark):
        parsed = materialize(parse_submission_files(files))
        validation_results = materialize(
            validation.validate_files(files, parsed, project)
        )

        def quarantine_rejected() -> None:
            month = trunc(utc_date(col("received_at")), "month")
            rejected = validation.get_rejected_files(
                files, validation_results
            ).withColumn("received_month", month)
            quarantine.replace_slices(
                rejected, rejected.select("received_month", "file_id")
            )

        def upsert_accepted() -> None:
            accepted = validation.get_accepted_rows(parsed, validation_results)
            existing = ledger.read_partitions(accepted)
            latest_uploads = materialize(
                validation.select_latest_uploads(accepted, existing)
            )
            rows = accepted.join(
                latest_uploads, latest_uploads.columns, "left_semi"
            ).distinct()
            ledger.replace_slices(rows, latest_uploads.select(*LEDGER_SLICE_KEY))

        run_concurrently(ledger.spark, quarantine_rejected, upsert_accepted)
