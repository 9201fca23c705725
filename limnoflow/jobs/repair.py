"""Backfill and refresh published runs, which the scheduled job never reprocesses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from limnoflow.operators import runs
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.ledger import compute_slice_checksums, build_slice_inventory
from limnoflow.operators.submissions import Forecaster
from limnoflow.schemas import LEDGER_SLICE_KEY, RUN_KEY
from limnoflow.session import run_concurrently
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import materialize, materialize_step
from limnoflow.sources.ledger import Ledger


def repair(
    archive: FileTable | DataFrame, ledger: Ledger, forecaster: Forecaster
) -> DataFrame:
    """Recompute only the lakes that are missing or stale in a published run.

    Returns one row per repaired slice, with the reason and the row counts before and after.
    """
    return materialize_step(
        ledger.spark, lambda: _repair_slices(archive, ledger, forecaster)
    )


def _repair_slices(
    archive: FileTable | DataFrame, ledger: Ledger, forecaster: Forecaster
) -> DataFrame:
    started_at = datetime.now(UTC)
    ledger.recover()
    project = forecaster.project
    published = ledger.read(
        project_id=[project.project_id], duration=[project.duration]
    )
    inventory, deliveries = run_concurrently(
        ledger.spark,
        lambda: materialize(build_slice_inventory(published, project)),
        lambda: materialize(runs.get_last_deliveries(forecaster.eligible(archive))),
    )
    published_runs = runs.published_runs(inventory, forecaster.model_map, project)
    repair_plan = materialize(
        runs.find_slices_to_repair(deliveries, published_runs, inventory)
        .withColumns(
            {"project_id": lit(project.project_id), "duration": lit(project.duration)}
        )
        .join(inventory, LEDGER_SLICE_KEY, "left")
        .select(
            *LEDGER_SLICE_KEY, "reason", coalesce("n_rows", lit(0)).alias("n_before")
        )
    )
    slices = repair_plan.select(*LEDGER_SLICE_KEY)
    recomputed = _recompute_slices(slices, archive, forecaster)
    ledger.replace_slices(
        recomputed.withColumn("pub_datetime", lit(started_at)), slices
    )
    return repair_plan.join(
        compute_slice_checksums(ledger.read_slices(slices)), LEDGER_SLICE_KEY
    ).select(
        *runs.VARIABLE_SLICE_KEY,
        "reason",
        "n_before",
        col("n_rows").alias("n_after"),
        "abs_total",
    )


def _recompute_slices(
    slices: DataFrame, archive: FileTable | DataFrame, forecaster: Forecaster
) -> DataFrame:
    """Recompute the rows of ``slices``, reading only the archive partitions for their runs."""
    lake_runs = materialize(
        slices.withColumnRenamed("model_id", "submission_model_id")
        .join(forecaster.model_map, "submission_model_id")
        .select(*RUN_KEY, "site_id")
        .distinct()
    )
    affected = archive.where(runs.is_in_runs(lake_runs))
    inputs = join_lookup(
        forecaster.eligible(affected), lake_runs, lake_runs.columns, "left_semi"
    )
    return join_lookup(
        forecaster.both_products(inputs), slices, LEDGER_SLICE_KEY, "left_semi"
    )
