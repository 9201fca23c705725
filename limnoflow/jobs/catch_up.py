"""Scheduled job that backfills runs missing from the ledger and recomputes today's runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from limnoflow.operators import runs
from limnoflow.operators.submissions import Forecaster, map_model_ids, union_metrics
from limnoflow.products import PRODUCTS, Product
from limnoflow.schemas import PUBLISHED, RUN_KEY
from limnoflow.session import run_concurrently
from limnoflow.settings import Project
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import materialize, store, make_unique_path
from limnoflow.sources.ledger import Ledger, open_ledger
from limnoflow.sources.submission_csv import write_submission_files


@dataclass(frozen=True)
class ExportResult:
    """Result of a single catch-up or export call.

    Attributes:
        folder: Directory containing the exported CSV files.
        report_folder: Directory containing the report, stored under ``runs``.
        rows: Computed rows by product. Only valid while the intermediate tables exist.
        report: One row per product and listed run, marked ``skipped`` if the run had no readings.
    """

    folder: str
    report_folder: str
    rows: dict[Product, DataFrame]
    report: DataFrame

    def partitions(self, project: Project) -> DataFrame:
        """Return the ledger partitions that the call overwrote."""
        return _get_ledger_partitions(self.report.where(~col("skipped")), project)


def catch_up(
    archive: FileTable | DataFrame,
    ledger: Ledger,
    forecaster: Forecaster,
    today: date,
    outbox: str,
    products: Sequence[Product] = PRODUCTS,
) -> ExportResult:
    """Compute the pending runs, write their CSV files, and overwrite their ledger partitions.

    The ledger is the only state. Late-arriving runs are picked up by the next call, and published
    runs other than today's are not recomputed. Temperatures for the pending runs are read once for
    all products. The ledger is checked first, so finished runs are pruned when listing ``archive``.

    Each call writes to a new directory under ``outbox`` before publishing, so file delivery is
    at-least-once if the job is interrupted. All products are then committed to the ledger in one
    transaction, so no run is left with partial metrics. Rows are timestamped with the job's start
    time, so a correction that arrives during the job marks them as stale. A ledger with an
    incompatible partition layout is rejected before any file is written to the outbox.
    """
    start_time = datetime.now(UTC)
    ledger.recover()
    pending_runs_df, rows = _compute_pending_products(
        archive, ledger, forecaster, today, products
    )
    timestamped_df = union_metrics(*rows.values()).withColumn(
        "pub_datetime", lit(start_time)
    )
    placement, materialized_df = run_concurrently(
        ledger.spark,
        partial(
            ledger.locate, _get_ledger_partitions(pending_runs_df, forecaster.project)
        ),
        partial(materialize, timestamped_df),
    )
    with ledger.changing() as transaction:
        result, _ = run_concurrently(
            ledger.spark,
            partial(
                _write_export_files, rows, materialized_df, forecaster, today, outbox
            ),
            partial(placement.stage, transaction, materialized_df),
        )
    return result


def export_pending_runs(
    archive: FileTable | DataFrame,
    ledger_path: str,
    forecaster: Forecaster,
    today: date,
    outbox: str,
    products: Sequence[Product] = PRODUCTS,
) -> ExportResult:
    """Export pending runs like :func:`catch_up`, but for an externally managed, read-only ledger.

    Only files are written. Every call exports the same runs again until they appear in the ledger.
    """
    ledger = open_ledger(forecaster.model_map.sparkSession, ledger_path)
    _, rows = _compute_pending_products(archive, ledger, forecaster, today, products)
    return _write_export_files(
        rows, materialize(union_metrics(*rows.values())), forecaster, today, outbox
    )


def _compute_pending_products(
    archive: FileTable | DataFrame,
    ledger: Ledger,
    forecaster: Forecaster,
    today: date,
    products: Sequence[Product],
) -> tuple[DataFrame, dict[Product, DataFrame]]:
    """Return each product's pending runs with readings (by published model ID) and its rows."""
    project = forecaster.project
    marker_partitions_df = ledger.partitions(
        project_id=[project.project_id],
        duration=[project.duration],
        variable=[product.marker for product in products],
        model_id=forecaster.scope.published_names.values(),
    )
    published_runs_df = runs.published_runs(
        marker_partitions_df.to(PUBLISHED), forecaster.model_map, project
    )
    finished_runs = runs.collect_finished_runs(published_runs_df, today)
    pending_df = forecaster.eligible(
        runs.select_pending(archive, finished_runs, products)
    )
    summaries_df = materialize(
        forecaster.summarize(pending_df, products, extra_scan=False)
    )
    product_summaries = {
        product: runs.select_pending(summaries_df, finished_runs, [product])
        for product in products
    }
    run_key_dfs = (
        df.select(lit(p.name).alias("product"), *RUN_KEY)
        for p, df in product_summaries.items()
    )
    rows = {
        product: forecaster.product(product, df)
        for product, df in product_summaries.items()
    }
    return (
        map_model_ids(reduce(DataFrame.union, run_key_dfs), forecaster.model_map),
        rows,
    )


def _get_ledger_partitions(product_runs_df: DataFrame, project: Project) -> DataFrame:
    return product_runs_df.select(
        lit(project.project_id).alias("project_id"),
        lit(project.duration).alias("duration"),
        runs.explode_product_variables(),
        *RUN_KEY,
    )


def _write_export_files(
    rows: dict[Product, DataFrame],
    stored: DataFrame,
    forecaster: Forecaster,
    today: date,
    outbox: str,
) -> ExportResult:
    """Write the CSV files and the report from ``stored``, one materialized copy of all products."""
    output_dir = make_unique_path(outbox, today.isoformat())
    report_dir = f"{output_dir}-reports"
    product_dfs = {
        product: stored.where(col("family") == product.family) for product in rows
    }
    report_dfs = [
        _build_run_report(product, df, forecaster, today)
        for product, df in product_dfs.items()
    ]
    report_df, *_ = run_concurrently(
        stored.sparkSession,
        lambda: store(reduce(DataFrame.unionByName, report_dfs), f"{report_dir}/runs"),
        *[
            partial(write_submission_files, product_dfs[product], product, output_dir)
            for product in product_dfs
        ],
    )
    return ExportResult(output_dir, report_dir, rows, report_df)


def _build_run_report(
    product: Product, rows: DataFrame, forecaster: Forecaster, today: date
) -> DataFrame:
    expected_runs_df = runs.get_todays_runs(forecaster.model_map, today).select(
        col("submission_model_id").alias("model_id"), "reference_date"
    )
    n_rows = count("variable")
    return (
        rows.unionByName(expected_runs_df, allowMissingColumns=True)
        .groupBy(lit(product.name).alias("product"), *RUN_KEY)
        .agg(
            runs.work_list_reason(today).alias("reason"),
            n_rows.alias("n_rows"),
            (n_rows == 0).alias("skipped"),
        )
    )
