"""Derive, publish and check lake stratification forecasts."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit
from pyspark.sql.types import StructType

from limnoflow import schemas
from limnoflow.jobs.catch_up import ExportResult, catch_up, export_pending_runs
from limnoflow.jobs.compaction import TARGET_BYTES, compact
from limnoflow.jobs.publish import open_quarantine_table, publish_uploads
from limnoflow.jobs.repair import repair
from limnoflow.jobs.sync import sync
from limnoflow.operators.bathymetry import find_sites_without_curve
from limnoflow.operators.readings import Scope
from limnoflow.operators.submissions import Forecaster
from limnoflow.plans.catalog import TOPICS, get_all_queries, get_topic_queries
from limnoflow.products import PHYSICAL_METRICS, PRODUCTS
from limnoflow.session import start_session
from limnoflow.settings import DEFAULT_SETTINGS, Blocks, Physics, Project, Settings
from limnoflow.sources import uploads
from limnoflow.sources.archive import stored_archive
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import materialize, scratch_tables, make_unique_path
from limnoflow.sources.ledger import open_ledger
from limnoflow.sources.object_store import configure_object_store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run_catch_up(options: argparse.Namespace) -> None:
    """Publish today's runs and any runs missing from the ledger."""
    _process_pending_runs(options, catch_up, open_ledger)


def _run_export(options: argparse.Namespace) -> None:
    """Export files for today's runs and any runs missing from a read-only ledger."""
    _process_pending_runs(options, export_pending_runs, lambda _spark, path: path)


def _process_pending_runs(
    options: argparse.Namespace,
    job: Callable[..., ExportResult],
    ledger_factory: Callable[[SparkSession, str], object],
) -> None:
    products = [
        product for product in PRODUCTS if options.product in (None, product.name)
    ]
    if PHYSICAL_METRICS in products and not options.bathymetry:
        raise SystemExit(f"{PHYSICAL_METRICS.name} needs --bathymetry")
    spark = start_session(options.master)
    ledger = ledger_factory(spark, configure_object_store(spark, options.ledger))
    with scratch_tables(spark):
        forecaster, reports = _build_forecaster(spark, options)
        archive = _open_archive(spark, options)
        outbox = configure_object_store(spark, options.output)
        result = job(archive, ledger, forecaster, options.today, outbox, products)
        print(f"Files are in {result.folder}")
        _write_reports(reports, result.report_folder)
    result.report.groupBy("product", "reason", "skipped").count().show(truncate=False)


def _repair(options: argparse.Namespace) -> None:
    """Recompute missing or stale lake forecasts in published runs."""
    if not options.bathymetry:
        raise SystemExit("repair needs --bathymetry")
    spark = start_session(options.master)
    forecaster, reports = _build_forecaster(spark, options)
    ledger = open_ledger(spark, configure_object_store(spark, options.ledger))
    repaired_df = repair(_open_archive(spark, options), ledger, forecaster)
    report_dir = make_unique_path(
        configure_object_store(spark, options.output), f"{options.today}-repair"
    )
    _write_reports({**reports, "slices": repaired_df}, report_dir)
    spark.read.parquet(f"{report_dir}/slices").groupBy("reason").count().show()


def _run_publish(options: argparse.Namespace) -> None:
    """Validate a folder of submission files and merge the accepted ones into the ledger."""
    spark = start_session(options.master)
    files_df = uploads.read_upload_folder(
        spark, configure_object_store(spark, options.uploads)
    )
    ledger = open_ledger(spark, configure_object_store(spark, options.ledger))
    quarantine = open_quarantine_table(
        spark, f"{configure_object_store(spark, options.output)}/rejected_files"
    )
    publish_uploads(files_df, ledger, quarantine, Project(options.project_id))
    print(f"All files rejected so far are in {quarantine.path}")
    quarantine.read().groupBy("status").count().show(truncate=False)


def _run_sync(options: argparse.Namespace) -> None:
    """Sync new and changed runs from one ledger to another."""
    spark = start_session(options.master)
    paths = options.source, options.ledger
    report_df = sync(
        *(open_ledger(spark, configure_object_store(spark, path)) for path in paths)
    )
    _write_reports(
        {"partitions": report_df},
        make_unique_path(configure_object_store(spark, options.output), "sync"),
    )
    report_df.groupBy("action").count().show()


def _run_compact(options: argparse.Namespace) -> None:
    """Compact and deduplicate the archive partitions of the selected lakes and models."""
    spark = start_session(options.master)
    archive = stored_archive(spark, configure_object_store(spark, options.archive))
    report_df = compact(
        archive, _build_scope(spark, options), options.file_megabytes << 20
    )
    _write_reports(
        {"runs": report_df},
        make_unique_path(configure_object_store(spark, options.output), "compaction"),
    )
    report_df.groupBy("model_id").sum("n_before", "n_after").show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query and store its result under --output."""
    spark = start_session(options.master)
    settings = Settings(
        project=Project(options.project_id),
        physics=_build_physics(options),
        today=options.today,
        training_cutoff=options.training_cutoff,
        output_dir=configure_object_store(spark, options.output),
        interval=options.every,
        blocks=Blocks(exact_spread=options.exact_spread),
    )
    result_df = get_all_queries()[options.query](spark, options.data, settings)
    path = f"{settings.output_dir}/result-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    result_df.write.parquet(path)
    print(f"The result is in {path}")
    spark.read.parquet(path).show(truncate=False)


def _list_queries(_options: argparse.Namespace) -> None:
    """Describe the named queries."""
    for topic in TOPICS:
        print(inspect.getdoc(topic).splitlines()[0])
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="limnoflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_args = _build_common_parser()
    project_args = _build_project_parser()
    rule_args = _build_rule_parser()
    archive_args = _build_archive_parser()
    input_args = _build_input_parser()

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    for name, handler in (("catch-up", _run_catch_up), ("deliver", _run_export)):
        job_parser = add_command(
            name,
            handler,
            archive_args,
            input_args,
            common_args,
            project_args,
            rule_args,
        )
        job_parser.add_argument(
            "--product", choices=[p.name for p in PRODUCTS], help="default: both"
        )

    add_command(
        "repair",
        _repair,
        archive_args,
        input_args,
        common_args,
        project_args,
        rule_args,
    )

    publish_parser = add_command("publish", _run_publish, common_args, project_args)
    publish_parser.add_argument("--uploads", required=True, help="folder of CSV files")
    publish_parser.add_argument(
        "--ledger", required=True, help="partitioned folder; created if absent"
    )

    sync_parser = add_command("sync", _run_sync, common_args)
    sync_parser.add_argument("--source", required=True, help="the ledger to read")
    sync_parser.add_argument(
        "--ledger", required=True, help="the ledger to change; created if absent"
    )

    add_command("compact", _run_compact, archive_args, common_args).add_argument(
        "--file-megabytes",
        type=int,
        default=TARGET_BYTES >> 20,
        help="default: %(default)s",
    )

    query_parser = add_command("run", _run_query, common_args, project_args, rule_args)
    query_parser.add_argument(
        "query", choices=get_all_queries(), metavar="QUERY", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder or s3:// address of the input tables"
    )
    query_parser.add_argument(
        "--training-cutoff",
        type=date.fromisoformat,
        default=DEFAULT_SETTINGS.training_cutoff,
        help="models learn from the days before this one; default: %(default)s",
    )
    query_parser.add_argument(
        "--every", help="keep a streaming query running, as in '5 minutes'"
    )
    query_parser.add_argument(
        "--exact-spread",
        action="store_true",
        help=f"in energy scores, compare all members even if there are over {Blocks.members}",
    )

    add_command("list", _list_queries)
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", required=True, help="folder for files, reports and results"
    )
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit says"
    )
    return parser


def _build_project_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--project-id", default=Project.project_id, help="default: %(default)s"
    )
    return parser


def _build_rule_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the issue date that a catch-up always redoes; default: today in UTC",
    )
    parser.add_argument(
        "--density-cutoff",
        type=float,
        default=Physics.density_cutoff,
        help="a lake is mixed below this top-to-bottom difference; default: %(default)s kg/m3",
    )
    parser.add_argument(
        "--min-gradient",
        type=float,
        default=Physics.min_gradient,
        help="least gradient of a seasonal thermocline; default: %(default)s kg/m3 per metre",
    )
    return parser


def _build_archive_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--archive", required=True, help="Parquet folder or s3:// address"
    )
    parser.add_argument(
        "--sites",
        nargs="+",
        required=True,
        help="a Parquet table, or SITE=RESERVOIR pairs",
    )
    parser.add_argument(
        "--models",
        nargs="+",
        required=True,
        help="a Parquet table, or ARCHIVED=PUBLISHED pairs",
    )
    return parser


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--ledger", required=True, help="partitioned folder; may be absent"
    )
    parser.add_argument(
        "--bathymetry", help="Parquet table, or .csv files read by position"
    )
    parser.add_argument(
        "--issued",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="read only the runs of these issue dates, to take a long backfill in steps",
    )
    return parser


def _open_archive(spark: SparkSession, options: argparse.Namespace) -> FileTable:
    archive = stored_archive(spark, configure_object_store(spark, options.archive))
    if options.issued:
        return archive.where(col("reference_date").between(*options.issued))
    return archive


def _build_physics(options: argparse.Namespace) -> Physics:
    return Physics(
        density_cutoff=options.density_cutoff, min_gradient=options.min_gradient
    )


def _build_scope(spark: SparkSession, options: argparse.Namespace) -> Scope:
    sites_df = _load_table_or_pairs(spark, options.sites, schemas.SITES)
    return Scope(
        sites_df, _load_table_or_pairs(spark, options.models, schemas.MODEL_MAP)
    )


def _build_forecaster(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Forecaster, dict[str, DataFrame]]:
    """Build a forecaster from the CLI options, along with bathymetry data quality reports."""
    scope = _build_scope(spark, options)
    bathymetry_df = None
    reports = {}
    if options.bathymetry:
        path = configure_object_store(spark, options.bathymetry)
        if path.lower().endswith(".csv"):
            files_df = uploads.read_upload_folder(spark, path)
            bathymetry_df = materialize(uploads.parse_bathymetry_files(files_df))
            reports["malformed_lines"] = uploads.find_malformed_lines(bathymetry_df)
        else:
            bathymetry_df = spark.read.schema(schemas.BATHYMETRY).parquet(path)
        reports["sites_without_curve"] = find_sites_without_curve(
            bathymetry_df, scope.sites
        )
    project = Project(options.project_id)
    return Forecaster(scope, bathymetry_df, project, _build_physics(options)), reports


def _load_table_or_pairs(
    spark: SparkSession, values: Sequence[str], schema: StructType
) -> DataFrame:
    """Read a Parquet table, or populate the schema's first two columns from ``KEY=VALUE`` pairs."""
    if len(values) == 1 and ("/" in values[0] or "=" not in values[0]):
        return spark.read.schema(schema).parquet(
            configure_object_store(spark, values[0])
        )
    if not all("=" in value for value in values):
        raise SystemExit(
            f"expected one table or KEY=VALUE pairs, not {' '.join(values)}"
        )
    pairs = dict(value.split("=", 1) for value in values)
    map_col = create_map(*[lit(text) for pair in pairs.items() for text in pair])
    return spark.range(1).select(explode(map_col).alias(*schema.names[:2])).to(schema)


def _write_reports(reports: dict[str, DataFrame], report_dir: str) -> None:
    for name, report_df in reports.items():
        report_df.write.parquet(f"{report_dir}/{name}")
    print(f"Reports are in {report_dir}")
