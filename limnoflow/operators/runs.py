"""Reconcile archive runs against the ledger to find pending work.

A run counts as published for a product once the ledger has at least one row, for any site, with
the product's marker variable and the model's submission ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    median,
    size,
    unix_date,
    when,
)

from limnoflow.functions.dates import hours_between, utc_midnight
from limnoflow.functions.numeric import finite_or_null
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.ledger import filter_by_project
from limnoflow.operators.readings import Scope, filter_eligible_rows, profiles
from limnoflow.products import PRODUCTS, Product
from limnoflow.schemas import READING_KEY, RUN_KEY
from limnoflow.settings import Project
from limnoflow.sources.files import Table

PRODUCT_RUN_KEY = ["product", *RUN_KEY]
VARIABLE_SLICE_KEY = ["variable", *RUN_KEY, "site_id"]

_MAX_RANGES = 4


def build_archive_inventory(archive: DataFrame) -> DataFrame:
    """Return the counts and time range of every run in the unfiltered archive."""
    return (
        archive.groupBy(*RUN_KEY, "site_id", "variable")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("forecast") == 1).alias("n_forecast"),
            count_if(finite_or_null(col("prediction")).isNull()).alias("n_missing"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
        .groupBy(*RUN_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_forecast", "n_missing")
            ],
            count_distinct("site_id").alias("n_sites"),
            count_distinct("variable").alias("n_variables"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def summarize_coverage(**datasets: DataFrame) -> DataFrame:
    """Return run counts, row counts and the issue date range per dataset, variable and model."""
    labelled_dfs = [
        df.select(lit(name).alias("dataset"), "variable", *RUN_KEY)
        for name, df in datasets.items()
    ]
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("dataset", "variable", "model_id")
        .agg(
            count_distinct("reference_date").alias("n_runs"),
            count("*").alias("n_rows"),
            F.min("reference_date").alias("first_run"),
            F.max("reference_date").alias("last_run"),
        )
    )


def get_distinct_runs(eligible_df: DataFrame) -> DataFrame:
    """Return the distinct runs that have temperature forecasts."""
    return eligible_df.select(*RUN_KEY).distinct()


def is_publication_marker() -> Column:
    """Return whether a ledger row's variable marks a product as published."""
    return col("variable").isin([product.marker for product in PRODUCTS])


def published_runs(
    ledger_df: DataFrame, model_map: DataFrame, project: Project = Project()
) -> DataFrame:
    """Return one row per product and published run, with both model IDs and publication times."""
    product = coalesce(*[when(col("variable") == p.marker, p.name) for p in PRODUCTS])
    markers_df = (
        filter_by_project(ledger_df, project)
        .where(is_publication_marker())
        .groupBy(
            product.alias("product"),
            col("model_id").alias("submission_model_id"),
            "reference_date",
        )
        .agg(
            F.min("pub_datetime").alias("first_published"),
            F.max("pub_datetime").alias("last_published"),
        )
    )
    return join_lookup(markers_df, model_map, ["submission_model_id"])


def flag_submitted(
    runs: DataFrame, published_df: DataFrame, model_map: DataFrame
) -> DataFrame:
    """Return one row per run and product, flagged ``submitted`` if it is in ``published_df``."""
    submitted_df = published_df.select(*PRODUCT_RUN_KEY, lit(True).alias("submitted"))
    return (
        join_lookup(_explode_by_product(runs), model_map, ["model_id"])
        .join(submitted_df, PRODUCT_RUN_KEY, "left")
        .fillna({"submitted": False})
    )


def find_missing_runs(
    runs: DataFrame, published_df: DataFrame, model_map: DataFrame
) -> DataFrame:
    """Return the run and product combinations that have not been published."""
    return (
        flag_submitted(runs, published_df, model_map)
        .where(~col("submitted"))
        .drop("submitted")
    )


def collect_finished_runs(published_df: DataFrame, today: date) -> list[Row]:
    """Collect the published runs, excluding today's, as (product, model ID, epoch day) rows."""
    finished_df = published_df.where(col("reference_date") != today)
    return finished_df.select(
        "product", "model_id", unix_date("reference_date")
    ).collect()


def select_pending(
    table: Table, finished_runs: Sequence[Row], products: Sequence[Product] = PRODUCTS
) -> Table:
    """Filter out the runs that are finished for every one of ``products``.

    The filters are literal predicates on model and date, so they can be pushed down. If the
    archive has not been listed yet, a daily job prunes historical partitions without listing them.
    In an unpartitioned table it skips their row groups.
    """
    runs_per_product = [
        {run[1:] for run in finished_runs if run.product == p.name} for p in products
    ]
    for model, model_runs in groupby(
        sorted(set.intersection(*runs_per_product)), key=itemgetter(0)
    ):
        table = table.where(
            (col("model_id") != model) | ~_is_issued_on([day for _, day in model_runs])
        )
    return table


def is_in_runs(runs: DataFrame) -> Column:
    """Build a pushdown-friendly predicate on model and date that matches rows in ``runs``."""
    run_keys = sorted(
        runs.select("model_id", unix_date("reference_date")).distinct().collect()
    )
    predicates = (
        (col("model_id") == model) & _is_issued_on([day for _, day in model_runs])
        for model, model_runs in groupby(run_keys, key=itemgetter(0))
    )
    return reduce(or_, predicates, lit(False))


def get_todays_runs(model_map: DataFrame, today: date) -> DataFrame:
    """Return today's expected run for every model, whether or not it has arrived."""
    return model_map.withColumn("reference_date", lit(today))


def find_empty_runs(
    eligible_df: DataFrame, model_map: DataFrame, today: date
) -> DataFrame:
    """Return today's runs that have no readings, with one row per product."""
    received_runs = get_distinct_runs(eligible_df.where(col("reference_date") == today))
    empty_runs = get_todays_runs(model_map, today).join(
        received_runs, RUN_KEY, "left_anti"
    )
    return _explode_by_product(empty_runs).select(
        *PRODUCT_RUN_KEY, "submission_model_id"
    )


def build_work_list(
    archive: Table, published_df: DataFrame, scope: Scope, today: date
) -> DataFrame:
    """List unpublished runs and all of today's runs, one row per product, with reading counts."""
    expected_runs = get_todays_runs(scope.model_map, today).select(
        *RUN_KEY, lit(0).alias("n_readings")
    )
    reading_counts = (
        profiles(
            filter_eligible_rows(
                select_pending(archive, collect_finished_runs(published_df, today)),
                scope,
            )
        )
        .select(*RUN_KEY, size("levels").alias("n_readings"))
        .unionByName(expected_runs)
        .groupBy(*RUN_KEY)
        .agg(F.sum("n_readings").alias("n_readings"))
    )
    return (
        flag_submitted(reading_counts, published_df, scope.model_map)
        .where(~col("submitted") | (col("reference_date") == today))
        .select(
            *PRODUCT_RUN_KEY,
            "submission_model_id",
            work_list_reason(today).alias("reason"),
            "n_readings",
            (col("n_readings") == 0).alias("skipped"),
        )
    )


def work_list_reason(today: date) -> Column:
    """Return the reason a run is on the work list: ``today`` or ``missing``."""
    return when(col("reference_date") == today, "today").otherwise("missing")


def explode_product_variables() -> Column:
    """Explode a row into one row per ``variable`` of its ``product``."""
    variables = [
        when(col("product") == p.name, lit(list(p.variables))) for p in PRODUCTS
    ]
    return explode(coalesce(*variables)).alias("variable")


def find_calendar_gaps(eligible_df: DataFrame) -> DataFrame:
    """Find the date ranges with no forecast between consecutive issue dates, per model and site."""
    date_window = Window.partitionBy("site_id", "model_id").orderBy("reference_date")
    return (
        eligible_df.select("site_id", *RUN_KEY)
        .distinct()
        .select(
            "site_id",
            "model_id",
            date_add("reference_date", 1).alias("gap_start"),
            date_sub(lead("reference_date").over(date_window), 1).alias("gap_end"),
        )
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .where(col("n_days") > 0)
    )


def compute_publication_latency(runs: DataFrame, published_df: DataFrame) -> DataFrame:
    """Compute the backlog and the hours from issue date to publication, per product and model."""
    published_at = col("first_published")
    latency_hours = hours_between(utc_midnight(col("reference_date")), published_at)
    return (
        _explode_by_product(runs)
        .join(published_df, PRODUCT_RUN_KEY, "left")
        .groupBy("product", "model_id")
        .agg(
            count("*").alias("n_runs"),
            count(published_at).alias("n_submitted"),
            F.min(when(published_at.isNull(), col("reference_date"))).alias(
                "oldest_missing"
            ),
            median(latency_hours).alias("median_hours"),
            F.max(latency_hours).alias("max_hours"),
        )
    )


def get_last_deliveries(eligible_df: DataFrame) -> DataFrame:
    """Return the latest ``pub_datetime`` for each run and site."""
    return eligible_df.groupBy(*RUN_KEY, "site_id").agg(
        F.max("pub_datetime").alias("pub_datetime")
    )


def find_missing_slices(
    deliveries: DataFrame, published_df: DataFrame, slices: DataFrame
) -> DataFrame:
    """Find the variable and site combinations of published runs missing from the ledger's ``slices``.

    ``gap`` indicates whether the run is missing the entire ``variable`` or only this ``site``.
    """
    partitions = (
        slices.select("variable", *RUN_KEY).distinct().withColumn("gap", lit("site"))
    )
    return (
        _explode_by_variable(
            _with_submission_model_id(deliveries.join(published_df, RUN_KEY))
        )
        .join(slices, VARIABLE_SLICE_KEY, "left_anti")
        .join(partitions, ["variable", *RUN_KEY], "left")
        .select(*VARIABLE_SLICE_KEY, coalesce("gap", lit("variable")).alias("gap"))
    )


def find_stale_sites(eligible_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Count the readings that arrived after publication, per product, run and site."""
    return (
        _filter_after_publication(eligible_df, published_df)
        .groupBy(*PRODUCT_RUN_KEY, "site_id")
        .agg(
            F.max("last_published").alias("published_at"),
            count_distinct(*READING_KEY).alias("n_newer"),
            F.max("pub_datetime").alias("last_change"),
        )
    )


def find_slices_to_repair(
    deliveries: DataFrame, published_df: DataFrame, slices: DataFrame
) -> DataFrame:
    """Return one row per missing or stale slice of a published run, with its ``reason``."""
    stale_slices = _explode_by_variable(
        _filter_after_publication(deliveries, published_df)
    )
    reason = when(count("gap") > 0, "missing").otherwise("stale")
    return (
        find_missing_slices(deliveries, published_df, slices)
        .unionByName(stale_slices, allowMissingColumns=True)
        .groupBy(*VARIABLE_SLICE_KEY)
        .agg(reason.alias("reason"))
    )


def _is_issued_on(epoch_days: Sequence[int]) -> Column:
    """Match issue dates in the sorted ``epoch_days``, using BETWEEN for the longest contiguous spans."""
    consecutive_groups = groupby(enumerate(epoch_days), lambda pair: pair[1] - pair[0])
    spans = sorted(
        ([day for _, day in group] for _, group in consecutive_groups),
        key=len,
        reverse=True,
    )
    date_sql = "date_from_unix_date({})".format
    predicates = [
        f"BETWEEN {date_sql(span[0])} AND {date_sql(span[-1])}"
        for span in spans[:_MAX_RANGES]
    ]
    if remaining_dates := [
        date_sql(day) for span in spans[_MAX_RANGES:] for day in span
    ]:
        predicates.append(f"IN ({', '.join(remaining_dates)})")
    return expr(" OR ".join(f"reference_date {predicate}" for predicate in predicates))


def _filter_after_publication(df: DataFrame, published_df: DataFrame) -> DataFrame:
    late_df = join_lookup(df, published_df, RUN_KEY).where(
        col("pub_datetime") > col("last_published")
    )
    return _with_submission_model_id(late_df)


def _explode_by_product(runs: DataFrame) -> DataFrame:
    return runs.withColumn(
        "product", explode(lit([product.name for product in PRODUCTS]))
    )


def _explode_by_variable(df: DataFrame) -> DataFrame:
    return df.select(explode_product_variables(), *RUN_KEY, "site_id")


def _with_submission_model_id(df: DataFrame) -> DataFrame:
    return df.withColumn("model_id", col("submission_model_id"))
