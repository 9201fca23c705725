"""Views over the published forecast ledger, which contains duplicates and superseded versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from limnoflow.functions.numeric import all_not_null, finite_or_null
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.readings import get_latest_versions
from limnoflow.products import MIXED, MIXED_BINARY, PROBABILITY, PRODUCTS
from limnoflow.schemas import (
    ENSEMBLE_KEY,
    FORECAST_VALUE_KEY,
    LEDGER_PARTITION_COLUMNS,
    LEDGER_SLICE_KEY,
    PUBLISHED,
    RUN_KEY,
)
from limnoflow.settings import Project
from limnoflow.sources.files import Table


def filter_by_project(published: Table, project: Project) -> Table:
    """Keep rows that match the project's ID and duration."""
    return published.where(
        (col("project_id") == project.project_id)
        & (col("duration") == project.duration)
    )


def build_inventory(published: DataFrame, project: Project = Project()) -> DataFrame:
    """Summarize a project's counts and publication times per variable, model and issue date."""
    return (
        filter_by_project(published, project)
        .groupBy("variable", *RUN_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("site_id").alias("n_sites"),
            F.min("pub_datetime").alias("first_published"),
            F.max("pub_datetime").alias("last_published"),
        )
    )


def build_slice_inventory(
    published: DataFrame, project: Project = Project()
) -> DataFrame:
    """Summarize the ledger as a row count and latest publication time per lake and partition."""
    return (
        filter_by_project(published, project)
        .groupBy(*LEDGER_SLICE_KEY)
        .agg(count("*").alias("n_rows"), F.max("pub_datetime").alias("pub_datetime"))
    )


def compute_checksums(published: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and a sum of absolute values per key, for comparing two ledgers."""
    n_rows, *value_aggs = _checksum_aggregates()
    n_sites = count_distinct("site_id").alias("n_sites")
    return published.groupBy(*keys).agg(n_rows, n_sites, *value_aggs)


def compute_slice_checksums(ledger: DataFrame) -> DataFrame:
    """Compute checksums per lake and partition, with the source upload's ``file_id``, if any."""
    return (
        ledger.dropna(subset="site_id")
        .groupBy(*LEDGER_SLICE_KEY)
        .agg(F.max("file_id").alias("file_id"), *_checksum_aggregates())
    )


def compare_partitions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``action`` and existing row count (``n_before``) per partition of either ledger.

    The action is ``added`` if the partition is only in ``incoming``, ``replaced`` if it is in both
    with different rows, and ``kept`` otherwise. Row order is ignored but duplicates count; null
    equals only null, and NaN only NaN. Partitions are compared by row count and the sums of two
    64-bit hashes, which avoids shuffling the rows themselves.
    """
    value_cols = [
        col(name) for name in PUBLISHED.names if name not in LEDGER_PARTITION_COLUMNS
    ]
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = [*value_cols, *(column.isNull() for column in value_cols)]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    ]
    digest = struct(count("*").alias("n"), array(*hash_sums).alias("sums"))
    new_digests, old_digests = (
        df.groupBy(LEDGER_PARTITION_COLUMNS).agg(digest.alias(name))
        for name, df in (("new", incoming), ("old", existing))
    )
    action = when(col("old").isNull(), "added").when(
        col("new") != col("old"), "replaced"
    )
    return new_digests.join(old_digests, LEDGER_PARTITION_COLUMNS, "full").select(
        *LEDGER_PARTITION_COLUMNS,
        action.otherwise("kept").alias("action"),
        coalesce("old.n", lit(0)).alias("n_before"),
    )


def get_metric_versions(
    published: DataFrame, project: Project = Project()
) -> DataFrame:
    """Return all versions of the project's lake metrics, excluding rows with a null key column."""
    variables = [variable for product in PRODUCTS for variable in product.variables]
    return (
        filter_by_project(published, project)
        .where(col("variable").isin(variables) & col("depth_m").isNull())
        .where(all_not_null(FORECAST_VALUE_KEY))
        .select(
            *FORECAST_VALUE_KEY,
            finite_or_null(col("prediction")).alias("prediction"),
            "pub_datetime",
        )
    )


def get_current_values(versions: DataFrame) -> DataFrame:
    """Return the latest version of each value, setting probabilities outside [0, 1] to null."""
    prediction = col("prediction")
    is_valid = (col("family") != MIXED_BINARY.family) | prediction.between(0, 1)
    return get_latest_versions(versions, FORECAST_VALUE_KEY).withColumn(
        "prediction", when(is_valid, prediction)
    )


def is_mixing_probability() -> Column:
    """Return a predicate for ledger rows that hold the probability that a lake is mixed."""
    return (
        (col("variable") == MIXED)
        & (col("family") == MIXED_BINARY.family)
        & (col("parameter") == PROBABILITY)
    )


def get_mixing_probabilities(versions: DataFrame) -> DataFrame:
    """Return each ensemble's current mixing ``probability``, excluding nulls."""
    return (
        get_current_values(versions.where(is_mixing_probability()))
        .where(col("prediction").isNotNull())
        .select(*ENSEMBLE_KEY, col("prediction").alias("probability"))
    )


def find_mixing_alerts(probabilities: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find the issues at which a model's probability for a lake and time crosses ``threshold``."""
    series_window = Window.partitionBy("model_id", "site_id", "datetime").orderBy(
        "reference_datetime", "reference_date"
    )
    is_active = col("probability") >= threshold
    was_active = coalesce(col("previous") >= threshold, lit(False))
    alert_kind = when(is_active, "raised").otherwise("cleared")
    return (
        probabilities.withColumn("previous", lag("probability").over(series_window))
        .where(is_active != was_active)
        .select(*ENSEMBLE_KEY, alert_kind.alias("kind"), "probability", "previous")
    )


def get_latest_issue(current_values: DataFrame) -> DataFrame:
    """Return non-null values from the latest issue with any, per metric, model, lake and time."""
    target_key = ["variable", "model_id", "site_id", "datetime"]
    issue_cols = ["reference_datetime", "reference_date"]
    non_null_values = current_values.where(col("prediction").isNotNull())
    latest_issues = (
        non_null_values.groupBy(*target_key)
        .agg(collect_set(struct(*issue_cols)).alias("issues"))
        .select(
            *target_key,
            *[array_max("issues")[name].alias(name) for name in issue_cols],
            size("issues").cast("long").alias("n_issues"),
        )
    )
    return non_null_values.join(latest_issues, [*target_key, *issue_cols]).select(
        *target_key,
        "family",
        "parameter",
        *reversed(issue_cols),
        "prediction",
        "n_issues",
    )


def reconcile(
    computed: DataFrame,
    current_values: DataFrame,
    model_map: DataFrame,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Count matches and mismatches between recomputed and published values per variable and run.

    If both temperature variables produce a value for the same key, the larger one is compared.
    """
    mapped_models = model_map.select(col("submission_model_id").alias("model_id"))
    published = join_lookup(current_values, mapped_models, ["model_id"], "left_semi")
    is_computed = col("ours")
    value = col("prediction")
    pairs = (
        computed.select(*FORECAST_VALUE_KEY, value, lit(True).alias("ours"))
        .unionByName(
            published.select(*FORECAST_VALUE_KEY, value, lit(False).alias("ours"))
        )
        .groupBy(*FORECAST_VALUE_KEY)
        .agg(
            bool_and(is_computed).alias("only_computed"),
            bool_and(~is_computed).alias("only_published"),
            F.max(when(is_computed, value)).alias("computed"),
            F.max(when(~is_computed, value)).alias("published"),
        )
    )
    is_matched = ~col("only_computed") & ~col("only_published")
    abs_diff = F.abs(col("computed") - col("published"))
    is_equal = coalesce(
        abs_diff <= tolerance, col("computed").eqNullSafe(col("published"))
    )
    return pairs.groupBy("variable", *RUN_KEY).agg(
        count_if("only_computed").alias("n_only_computed"),
        count_if("only_published").alias("n_only_published"),
        count_if(is_matched & is_equal).alias("n_equal"),
        count_if(is_matched & ~is_equal).alias("n_different"),
        F.max(abs_diff).alias("max_abs_diff"),
    )


def _checksum_aggregates() -> list[Column]:
    value = finite_or_null(col("prediction"))
    return [
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        coalesce(F.sum(F.abs(value)), lit(0.0)).alias("abs_total"),
    ]
