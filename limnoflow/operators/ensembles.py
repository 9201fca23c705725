"""Aggregate stability and thermocline forecasts across ensemble members, issues and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    xxhash64,
)

from limnoflow.functions.dates import utc_date
from limnoflow.operators.ranking import ranked_quantile, with_ranks
from limnoflow.schemas import ISSUE_KEY, MEMBER_KEY

METRIC_ENSEMBLE_KEY = [*ISSUE_KEY, "source_variable", "variable", "datetime"]

_QUANTILE_ACCURACY = 1_000


def summarize_ensembles(metrics: DataFrame, *, small_ensembles: bool) -> DataFrame:
    """Compute each ensemble's mean, standard deviation and exact p10, p50 and p90."""
    value = col("prediction")
    ranked = with_ranks(
        metrics.select(
            *METRIC_ENSEMBLE_KEY, "parameter", value, value.isNull().alias("missing")
        ),
        [*METRIC_ENSEMBLE_KEY, "missing"],
        ["prediction", "parameter"],
        small_groups=small_ensembles,
    )
    return ranked.groupBy(*METRIC_ENSEMBLE_KEY).agg(
        count("*").alias("n_members"),
        count(value).alias("n_values"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("sd"),
        *[ranked_quantile(value, pct / 100).alias(f"p{pct}") for pct in (10, 50, 90)],
    )


def compute_daily_means(metrics: DataFrame) -> DataFrame:
    """Compute each member's mean per UTC day."""
    valid_date = utc_date(col("datetime")).alias("valid_date")
    return metrics.groupBy(*MEMBER_KEY, "source_variable", "variable", valid_date).agg(
        count("*").alias("n_times"),
        count("prediction").alias("n_values"),
        avg("prediction").alias("prediction"),
    )


def compute_revisions(metrics: DataFrame) -> DataFrame:
    """Compute each ensemble mean and its change since the model's previous issue for that time."""
    series_window = Window.partitionBy(
        "model_id", "site_id", "source_variable", "variable", "datetime"
    ).orderBy("reference_datetime", "reference_date")
    return (
        metrics.dropna(subset="prediction")
        .groupBy(*METRIC_ENSEMBLE_KEY)
        .agg(avg("prediction").alias("mean"))
        .withColumns(
            {
                "previous_issue": lag("reference_datetime").over(series_window),
                "revision": col("mean") - lag("mean").over(series_window),
            }
        )
    )


def compute_model_disagreement(metrics: DataFrame) -> DataFrame:
    """Compare models' ensemble means pairwise on their shared forecast cases, per lake and metric.

    Members are averaged first, so each case collects at most one value per mapped model.
    """
    case_key = ["site_id", "variable", "reference_datetime", "datetime"]
    remaining_models = F.slice("models", col("position") + 2, size("models"))
    difference = col("a.value") - col("b.value")
    return (
        metrics.dropna(subset="prediction")
        .groupBy(*case_key, "model_id")
        .agg(avg("prediction").alias("value"))
        .groupBy(*case_key)
        .agg(sort_array(collect_list(struct("model_id", "value"))).alias("models"))
        .select("*", posexplode("models").alias("position", "a"))
        .withColumn("b", explode(remaining_models))
        .groupBy(
            "site_id",
            "variable",
            col("a.model_id").alias("model_a"),
            col("b.model_id").alias("model_b"),
        )
        .agg(
            count("*").alias("n_cases"),
            avg(difference).alias("mean_diff"),
            avg(F.abs(difference)).alias("mean_abs_diff"),
        )
    )


def compute_monthly_quantiles(metrics: DataFrame) -> DataFrame:
    """Approximate p05, p50 and p95 per lake, metric and month using mergeable sketches."""
    percentiles = (5, 50, 95)
    estimates = percentile_approx(
        "prediction", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    month = trunc(utc_date(col("datetime")), "month").alias("month")
    return (
        metrics.dropna(subset="prediction")
        .groupBy("site_id", "variable", month)
        .agg(
            count("*").alias("n_values"),
            *[estimates[i].alias(f"p{pct:02}") for i, pct in enumerate(percentiles)],
        )
    )


def sample_members(
    readings: DataFrame, *, small_ensembles: bool, share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample ``share`` of each issue's members, rounded up, and attach the issue's ``n_members``.

    Members are ordered by a hash of their full key, so the sample is unbiased, independent across
    issues, and deterministic across retries.
    """
    members = readings.select(*MEMBER_KEY).distinct()
    hashed_members = members.withColumn("lot", xxhash64(lit(seed), *MEMBER_KEY))
    return (
        with_ranks(
            hashed_members,
            ISSUE_KEY,
            ["lot", "parameter"],
            small_groups=small_ensembles,
        )
        .where(col("rank") < share * col("group_size"))
        .select(*MEMBER_KEY, col("group_size").alias("n_members"))
    )
