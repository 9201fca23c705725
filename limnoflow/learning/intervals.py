"""Prediction intervals for observed stability, fitted to each model's historical residuals.

Residuals grow with the forecast's magnitude and spread, so they are normalised by both. The
interval is the ensemble mean plus the rescaled 10th and 90th percentiles of those residuals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    rint,
    sinh,
    stddev_pop,
    struct,
    when,
)

from limnoflow.functions.dates import utc_date
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.verification import is_stability_ensemble
from limnoflow.schemas import ENSEMBLE_KEY, SITE_DAY_KEY

_MIN_SCALE_JM2 = 1.0
_SPREAD_WEIGHT = 5.0
_BIN_WIDTH = 0.002
_PRIOR_FORECASTS = 30


def summarize_stability_ensembles(forecasts: DataFrame) -> DataFrame:
    """Compute the ``mean``, range and error ``scale`` of each published stability ensemble."""
    mean = avg("prediction")
    scale = _MIN_SCALE_JM2 + F.abs(mean) + _SPREAD_WEIGHT * stddev_pop("prediction")
    return (
        forecasts.where(is_stability_ensemble() & col("prediction").isNotNull())
        .groupBy(*ENSEMBLE_KEY)
        .agg(
            mean.alias("mean"),
            F.min("prediction").alias("least"),
            F.max("prediction").alias("greatest"),
            scale.alias("scale"),
        )
    )


def fit_margins(
    ensembles: DataFrame, observations: DataFrame, cutoff: date, coverage: float = 0.8
) -> DataFrame:
    """Fit ``lower`` and ``upper`` normalised residuals per model and lake, per model, and overall.

    Rollup rows have a null ``site_id`` or ``model_id``. Quantiles are read from a histogram, which
    merges exactly across tasks, at the ranks used by split conformal prediction.
    """
    residual = (col("stability") - col("mean")) / col("scale")
    group_window = Window.partitionBy("model_id", "site_id")
    n_train = col("n_train")
    tail_probability = (1 - coverage) / 2

    def residual_at_rank(rank: Column) -> Column:
        reaches_rank = col("n_up_to") >= least(rank, n_train)
        return sinh(F.min(when(reaches_rank, col("bin"))) * _BIN_WIDTH)

    return (
        ensembles.withColumn("obs_date", utc_date(col("datetime")))
        .join(
            observations.where(col("obs_date") < cutoff).dropna(subset="stability"),
            SITE_DAY_KEY,
        )
        .withColumn("bin", rint(asinh(residual) / _BIN_WIDTH))
        .groupingSets(
            [["model_id", "site_id", "bin"], ["model_id", "bin"], ["bin"]],
            "model_id",
            "site_id",
            "bin",
        )
        .count()
        .withColumns(
            {
                "n_up_to": F.sum("count").over(group_window.orderBy("bin")),
                "n_train": F.sum("count").over(group_window),
            }
        )
        .groupBy("model_id", "site_id", n_train)
        .agg(
            residual_at_rank(floor(tail_probability * (n_train + 1))).alias("lower"),
            residual_at_rank(ceil((1 - tail_probability) * (n_train + 1))).alias(
                "upper"
            ),
        )
    )


def predict_intervals(ensembles: DataFrame, margins: DataFrame) -> DataFrame:
    """Predict ``low`` and ``high`` per ensemble, falling back to its range if no margins exist.

    The bounds start at the ensemble range and are shrunk towards the global, per-model and
    per-lake margins in turn. Each level's weight increases with its number of training forecasts.
    """
    model, site = col("model_id"), col("site_id")
    margin = struct("n_train", "lower", "upper")
    by_lake = margins.where(site.isNotNull()).select(model, site, margin.alias("lake"))
    by_model = margins.where(site.isNull()).select(model, margin.alias("model"))
    levels = [*margins.where(model.isNull()).head(1), col("model"), col("lake")]

    def compute_bound(side: str, initial_col: str) -> Column:
        value = col(initial_col)
        for level in levels:
            weight = lit(level["n_train"]) / (level["n_train"] + _PRIOR_FORECASTS)
            fitted_bound = col("mean") + col("scale") * level[side]
            value = coalesce(weight * fitted_bound + (1 - weight) * value, value)
        return value

    joined = join_lookup(ensembles, by_lake, ["model_id", "site_id"], "left")
    return join_lookup(joined, by_model, ["model_id"], "left").select(
        *ENSEMBLE_KEY,
        "mean",
        compute_bound("lower", "least").alias("low"),
        compute_bound("upper", "greatest").alias("high"),
    )
