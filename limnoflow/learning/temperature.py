"""Bias-correct forecast temperatures per model and lake using historical errors."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    transform,
    try_divide,
    when,
)

from limnoflow.functions.numeric import clip
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.readings import order_keys_site_first
from limnoflow.schemas import CELL_KEY, READING_KEY

MODEL_SITE_KEY = ["model_id", "site_id"]

_MIN_PAIRS = 10
_MIN_TEMPERATURE_SPAN = 1.0
_PRIOR_PAIRS = 20
_SPREAD_FACTOR_RANGE = (0.5, 4.0)


def fit_linear_corrections(pairs: DataFrame, cutoff: date) -> DataFrame:
    """Regress observed temperature on the ensemble mean, using the days before ``cutoff``.

    With too few pairs or too narrow a range to fit a slope, only the mean bias is removed.
    """
    x, y = (when(col("obs_date") < cutoff, col(name)) for name in ("mean", "observed"))
    can_fit_slope = (count(x) >= _MIN_PAIRS) & (
        F.max(x) - F.min(x) >= _MIN_TEMPERATURE_SPAN
    )
    return pairs.groupBy(*MODEL_SITE_KEY).agg(
        count(x).alias("n_train"),
        when(can_fit_slope, regr_intercept(y, x))
        .otherwise(coalesce(avg(y - x), lit(0.0)))
        .alias("intercept"),
        when(can_fit_slope, regr_slope(y, x)).otherwise(1.0).alias("slope"),
    )


def evaluate_linear_corrections(
    pairs: DataFrame, coefficients: DataFrame, cutoff: date
) -> DataFrame:
    """Return each fit with its raw and corrected RMSE on runs issued on or after ``cutoff``."""
    is_holdout = (col("obs_date") >= cutoff) & (col("reference_date") >= cutoff)

    def rmse(estimate: Column) -> Column:
        return sqrt(avg(when(is_holdout, F.pow(estimate - col("observed"), 2))))

    return (
        join_lookup(pairs, coefficients, MODEL_SITE_KEY)
        .groupBy(*MODEL_SITE_KEY)
        .agg(
            F.max("n_train").alias("n_train"),
            count_if(is_holdout).alias("n_test"),
            F.max("intercept").alias("intercept"),
            F.max("slope").alias("slope"),
            rmse(col("mean")).alias("rmse_raw"),
            rmse(_apply_linear_correction(col("mean"))).alias("rmse_corrected"),
        )
    )


def correct_profiles(profiles: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Apply the linear correction to each profile, flagging it ``corrected`` if one was fitted."""
    return (
        join_lookup(profiles.drop("levels"), coefficients, MODEL_SITE_KEY, "left")
        .withColumns(
            {
                "temperatures": transform("temperatures", _apply_linear_correction),
                "corrected": coalesce(col("n_train") > 0, lit(False)),
            }
        )
        .drop("n_train", "intercept", "slope")
    )


def fit_depth_offsets(pairs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Fit an ``offset`` per depth: the mean residual, shrunk towards 0 when there are few ``pairs``."""
    residual = col("observed") - _apply_linear_correction(col("mean"))
    return (
        join_lookup(pairs, coefficients, MODEL_SITE_KEY)
        .groupBy(*MODEL_SITE_KEY, "depth_m")
        .agg((F.sum(residual) / (count("*") + _PRIOR_PAIRS)).alias("offset"))
    )


def fit_spread_factors(pairs: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add a ``spread_factor`` to each fit that scales ensemble spread to match historical errors.

    The mean of a calibrated normal ensemble of ``n`` members has an expected absolute error of
    ``sqrt(2 / pi * (1 + 1 / n))`` standard deviations. Using absolute rather than squared errors
    keeps one outlier member from dominating the factor. It defaults to 1 with too few ``pairs``.
    """
    expected_error = sqrt(2 / math.pi * (1 + 1 / col("n_members")) * col("variance"))
    abs_error = when(
        expected_error.isNotNull(),
        F.abs(_apply_linear_correction(col("mean")) - col("observed")),
    )
    factor = clip(
        try_divide(F.sum(abs_error), F.sum(expected_error)), *_SPREAD_FACTOR_RANGE
    )
    fitted_factor = when(count(abs_error) >= _MIN_PAIRS, factor)
    return (
        join_lookup(pairs, coefficients, MODEL_SITE_KEY)
        .groupBy(*coefficients.columns)
        .agg(coalesce(fitted_factor, lit(1.0)).alias("spread_factor"))
    )


def calibrate_members(
    readings: DataFrame,
    coefficients: DataFrame,
    offsets: DataFrame,
    *,
    small_ensembles: bool = False,
) -> DataFrame:
    """Bias-correct each ensemble's mean and scale every member's deviation from that mean.

    This is the member-by-member method of Van Schaeybroeck and Vannitsem (2015). A lake has one
    spread factor for all depths and times, so members keep their rank order, and each remains a
    plausible water column whose metrics can be derived like those of the raw forecast.

    With ``small_ensembles``, a window averages each ensemble within one task. Otherwise the means
    are aggregated across tasks and joined back, which reads ``readings`` twice, so materialize it.
    """

    def with_corrections(means: DataFrame) -> DataFrame:
        joined = join_lookup(means, coefficients, MODEL_SITE_KEY, "left")
        return join_lookup(
            joined, offsets, [*MODEL_SITE_KEY, "depth_m"], "left"
        ).select(
            *means.columns,
            (
                _apply_linear_correction(col("mean")) + coalesce("offset", lit(0.0))
            ).alias("new_mean"),
            coalesce("spread_factor", lit(1.0)).alias("spread_factor"),
        )

    mean = avg("prediction")
    if small_ensembles:
        cell_window = Window.partitionBy(order_keys_site_first(CELL_KEY))
        members = with_corrections(readings.withColumn("mean", mean.over(cell_window)))
    else:
        cells = with_corrections(readings.groupBy(*CELL_KEY).agg(mean.alias("mean")))
        members = join_lookup(readings, cells, CELL_KEY)
    calibrated = col("new_mean") + col("spread_factor") * (
        col("prediction") - col("mean")
    )
    return members.select(*READING_KEY, calibrated.alias("prediction"), "pub_datetime")


def _apply_linear_correction(temperature: Column) -> Column:
    return coalesce(col("intercept") + col("slope") * temperature, temperature)
