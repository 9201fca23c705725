"""Logistic regression models for mixing: calibration of published probabilities, and a baseline."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, log

from limnoflow.functions.dates import is_before
from limnoflow.functions.numeric import clip, logistic, logit
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.observations import value_at_day_offset
from limnoflow.schemas import ENSEMBLE_KEY, SITE_DAY_KEY
from limnoflow.settings import Physics

_PROBABILITY_RANGE = (0.02, 0.98)
_MIN_DENSITY_DIFF = 0.02
_BASELINE_MODEL_ID = "baseline"


def fit_calibration(mixing_scores: DataFrame, cutoff: date) -> DataFrame:
    """Fit a per-model logistic regression of observed outcomes on forecast log odds."""
    examples = mixing_scores.where(is_before(col("datetime"), cutoff)).select(
        "model_id", _clipped_log_odds().alias("x"), col("observation").alias("y")
    )
    return fit_logistic(examples, prior_slope=1.0, resolution=1e-4)


def calibrate(probabilities: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add the ``calibrated`` probability. For models without coefficients, it is only clipped."""
    joined = join_lookup(probabilities, coefficients, ["model_id"], "left")
    return joined.fillna({"intercept": 0.0, "slope": 1.0, "n_train": 0}).select(
        *ENSEMBLE_KEY,
        "probability",
        logistic(col("intercept") + col("slope") * _clipped_log_odds()).alias(
            "calibrated"
        ),
        "n_train",
    )


def fit_baseline(
    observations: DataFrame,
    cutoff: date,
    physics: Physics = Physics(),
    horizon: int = 3,
) -> DataFrame:
    """Regress mixing ``horizon`` days ahead on current stratification, using data before ``cutoff``."""
    examples = observations.where(col("obs_date") < cutoff).select(
        lit(_BASELINE_MODEL_ID).alias("model_id"),
        _stratification_feature(physics).alias("x"),
        value_at_day_offset(col("mixed"), horizon).cast("double").alias("y"),
    )
    return fit_logistic(examples.dropna(), prior_slope=0.0, resolution=1e-2)


def predict_baseline(
    observations: DataFrame, coefficients: DataFrame, physics: Physics = Physics()
) -> DataFrame:
    """Predict the baseline ``probability`` per observed day, or 0.5 if no model was fitted."""
    fitted = coefficients.first()
    intercept, slope = (fitted.intercept, fitted.slope) if fitted else (0.0, 0.0)
    return observations.select(
        *SITE_DAY_KEY,
        col("mixed").alias("mixed_now"),
        logistic(intercept + slope * _stratification_feature(physics)).alias(
            "probability"
        ),
    )


def fit_logistic(
    examples: DataFrame, prior_slope: float, resolution: float
) -> DataFrame:
    """Fit a logistic regression of binary ``y`` on one bounded feature ``x`` per ``model_id``.

    A unit Gaussian prior centred on intercept 0 and ``prior_slope`` keeps the fit finite. Examples
    are pre-aggregated into bins of width ``resolution``, so each model's task receives a histogram
    of bounded size regardless of the number of examples.
    """

    def fit_model(bins: pa.Table) -> pa.Table:
        n, x, y, xy = (bins[name].to_numpy() for name in ("n", "x", "y", "xy"))
        order = np.argsort(x)
        label_sums = np.array([y.sum(), xy[order].sum()])
        intercept, slope = _minimize_log_loss(
            n[order], x[order], label_sums, np.array([0.0, prior_slope])
        )
        fitted = {"n_train": [n.sum()], "intercept": [intercept], "slope": [slope]}
        return pa.table({"model_id": bins["model_id"][:1], **fitted})

    return (
        examples.groupBy("model_id", floor(col("x") / resolution).alias("bin"))
        .agg(
            count("*").alias("n"),
            avg("x").alias("x"),
            F.sum("y").alias("y"),
            F.sum(col("x") * col("y")).alias("xy"),
        )
        .groupBy("model_id")
        .applyInArrow(
            fit_model, "model_id string, n_train long, intercept double, slope double"
        )
    )


def _minimize_log_loss(
    n: np.ndarray, x: np.ndarray, label_sums: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise the penalised log loss with Newton's method, halving any step that overshoots."""
    design = np.column_stack([np.ones_like(x), x])

    def predict_proba(coef: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(design @ coef / 2)) / 2

    def gradient(coef: np.ndarray) -> np.ndarray:
        return design.T @ (n * predict_proba(coef)) - label_sums + coef - prior

    coef = prior
    for _ in range(200):
        hessian_weights = n * predict_proba(coef) * (1 - predict_proba(coef))
        step = np.linalg.solve(
            (design.T * hessian_weights) @ design + np.eye(2), gradient(coef)
        )
        while np.abs(step).max() > 1e-12 and gradient(coef - step) @ step < 0:
            step /= 2
        coef = coef - step
        if np.abs(step).max() <= 1e-12:
            break
    return coef


def _clipped_log_odds() -> Column:
    return logit(clip(col("probability"), *_PROBABILITY_RANGE))


def _stratification_feature(physics: Physics) -> Column:
    """Return the log-scaled top-to-bottom density difference, which is 0 at the mixing cutoff."""
    strength = F.abs("density_diff") + _MIN_DENSITY_DIFF
    return log(strength / (physics.density_cutoff + _MIN_DENSITY_DIFF))
