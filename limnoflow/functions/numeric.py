"""Null, NaN and infinity handling, and normal distribution functions."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, lit, log, try_divide, when

# Numerator and denominator of the rational approximation to the normal tail in Hart (1968),
# Computer Approximations, highest power first. Its absolute error is about 1e-16.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_UNDERFLOW = 40.0


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, supports Parquet pushdown."""
    return reduce(operator.and_, [col(name).isNotNull() for name in columns])


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite. Excludes NaN because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, and normalize -0.0 to 0.0 for use as a key."""
    return when(is_finite(value), value + 0.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def logit(probability: Column) -> Column:
    """Convert a probability to log odds."""
    return log(probability / (1.0 - probability))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def normal_cdf(mu: Column, sigma: Column, value: Column) -> Column:
    """Evaluate the normal cumulative distribution function at ``value``."""
    z = least(F.abs(value - mu) / sigma, lit(_TAIL_UNDERFLOW))
    tail_prob = exp(-0.5 * z * z) * _tail_ratio(z)
    return when(value < mu, tail_prob).otherwise(1.0 - tail_prob)


def normal_crps(mu: Column, sigma: Column, observation: Column) -> Column:
    """Return a normal forecast's continuous ranked probability score; null unless ``sigma`` > 0."""
    abs_error = F.abs(observation - mu)
    z = least(try_divide(abs_error, sigma), lit(_TAIL_UNDERFLOW))
    gaussian_kernel = exp(-0.5 * z * z)
    tail_prob = gaussian_kernel * _tail_ratio(z)
    spread_term = gaussian_kernel * math.sqrt(2 / math.pi) - 1 / math.sqrt(math.pi)
    return when(sigma > 0, abs_error * (1.0 - 2.0 * tail_prob) + sigma * spread_term)


def _tail_ratio(z: Column) -> Column:
    return _evaluate_polynomial(_TAIL_NUMERATOR, z) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, z
    )


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coef: acc * x + coef, coefficients[1:], lit(coefficients[0])
    )
