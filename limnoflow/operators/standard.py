"""Compute stability, thermocline depth and the mixed flag from standard long-format forecasts.

The input requires the columns ``site_id``, ``reference_datetime``, ``parameter``, ``datetime``,
``depth_m`` and ``prediction``, and may cover any number of sites, issue times and members. The
optional ``model_id``, ``variable`` and ``pub_datetime`` columns have the same semantics as in the
archive. No site or model configuration is needed, and timestamps are not shifted.

Each result has the forecast's key columns, the metric name as ``variable``, and ``prediction``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from limnoflow.functions.dates import utc_date
from limnoflow.functions.numeric import all_not_null, finite_or_null
from limnoflow.operators import mixing, readings, stratification
from limnoflow.operators.basins import Basins
from limnoflow.products import MIXED, STABILITY, THERMOCLINE
from limnoflow.schemas import READING_KEY
from limnoflow.settings import Physics

_OUTPUT_KEY = ["model_id", "site_id", "reference_datetime", "parameter", "datetime"]


def schmidt_stability(
    forecast: DataFrame, curves: DataFrame, physics: Physics = Physics()
) -> DataFrame:
    """Compute each profile's stability in J/m2. ``curves`` has ``site_id``, ``depths`` and ``areas``."""
    reservoir = col("site_id").alias("reservoir")
    bathymetry_df = curves.select(
        reservoir, col("depths").alias("depth_m"), col("areas").alias("sa_m2")
    )
    basins = Basins.of(
        bathymetry_df, curves.select("site_id", reservoir).distinct(), physics
    )
    metric_df = stratification.compute_stability(
        readings.profiles(_prepare_readings(forecast)), basins
    )
    return _format_result(metric_df, forecast, "stability", STABILITY)


def thermocline_depth(forecast: DataFrame, physics: Physics = Physics()) -> DataFrame:
    """Compute each profile's thermocline depth in metres."""
    metric_df = stratification.with_thermocline(
        readings.profiles(_prepare_readings(forecast)), physics
    )
    return _format_result(metric_df, forecast, "thermocline_m", THERMOCLINE)


def mixed_binary(forecast: DataFrame, physics: Physics = Physics()) -> DataFrame:
    """Flag each member and time as mixed (1) or stratified (0)."""
    member_times_df = mixing.member_times(
        mixing.get_profile_boundaries(_prepare_readings(forecast))
    )
    return _format_result(
        mixing.mixed_flags(member_times_df, physics), forecast, "mixed", MIXED
    )


def _prepare_readings(forecast: DataFrame) -> DataFrame:
    defaults = {
        "model_id": lit(""),
        "variable": lit("temperature"),
        "pub_datetime": col("reference_datetime"),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in forecast.columns
    }
    numeric_cols = {
        name: finite_or_null(col(name).try_cast("double"))
        for name in ("depth_m", "prediction")
    }
    return (
        forecast.withColumns({**missing_cols, **numeric_cols})
        .withColumn("reference_date", utc_date(col("reference_datetime")))
        .where(readings.is_temperature() & all_not_null(READING_KEY))
        .select(*READING_KEY, "prediction", "pub_datetime")
    )


def _format_result(
    metric_df: DataFrame, forecast: DataFrame, value_col: str, variable: str
) -> DataFrame:
    return metric_df.select(
        *[name for name in _OUTPUT_KEY if name in forecast.columns],
        lit(variable).alias("variable"),
        col(value_col).cast("double").alias("prediction"),
    )
