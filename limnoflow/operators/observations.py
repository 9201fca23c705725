"""Aggregate buoy readings into daily profiles and compute the observed forecast targets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    element_at,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
)

from limnoflow.functions.dates import add_hours, utc_date
from limnoflow.functions.numeric import finite_or_null, is_finite
from limnoflow.functions.physics import is_mixed, water_density
from limnoflow.operators.basins import Basins
from limnoflow.operators.stratification import compute_profile_metrics
from limnoflow.schemas import SITE_DAY_KEY
from limnoflow.settings import Physics

# Valid range for a lake water temperature reading, in degrees Celsius.
PLAUSIBLE_TEMPERATURE_RANGE = (-2.0, 45.0)


def rejected_readings(buoy_df: DataFrame) -> DataFrame:
    """Return the distinct invalid readings, with the first failed check as ``reason``."""
    return (
        buoy_df.withColumn("reason", _rejection_reason())
        .where(col("reason").isNotNull())
        .distinct()
    )


def get_valid_readings(buoy_df: DataFrame) -> DataFrame:
    """Return the valid readings with their UTC ``obs_date``. Duplicates are not removed."""
    return buoy_df.where(_rejection_reason().isNull()).select(
        "reading_id",
        "site_id",
        utc_date(col("datetime")).alias("obs_date"),
        finite_or_null(col("depth_m")).alias("depth_m"),
        "observation",
    )


def is_late(hours: int = 72) -> Column:
    """Return whether a reading was received more than ``hours`` after it was taken."""
    return (col("received_at") > add_hours(col("datetime"), hours)).eqNullSafe(True)


def daily_temperatures(valid_df: DataFrame) -> DataFrame:
    """Deduplicate readings and compute the mean ``temperature`` per site, day and depth."""
    return (
        valid_df.distinct()
        .groupBy(*SITE_DAY_KEY, "depth_m")
        .agg(avg("observation").alias("temperature"), count("*").alias("n_readings"))
    )


def build_daily_profiles(
    daily_df: DataFrame, physics: Physics = Physics()
) -> DataFrame:
    """Build one row per site and day, with depth and temperature arrays and a ``mixed`` flag."""
    levels = sort_array(collect_list(struct("depth_m", "temperature")))
    top_temp = element_at("temperatures", 1)
    bottom_temp = element_at("temperatures", -1)
    return (
        daily_df.groupBy(*SITE_DAY_KEY)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").cast("int").alias("n_depths"),
            levels.depth_m.alias("depths"),
            levels.temperature.alias("temperatures"),
        )
        .withColumn(
            "density_diff", water_density(bottom_temp) - water_density(top_temp)
        )
        .withColumn("mixed", is_mixed(col("density_diff"), physics.density_cutoff))
    )


def compute_daily_metrics(
    profiles: DataFrame, basins: Basins, physics: Physics = Physics()
) -> DataFrame:
    """Return the stability, thermocline depth and mixed flag for each observed day."""
    count_cols = ["n_readings", "n_depths"]
    metrics_df = compute_profile_metrics(
        profiles, basins, physics, SITE_DAY_KEY, [*count_cols, "mixed"]
    )
    return metrics_df.select(
        *SITE_DAY_KEY, *count_cols, "stability", "thermocline_m", "mixed"
    )


def find_spells(metrics_df: DataFrame) -> DataFrame:
    """Group each site's consecutive days into mixed or stratified spells, with an end reason."""
    site_window = Window.partitionBy("site_id").orderBy("obs_date")
    day, mixed = col("obs_date"), col("mixed")

    def state_at_offset(offset: int) -> Column:
        is_adjacent = lead(day, offset).over(site_window) == date_add(day, offset)
        return when(is_adjacent, lead(mixed, offset).over(site_window))

    next_state = max_by("tomorrow", day)
    return (
        metrics_df.where(mixed.isNotNull())
        .withColumns(
            {
                "begins": ~mixed.eqNullSafe(state_at_offset(-1)),
                "tomorrow": state_at_offset(1),
            }
        )
        .withColumn("start_date", F.max(when(col("begins"), day)).over(site_window))
        .groupBy("site_id", "start_date")
        .agg(
            F.max(day).alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.max(mixed).alias("mixed"),
            F.max("stability").alias("peak_stability"),
            when(next_state == 1, "turnover")
            .when(next_state == 0, "onset")
            .otherwise("no_data")
            .alias("ended_by"),
        )
    )


def summarize_sensor_health(buoy_df: DataFrame, today: date) -> DataFrame:
    """Summarize rejected readings, late readings and outages per site and sensor depth.

    ``longest_outage`` is the largest gap, in days, between days with a valid reading.
    ``days_silent`` counts from the sensor's last valid day to ``today``, falling back to the day
    its first reading was received. Readings without a depth are grouped under a null depth.
    """
    sensor_key = ["site_id", "depth_m"]
    day = col("good_day")
    valid_day = when(_rejection_reason().isNull(), utc_date(col("datetime")))
    previous_day = lag(day).over(Window.partitionBy(*sensor_key).orderBy(day))
    silent_since = coalesce(F.max(day), utc_date(F.min("first_at")))
    return (
        buoy_df.distinct()
        .groupBy(
            "site_id",
            finite_or_null(col("depth_m")).alias("depth_m"),
            valid_day.alias("good_day"),
        )
        .agg(
            count("*").alias("n"),
            count_if(is_late()).alias("n_late"),
            F.min("received_at").alias("first_at"),
        )
        .withColumn("outage", datediff(day, previous_day) - 1)
        .groupBy(*sensor_key)
        .agg(
            F.sum("n").alias("n_readings"),
            F.sum(when(day.isNull(), col("n")).otherwise(0)).alias("n_rejected"),
            F.sum("n_late").alias("n_late"),
            count(day).alias("n_days"),
            F.max(day).alias("last_day"),
            F.max("outage").alias("longest_outage"),
            greatest(datediff(lit(today), silent_since), lit(0)).alias("days_silent"),
        )
    )


def value_at_day_offset(value: Column, days: int) -> Column:
    """Return ``value`` for the same site exactly ``days`` later, or earlier if negative."""
    day_window = Window.partitionBy("site_id").orderBy(unix_date("obs_date"))
    return F.max(value).over(day_window.rangeBetween(days, days))


def _rejection_reason() -> Column:
    checks = {
        "flagged": col("flag") == 0,
        "no_time": col("datetime").isNotNull(),
        "no_depth": is_finite(col("depth_m")),
        "implausible": col("observation").between(*PLAUSIBLE_TEMPERATURE_RANGE),
    }
    return coalesce(
        *[when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()]
    )
