"""Clean, validate and upsert lake bathymetry (area-by-depth) curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    rint,
    struct,
    when,
)

from limnoflow.functions.numeric import finite_or_null
from limnoflow.operators.joins import join_lookup


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null reservoir and a finite, non-negative depth and area."""
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in ("depth_m", "sa_m2")}
    ).where(col("reservoir").isNotNull() & (col("depth_m") >= 0) & (col("sa_m2") >= 0))


def deduplicate_curve_points(bathymetry: DataFrame, *source_cols: str) -> DataFrame:
    """Keep the largest valid area per reservoir, depth and any ``source_cols``."""
    return (
        filter_valid_points(bathymetry)
        .groupBy("reservoir", *source_cols, "depth_m")
        .agg(F.max("sa_m2").alias("sa_m2"))
    )


def build_area_curves(bathymetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Build each configured lake's curve, flagged ``usable`` if its surface area is positive."""
    usable = _usable_reservoirs(bathymetry).withColumn("usable", lit(True))
    lakes = (
        sites.select("site_id", "reservoir")
        .join(usable, "reservoir", "left")
        .fillna(False)
    )
    return join_lookup(
        deduplicate_curve_points(bathymetry), lakes, ["reservoir"]
    ).select(
        "site_id", col("depth_m").alias("depths"), col("sa_m2").alias("areas"), "usable"
    )


def find_sites_without_curve(bathymetry: DataFrame, sites: DataFrame) -> DataFrame:
    """Return configured lakes with no usable curve, for which stability cannot be computed."""
    usable = _usable_reservoirs(bathymetry)
    return sites.join(usable, "reservoir", "left_anti").select("site_id", "reservoir")


def check_curves(
    bathymetry: DataFrame, sites: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each configured lake's curve status and whether forecasts exceed the curve's depth."""
    prev_area = lag("last_area").over(
        Window.partitionBy("reservoir").orderBy("depth_m")
    )
    curve_stats = (
        _group_by_centimetre(deduplicate_curve_points(bathymetry))
        .withColumn("widens", col("widens") | (col("sa_m2") > prev_area))
        .groupBy("reservoir")
        .agg(
            when(F.min("depth_m") > 0, "no_surface")
            .when(~_has_surface(), "zero_surface")
            .when(bool_or("widens"), "widening")
            .otherwise("ok")
            .alias("status"),
            F.sum("n_points").alias("n_points"),
            F.max("last_depth").alias("curve_depth"),
        )
    )
    max_depths = profiles.groupBy("site_id").agg(
        F.max(array_max("depths")).alias("forecast_depth")
    )
    return (
        sites.join(curve_stats, "reservoir", "left")
        .join(max_depths, "site_id", "left")
        .fillna({"status": "no_curve", "n_points": 0})
        .select(
            "site_id",
            "status",
            "n_points",
            "curve_depth",
            "forecast_depth",
            (col("forecast_depth") > col("curve_depth")).alias("below_curve"),
        )
    )


def summarize_uploaded_curves(uploads: DataFrame) -> DataFrame:
    """Summarize parsed uploads per reservoir and file, with a point count and ``usable`` flag."""
    return (
        filter_valid_points(uploads)
        .groupBy("reservoir", "file_id", "received_at")
        .agg(_has_surface().alias("usable"), count("*").alias("n_points"))
    )


def get_latest_curves(uploads: DataFrame) -> DataFrame:
    """Return the points of each reservoir's latest usable upload, with its ``file_id``."""
    latest_files = (
        summarize_uploaded_curves(uploads)
        .where("usable")
        .groupBy("reservoir")
        .agg(F.max(struct("received_at", "file_id")).file_id.alias("file_id"))
    )
    return deduplicate_curve_points(uploads, "file_id").join(
        latest_files, ["reservoir", "file_id"], "left_semi"
    )


def merge_curves(bathymetry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert whole curves from the latest usable uploads. Retained curves get a null ``file_id``."""
    latest_curves = get_latest_curves(uploads)
    retained_curves = deduplicate_curve_points(bathymetry).join(
        latest_curves.select("reservoir").distinct(), "reservoir", "left_anti"
    )
    return retained_curves.unionByName(latest_curves, allowMissingColumns=True)


def _group_by_centimetre(points: DataFrame) -> DataFrame:
    """Aggregate points into 1 cm depth bins so that no task has to sort an entire dense curve.

    Each bin takes the ``depth_m`` and ``sa_m2`` of its shallowest point.
    """
    bin_key = ["reservoir", "centimetre"]
    prev_area = lag("sa_m2").over(Window.partitionBy(*bin_key).orderBy("depth_m"))
    return (
        points.withColumn("centimetre", rint(col("depth_m") * 100))
        .withColumn("widens", col("sa_m2") > prev_area)
        .groupBy(*bin_key)
        .agg(
            F.min("depth_m").alias("depth_m"),
            min_by("sa_m2", "depth_m").alias("sa_m2"),
            F.max("depth_m").alias("last_depth"),
            max_by("sa_m2", "depth_m").alias("last_area"),
            bool_or("widens").alias("widens"),
            count("*").alias("n_points"),
        )
    )


def _usable_reservoirs(bathymetry: DataFrame) -> DataFrame:
    return (
        filter_valid_points(bathymetry)
        .where(_is_surface())
        .select("reservoir")
        .distinct()
    )


def _is_surface() -> Column:
    return (col("depth_m") == 0) & (col("sa_m2") > 0)


def _has_surface() -> Column:
    return F.max(_is_surface())
