"""Exact ranks, running totals and quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id, when

from limnoflow.sources.folders import materialize


def with_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, small_groups: bool
) -> DataFrame:
    """Add a zero-based ``rank`` ordered by ``order_by``, and ``group_size``. Keys must be non-null.

    With ``small_groups``, each group is sorted in a single task. Otherwise the data is range
    partitioned, so a group may span partitions; each partition is ranked independently and offset
    by the group's row count in preceding partitions. ``order_by`` should be unique within a group,
    because tied rows land in the same partition.
    """
    if small_groups:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        unbounded_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "rank": row_number().over(group_window).cast("long") - 1,
                "group_size": count("*").over(unbounded_window),
            }
        )

    counts_df = _with_distributed_running_total(df, keys, order_by, lit(1))
    return counts_df.select(
        *df.columns,
        (col("_so_far") - 1).alias("rank"),
        col("_in_all").alias("group_size"),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    *,
    small_groups: bool,
) -> DataFrame:
    """Add the inclusive ``running_total`` of ``value_col``. See ``with_ranks`` for ``small_groups``."""
    if small_groups:
        return df.withColumn(
            "running_total", F.sum(value_col).over(_cumulative_window(keys, order_by))
        )
    totals_df = _with_distributed_running_total(df, keys, order_by, col(value_col))
    return totals_df.select(*df.columns, col("_so_far").alias("running_total"))


def ranked_quantile(value: Column, p: float) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of rows ranked by ``value``."""
    weight = 1.0 - F.abs(col("rank") - p * (col("group_size") - 1))
    return F.sum(when(weight > 0, weight * value))


def _with_distributed_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the per-group running total (``_so_far``) and group total (``_in_all``) of ``value``."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(value).alias("_own"))
        .select(
            *range_keys,
            (F.sum("_own").over(group_window.orderBy("_range")) - col("_own")).alias(
                "_offset"
            ),
            F.sum("_own").over(group_window).alias("_in_all"),
        )
    )
    local_total = F.sum(value).over(_cumulative_window(range_keys, order_by))
    return partitioned_df.join(offsets_df, range_keys).withColumn(
        "_so_far", col("_offset") + local_total
    )


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
