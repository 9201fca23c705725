"""Size estimates for choosing between small-data and distributed plans and tuning partitions."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

MAX_BROADCAST_OPTION = "spark.limnoflow.maxBroadcastBytes"
MAX_GROUP_OPTION = "spark.limnoflow.maxGroupRows"

_DEFAULT_MAX_BROADCAST_BYTES = 16 << 20
_DEFAULT_MAX_GROUP_ROWS = 100_000

_SHUFFLE_PARTITIONS_OPTION = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_PARTITIONS_OPTION = "spark.sql.files.minPartitionNum"
# Config keys that record auto-tuned values, to distinguish them from values set by the user.
_AUTO_TUNED_OPTIONS = {
    _SHUFFLE_PARTITIONS_OPTION: "spark.limnoflow.chosenShufflePartitions",
    _SCAN_PARTITIONS_OPTION: "spark.limnoflow.chosenScanPartitions",
}

# Spark sizes tasks by compressed bytes. A reading takes about 5 bytes in Parquet and 14 in a
# shuffle, but about 300 during sorting and aggregation, so default-sized tasks spill repeatedly.
_STORED_BYTES_PER_PARTITION = 4 << 20
_SHUFFLE_SIZE_OPTIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
_STORED_BYTES_PER_TASK = 32 << 20
_UNKNOWN_SIZE_BYTES = 1 << 62

_partition_conf_lock = threading.Lock()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: on-disk size for files, or a huge value if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in one task, per ``spark.limnoflow.maxBroadcastBytes``."""
    return estimate_size_bytes(rows) <= _get_max_broadcast_bytes(rows.sparkSession)


def has_small_sources(rows: DataFrame) -> bool:
    """Return whether the source tables of ``rows`` together fit within the broadcast limit."""
    return estimate_source_bytes(rows) <= _get_max_broadcast_bytes(rows.sparkSession)


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the total on-disk size of the source tables, which joins do not inflate."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def estimate_task_count(
    rows: DataFrame, bytes_per_task: int = _STORED_BYTES_PER_TASK
) -> int:
    """Return a task count based on the source size of ``rows``, with at least one task per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(estimate_source_bytes(rows) // bytes_per_task, cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(
            _SHUFFLE_PARTITIONS_OPTION, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )


def tune_partitions_for(df: DataFrame, at_once: int = _UNKNOWN_SIZE_BYTES) -> DataFrame:
    """Tune the session's partitioning for up to ``at_once`` bytes of ``df``, and return ``df``.

    Scan and shuffle partition counts scale with the table, so that each task can sort its narrow
    rows in memory. Adaptive query execution still coalesces small shuffles, but only up to a
    partition size that fits in memory. Options set by the user are not overridden.
    """
    spark = df.sparkSession
    num_partitions = (
        min(estimate_source_bytes(df), at_once) // _STORED_BYTES_PER_PARTITION
    )
    cores = spark.sparkContext.defaultParallelism
    _increase_partitions(
        spark, _SHUFFLE_PARTITIONS_OPTION, num_partitions, get_shuffle_partitions(spark)
    )
    _increase_partitions(spark, _SCAN_PARTITIONS_OPTION, num_partitions // 2, cores)
    if num_partitions > cores:
        for key, value in _SHUFFLE_SIZE_OPTIONS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return df


def tune_shuffle_for_text(text_df: DataFrame) -> DataFrame:
    """Increase only shuffle partitions, and by less, since text barely expands in memory."""
    spark = text_df.sparkSession
    num_partitions = estimate_source_bytes(text_df) // _STORED_BYTES_PER_TASK
    _increase_partitions(
        spark, _SHUFFLE_PARTITIONS_OPTION, num_partitions, get_shuffle_partitions(spark)
    )
    return text_df


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition narrow ``rows`` by ``keys`` into partitions small enough to sort in memory.

    Downstream grouping by these keys, or a superset of them, needs no further shuffle.
    """
    num_partitions = estimate_source_bytes(rows) // _STORED_BYTES_PER_PARTITION
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def copartition_by_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Co-partition ``dfs`` by ``keys``, unless all of them are small.

    Grouping each DataFrame or their union by these keys, or a superset, then needs no shuffle.
    """
    if all(map(has_small_sources, dfs)):
        return list(dfs)
    min_partitions = sum(map(estimate_source_bytes, dfs)) // _STORED_BYTES_PER_PARTITION
    num_partitions = max(min_partitions, get_shuffle_partitions(dfs[0].sparkSession))
    return [df.repartition(num_partitions, *keys) for df in dfs]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold."""
    return int(spark.conf.get(MAX_GROUP_OPTION, str(_DEFAULT_MAX_GROUP_ROWS)))


def group_fits_in_task(rows: DataFrame, column: str = "parameter") -> bool:
    """Return whether a group with at most one row per value of ``column`` fits in one task.

    Unless the whole table is small, this scans a single column to estimate its cardinality, which
    is far cheaper than computing the actual group sizes.
    """
    if is_small(rows):
        return True
    return rows.agg(approx_count_distinct(column)).first()[0] <= get_max_group_rows(
        rows.sparkSession
    )


def _get_max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_OPTION, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def _increase_partitions(
    spark: SparkSession, key: str, num_partitions: int, default: int
) -> None:
    """Increase a partition count option to ``num_partitions``, unless the user has set it."""
    with _partition_conf_lock:
        current = spark.conf.get(key, None)
        auto_tuned = spark.conf.get(_AUTO_TUNED_OPTIONS[key], None)
        if current in (None, auto_tuned) and num_partitions > int(current or default):
            spark.conf.set(key, num_partitions)
            spark.conf.set(_AUTO_TUNED_OPTIONS[key], num_partitions)
