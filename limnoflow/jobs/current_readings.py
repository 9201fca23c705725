"""Maintain a table with the latest version of every temperature reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when

from limnoflow.operators.readings import VERSION_ORDER, order_keys_site_first
from limnoflow.schemas import MEMBER_KEY, READING_KEY, READINGS, RUN_KEY
from limnoflow.sizes import repartition_by_keys
from limnoflow.sources.folders import materialize
from limnoflow.sources.partitioned import PartitionedTable


def open_readings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the temperature readings table, partitioned by model and issue date."""
    return PartitionedTable(spark, path, READINGS, RUN_KEY)


def upsert_readings(table: PartitionedTable, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch of eligible archive rows, rewriting only the affected run partitions.

    An existing reading is only replaced by a later version, so the upsert is idempotent.
    Returns per-run counts of the batch's inserted, changed and unchanged readings.
    """
    table.recover()
    old = col("old")
    new = col("new")
    is_incoming = col("arrived")
    version = struct(*VERSION_ORDER)
    latest = greatest(old, new)
    outcome = (
        when(old.isNull(), "inserted")
        .when(~latest.prediction.eqNullSafe(old.prediction), "changed")
        .when(new.isNotNull(), "same")
    )
    versions_df = (
        table.read_partitions(batch_df)
        .withColumn("arrived", lit(False))
        .unionByName(batch_df.withColumn("arrived", lit(True)))
    )
    # Co-locate each ensemble member's readings so they compress well in shuffles and output files.
    merged_df = (
        repartition_by_keys(versions_df, MEMBER_KEY)
        .groupBy(order_keys_site_first(READING_KEY))
        .agg(
            F.max(when(~is_incoming, version)).alias("old"),
            F.max(when(is_incoming, version)).alias("new"),
        )
        .select(
            *READING_KEY,
            *[latest[name].alias(name) for name in VERSION_ORDER],
            outcome.alias("outcome"),
        )
    )
    outcome_counts = [
        count_if(col("outcome") == name).alias(f"n_{name}")
        for name in ("inserted", "changed", "same")
    ]
    with table.replacing_partitions(merged_df) as staged_df:
        return materialize(staged_df.groupBy(*RUN_KEY).agg(*outcome_counts))
