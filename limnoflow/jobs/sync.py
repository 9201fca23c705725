"""Sync new and changed runs from one ledger to another."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from limnoflow.operators.ledger import compute_checksums, compare_partitions
from limnoflow.schemas import LEDGER_PARTITION_COLUMNS
from limnoflow.session import run_concurrently
from limnoflow.sources.changes import list_unfinished_changes
from limnoflow.sources.folders import materialize, materialize_step
from limnoflow.sources.ledger import Ledger


def sync(source: Ledger, target: Ledger) -> DataFrame:
    """Replicate every ``source`` partition to ``target``, leaving other partitions unchanged.

    Both ledgers are read in full before anything is written, so an unreadable file fails the job
    with nothing changed. The comparison shuffles one row per partition, and only added and
    replaced partitions are copied. They are committed as one change, using the existing layout of
    each model's directory. ``source`` is never modified, and a repeated call writes nothing.

    Returns:
        One row per ``target`` partition after the sync, with the ``action`` (``added``,
        ``replaced`` or ``kept``), ``n_before``, ``n_after`` and the ``abs_total`` of its values.
    """
    if list_unfinished_changes(source.spark, source.path):
        raise RuntimeError(
            f"{source.path} is half changed; let the job that writes it finish"
        )
    return materialize_step(target.spark, partial(_sync_partitions, source, target))


def _sync_partitions(source: Ledger, target: Ledger) -> DataFrame:
    target.recover()
    source_df, target_df = run_concurrently(target.spark, source.read, target.read)
    plan = materialize(compare_partitions(source_df, target_df))
    changed_partitions = plan.where(col("action") != "kept").select(
        LEDGER_PARTITION_COLUMNS
    )
    if not changed_partitions.isEmpty():
        target.replace_slices(
            source.read_slices(changed_partitions), changed_partitions
        )
        target_df = target.read()
    return plan.join(
        compute_checksums(target_df, LEDGER_PARTITION_COLUMNS), LEDGER_PARTITION_COLUMNS
    ).select(
        *LEDGER_PARTITION_COLUMNS,
        "action",
        "n_before",
        col("n_rows").alias("n_after"),
        "abs_total",
    )
