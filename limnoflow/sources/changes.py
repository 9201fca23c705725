"""Staged commits that add files to a Parquet table and retire the files they supersede.

A change is first fully staged under the table's ``_changes`` directory and then marked as ready.
Only then are the new files moved in, after which the superseded files are moved out. Every move is
idempotent, so :func:`recover` can complete a change interrupted at any point. Concurrent readers
may see duplicate rows, but never miss one. Files outside the change are not modified.

Table data is never deleted. Superseded files are kept under ``_retired``, which readers ignore,
until the table's owner removes them. Only one writer per table is supported at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace

from limnoflow.sources.folders import (
    NO_CHECKSUM_OPTIONS,
    HadoopFolder,
    TempFolder,
    make_unique_path,
)
from limnoflow.sources.stores import open_store

NAME_PREFIX_COLUMN = "_name_prefix"

_CHANGES_DIR = "_changes"
_RETIRED_DIR = "_retired"
_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted change that is not yet visible to readers of the table."""

    folder: HadoopFolder

    def add(self, df: DataFrame, partition_columns: Sequence[str]) -> None:
        """Stage ``df`` as new files by ``partition_columns``, one file per task and partition.

        The last partition column may be ``NAME_PREFIX_COLUMN``. It splits rows across files like
        any other, but its value becomes a file name prefix instead of a directory.
        """
        writer = df.write.partitionBy(*partition_columns).options(**NO_CHECKSUM_OPTIONS)
        writer.parquet(make_unique_path(f"{self.folder.path}/new", "files"))

    def retire(self, files_df: DataFrame) -> None:
        """Mark files as superseded, identified by their ``path`` relative to the table root."""
        writer = (
            files_df.select("path").write.mode("append").options(**NO_CHECKSUM_OPTIONS)
        )
        writer.json(f"{self.folder.path}/superseded")


@contextmanager
def changing(spark: SparkSession, path: str) -> Iterator[StagedChange]:
    """Yield a staged change and commit it to the table if the block exits without an error."""
    recover(spark, path)
    staging_dir = TempFolder(spark, f"{path}/{_CHANGES_DIR}", "change")
    try:
        yield StagedChange(staging_dir)
    except Exception:
        staging_dir.remove()
        raise
    if staging_dir.exists():
        staging_dir.touch(_READY_MARKER)
        _apply(spark, path, staging_dir.path.rpartition("/")[2])
        staging_dir.remove()


def list_unfinished_changes(spark: SparkSession, path: str) -> list[str]:
    """Return the names of changes that an interrupted job may have left partially applied."""
    changes_dir = HadoopFolder(spark, f"{path}/{_CHANGES_DIR}")
    return [
        name
        for name in changes_dir.names()
        if changes_dir.has(f"{name}/{_READY_MARKER}")
    ]


def recover(spark: SparkSession, path: str) -> None:
    """Complete any unfinished changes. Jobs call this before reading a table they also write to."""
    for change_name in list_unfinished_changes(spark, path):
        _apply(spark, path, change_name)


def _apply(spark: SparkSession, path: str, change_name: str) -> None:
    staging_dir = HadoopFolder(spark, f"{path}/{_CHANGES_DIR}/{change_name}")
    store = open_store(spark, path)
    if staging_dir.has("new"):
        staged_df = open_store(spark, f"{staging_dir.path}/new").walk(
            spark, (), lambda df: df
        )
        relative_path = regexp_replace("path", r"\A[^/]*/", "")
        store.move(
            staged_df.select(
                concat(lit(f"{_CHANGES_DIR}/{change_name}/new/"), "path").alias("path"),
                regexp_replace(
                    relative_path, f"{NAME_PREFIX_COLUMN}=([^/]*)/", "$1-"
                ).alias("target"),
            )
        )
    if staging_dir.has("superseded"):
        superseded_df = spark.read.schema("path string").json(
            f"{staging_dir.path}/superseded"
        )
        # The suffix hides retired files from tools that search recursively for Parquet files.
        retired_path = concat(
            lit(f"{_RETIRED_DIR}/{change_name}/"), "path", lit(".retired")
        )
        store.move(superseded_df.select("path", retired_path.alias("target")))
    staging_dir.rename(_READY_MARKER, _APPLIED_MARKER)
