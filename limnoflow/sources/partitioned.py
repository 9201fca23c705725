"""Parquet tables with partition-level updates and crash recovery."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, count_distinct
from pyspark.sql.types import StringType, StructType

from limnoflow import schemas
from limnoflow.session import temporary_default_option
from limnoflow.sources.folders import HadoopFolder, TempFolder, store
from limnoflow.sources.parquet import no_rows, read_parquet_folder, write_partitioned

_CREATING = "_CREATING"
_CREATED = "_CREATED"
_PENDING_DIR = "_pending"
_READY = "_READY"
_APPLIED = "_APPLIED"
_IGNORE_SINK_LOG_OPTION = "spark.sql.streaming.fileStreamSink.ignoreMetadata"
_SMALL_FILE_BYTES = 4 << 20
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table that assumes a single writer and non-null partition columns.

    Spark's partition overwrite is not atomic, so a crash can leave some partitions old, some new
    and one missing. Replacements are therefore written in full to a staging directory first, and
    :meth:`recover` completes an interrupted overwrite from the staged data.

    Spark cannot overwrite a partition with zero rows. A table that supports deletes specifies a
    ``never_null`` column; an emptied partition then holds one tombstone row, which reads skip.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    never_null: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists, ignoring output of an interrupted :meth:`create`."""
        folder = HadoopFolder(self.spark, self.path)
        return folder.exists() and not folder.has(_CREATING)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions, including partially written ones."""
        return not HadoopFolder(self.spark, self.path).names()

    def read(self, **wanted: Collection[object]) -> DataFrame:
        """Read the partitions with the ``wanted`` values, without listing other directories.

        A missing table or partition reads as empty. Any other error is raised.
        """
        if not all(wanted.values()):
            return no_rows(self.spark, self.schema)
        try:
            df = self._scan(wanted)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return no_rows(self.spark, self.schema)
        # Spark writes empty strings to the same partition directory as nulls.
        string_columns = [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]
        df = df.fillna("", string_columns) if string_columns else df
        for name, values in wanted.items():
            df = df.where(_cast_to_string(name).isin(*map(str, values)))
        return df.where(col(self.never_null).isNotNull()) if self.never_null else df

    def read_partitions(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that contain ``keys``."""
        if self.is_empty():
            return no_rows(self.spark, self.schema)
        return self._read_listed(collect_partitions(keys, self.partition_by))

    def read_slices(self, slices: DataFrame) -> DataFrame:
        """Read the rows matching ``slices``, which must include the partition columns."""
        return self.read_partitions(slices).join(slices, slices.columns, "left_semi")

    def create(self, df: DataFrame) -> None:
        """Write the initial rows. Can be retried if interrupted, but fails if the table exists."""
        if self.exists():
            raise FileExistsError(self.path)
        folder = HadoopFolder(self.spark, self.path)
        mode = "overwrite" if folder.has(_CREATING) else "append"
        folder.touch(_CREATING)
        write_partitioned(df.to(self.schema), self.path, self.partition_by, mode)
        folder.rename(_CREATING, _CREATED)

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: retrying after an interruption can write duplicates."""
        write_partitioned(df.to(self.schema), self.path, self.partition_by, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        with self._change() as staging_path:
            df.to(self.schema).write.parquet(staging_path)

    @contextmanager
    def replacing_partitions(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the staged copy of ``df``, then overwrite its partitions if the block succeeds.

        Extra columns in ``df`` are available inside the block but are not written to the table.
        """
        with self._change() as staging_path:
            yield store(df, staging_path)

    def replace_slices(self, df: DataFrame, slices: DataFrame) -> None:
        """Replace the stored rows matching ``slices`` with ``df``, preserving all other rows.

        An empty table has no data to lose, so the initial load, often the largest, skips staging.
        """
        self.recover()
        if self.is_empty():
            write_partitioned(
                df.to(self.schema), self.path, self.partition_by, "overwrite"
            )
            return
        with self._change() as staging_path:
            existing_df = self.read_partitions(slices)
            retained_df = existing_df.join(slices, slices.columns, "left_anti")
            merged_df = store(df.to(self.schema).unionByName(retained_df), staging_path)
            if self.never_null:
                old_keys, new_keys = (
                    d.select(*self.partition_by).distinct()
                    for d in (existing_df, merged_df)
                )
                old_keys.subtract(new_keys).to(self.schema).write.mode(
                    "append"
                ).parquet(staging_path)

    def compact(self, max_small_files: int) -> None:
        """Rewrite the partitions that have more than ``max_small_files`` small files."""
        self.recover()
        if self.is_empty():
            return
        fragmented_df = (
            self._scan({})
            .where(col("_metadata.file_size") < _SMALL_FILE_BYTES)
            .groupBy(*self.partition_by)
            .agg(count_distinct("_metadata.file_path").alias("n_files"))
            .where(col("n_files") > max_small_files)
        )
        if partitions := collect_partitions(
            fragmented_df.fillna(""), self.partition_by
        ):
            self.replace_partitions(self._read_listed(partitions))

    def recover(self) -> None:
        """Complete an interrupted partition overwrite. Jobs call this before reading."""
        for name in HadoopFolder(self.spark, self.path).names(_PENDING_DIR):
            staging_dir = HadoopFolder(self.spark, f"{self.path}/{_PENDING_DIR}/{name}")
            if staging_dir.has(_READY):
                self._apply(staging_dir)

    def _scan(self, wanted: Mapping[str, Collection[object]]) -> DataFrame:
        partition_glob = "/".join(
            f"{name}={_build_partition_glob(wanted.get(name))}"
            for name in self.partition_by
        )
        # Skip Spark's lookup of a streaming sink log under the glob, which only logs a warning.
        with temporary_default_option(self.spark, _IGNORE_SINK_LOG_OPTION, "true"):
            pattern = f"{self.path}/{partition_glob}"
            return read_parquet_folder(
                self.spark, pattern, self.schema, basePath=self.path
            )

    def _read_listed(self, partitions: Collection[Row]) -> DataFrame:
        wanted = {name: {row[name] for row in partitions} for name in self.partition_by}
        return self.read(**wanted).where(
            build_partition_filter(self.partition_by, partitions)
        )

    @contextmanager
    def _change(self) -> Iterator[str]:
        """Yield a staging path for new partition data, then commit that data to the table."""
        self.recover()
        staging_dir = TempFolder(self.spark, f"{self.path}/{_PENDING_DIR}", "change")
        try:
            yield staging_dir.path
        except Exception:
            staging_dir.remove()
            raise
        staging_dir.touch(_READY)
        self._apply(staging_dir)
        staging_dir.remove()

    def _apply(self, staging_dir: HadoopFolder) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir.path)
        write_partitioned(staged_df, self.path, self.partition_by, "overwrite")
        staging_dir.rename(_READY, _APPLIED)


def open_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the forecast archive, which is partitioned by model and issue date."""
    return PartitionedTable(spark, path, schemas.ARCHIVE, schemas.RUN_KEY)


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the partition values in ``df``: one row per directory, as in Spark's own listing."""
    return (
        df.select(*columns).distinct().select(*map(_cast_to_string, columns)).collect()
    )


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Sequence[str]]
) -> Column:
    """Build a predicate on partition columns only, so Spark can prune all other partitions."""
    return concat_ws("\0", *map(_cast_to_string, columns)).isin(
        ["\0".join(row) for row in partitions]
    )


def _cast_to_string(name: str) -> Column:
    return col(name).cast("string")


def _build_partition_glob(values: Collection[object] | None) -> str:
    """Build a glob matching ``values``, or ``*`` if there are none or any would need escaping."""
    names = sorted(map(str, values or []))
    if names and all(_SAFE_NAME_PATTERN.fullmatch(name) for name in names):
        return "{" + ",".join(names) + "}"
    return "*"
