"""Ledgers of published forecasts, which multiple teams and programs may write to.

Every ledger is partitioned by project, duration, variable and model. The layout below that is
detected per model directory: partitioned by issue date (the default for new models), files with the
date as a data column, or anything else. All layouts are readable, and the first two are writable.
Unrecognized layouts raise an error, because treating a ledger as empty would republish everything.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, raise_error
from pyspark.sql.types import StructType

from limnoflow.operators.joins import join_lookup
from limnoflow.schemas import LEDGER, LEDGER_PARTITION_COLUMNS, PUBLISHED, RUN_KEY
from limnoflow.session import run_concurrently
from limnoflow.sources import changes
from limnoflow.sources.bundles import shuffle_packed
from limnoflow.sources.changes import NAME_PREFIX_COLUMN, StagedChange
from limnoflow.sources.files import (
    FILE_PATH_COLUMN,
    PARTITION_LEVELS_EXPR,
    FileTable,
    LayoutError,
    FileListing,
)
from limnoflow.sources.folders import (
    HadoopFolder,
    materialize_with_distinct_values,
    scratch_tables,
)
from limnoflow.sources.parquet import tune_write_parallelism
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.sources.stores import open_store

COMMON_PARTITION_COLUMNS = LEDGER_PARTITION_COLUMNS[:4]


@dataclass(frozen=True)
class SliceLocation:
    """The location of a set of slices in a ledger, valid until the ledger is next modified.

    Attributes:
        layouts: The slices' model directories, keyed by the partition levels used for new files.
        touched: The files that contain at least one row of the slices.
    """

    slices: DataFrame
    layouts: dict[tuple[str, ...], DataFrame]
    touched: FileListing

    def stage(self, change: StagedChange, df: DataFrame) -> None:
        """Stage ``df`` in ``change`` to replace the slices, preserving other rows in their files."""
        df = df.to(LEDGER)
        if self.touched.kinds:
            change.retire(self.touched.files)
        if (boundary_files := _find_boundary_files(self.touched, self.slices)).kinds:
            retained_df = join_lookup(
                boundary_files.read_whole(),
                self.slices,
                self.slices.columns,
                "left_anti",
            )
            df = df.unionByName(retained_df, allowMissingColumns=True)
        for levels, models_df in self.layouts.items():
            layout_df = (
                join_lookup(df, models_df, COMMON_PARTITION_COLUMNS)
                if len(self.layouts) > 1
                else df
            )
            _stage_runs(change, layout_df, list(levels))


@dataclass(frozen=True)
class Ledger:
    """A ledger directory. Reads never modify it, and a missing directory reads as empty."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the ledger exists, ignoring output of an interrupted :meth:`create`."""
        return self._by_date.exists()

    def create(self, df: DataFrame) -> None:
        """Write the initial rows. Can be retried if interrupted, but fails if the ledger exists."""
        self._by_date.create(df)

    def recover(self) -> None:
        """Complete an interrupted change. Jobs that write call this before reading."""
        changes.recover(self.spark, self.path)

    def read(self, **wanted: Collection[object]) -> DataFrame:
        """Read the rows with the ``wanted`` partition values, pruning all other directories."""
        with scratch_tables(self.spark):
            return self._all_dated(self._listing(self._table(**wanted)).read())

    def partitions(self, **wanted: Collection[object]) -> DataFrame:
        """Return the partitions matching ``wanted``. Single-run files need no scan in any layout."""
        return self._all_dated(self._listing(self._table(**wanted)).distinct_keys())

    def read_partitions(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that contain ``keys``."""
        return self.read_slices(keys.select(LEDGER_PARTITION_COLUMNS))

    def read_slices(self, slices: DataFrame) -> DataFrame:
        """Read the rows matching ``slices``, which must include the partition columns."""
        slices, pruned_table = self._around(slices)
        return join_lookup(
            self._listing(pruned_table).read(), slices, slices.columns, "left_semi"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which is evaluated twice."""
        self.replace_slices(df, df.select(LEDGER_PARTITION_COLUMNS))

    def replace_slices(self, df: DataFrame, slices: DataFrame) -> None:
        """Replace the stored rows matching ``slices`` with ``df``, preserving all other rows."""
        with self.changing() as change:
            self.stage(change, df, slices)

    def changing(self) -> AbstractContextManager[StagedChange]:
        """Open a change to :meth:`stage` rows in, which is committed if the block succeeds."""
        return changes.changing(self.spark, self.path)

    def stage(self, change: StagedChange, df: DataFrame, slices: DataFrame) -> None:
        """Stage a :meth:`replace_slices`. Every row of ``df`` must belong to one of the ``slices``.

        Only files containing a replaced row are rewritten, so adding a run writes only its own
        rows. In both writable layouts each run gets separate files with the declared types, and
        these are not read when the whole run is replaced. A file containing multiple runs is
        rewritten at most once, preserving any extra columns.
        """
        with scratch_tables(self.spark):
            self.locate(slices).stage(change, df)

    def locate(self, slices: DataFrame) -> SliceLocation:
        """Find the existing files and target layouts for ``slices`` without modifying the ledger.

        This does not depend on the new rows, so a job can run it while computing them. Raises
        ``LayoutError`` if a layout is not writable.
        """
        slices, pruned_table = self._around(slices)
        layouts, affected_files = run_concurrently(
            self.spark,
            partial(self._layouts, slices),
            partial(self._holding, slices, pruned_table),
        )
        return SliceLocation(slices, layouts, affected_files)

    @property
    def _by_date(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, LEDGER, LEDGER_PARTITION_COLUMNS)

    def _table(self, **wanted: Collection[object]) -> FileTable:
        table = stored_ledger(self.spark, self.path, LEDGER)
        for name, values in wanted.items():
            table = table.where(col(name).isin(list(values)))
        return table

    def _listing(self, table: FileTable) -> FileListing:
        listing = table.listing()
        for kind in listing.kinds:
            _validate_partition_levels(self.path, list(kind.levels))
        return listing

    def _all_dated(self, df: DataFrame) -> DataFrame:
        null_date_error = raise_error(
            lit(f"{self.path} has rows without a readable reference_date")
        )
        return df.withColumn(
            "reference_date", coalesce("reference_date", null_date_error)
        )

    def _around(self, slices: DataFrame) -> tuple[DataFrame, FileTable]:
        """Return the deduplicated, materialized ``slices`` and the ledger pruned to their runs.

        Dates are low-cardinality, so they are inlined as literals to let scans skip row groups.
        """
        slices, epoch_days = materialize_with_distinct_values(
            slices.distinct(), "unix_date(reference_date)"
        )
        date_literals = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
        date_filter = expr(
            f"reference_date IN ({date_literals})" if epoch_days else "false"
        )
        models_df = slices.select(COMMON_PARTITION_COLUMNS)
        runs_df = slices.select(LEDGER_PARTITION_COLUMNS)
        return slices, self._table().where(date_filter).among(models_df).among(runs_df)

    def _holding(self, slices: DataFrame, pruned_table: FileTable) -> FileListing:
        """List the files that contain at least one row matching ``slices``."""
        candidates = self._listing(pruned_table)
        if not (boundary_files := _find_boundary_files(candidates, slices)).kinds:
            return candidates
        matched_df = join_lookup(
            boundary_files.read(with_path=True), slices, slices.columns, "left_semi"
        )
        paths_df = matched_df.selectExpr(f"{FILE_PATH_COLUMN} AS path").distinct()
        contained = candidates.of_kinds(
            [k for k in candidates.kinds if k not in boundary_files.kinds]
        )
        return FileListing.of(
            pruned_table,
            boundary_files.files.join(paths_df, "path").unionByName(contained.files),
        )

    def _layouts(self, slices: DataFrame) -> dict[tuple[str, ...], DataFrame]:
        """Group the model directories of ``slices`` by the partition levels used for new files."""
        table = self._table().among(slices.select(COMMON_PARTITION_COLUMNS))
        samples_df = open_store(self.spark, self.path).samples(
            self.spark, "model_id", table.screen
        )
        existing_layouts_df = samples_df.selectExpr(
            PARTITION_LEVELS_EXPR, *table.named_keys
        )
        layouts_df, distinct_levels = materialize_with_distinct_values(
            existing_layouts_df.unionByName(
                slices.select(COMMON_PARTITION_COLUMNS), allowMissingColumns=True
            )
            .groupBy(COMMON_PARTITION_COLUMNS)
            .agg(
                coalesce(F.max("levels"), lit(LEDGER_PARTITION_COLUMNS)).alias("levels")
            ),
            "levels",
        )
        models_by_levels = {}
        for levels in distinct_levels:
            models_df = layouts_df.where(col("levels") == lit(levels)).drop("levels")
            if levels not in (COMMON_PARTITION_COLUMNS, LEDGER_PARTITION_COLUMNS):
                raise LayoutError(
                    f"cannot write to {self.path}, which has folders by {levels}"
                )
            models_by_levels[tuple(levels)] = models_df
        return models_by_levels


def stored_ledger(
    spark: SparkSession, path: str, schema: StructType = PUBLISHED
) -> FileTable:
    """Return a table of published values in any layout, even flat, to filter and read or stream."""
    return FileTable(spark, path, schema, keys=LEDGER_PARTITION_COLUMNS, stops=RUN_KEY)


def open_ledger(spark: SparkSession, path: str) -> Ledger:
    """Open the ledger at ``path``, validating the partition layout of the first data file."""
    folder = HadoopFolder(spark, path)
    if sample_file := "only" if folder.is_file() else folder.first_file():
        _validate_partition_levels(
            path, [name.partition("=")[0] for name in sample_file.split("/")[:-1]]
        )
    return Ledger(spark, folder.path)


def read_ledger(
    spark: SparkSession, path: str, **wanted: Collection[object]
) -> DataFrame:
    """Read published values from a ledger, filtered to the ``wanted`` partition values."""
    return open_ledger(spark, path).read(**wanted).select(PUBLISHED.names)


def _validate_partition_levels(path: str, levels: list[str]) -> None:
    if levels[:4] != COMMON_PARTITION_COLUMNS:
        raise LayoutError(
            f"{path} is not a ledger: it has files in folders by {levels}"
        )


def _find_boundary_files(candidates: FileListing, slices: DataFrame) -> FileListing:
    """Return the files that may have rows outside ``slices``; the rest are fully contained."""
    covers_whole_runs = set(slices.columns) == set(LEDGER_PARTITION_COLUMNS)
    return candidates.of_kinds(
        [kind for kind in candidates.kinds if not (covers_whole_runs and kind.placed)]
    )


def _stage_runs(change: StagedChange, df: DataFrame, levels: list[str]) -> None:
    """Stage ``df``, rebalancing so a small run gets one file and a large one spans many tasks.

    Rows with extra columns are not packed for the shuffle, since other writers may have given
    those columns any type.
    """

    def rebalance(input_df: DataFrame) -> DataFrame:
        return input_df.hint("rebalance", *LEDGER_PARTITION_COLUMNS)

    matches_schema = df.columns == LEDGER.names
    rebalanced_df = (
        shuffle_packed(df, ["datetime", "prediction"], rebalance)
        if matches_schema
        else rebalance(df)
    )
    if levels == COMMON_PARTITION_COLUMNS:
        rebalanced_df = rebalanced_df.withColumn(
            NAME_PREFIX_COLUMN, concat_ws("-", lit("run"), "reference_date")
        )
        levels = [*levels, NAME_PREFIX_COLUMN]
    with tune_write_parallelism(df):
        change.add(rebalanced_df, levels)
