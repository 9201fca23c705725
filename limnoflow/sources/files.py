"""Read Parquet tables whose writers used different partition layouts and column types.

Partitions are pruned before listing, so a job only pays for the directories it needs and is
unaffected by problems in the others. The listing is itself a DataFrame that includes each file's
footer metadata. If a footer shows a single lake, model or date, that value is treated like a
partition value, so the file can be skipped too. Remaining files with the same layout and types are
read in one regular Spark scan, with predicate pushdown and column pruning.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    expr,
    lit,
    substring_index,
)
from pyspark.sql.types import StringType, StructField, StructType

from limnoflow.functions.text import percent_decode
from limnoflow.sizes import is_small, tune_partitions_for
from limnoflow.sources.folders import (
    HadoopFolder,
    materialize_with_distinct_values,
    scratch_tables,
)
from limnoflow.sources.footers import (
    enable_nanosecond_reads,
    cast_to_declared_type,
    cast_columns_to_schema,
    infer_declared_field,
    with_stored_types,
)
from limnoflow.sources.parquet import load_literal_paths, no_rows
from limnoflow.sources.stores import open_store

FILE_PATH_COLUMN = "_file"
# SQL expression that extracts ``FileLayout.levels`` from a file's path.
PARTITION_LEVELS_EXPR = "regexp_extract_all(path, '(?:([^/=]*)=)?[^/]*/') AS levels"

# The partition value that Hive and Spark write for a null or an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Paths that partition discovery can parse: only key=value directories, and no non-ASCII escapes.
_IS_REGULAR_PATH_EXPR = (
    r"path RLIKE r'(?s)\A(?!.*%[89A-Fa-f])(?:[^/=]+=[^/]+/)*[^/]*\z' AS regular"
)


class LayoutError(ValueError):
    """Raised when a directory contains data in a layout that is unsafe to read or modify."""


class FileLayout(NamedTuple):
    """The partition layout and schema shared by a group of files in a table.

    Attributes:
        levels: The partition column at each directory level; empty for non-partition directories.
        regular: Whether Spark's partition discovery can parse the directory names.
        placed: Whether each file has a known row count and a single known value for every key.
        columns: The schema stored in the files, as JSON.
    """

    levels: tuple[str, ...]
    regular: bool
    placed: bool
    columns: str

    @property
    def schema(self) -> StructType:
        """The schema stored in the files."""
        return StructType.fromJson(json.loads(self.columns))


@dataclass(frozen=True, eq=False)
class FileTable:
    """A lazy reference to a Parquet file or directory tree that has not been listed yet.

    Columns may be stored in the files or in partition directories such as ``site_id=alder``, at any
    depth, and the layout may vary across the tree. Extra columns are ignored and missing ones are
    null.

    Attributes:
        keys: Non-nullable columns, for which a missing partition value means an empty string.
        stops: The keys whose partition directories are pruned before they are listed. Directories
            for any other key must be above one of these, and are evaluated together with it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    stops: Sequence[str] = ()
    tests: tuple[Column, ...] = ()
    lists: tuple[DataFrame, ...] = ()

    @cached_property
    def folder(self) -> HadoopFolder:
        """The table's path on its file system."""
        return HadoopFolder(self.spark, self.path)

    def where(self, predicate: Column) -> FileTable:
        """Filter rows by a predicate on the ``keys``, built from comparisons, AND, OR and NOT.

        A directory is pruned as soon as the partition values in its path make the predicate false.
        """
        return replace(self, tests=(*self.tests, predicate))

    def among(self, keys_df: DataFrame) -> FileTable:
        """Prune partitions whose ``keys`` do not match any row of ``keys_df``.

        ``keys_df`` may be of any size. A file that may contain a matching row is read in full.
        """
        return replace(self, lists=(*self.lists, keys_df))

    def read(self) -> DataFrame:
        """Read rows with the declared types. Fails on a missing table or an unreadable file."""
        if not self.folder.exists():
            raise FileNotFoundError(self.path)
        if self.folder.is_file():
            scan_schema = self.stored_schema()
            df = _create_parquet_reader(self.spark, scan_schema).load(self.path)
            if scan_schema != self.schema:
                df = df.select(cast_columns_to_schema(scan_schema, self.schema))
            return _apply_filters(self, df)
        with scratch_tables(self.spark):
            return self.listing().read()

    def files(self) -> DataFrame:
        """List the relative ``path`` and ``size`` of each matching file without opening it."""
        return open_store(self.spark, self.path).walk(
            self.spark, self.stops, self.screen
        )

    def listing(self, files_df: DataFrame | None = None) -> FileListing:
        """Read and materialize the footers of ``files_df``, or of all :meth:`files` by default."""
        store = open_store(self.spark, self.path)
        if files_df is None:
            footers_df = store.survey(self.spark, self.stops, self.screen)
        else:
            footers_df = store.footers(files_df.select("path", "size"))
        not_null_sql = " AND ".join(
            f"{name} IS NOT NULL" for name in ("n_rows", *self.keys)
        )
        candidates_df = self._possible(footers_df, self.known_keys)
        layout_exprs = (
            PARTITION_LEVELS_EXPR,
            _IS_REGULAR_PATH_EXPR,
            f"{not_null_sql} AS placed",
        )
        return FileListing.of(
            self, candidates_df.selectExpr(*footers_df.columns, *layout_exprs)
        )

    def screen(self, entries_df: DataFrame) -> DataFrame:
        """Prune files and directories whose ``path`` shows they cannot contain matching rows."""
        if not self.tests and not self.lists:
            return entries_df
        return self._possible(entries_df, self.named_keys).selectExpr("path", "size")

    @property
    def named_keys(self) -> list[str]:
        """SQL expressions for the partition value of each key in ``path``, or null if absent."""
        return [self._as_key(name, _partition_value_sql(name)) for name in self.keys]

    @property
    def known_keys(self) -> list[str]:
        """Like :attr:`named_keys`, but falling back to constant values from the file's footer."""
        value_exprs = (
            f"coalesce({_partition_value_sql(name)}, constants['{name}'])"
            for name in self.keys
        )
        return list(map(self._as_key, self.keys, value_exprs))

    def stored_schema(self) -> StructType:
        """Return the schema with the files' stored types if all agree, else the declared schema."""
        if self.folder.is_file():
            parent, _, file_name = self.folder.url().rpartition("/")
            schema_json = open_store(self.spark, parent).columns_of(
                self.spark, file_name
            )
            layouts = [FileLayout((), regular=True, placed=False, columns=schema_json)]
        else:
            with scratch_tables(self.spark):
                layouts = self.listing().kinds
        first, *others = [
            _build_scan_schema(self.schema, layout) for layout in layouts
        ] or [self.schema]
        return first if all(other == first for other in others) else self.schema

    def _as_key(self, name: str, value_expr: str) -> str:
        return f"try_cast({value_expr} AS {self.schema[name].dataType.simpleString()}) AS {name}"

    def _possible(self, entries_df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
        """Add key columns from ``key_exprs`` and drop the entries that cannot match the filters."""
        df = entries_df.selectExpr("*", *key_exprs).where(self._is_possible)
        for lookup_df in self._marked_lists:
            join_keys = lookup_df.columns[:-1]
            any_null_sql = " OR ".join(f"{name} IS NULL" for name in join_keys)
            df = (
                df.join(lookup_df, join_keys, "left")
                .where(f"listed OR {any_null_sql}")
                .drop("listed")
            )
        return df

    @cached_property
    def _is_possible(self) -> Column:
        return coalesce(reduce(and_, self.tests, lit(True)), lit(True))

    @cached_property
    def _marked_lists(self) -> list[DataFrame]:
        lookups = (
            (keys_df, keys_df.distinct().selectExpr("*", "true AS listed"))
            for keys_df in self.lists
        )
        return [
            broadcast(lookup_df) if is_small(keys_df) else lookup_df
            for keys_df, lookup_df in lookups
        ]


# Anything that can be filtered by predicates on its keys: a DataFrame or a lazy FileTable.
Table = TypeVar("Table", DataFrame, FileTable)


@dataclass(frozen=True, eq=False)
class FileListing:
    """A point-in-time snapshot of a table's files.

    Attributes:
        files: One row per file, with its ``path``, ``size``, footer metadata and layout fields.
        kinds: The distinct file layouts. Their number depends on the writers, not on table size.
    """

    table: FileTable
    files: DataFrame
    kinds: Sequence[FileLayout]

    @classmethod
    def of(cls, table: FileTable, files_df: DataFrame) -> FileListing:
        """Materialize ``files_df`` and collect its distinct layouts."""
        files_df, layouts = materialize_with_distinct_values(
            files_df, f"struct({', '.join(FileLayout._fields)})"
        )
        return cls(
            table,
            files_df,
            sorted(FileLayout(tuple(levels), *rest) for levels, *rest in layouts),
        )

    def of_kinds(self, layouts: Sequence[FileLayout]) -> FileListing:
        """Filter the listing to files with the given layouts."""
        if set(layouts) == set(self.kinds):
            return self
        layout_ids = [
            "/".join([*x.levels, f"{x.regular:d}/{x.placed:d}", x.columns])
            for x in layouts
        ]
        matches_layout = expr(
            "concat_ws('/', levels, int(regular), int(placed), columns)"
        ).isin(layout_ids)
        return FileListing(self.table, self.files.where(matches_layout), layouts)

    def where(self, predicate: Column | str) -> FileListing:
        """Filter the listing to files that match ``predicate``."""
        return FileListing.of(self.table, self.files.where(predicate))

    def read(self, with_path: bool = False) -> DataFrame:
        """Read the matching rows, optionally adding each row's file as ``FILE_PATH_COLUMN``."""
        return _apply_filters(self.table, self._rows(self.table.schema, with_path))

    def distinct_keys(self) -> DataFrame:
        """Return the distinct keys of matching rows, scanning only files not marked ``placed``."""
        keys_df = self.files.where("placed AND n_rows > 0").selectExpr(
            *self.table.known_keys
        )
        if layouts_to_scan := [layout for layout in self.kinds if not layout.placed]:
            keys_df = keys_df.union(
                self.of_kinds(layouts_to_scan).read().select(*self.table.keys)
            )
        return keys_df.distinct()

    def read_whole(self) -> DataFrame:
        """Read all rows, including undeclared columns, so that the files can be rewritten."""
        declared_schema = self.table.schema
        extra_fields: dict[str, StructField] = {}
        for layout in self.kinds:
            partition_fields = [
                StructField(name, StringType()) for name in layout.levels if name
            ]
            for field in [*layout.schema, *partition_fields]:
                name = field.name.lower()
                if name not in declared_schema.names:
                    if extra_fields.setdefault(name, field).dataType != field.dataType:
                        raise LayoutError(
                            f"{self.table.path} holds {name} in several types"
                        )
        return self._rows(
            StructType(
                [*declared_schema, *map(infer_declared_field, extra_fields.values())]
            ),
            False,
        )

    def _rows(self, schema: StructType, with_path: bool) -> DataFrame:
        scan_groups = defaultdict(list)
        for layout in self.kinds:
            scan_groups[
                layout.levels, layout.regular, _build_scan_schema(schema, layout).json()
            ].append(layout)
        dfs = [
            self._scan(layouts, schema, with_path) for layouts in scan_groups.values()
        ]
        if dfs:
            return reduce(DataFrame.union, dfs)
        path_fields = [StructField(FILE_PATH_COLUMN, StringType())] if with_path else []
        return no_rows(self.table.spark, StructType([*schema, *path_fields]))

    def _scan(
        self, layouts: Sequence[FileLayout], schema: StructType, with_path: bool
    ) -> DataFrame:
        """Build a single scan over file layouts that differ only in columns outside ``schema``."""
        spark, layout = self.table.spark, layouts[0]
        root = self.table.folder.url()
        scan_schema = _build_scan_schema(schema, layout)
        urls_df = self.of_kinds(layouts).files.select(concat(lit(f"{root}/"), "path"))
        options = (
            {"basePath": root} if layout.regular else {"recursiveFileLookup": True}
        )
        df = load_literal_paths(
            _create_parquet_reader(spark, scan_schema).options(**options), urls_df
        )

        columns = dict(zip(schema.names, cast_columns_to_schema(scan_schema, schema)))
        if with_path or not layout.regular:
            encoded_path = substring_index(
                "_metadata.file_path", "/", -1 - len(layout.levels)
            )
            df = df.withColumn(FILE_PATH_COLUMN, percent_decode(encoded_path))
        for name in set(layout.levels) & columns.keys():
            declared_type = schema[name].dataType
            if not layout.regular:
                partition_value = expr(
                    f"nullif({_partition_value_sql(name, FILE_PATH_COLUMN)}, '')"
                )
                string_field = StructField(name, StringType())
                columns[name] = cast_to_declared_type(
                    partition_value, string_field, declared_type
                ).alias(name)
            if name in self.table.keys and declared_type == StringType():
                columns[name] = coalesce(columns[name], lit("")).alias(name)
        return df.select(*columns.values(), *([FILE_PATH_COLUMN] if with_path else []))


def _create_parquet_reader(
    spark: SparkSession, scan_schema: StructType
) -> DataFrameReader:
    enable_nanosecond_reads(spark, scan_schema)
    return spark.read.format("parquet").schema(scan_schema).option("timeZone", "UTC")


def _apply_filters(table: FileTable, df: DataFrame) -> DataFrame:
    return tune_partitions_for(reduce(DataFrame.where, table.tests, df))


def _build_scan_schema(schema: StructType, layout: FileLayout) -> StructType:
    """Apply stored types, except to partition columns, which override same-named file columns."""
    return with_stored_types(
        schema, [field for field in layout.schema if field.name not in layout.levels]
    )


def _partition_value_sql(column: str, path_column: str = "path") -> str:
    """Return SQL for the partition value of ``column`` in ``path_column``, or null if absent."""
    raw_value = f"get(regexp_extract_all({path_column}, '(?:^|/){column}=(?:{_HIVE_DEFAULT_PARTITION})?([^/]*)/'), 0)"
    return f"coalesce(try_url_decode(replace({raw_value}, '+', '%2B')), {raw_value})"
