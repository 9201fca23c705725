"""Distributed file listing, Parquet footer reads and file moves.

Spark's readers list everything under a path and do not expose per-file schemas. When PyArrow can
access the same storage, executor tasks list files and read footers directly, pruning directories as
they go. Other storage falls back to Spark's readers, which give the same results at a higher cost.

Paths are relative to the store's root. Directory paths end in a slash, and the root path is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    least,
    length,
    lit,
    substr,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from limnoflow.sources.folders import HadoopFolder, materialize
from limnoflow.sources.footers import ParquetFooter, to_read_schema, read_footer
from limnoflow.sources.parquet import load_literal_paths, no_rows

DIRECT_ACCESS_OPTION = "spark.limnoflow.directFileAccess"

_MOVE_RESULT_SCHEMA = pa.schema({"path": pa.string()})
_FILE_ENTRY_SCHEMA = pa.schema([*_MOVE_RESULT_SCHEMA, ("size", pa.int64())])
_FOOTER_TYPES = pa.string(), pa.int64(), pa.map_(pa.string(), pa.string())
_FOOTER_SCHEMA = pa.schema(
    [*_FILE_ENTRY_SCHEMA, *zip(ParquetFooter._fields, _FOOTER_TYPES)]
)
_MAX_CONCURRENT_REQUESTS = 16
_ROWS_PER_CHUNK = 256

FileFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DirectStore:
    """A file store that executor tasks access directly through PyArrow."""

    files: fs.FileSystem
    root: str

    def walk(
        self, spark: SparkSession, stops: Collection[str], screen: FileFilter
    ) -> DataFrame:
        """List the ``path`` and ``size`` of the data files that match the ``screen`` filter.

        Partition directories for the columns in ``stops`` are pruned by the same filter before they
        are listed. They are also repartitioned, so parallelism grows as the directory tree fans out.
        """
        entries_df = self._descend(spark, stops, screen)
        return _flat_map_concurrently(entries_df, self._files, _FILE_ENTRY_SCHEMA)

    def survey(
        self, spark: SparkSession, stops: Collection[str], screen: FileFilter
    ) -> DataFrame:
        """List the matching files and read their :meth:`footers` in the same tasks."""

        def read_footers(path: str, size: int) -> Iterator[tuple]:
            return (
                row for file in self._files(path, size) for row in self._footer(*file)
            )

        return _flat_map_concurrently(
            self._descend(spark, stops, screen), read_footers, _FOOTER_SCHEMA
        )

    def samples(self, spark: SparkSession, level: str, screen: FileFilter) -> DataFrame:
        """Sample files to discover the layout of each matching ``level`` partition directory.

        For each nested partition column, only the first subdirectory containing a file is sampled.
        """
        return _flat_map_concurrently(
            self._descend(spark, [level], screen), self._samples, _FILE_ENTRY_SCHEMA
        )

    def footers(self, files_df: DataFrame) -> DataFrame:
        """Add the fields of each file's :class:`ParquetFooter` as columns."""
        return _flat_map_concurrently(
            _repartition_by_path(files_df), self._footer, _FOOTER_SCHEMA
        )

    def columns_of(self, spark: SparkSession, path: str) -> str:
        """Return a single file's schema as JSON, as in the footer's ``columns`` field."""
        [(_, _, schema_json, *_)] = self._footer(path, 0)
        return schema_json

    def move(self, moves_df: DataFrame) -> None:
        """Move each ``path`` to its ``target``, skipping files that no longer exist."""
        moved_df = _flat_map_concurrently(
            _repartition_by_path(moves_df.select("path", "target")),
            self._move,
            _MOVE_RESULT_SCHEMA,
        )
        moved_df.write.format("noop").mode("append").save()

    def _descend(
        self, spark: SparkSession, stops: Collection[str], screen: FileFilter
    ) -> DataFrame:
        """Return the directories left after pruning on ``stops``, plus matching files above them."""
        # With one task per core, all Python workers start up while one of them lists the root.
        entries_df = spark.range(1).selectExpr("'' AS path", "0L AS size")
        for _ in stops:
            entries_df = _repartition_by_path(
                screen(
                    _flat_map_concurrently(
                        entries_df, partial(self._down_to, stops), _FILE_ENTRY_SCHEMA
                    )
                )
            )
        return entries_df

    def _entries(
        self, path: str, size: int, recursive: bool = False
    ) -> Iterator[tuple]:
        """Yield (path, size, partition column) for each directory entry, or for a single file."""
        if path and not path.endswith("/"):
            yield path, size, None
            return
        folder = f"{self.root}/{path}".rstrip("/")
        for entry in self.files.get_file_info(
            fs.FileSelector(folder, not path, recursive)
        ):
            name = entry.path[len(folder) + 1 :]
            if any(map(_is_hidden, name.split("/"))):
                continue
            if entry.type == fs.FileType.Directory:
                yield f"{path}{name}/", 0, name[: max(name.find("="), 0)]
            elif entry.size or name.endswith(".parquet"):
                yield path + name, entry.size, None

    def _files(self, path: str, size: int) -> Iterator[list]:
        return (
            entry
            for *entry, partition_col in self._entries(path, size, True)
            if partition_col is None
        )

    def _down_to(self, stops: Collection[str], path: str, size: int) -> Iterator[list]:
        for *entry, partition_col in self._entries(path, size):
            yield from (
                [entry]
                if partition_col is None or partition_col in stops
                else self._down_to(stops, *entry)
            )

    def _samples(self, path: str, size: int) -> Iterator[list]:
        sampled_cols = set()
        for *entry, partition_col in self._entries(path, size):
            if partition_col not in sampled_cols:
                for sample in (
                    [entry] if partition_col is None else self._samples(*entry)
                ):
                    sampled_cols.add(partition_col)
                    yield sample

    def _footer(self, path: str, size: int) -> Iterator[tuple]:
        with self.files.open_input_file(f"{self.root}/{path}") as file:
            yield path, size, *read_footer(file, f"{self.root}/{path}")

    def _move(self, source: str, target: str) -> Iterator[tuple[str]]:
        source = f"{self.root}/{source}"
        target = f"{self.root}/{target}"
        if self.files.get_file_info(source).is_file:
            self.files.create_dir(target.rpartition("/")[0])
            self.files.move(source, target)
            yield (target,)


@dataclass(frozen=True)
class SparkStore:
    """A fallback for storage only Spark can access, with the interface of :class:`DirectStore`."""

    folder: HadoopFolder

    def walk(
        self, spark: SparkSession, stops: Collection[str], screen: FileFilter
    ) -> DataFrame:
        """List the matching files. Spark lists every directory but does not open any files."""
        if not self.folder.exists():
            return no_rows(spark, from_arrow_schema(_FILE_ENTRY_SCHEMA))
        root_df = spark.range(1).select(lit(self.folder.url()))
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return screen(
            load_literal_paths(reader, root_df).select(
                *relative_file_columns(self.folder)
            )
        )

    def survey(
        self, spark: SparkSession, stops: Collection[str], screen: FileFilter
    ) -> DataFrame:
        """Read footers, opening only the files that match the ``screen`` filter."""
        return self.footers(self.walk(spark, stops, screen))

    def samples(self, spark: SparkSession, level: str, screen: FileFilter) -> DataFrame:
        """Return all matching files as samples."""
        return self.walk(spark, [level], screen)

    def footers(self, files_df: DataFrame) -> DataFrame:
        """Add footer fields: the merged schema as ``columns``, and nulls for the other fields.

        If the schemas cannot be merged, each file is read in full to extract its own footer. Spark
        limits such reads to 2 GB per file.
        """
        spark = files_df.sparkSession
        files_df = materialize(files_df)
        urls_df = files_df.select(concat(lit(f"{self.folder.url()}/"), "path"))
        try:
            merged_df = load_literal_paths(
                spark.read.format("parquet").option("mergeSchema", True), urls_df
            )
        except (Py4JJavaError, PySparkException):
            binary_df = load_literal_paths(spark.read.format("binaryFile"), urls_df)
            footer_bytes_df = binary_df.select(
                *relative_file_columns(self.folder), _extract_footer_bytes()
            )
            return _flat_map_concurrently(
                footer_bytes_df, _parse_footer, _FOOTER_SCHEMA
            )
        schema_json = lit(to_read_schema(merged_df.schema).json())
        return files_df.withColumn("columns", schema_json).to(
            from_arrow_schema(_FOOTER_SCHEMA)
        )

    def columns_of(self, spark: SparkSession, path: str) -> str:
        """Return a single file's schema as JSON, using one task to read the footer."""
        return to_read_schema(
            spark.read.parquet(f"{self.folder.path}/{path}").schema
        ).json()

    def move(self, moves_df: DataFrame) -> None:
        """Rename the files on the driver, as Spark's own writers do."""

        def move_file(source: str, target: str) -> None:
            if self.folder.has(source):
                self.folder.make(target.rpartition("/")[0])
                self.folder.rename(source, target)

        pending_moves = moves_df.select("path", "target").toLocalIterator()
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            while chunk := list(islice(pending_moves, _ROWS_PER_CHUNK)):
                list(pool.map(move_file, *zip(*chunk)))


def open_store(spark: SparkSession, path: str) -> DirectStore | SparkStore:
    """Return the fastest available store for ``path``, preferring direct access if enabled."""
    direct_access_enabled = (
        spark.conf.get(DIRECT_ACCESS_OPTION, "true").lower() == "true"
    )
    return (direct_access_enabled and direct_store(spark, path)) or SparkStore(
        HadoopFolder(spark, path)
    )


def warm_up_workers(spark: SparkSession) -> None:
    """Start the Python workers used for listing. This takes seconds, so overlap it with a job."""
    dummy_df = spark.range(spark.sparkContext.defaultParallelism)
    _flat_map_concurrently(
        dummy_df, lambda _: [("",)], _MOVE_RESULT_SCHEMA
    ).write.format("noop").mode("append").save()


def direct_store(spark: SparkSession, path: str) -> DirectStore | None:
    """Return a PyArrow store for ``path`` as Spark resolves it, or None if PyArrow cannot open it.

    A bucket's endpoint, region and anonymous access setting come from the Hadoop configuration.
    Access keys are never copied: PyArrow must find credentials in the machine's environment, or
    the bucket is accessed through Spark instead.
    """
    folder = HadoopFolder(spark, path)
    fs_type = folder.file_system()
    url = urlsplit(folder.url())
    root = folder.absolute_path()
    if fs_type.endswith("LocalFileSystem"):
        return DirectStore(fs.LocalFileSystem(use_mmap=True), root)
    try:
        if fs_type == "S3AFileSystem":
            store = DirectStore(
                fs.S3FileSystem(**get_bucket_options(folder)), url.netloc + root
            )
        elif fs_type == "DistributedFileSystem":
            store = DirectStore(
                fs.HadoopFileSystem.from_uri(f"hdfs://{url.netloc}"), root
            )
        elif fs_type == "GoogleHadoopFileSystem":
            store = DirectStore(fs.GcsFileSystem(), url.netloc + root)
        else:
            return None
        root_exists = store.files.get_file_info(store.root).type != fs.FileType.NotFound
    except (OSError, ImportError):
        return None
    return store if root_exists == folder.exists() else None


def get_bucket_options(folder: HadoopFolder) -> dict[str, object]:
    """Translate the Hadoop S3A settings for the bucket of ``folder`` into PyArrow options."""
    bucket = urlsplit(folder.url()).netloc

    def get_s3a_option(name: str) -> str | None:
        return folder.option(f"fs.s3a.bucket.{bucket}.{name}") or folder.option(
            f"fs.s3a.{name}"
        )

    return {
        "anonymous": "Anonymous" in (get_s3a_option("aws.credentials.provider") or ""),
        "endpoint_override": get_s3a_option("endpoint") or None,
        "region": get_s3a_option("endpoint.region") or None,
    }


def relative_file_columns(folder: HadoopFolder) -> list[Column]:
    """Return ``path`` (relative to ``folder``) and ``size`` columns for a ``binaryFile`` source."""
    path = substr("path", lit(len(folder.url()) + 2))
    return [path.alias("path"), col("length").alias("size")]


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers would ignore a file or directory with this name."""
    return (
        (name[0] == "_" and "=" not in name)
        or name[0] == "."
        or name.endswith("._COPYING_")
    )


def _repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by ``path`` across all cores: rows are small, but each one costs a request."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "path")


def _flat_map_concurrently(
    df: DataFrame, func: Callable[..., Iterable], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over each row's values, using a thread pool for concurrent requests."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            while chunk := list(islice(input_rows, _ROWS_PER_CHUNK)):
                results = pool.map(lambda row: list(func(*row)), chunk)
                if output_rows := [row for result in results for row in result]:
                    yield pa.record_batch(
                        list(map(list, zip(*output_rows))), schema=schema
                    )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _extract_footer_bytes() -> Column:
    """Extract the Parquet footer from ``content``, using its little-endian length field."""
    length_hex = F.hex(
        concat(*[substring("content", -offset, 1) for offset in range(5, 9)])
    )
    tail_length = least(conv(length_hex, 16, 10).cast("long") + 8, length("content"))
    return substr("content", -tail_length.cast("int")).alias("end")


def _parse_footer(path: str, size: int, end: bytes) -> Iterator[tuple]:
    yield path, size, *read_footer(pa.BufferReader(b"PAR1" + end), path)
