"""Hadoop file system helpers and materialization of intermediate DataFrames."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from limnoflow.sizes import is_small

# These writer options only affect the local file system, where Hadoop would otherwise write a
# hidden checksum file next to each of the many small files.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_shared_root_lock = threading.Lock()
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


class HadoopFolder:
    """File operations within one directory, using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._options = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._locate().getFileSystem(self._options)

    def url(self) -> str:
        """Return the fully qualified URL, including scheme and host, as Spark resolves it."""
        return self._fs.makeQualified(self._locate()).toString().rstrip("/")

    def absolute_path(self) -> str:
        """Return the path component of :meth:`url`."""
        return self._fs.makeQualified(self._locate()).toUri().getPath().rstrip("/")

    def file_system(self) -> str:
        """Return the class name of the directory's Hadoop ``FileSystem`` implementation."""
        return self._fs.getClass().getSimpleName()

    def option(self, key: str) -> str | None:
        """Return a value from the Hadoop configuration used to open the directory."""
        return self._options.get(key)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._fs.exists(self._locate())

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._fs.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._locate())

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``, excluding hidden ones."""
        path = self._locate(subdir)
        statuses = self._fs.listStatus(path) if self._fs.exists(path) else []
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def first_file(self, subdir: str = "") -> str | None:
        """Search recursively, stopping at the first data file, and return its relative path."""
        if not self.has(subdir):
            return None
        statuses = self._fs.listStatusIterator(self._locate(subdir))
        while statuses.hasNext():
            status = statuses.next()
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                child_path = f"{subdir}/{name}".lstrip("/")
                if file_path := (
                    child_path if status.isFile() else self.first_file(child_path)
                ):
                    return file_path
        return None

    def make(self, subdir: str) -> None:
        """Create a subdirectory and any missing parents, if it does not already exist."""
        self._fs.mkdirs(self._locate(subdir))

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._fs.createNewFile(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Both names are relative paths, and ``new_name`` must not exist."""
        if self.has(new_name):
            raise FileExistsError(self._locate(new_name).toString())
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _locate(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


class TempFolder(HadoopFolder):
    """A temporary directory with a unique name. Unlike its base class, it supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, make_unique_path(parent, label))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._locate(), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._locate())


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _shared_root_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="limnoflow-"))
        return sc.getCheckpointDir()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.options(**NO_CHECKSUM_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to the shared directory and read them back.

    Unlike caching, this survives executor loss, truncates lineage and gives the planner an accurate
    size. The files are kept until the :func:`scratch_tables` block or the application exits.
    """
    if scratch_dir := _scratch_dir.get():
        return store(rows, make_unique_path(scratch_dir, "table"))
    spark = rows.sparkSession
    folder = TempFolder(spark, get_shared_root(spark), "table")
    materialized_df = store(rows, folder.path)
    folder.remove_at_exit()
    return materialized_df


def materialize_with_distinct_values(
    rows: DataFrame, value_expr: str
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect a low-cardinality SQL expression's distinct non-null values."""
    materialized_df = materialize(rows)
    scan_df = (
        materialized_df.coalesce(1) if is_small(materialized_df) else materialized_df
    )
    distinct_rows = scan_df.selectExpr(value_expr).distinct().collect()
    return materialized_df, [value for (value,) in distinct_rows if value is not None]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit."""
    folder = TempFolder(spark, get_shared_root(spark), "scratch")
    token = _scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        folder.remove()


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_tables(spark):
        return outer_context.run(materialize, step())
