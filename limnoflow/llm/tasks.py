"""Helpers for running Python on batches of text inside Spark tasks with bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 4 << 20


class WorkerSingleton(Generic[T]):
    """An object of bounded size that each Python worker builds once and caches across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]


def sanitize_text(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_bytes(column: str = "text") -> Column:
    """Return the text as binary, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a vectorized UDF that passes whole Arrow arrays to ``func``.

    It is marked nondeterministic only so that Spark never copies the expensive call into a filter.
    """

    def wrapper(*columns: pa.Array) -> pa.Array:
        release_memory()
        return func(*columns)

    return arrow_udf(wrapper, return_type).asNondeterministic()


def row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Like :func:`batch_udf`, but call ``func`` once per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in _rows(columns)], arrow_type)

    return batch_udf(apply_to_rows, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory between batches."""

    def with_memory_release(batches: Batches) -> Batches:
        for batch in batches:
            release_memory()
            yield batch

    return df.mapInArrow(lambda batches: func(with_memory_release(batches)), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = func(row for batch in batches for row in _rows(batch.columns))
        for block in blocks(results, _estimate_row_bytes, _BYTES_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*block)], schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across operators. Without this, the Arrow and C library allocators
    would each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def blocks(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each once its total size reaches ``limit``."""
    block, total = [], 0
    for item in items:
        block.append(item)
        total += size_fn(item)
        if total >= limit:
            yield block
            block, total = [], 0
    if block:
        yield block


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets plus the final end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_list_views(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each numeric list as a NumPy view."""
    values = lists.values.to_numpy()
    bounds = lists.offsets.to_pylist()
    return (values[start:end] for start, end in zip(bounds, bounds[1:]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def sliding_uint64(data: bytes | np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _estimate_row_bytes(row: tuple) -> int:
    text_size = sum(len(value) for value in row if isinstance(value, (bytes, str)))
    return max(text_size, _BYTES_PER_BATCH // _ROWS_PER_BATCH)
