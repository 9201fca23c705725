"""Read Parquet footer metadata and cast stored types to the declared schema.

Other writers often store dates and depths as strings and member numbers as doubles, and their
schemas drift over time. Values that cannot be cast to the declared type become null.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    timestamp_micros,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

from limnoflow.functions.dates import utc_date

# Marks a nanosecond timestamp column, which Spark can only read as longs.
_NANOSECOND_METADATA = {"unit": "ns"}
_NANOS_AS_LONG_OPTION = "spark.sql.legacy.parquet.nanosAsLong"

# Spark types for unsigned integers, keyed by bit width.
_UNSIGNED_TO_SPARK_TYPE = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20),
}
_MAX_CONSTANT_LENGTH = 256


class ParquetFooter(NamedTuple):
    """Parquet file metadata that is available without scanning any rows.

    Attributes:
        columns: The Spark read schema for the file, as JSON.
        constants: String and date columns that the statistics prove to be constant, as a mapping
            from lowercase column name to the value as a string.
    """

    columns: str
    n_rows: int
    constants: dict[str, str]


def read_footer(file: pa.NativeFile, file_name: str) -> ParquetFooter:
    """Read the footer of an open Parquet file. ``file_name`` is only used in error messages."""
    try:
        parquet = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    except (OSError, pa.ArrowException) as error:
        raise OSError(f"cannot read {file_name} as Parquet: {error}") from None
    fields = (_to_spark_field(field.name, field.type) for field in parquet.schema_arrow)
    values = {
        c.path.lower(): _get_constant_value(parquet.metadata, i)
        for i, c in enumerate(parquet.schema)
    }
    constants = {column: value for column, value in values.items() if value is not None}
    return ParquetFooter(
        to_read_schema(fields).json(), parquet.metadata.num_rows, constants
    )


def to_read_schema(stored: Iterable[StructField]) -> StructType:
    """Build a read schema, dropping ``NullType`` columns and treating naive timestamps as UTC."""
    type_overrides = {TimestampNTZType(): TimestampType()}
    return StructType(
        [
            StructField(
                c.name, type_overrides.get(c.dataType, c.dataType), metadata=c.metadata
            )
            for c in stored
            if c.dataType != NullType()
        ]
    )


def with_stored_types(schema: StructType, stored: Iterable[StructField]) -> StructType:
    """Override the types in ``schema`` with the ``stored`` ones, matching names case-insensitively."""
    stored_by_name = {field.name.lower(): field for field in stored}
    pairs = (
        (field.name, stored_by_name.get(field.name.lower(), field)) for field in schema
    )
    return StructType(
        [StructField(name, c.dataType, metadata=c.metadata) for name, c in pairs]
    )


def infer_declared_field(stored: StructField) -> StructField:
    """Infer the target field for a stored column that is not declared in any schema."""
    data_type = (
        TimestampType() if stored.metadata == _NANOSECOND_METADATA else stored.dataType
    )
    return StructField(stored.name, data_type)


def enable_nanosecond_reads(spark: SparkSession, stored: StructType) -> None:
    """Enable reading nanosecond timestamps if ``stored`` has any; Spark rejects them by default."""
    if any(field.metadata == _NANOSECOND_METADATA for field in stored):
        spark.conf.set(_NANOS_AS_LONG_OPTION, "true")


def cast_columns_to_schema(
    stored: Iterable[StructField], schema: StructType
) -> list[Column]:
    """Cast the ``stored`` columns to their types in ``schema``; invalid values become null."""
    return [
        cast_to_declared_type(col(f"`{c.name}`"), c, schema[c.name].dataType)
        for c in stored
    ]


def cast_to_declared_type(
    value: Column, stored: StructField, declared_type: DataType
) -> Column:
    """Cast a ``stored`` value to its declared type, treating naive timestamps as UTC."""
    source_type = stored.dataType
    if stored.metadata == _NANOSECOND_METADATA:
        micros = call_function("div", value - pmod(value, 1000), lit(1000))
        value = timestamp_micros(micros)
        source_type = TimestampType()
    elif source_type == declared_type:
        return value
    if (source_type, declared_type) == (TimestampType(), DateType()):
        value = utc_date(value)
    elif source_type in (StringType(), DateType()) and declared_type == TimestampType():
        suffixes = ("Z", "T00:00Z", "")
        text = value.cast("string")
        value = coalesce(
            *[concat(text, lit(suffix)).try_cast(declared_type) for suffix in suffixes]
        )
    return value.try_cast(declared_type).alias(stored.name)


def _get_constant_value(metadata: pq.FileMetaData, column_index: int) -> str | None:
    """Return a column's value if row group statistics prove it is a constant short string or date."""
    values = set()
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        stats = row_group.column(column_index).statistics
        if stats is None or not stats.has_min_max or stats.null_count != 0:
            return None
        try:
            values |= {stats.min, stats.max}
        except (ValueError, OverflowError):
            return None
        if len(values) > 1 or type(stats.min) not in (str, date):
            return None
    return next(
        (text for text in map(str, values) if len(text) <= _MAX_CONSTANT_LENGTH), None
    )


def _to_spark_field(name: str, arrow_type: pa.DataType) -> StructField:
    """Convert an Arrow field to a Spark field.

    Unsupported types map to binary, so only scans that read the column fail.
    """
    if pa.types.is_dictionary(arrow_type):
        arrow_type = arrow_type.value_type
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return StructField(name, LongType(), metadata=_NANOSECOND_METADATA)
    if pa.types.is_unsigned_integer(arrow_type):
        return StructField(name, _UNSIGNED_TO_SPARK_TYPE[arrow_type.bit_width])
    if pa.types.is_string_view(arrow_type):
        return StructField(name, StringType())
    try:
        return StructField(name, from_arrow_type(arrow_type))
    except TypeError:
        return StructField(name, BinaryType())
