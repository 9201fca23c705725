"""Parse uploaded CSV files, stored one file per row, into one typed row per line."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from limnoflow.functions.arrays import let
from limnoflow.functions.text import (
    split_csv_fields,
    split_csv_lines,
    is_null_text,
    parse_field,
    percent_decode,
)
from limnoflow.schemas import BATHYMETRY, SUBMISSION
from limnoflow.sizes import estimate_task_count

_SORTED_COLUMN_NAMES = sorted(SUBMISSION.names)
_STORED_BYTES_PER_TASK = 16 << 20
_LINE_BLOCK_PATTERN = r"(?s).{1,65536}+[^\n]*+"


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at ``path``, or all files under it, as uploads with a full ``path`` column."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    url = col("_metadata.file_path")
    return files_df.select(
        xxhash64(url).alias("file_id"),
        percent_decode(substring_index(url, "/", -1)).alias("file_name"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("csv_text"),
        url.alias("path"),
    )


def parse_bathymetry_files(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a row, mapping the five bathymetry columns by position.

    The header is always skipped. A line with the wrong field count or an invalid number is flagged
    as ``malformed``: its values are null and ``line`` holds the raw text.
    """
    positions = [lit(position) for position in range(len(BATHYMETRY))]
    return _parse_blocks(
        _split_into_blocks(files_df), BATHYMETRY, positions, lit(len(BATHYMETRY))
    )


def parse_submission_files(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a row, mapping the standard columns by each file's header.

    A file without a valid header produces no rows. A line whose field count differs from the
    header's, or that contains an invalid number or timestamp, is flagged as ``malformed``: its
    values are null and ``line`` holds the raw text.
    """
    blocks_df = (
        _split_into_blocks(files_df)
        .withColumn("layout", _parse_submission_layout())
        .dropna(subset="layout")
    )
    positions = [
        col("layout.positions")[_SORTED_COLUMN_NAMES.index(name)]
        for name in SUBMISSION.names
    ]
    return _parse_blocks(blocks_df, SUBMISSION, positions, col("layout.width"))


def find_files_without_header(files_df: DataFrame) -> DataFrame:
    """Return submissions whose first line does not list every standard column exactly once."""
    headers_df = files_df.select(
        "file_id", "file_name", _extract_header().alias("header")
    )
    return headers_df.where(_parse_submission_layout().isNull())


def find_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the source file and raw text of each line that failed to parse."""
    return parsed_df.where("malformed").select("file_id", "file_name", "line")


def _extract_through_header() -> Column:
    return regexp_extract("csv_text", r"\A[ \r\n]*+[^\n]*+", 0)


def _extract_header() -> Column:
    return get(split_csv_lines(_extract_through_header()), 0)


def _parse_submission_layout() -> Column:
    """Return the header's field count and standard column positions by name; null if invalid."""
    header = split_csv_fields(col("header"))
    indexed_columns = transform(
        header, lambda name, index: struct(name.alias("label"), index.alias("at"))
    )
    return let(
        sort_array(
            F.filter(
                indexed_columns, lambda column: column.label.isin(_SORTED_COLUMN_NAMES)
            )
        ),
        lambda standard_columns: when(
            standard_columns.label == lit(_SORTED_COLUMN_NAMES),
            struct(size(header).alias("width"), standard_columns.at.alias("positions")),
        ),
    )


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split files into line-aligned blocks and repartition, so large files parse in parallel."""
    body = substr("csv_text", length(_extract_through_header()) + 1)
    return (
        files_df.withColumn("header", _extract_header())
        .withColumn(
            "block", explode(regexp_extract_all(body, lit(_LINE_BLOCK_PATTERN), 0))
        )
        .drop("csv_text")
        .repartition(estimate_task_count(files_df, _STORED_BYTES_PER_TASK))
    )


def _parse_blocks(
    blocks_df: DataFrame,
    schema: StructType,
    positions: Sequence[Column],
    field_count: Column,
) -> DataFrame:
    raw_values = {
        name: get("fields", index)
        for name, index in zip(schema.names, positions, strict=True)
    }
    parse_failures = [
        col(column.name).isNull() & ~is_null_text(raw_values[column.name])
        for column in schema
        if column.dataType != StringType()
    ]
    is_malformed = col("malformed")
    return (
        blocks_df.withColumn("line", explode(split_csv_lines(col("block"))))
        .withColumn("fields", split_csv_fields(col("line")))
        .withColumns(
            {c.name: parse_field(raw_values[c.name], c.dataType) for c in schema}
        )
        .withColumn(
            "malformed",
            reduce(operator.or_, parse_failures, size("fields") != field_count),
        )
        .select(
            "file_id",
            "file_name",
            "received_at",
            *[when(~is_malformed, col(name)).alias(name) for name in schema.names],
            is_malformed,
            when(is_malformed, col("line")).alias("line"),
        )
    )
