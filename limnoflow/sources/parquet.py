"""Read Parquet directories and file lists, and write partitioned Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from limnoflow.session import temporary_default_option
from limnoflow.sizes import estimate_size_bytes
from limnoflow.sources.folders import NO_CHECKSUM_OPTIONS

_LISTING_PARALLELISM_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTES_PER_WRITER = (8 << 20, 64 << 20)
_GLOB_METACHAR_PATTERN = r"[\\{}\[\]*?]"


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).where(lit(False))


def read_parquet_folder(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read flat or partitioned Parquet whose stored types match ``schema``.

    Extra columns are ignored, missing columns are null, and partition values such as
    ``reference_date=2024-11-02`` are cast to the declared type.
    """
    with _limit_listing_parallelism(spark):
        return spark.read.load(path, "parquet", schema, **options).select(*schema.names)


def load_literal_paths(reader: DataFrameReader, urls_df: DataFrame) -> DataFrame:
    """Load the paths in the single-column ``urls_df``, escaping glob metacharacters.

    Spark plans scans on the driver, so the paths are collected there, in the JVM but not in Python.
    """
    spark = urls_df.sparkSession
    escaped_df = urls_df.toDF("url").select(
        regexp_replace("url", _GLOB_METACHAR_PATTERN, r"\\$0")
    )
    paths = getattr(escaped_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).collect()
    with _limit_listing_parallelism(spark):
        return DataFrame(reader._jreader.load(paths), spark)


def write_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Write partitioned Parquet; ``overwrite`` replaces only the partitions present in ``rows``.

    Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    """
    writer = (
        rows.hint("rebalance", *partition_by)
        .write.partitionBy(*partition_by)
        .mode(mode)
    )
    with tune_write_parallelism(rows):
        writer.options(partitionOverwriteMode="dynamic", **NO_CHECKSUM_OPTIONS).parquet(
            path
        )


@contextmanager
def tune_write_parallelism(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune AQE partition sizes so that writing ``rows`` uses every core.

    By default, Spark coalesces a small write into one task even though per-file overhead dominates,
    and it is slow to split skewed partitions because this data compresses so well.
    """
    spark = rows.sparkSession
    min_bytes, max_bytes = _BYTES_PER_WRITER
    target_bytes = min(
        max(
            estimate_size_bytes(rows) // spark.sparkContext.defaultParallelism,
            min_bytes,
        ),
        max_bytes,
    )
    with (
        temporary_default_option(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        ),
        temporary_default_option(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", target_bytes
        ),
    ):
        yield


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing tasks; Spark's default of one per path costs more than the listing itself."""
    return temporary_default_option(
        spark, _LISTING_PARALLELISM_OPTION, spark.sparkContext.defaultParallelism
    )
