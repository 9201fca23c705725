"""Write and summarize standard submission files: one CSV per product, issue date and model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    substring,
    when,
    xxhash64,
)

from limnoflow.functions.text import NULL_TEXT, percent_decode
from limnoflow.operators.joins import join_lookup
from limnoflow.products import PRODUCTS, Product
from limnoflow.schemas import RUN_KEY, SUBMISSION
from limnoflow.sizes import has_small_sources
from limnoflow.sources.bundles import shuffle_packed
from limnoflow.sources.folders import (
    NO_CHECKSUM_OPTIONS,
    TempFolder,
    materialize_with_distinct_values,
)
from limnoflow.sources.parquet import tune_write_parallelism

ROWS_PER_PART = 250_000

_SERIES_KEY = ["variable", "site_id", "reference_datetime", "parameter"]
_VARYING_COLUMNS = ["datetime", "prediction"]
_MAX_CONCURRENT_MOVES = 16
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def file_name(product: Column) -> Column:
    """Build the submission file name for a row's run, using its published model name."""
    stem = concat_ws("-", product, col("reference_date").cast("string"), "model_id")
    return concat(stem, lit(".csv"))


def write_submission_files(
    rows: DataFrame, product: Product, folder: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Write each run to one new file, ``<folder>/<product>-<issue date>-<model>.csv``.

    Each ensemble member's series is contiguous and sorted by ascending time. Large runs are sorted
    and formatted in parallel as compressed parts of about ``rows_per_part`` rows, which a single
    executor then concatenates. Each line is therefore written uncompressed only once. ``rows`` is
    read up to three times, so it should be materialized.
    """
    spark = rows.sparkSession
    run_sizes_df = (
        rows.groupBy(*RUN_KEY)
        .count()
        .withColumn("n_parts", ceil(col("count") / rows_per_part))
    )
    part_counts_df, multipart_flags = materialize_with_distinct_values(
        run_sizes_df, "n_parts > 1"
    )
    staging = TempFolder(spark, folder, "_staging")

    def write_to_staging(runs: DataFrame, subdir: str, compression: str) -> None:
        file_col = file_name(lit(product.name))
        part_col = pmod(xxhash64(*_SERIES_KEY), "n_parts")
        keyed_df = join_lookup(rows, runs, RUN_KEY).select(
            file_col.alias("file"), part_col.alias("part"), *product.csv_columns
        )
        # Packed rows are too compact for Spark to size the shuffle partitions by bytes.
        num_partitions_arg = (
            []
            if has_small_sources(keyed_df)
            else [_estimate_write_tasks(runs, rows_per_part)]
        )
        sorted_df = (
            shuffle_packed(
                keyed_df,
                _VARYING_COLUMNS,
                lambda df: df.repartition(*num_partitions_arg, "file", "part"),
            )
            .sortWithinPartitions("file", *_SERIES_KEY, "datetime")
            .select("file", *product.csv_columns)
        )
        with tune_write_parallelism(rows):
            writer = sorted_df.write.partitionBy("file").option(
                "maxRecordsPerFile", rows_per_part
            )
            writer.options(
                **_CSV_OPTIONS, **NO_CHECKSUM_OPTIONS, header=True, nullValue=NULL_TEXT
            )
            writer.csv(
                f"{staging.path}/{subdir}", compression=compression, lineSep="\n"
            )

    def commit_staged_files(subdir: str) -> None:
        """Move the single file staged for each run under ``subdir`` to its final path."""

        def move_file(partition_dir: str) -> None:
            [part_file] = staging.names(f"{subdir}/{partition_dir}")
            staging.rename(
                f"{subdir}/{partition_dir}/{part_file}",
                f"../{partition_dir.removeprefix('file=')}",
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, staging.names(subdir)))

    try:
        if multipart_flags != [True]:
            write_to_staging(part_counts_df.where("n_parts = 1"), "whole", "none")
            commit_staged_files("whole")
        if any(multipart_flags):
            write_to_staging(part_counts_df.where("n_parts > 1"), "parts", "gzip")
            _join_parts(
                spark, f"{staging.path}/parts", f"{staging.path}/joined", product
            )
            commit_staged_files("joined")
    finally:
        staging.remove()


def _estimate_write_tasks(runs: DataFrame, rows_per_part: int) -> int:
    """Return a task count of one per ``rows_per_part`` rows, with at least one per core."""
    n_rows = runs.agg(F.sum("count")).first()[0] or 0
    return max(
        n_rows // rows_per_part, runs.sparkSession.sparkContext.defaultParallelism
    )


def _join_parts(
    spark: SparkSession, source: str, target: str, product: Product
) -> None:
    """Concatenate each run's part files under a single header, without reparsing them."""
    header = ",".join(product.csv_columns)
    parts_df = spark.read.text(source, wholetext=True).select(
        "file",
        col("_metadata.file_path").alias("path"),
        col("value").cast("binary").alias("content"),
    )
    # Strip the header and the trailing newline, since the text writer appends one to every row.
    body = substring("content", len(header) + 2, length("content") - len(header) - 2)
    headers_df = parts_df.select("file").distinct().select("file", lit(""), lit(header))
    (
        parts_df.select("file", "path", body.cast("string").alias("text"))
        .union(headers_df)
        .repartition("file")
        .sortWithinPartitions("file", "path")
        .drop("path")
        .write.partitionBy("file")
        .options(**NO_CHECKSUM_OPTIONS, maxRecordsPerFile=0)
        .text(target, compression="none")
    )


def describe_submission_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` and return each file's header, counts and checksum."""
    fields = [f"field_{position}" for position in range(len(SUBMISSION))]
    lines_df = (
        spark.read.schema(", ".join(f"{field} string" for field in fields))
        .options(**_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)
        .csv(folder)
    )

    def resolve_column(name: str) -> Column:
        """Look up a field using the column order of the row's family; null for header rows."""
        layouts = [
            (p.family, dict(zip(p.csv_columns, map(col, fields)))) for p in PRODUCTS
        ]
        return coalesce(
            *[
                when(layout["family"] == family, layout[name])
                for family, layout in layouts
            ]
        )

    prediction = resolve_column("prediction")
    site_stats_df = lines_df.groupBy(
        col("_metadata.file_path").alias("path"),
        when(prediction.isNull(), concat_ws(",", *fields)).alias("header"),
        when(
            prediction.isNotNull(), coalesce(resolve_column("site_id"), lit(""))
        ).alias("site_id"),
    ).agg(
        count(prediction).alias("n_rows"),
        count_if(prediction == NULL_TEXT).alias("n_na"),
        F.min(resolve_column("datetime").cast("timestamp")).alias("first_time"),
        F.sum(F.abs(nullif(prediction, lit(NULL_TEXT)).cast("double"))).alias(
            "abs_total"
        ),
    )
    product_pattern = "|".join(product.name for product in PRODUCTS)
    encoded_name = regexp_extract("path", rf".*/((?:{product_pattern})-[^/]*\.csv)", 1)
    # Special characters in a model name are percent-encoded twice: in the file name and in its URL.
    return site_stats_df.groupBy(
        percent_decode(percent_decode(encoded_name)).alias("file_name")
    ).agg(
        F.max("header").alias("header"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_na").alias("n_na"),
        count_distinct("site_id").alias("n_sites"),
        F.min("first_time").alias("first_time"),
        coalesce(F.sum("abs_total"), lit(0.0)).alias("abs_total"),
    )
