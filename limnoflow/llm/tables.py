"""Helpers for reading the corpus, materializing intermediate tables, and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from limnoflow.llm.tasks import text_bytes
from limnoflow.session import temporary_default_option
from limnoflow.sizes import is_small, tune_shuffle_for_text
from limnoflow.sources.folders import materialize

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return tune_for_long_texts(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def tune_for_long_texts(texts: DataFrame) -> DataFrame:
    """Tune shuffle and Arrow batch settings for long texts, unless the caller already set them."""
    conf = texts.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 << 20)
    return tune_shuffle_for_text(texts)


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage to survive executor loss, and clean up its shuffle files."""
    with temporary_default_option(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def with_join_hint(saved_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its stored size is small.

    Otherwise both sides of the join are shuffled, and adaptive query execution (AQE) splits the
    skewed partitions.
    """
    return broadcast(saved_df) if is_small(saved_df) else saved_df


def doc_id() -> Column:
    """Return the document ID as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows that share an ID."""
    return xxhash64(text_bytes()).alias("text_hash")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the documents, each wrapped in a ``doc`` struct, to their materialized results.

    ``results`` must have at most one row per ``doc_id`` and ``text_hash``. The struct prevents
    name collisions between document columns and result columns.
    """
    join_key = struct(doc_id(), text_hash()).alias("key")
    keyed_results = results.withColumn("key", struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )
    return docs.select(struct("*").alias("doc"), join_key).join(
        with_join_hint(keyed_results), "key", "left"
    )


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated by ID and text.

    ``decisions`` must have ``doc_id``, ``text_hash`` and ``kept`` for every row of ``docs``.
    """
    dropped_or_duplicated = save(
        decisions.groupBy("doc_id", "text_hash")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .where(~col("kept") | (col("rows") > 1))
    )
    joined = join_doc_results(docs, dropped_or_duplicated)
    retained = joined.where(col("kept").isNull())
    if not dropped_or_duplicated.where("kept").isEmpty():
        retained = retained.unionByName(joined.where("kept").dropDuplicates(["key"]))
    return retained.select("doc.*")
