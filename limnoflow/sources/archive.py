"""Access to the raw forecast archive written by the lake models."""

from __future__ import annotations

from pyspark.sql import SparkSession

from limnoflow.schemas import ARCHIVE, RUN_KEY
from limnoflow.sources.files import FileTable

LAKE_RUN_KEY = ["site_id", *RUN_KEY]


def stored_archive(spark: SparkSession, path: str) -> FileTable:
    """Return the archive as a lazy table that can be filtered by lake, model and date.

    Any layout and stored types are supported. Where the archive is partitioned by one of these
    three columns, non-matching partitions are pruned without being listed.
    """
    return FileTable(spark, path, ARCHIVE, keys=LAKE_RUN_KEY, stops=LAKE_RUN_KEY)
