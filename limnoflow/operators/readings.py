"""Filter and deduplicate raw archive rows to the latest temperature per profile and depth.

The archive is append-only, so a reading can have multiple versions. The most recently published
version is kept, even if it retracts the value with a null. Ties go to the highest prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    inline,
    row_number,
    sort_array,
    struct,
    when,
)

from limnoflow.functions.arrays import last_per_key, filter_non_null
from limnoflow.functions.dates import add_hours
from limnoflow.functions.numeric import all_not_null, finite_or_null, is_finite
from limnoflow.operators.joins import join_lookup, prune_lookup
from limnoflow.schemas import (
    DAILY_MEAN_TEMPERATURE,
    LAKE_ISSUE_KEY,
    MEMBER_KEY,
    PROFILE_KEY,
    READING_KEY,
    TEMPERATURE_VARIABLES,
)
from limnoflow.sizes import repartition_by_keys, is_small, get_max_group_rows
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import materialize

VERSION_ORDER = ["pub_datetime", "prediction"]

# Multiplier on the in-memory group row limit: readings that are only sorted can spill to disk.
_READINGS_PER_GROUP_ROW = 10


def is_temperature() -> Column:
    """Return whether an archive row has one of the water temperature variables."""
    return col("variable").isin(TEMPERATURE_VARIABLES)


def is_forecast() -> Column:
    """Return whether an archive row is a forecast rather than a hindcast."""
    return col("forecast") == 1


def has_full_key() -> Column:
    """Return whether an archive row has an issue time, valid time, member and finite depth."""
    key_cols = ["reference_datetime", "datetime", "parameter", "depth"]
    return all_not_null(key_cols) & is_finite(col("depth"))


def get_site_ids(sites: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the configured site IDs, pruning a large list to those present in ``archive``."""
    site_ids = sites.select("site_id")
    return (
        site_ids if is_small(site_ids) else prune_lookup(site_ids, archive, "site_id")
    )


@dataclass(frozen=True)
class Scope:
    """The configured sites and models."""

    sites: DataFrame
    model_map: DataFrame

    @cached_property
    def published_names(self) -> dict[str, str]:
        """Map each model ID to its ledger name. Safe to collect, as its size is set by config."""
        return dict(self.model_map.select("model_id", "submission_model_id").collect())

    def narrow(self, archive: FileTable) -> FileTable:
        """Prune archive partitions to the configured sites and models, for lists of any size."""
        return archive.where(self._is_listed_model()).among(
            self.sites.select("site_id")
        )

    def select(self, archive: FileTable | DataFrame) -> DataFrame:
        """Return the archive rows for the configured sites and models."""
        df = self.narrow(archive).read() if isinstance(archive, FileTable) else archive
        df = df.where(
            self._is_listed_model() & col("site_id").between(*self._site_range)
        )
        return join_lookup(df, get_site_ids(self.sites, df), ["site_id"], "left_semi")

    @cached_property
    def _site_range(self) -> Row:
        """The min and max site ID, used as a pushdown filter so scans can skip row groups."""
        return self.sites.coalesce(1).agg(F.min("site_id"), F.max("site_id")).first()

    def _is_listed_model(self) -> Column:
        return col("model_id").isin(list(self.published_names))


def filter_eligible_rows(archive: FileTable | DataFrame, scope: Scope) -> DataFrame:
    """Return all versions of the temperature forecasts for the configured sites and models."""
    return (
        scope.select(archive)
        .where(is_temperature() & is_forecast() & has_full_key())
        .select(
            *PROFILE_KEY,
            finite_or_null(col("depth")).alias("depth_m"),
            finite_or_null(col("prediction")).alias("prediction"),
            "pub_datetime",
        )
    )


def order_keys_site_first(keys: Sequence[str]) -> list[str]:
    """Return ``keys`` with ``site_id`` first, for grouping or partitioning.

    Spark sorts fastest on the first key, and model and date have low cardinality within a file.
    """
    return ["site_id", *[key for key in keys if key != "site_id"]]


def get_latest_versions(df: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Return the ``prediction`` and ``pub_datetime`` of the latest version for each key."""
    return (
        df.groupBy(order_keys_site_first(keys))
        .agg(F.max(struct(*VERSION_ORDER)).alias("winner"))
        .select(*keys, "winner.prediction", "winner.pub_datetime")
    )


def count_groups_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return materialized ``n_readings`` counts per group, or None if ``df`` is small."""
    if is_small(df):
        return None
    return materialize(df.groupBy(*keys).agg(count("*").alias("n_readings")))


def filter_oversized_groups(group_counts: DataFrame) -> DataFrame:
    """Return the groups that are large enough to cause straggler tasks."""
    max_readings = _READINGS_PER_GROUP_ROW * get_max_group_rows(
        group_counts.sparkSession
    )
    return group_counts.where(col("n_readings") > max_readings)


def count_groups_if_unskewed(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return materialized ``n_readings`` counts per group if ``df`` is large and not skewed.

    None means the caller should not shuffle by ``keys``: ``df`` is small or a group is oversized.
    """
    group_counts = count_groups_if_large(df, keys)
    return (
        group_counts
        if group_counts is not None and filter_oversized_groups(group_counts).isEmpty()
        else None
    )


def split_by_lakes(df: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows for ``sites``, range-filtered to skip row groups, and all other rows."""
    site_range = sites.agg(F.min("site_id"), F.max("site_id")).first()
    return (
        join_lookup(
            df.where(col("site_id").between(*site_range)),
            sites,
            ["site_id"],
            "left_semi",
        ),
        join_lookup(df, sites, ["site_id"], "left_anti"),
    )


def prepare_for_grouping(
    eligible_df: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Make readings safe to collect by ``keys``, regardless of how many versions they have.

    A small input is returned unchanged. A large one is shuffled once, by ``partition_keys`` (a
    subset of ``keys``) if given and by ``keys`` otherwise, then deduplicated with a sort-based
    window so that only the latest version of each reading is held in memory.
    """
    if is_small(eligible_df):
        return eligible_df
    window_keys = [
        *order_keys_site_first(keys),
        *(key for key in READING_KEY if key not in keys),
    ]
    version_window = Window.partitionBy(*window_keys).orderBy(*map(desc, VERSION_ORDER))
    partitioned_df = repartition_by_keys(eligible_df, partition_keys or keys)
    ranked_df = partitioned_df.withColumn("_rank", row_number().over(version_window))
    return ranked_df.where(col("_rank") == 1).drop("_rank")


def profiles(
    eligible_df: DataFrame, partition_keys: Sequence[str] = MEMBER_KEY
) -> DataFrame:
    """Build one row per profile, with its latest readings as arrays sorted by depth.

    ``levels`` includes null readings; ``depths`` and ``temperatures`` exclude them. Each row holds
    a single water column, regardless of how many members, runs, duplicates or revisions a site
    has, and ``eligible_df`` is scanned once.

    A large input is partitioned by ``partition_keys``. Co-locating these profiles improves
    compression and avoids a shuffle in later steps that group by the same keys.
    """
    versions = sort_array(collect_set(struct("depth_m", *VERSION_ORDER)))
    return (
        prepare_for_grouping(eligible_df, PROFILE_KEY, partition_keys)
        .groupBy(order_keys_site_first(PROFILE_KEY))
        .agg(versions.alias("versions"))
        .withColumn("levels", last_per_key(col("versions"), "depth_m"))
        .withColumn("measured", filter_non_null(col("levels"), "prediction"))
        .select(
            *PROFILE_KEY,
            "levels",
            col("measured.depth_m").alias("depths"),
            col("measured.prediction").alias("temperatures"),
        )
    )


def explode_levels(profiles_df: DataFrame) -> DataFrame:
    """Explode each profile's ``levels`` back into the schema of ``filter_eligible_rows``."""
    return profiles_df.select(*PROFILE_KEY, inline("levels"))


def aligned_time() -> Column:
    """Return the valid time, corrected for GLM models, which timestamp daily means a day late."""
    needs_shift = col("model_id").contains("glm") & (
        col("variable") == DAILY_MEAN_TEMPERATURE
    )
    return when(needs_shift, add_hours(col("datetime"), -24)).otherwise(col("datetime"))
