"""Transform eligible archive rows into the two forecast products in standard long format."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from limnoflow.operators import mixing, readings, stratification
from limnoflow.operators.basins import Basins
from limnoflow.operators.joins import join_lookup
from limnoflow.products import (
    MIXED,
    MIXED_BINARY,
    PHYSICAL_METRICS,
    PROBABILITY,
    PRODUCTS,
    STABILITY,
    THERMOCLINE,
    Product,
)
from limnoflow.schemas import ENSEMBLE_KEY, ISSUE_KEY, LAKE_ISSUE_KEY, MEMBER_KEY
from limnoflow.settings import Physics, Project
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import materialize

# Transforms the profiles and basin geometry of a subset of lakes, independently of other lakes.
LakeStep = Callable[[DataFrame, Basins], DataFrame]
# Aggregates the metrics of a subset of lakes, independently of other lakes.
Statistic = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Forecaster:
    """Builds submissions from temperature forecasts for the configured lakes and models."""

    scope: readings.Scope
    bathymetry: DataFrame | None = None
    project: Project = Project()
    physics: Physics = Physics()

    @property
    def model_map(self) -> DataFrame:
        """Lookup table of the models to process and their published IDs."""
        return self.scope.model_map

    @cached_property
    def basins(self) -> Basins:
        """Basin geometry of the lakes, required only to compute stability."""
        if self.bathymetry is None:
            raise ValueError("stability cannot be computed without bathymetry")
        return Basins.of(self.bathymetry, self.scope.sites, self.physics)

    def eligible(self, archive: FileTable | DataFrame) -> DataFrame:
        """Filter the archive to the rows used to build the products."""
        return readings.filter_eligible_rows(archive, self.scope)

    def profiles_and_basins(
        self, eligible_df: DataFrame, *, extra_scan: bool = True
    ) -> list[tuple[DataFrame, Basins]]:
        """Return (profiles, basins) pairs for one or two disjoint subsets of the lakes.

        A lake whose forecast issues each fit in one task is partitioned by issue, so the basin join
        and aggregations over members or models need no further shuffle. Skewed lakes are
        partitioned by member instead. There are few of them, so splitting them out lets their
        basins be broadcast. The split is skipped if they hold most of the readings and the full
        basin table is small.

        Counting readings per issue in a large table requires a scan of its key columns. With
        ``extra_scan=False``, that scan runs only when it replaces the one needed to prune a large
        basin table to the lakes in use.
        """
        has_few_basins = self.basins.are_few()
        should_count = extra_scan or not has_few_basins
        issue_counts = (
            readings.count_groups_if_large(eligible_df, LAKE_ISSUE_KEY)
            if should_count
            else None
        )
        if issue_counts is None:
            return [self._by_member(eligible_df, eligible_df)]
        if readings.filter_oversized_groups(issue_counts).isEmpty():
            return [self._by_issue(eligible_df, issue_counts)]
        skewed_sites = materialize(
            readings.filter_oversized_groups(issue_counts).select("site_id").distinct()
        )
        regular_counts = materialize(
            join_lookup(issue_counts, skewed_sites, ["site_id"], "left_anti")
        )
        n_regular = _count_readings(regular_counts)
        if not n_regular or (
            has_few_basins and 2 * n_regular < _count_readings(issue_counts)
        ):
            return [self._by_member(eligible_df, issue_counts)]
        skewed_df, regular_df = readings.split_by_lakes(eligible_df, skewed_sites)
        return [
            self._by_issue(regular_df, regular_counts),
            self._by_member(skewed_df, skewed_sites),
        ]

    def measure(
        self, eligible_df: DataFrame, step: LakeStep, *, extra_scan: bool = True
    ) -> DataFrame:
        """Apply ``step`` to each subset from :meth:`profiles_and_basins` and union the results."""
        subsets = self.profiles_and_basins(eligible_df, extra_scan=extra_scan)
        return union_metrics(*[step(profiles, basins) for profiles, basins in subsets])

    def physical_metrics(
        self, eligible_df: DataFrame, lake_aggregator: Statistic | None = None
    ) -> DataFrame:
        """Compute stability and thermocline depth per member and aligned timestamp.

        If ``lake_aggregator`` is given, return its aggregation of the metrics instead. It runs
        before skewed lakes are unioned with the rest, while Spark still knows the partitioning.
        """

        def compute_metrics(profiles: DataFrame, basins: Basins) -> DataFrame:
            summaries = stratification.compute_profile_metrics(
                profiles, basins, self.physics
            )
            metrics = self.product(PHYSICAL_METRICS, summaries)
            return lake_aggregator(metrics) if lake_aggregator else metrics

        return self.measure(eligible_df, compute_metrics)

    def mixing_probability(self, eligible_df: DataFrame) -> DataFrame:
        """Compute the probability that each lake is mixed, keeping the archive timestamps."""
        return self.product(MIXED_BINARY, self.summarize(eligible_df, [MIXED_BINARY]))

    def both_products(self, eligible_df: DataFrame) -> DataFrame:
        """Return all three metrics in one table, using a single pass over the temperatures."""
        summaries = materialize(self.summarize(eligible_df, PRODUCTS))
        return union_metrics(
            *[self.product(product, summaries) for product in PRODUCTS]
        )

    def summarize(
        self,
        eligible_df: DataFrame,
        products: Collection[Product],
        *,
        extra_scan: bool = True,
    ) -> DataFrame:
        """Aggregate readings by member and timestamp into the columns that ``products`` need."""
        if PHYSICAL_METRICS not in products:
            member_times = mixing.member_times(
                mixing.get_profile_boundaries(eligible_df)
            )
            return mixing.mixed_flags(member_times, self.physics).withColumn(
                "votes", lit(True)
            )
        needs_flags = MIXED_BINARY in products
        step = (
            mixing.compute_metrics_with_flags
            if needs_flags
            else stratification.compute_profile_metrics
        )
        return self.measure(
            eligible_df, partial(step, physics=self.physics), extra_scan=extra_scan
        )

    def product(self, product: Product, summaries: DataFrame) -> DataFrame:
        """Build the submission rows for ``product`` from the output of :meth:`summarize`."""
        if product == PHYSICAL_METRICS:
            return format_ensemble(
                unpivot_metrics(self.as_published(summaries)), self.project
            )
        probabilities = mixing.compute_ensemble_probability(summaries.where("votes"))
        return format_bernoulli(
            map_model_ids(probabilities, self.model_map), self.project
        )

    def as_published(self, profiles: DataFrame) -> DataFrame:
        """Map profile rows to their published model IDs and aligned timestamps."""
        aligned_df = profiles.withColumn("datetime", readings.aligned_time())
        mapped_df = map_model_ids(aligned_df, self.model_map)
        return mapped_df.withColumnRenamed("variable", "source_variable")

    def _by_issue(
        self, eligible_df: DataFrame, issue_counts: DataFrame
    ) -> tuple[DataFrame, Basins]:
        return readings.profiles(eligible_df, LAKE_ISSUE_KEY), self.basins.for_issues(
            issue_counts
        )

    def _by_member(
        self, eligible_df: DataFrame, active_sites: DataFrame
    ) -> tuple[DataFrame, Basins]:
        return readings.profiles(eligible_df), self.basins.for_readings(active_sites)


def map_model_ids(df: DataFrame, model_map: DataFrame) -> DataFrame:
    """Replace archive model IDs with published IDs, dropping unmapped models."""
    return (
        join_lookup(df, model_map, ["model_id"])
        .withColumn("model_id", col("submission_model_id"))
        .select(*df.columns)
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot each profile into two rows, one per published variable, keeping null predictions.

    Spark's built-in ``unpivot`` loses the partitioning, which would cause a downstream shuffle.
    """
    metric_structs = [
        struct(lit(variable).alias("variable"), col(column).alias("prediction"))
        for variable, column in (
            (STABILITY, "stability"),
            (THERMOCLINE, "thermocline_m"),
        )
    ]
    return metrics.select(
        *MEMBER_KEY, "source_variable", "datetime", inline(array(*metric_structs))
    )


def union_metrics(*dfs: DataFrame) -> DataFrame:
    """Union product tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def format_ensemble(predictions: DataFrame, project: Project = Project()) -> DataFrame:
    """Format member predictions as an ensemble submission."""
    return predictions.select(
        *ISSUE_KEY,
        col("parameter").cast("string"),
        "source_variable",
        "variable",
        "datetime",
        *_label_columns(PHYSICAL_METRICS, project),
        "prediction",
    )


def format_bernoulli(
    probabilities: DataFrame, project: Project = Project()
) -> DataFrame:
    """Format mixing probabilities as a Bernoulli submission."""
    return probabilities.select(
        *ENSEMBLE_KEY,
        *_label_columns(MIXED_BINARY, project),
        lit(PROBABILITY).alias("parameter"),
        lit(MIXED).alias("variable"),
        "prediction",
    )


def format_published(
    current_df: DataFrame, product: Product, project: Project
) -> DataFrame:
    """Filter the current ledger rows to ``product`` and add the label columns for export."""
    matches_product = (col("family") == product.family) & col("variable").isin(
        *product.variables
    )
    return (
        current_df.where(matches_product)
        .drop("family")
        .select("*", *_label_columns(product, project))
    )


def _count_readings(issue_counts: DataFrame) -> int:
    return issue_counts.agg(F.sum("n_readings")).first()[0] or 0


def _label_columns(product: Product, project: Project) -> list[Column]:
    return [
        lit(project.project_id).alias("project_id"),
        lit(project.duration).alias("duration"),
        lit(None).cast("double").alias("depth_m"),
        lit(product.family).alias("family"),
    ]
