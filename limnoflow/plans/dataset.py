"""Input tables of a data directory and the intermediate DataFrames shared by queries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from limnoflow.operators import ledger, mixing, observations, readings, verification
from limnoflow.operators.runs import is_publication_marker, published_runs
from limnoflow.operators.submissions import Forecaster, LakeStep, Statistic
from limnoflow.schemas import ENSEMBLE_KEY, MEMBER_KEY, SITE_DAY_KEY, TABLES
from limnoflow.session import run_concurrently, apply_session_defaults
from limnoflow.settings import Settings
from limnoflow.sizes import (
    group_fits_in_task,
    tune_partitions_for,
    get_shuffle_partitions,
)
from limnoflow.sources.archive import stored_archive
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import HadoopFolder, get_shared_root, store
from limnoflow.sources.ledger import Ledger, open_ledger, stored_ledger
from limnoflow.sources.object_store import configure_object_store
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.sources.stores import warm_up_workers
from limnoflow.sources.uploads import read_upload_folder
from limnoflow.streaming.runner import read_stream

log = logging.getLogger(__name__)


class Dataset:
    """A data directory with one ``<table>.parquet`` file or directory per input table.

    Properties are initialized lazily, so a query reads only the tables it needs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = Settings()
    ) -> None:
        self.spark = apply_session_defaults(spark)
        self.settings = settings
        self.physics = settings.physics
        self.project = settings.project
        self._data_dir = configure_object_store(spark, str(data_dir))
        self._fresh_name = f"output-{uuid.uuid4().hex}"

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self._data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return tune_partitions_for(
            self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        )

    def uploads(self, name: str) -> DataFrame:
        """Read uploaded files from the directory ``name``, falling back to the Parquet table."""
        folder = HadoopFolder(self.spark, f"{self._data_dir}/{name}")
        return (
            read_upload_folder(self.spark, folder.path)
            if folder.exists()
            else self.table(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return read_stream(self.spark, self.path(name), TABLES[name])

    def output(self, name: str) -> str:
        """Return this query's output path for the files or table called ``name``."""
        output_dir = (
            self.settings.output_dir
            or f"{get_shared_root(self.spark)}/{self._fresh_name}"
        )
        log.info("%s goes to %s", name, output_dir)
        return f"{output_dir}/{name}"

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` to the output ``name``, which must not exist yet, and read it back."""
        path = self.output(name)
        if not partition_by:
            return store(df, path)
        table = PartitionedTable(self.spark, path, df.schema.toNullable(), partition_by)
        table.create(df)
        return table.read()

    def store_all(self, **outputs: DataFrame) -> list[DataFrame]:
        """Write several independent outputs concurrently with :meth:`store`."""
        writes = [partial(self.store, name, df) for name, df in outputs.items()]
        return run_concurrently(self.spark, *writes)

    def copy_ledger(self) -> Ledger:
        """Open the output ledger, initializing it from ``published_forecasts`` if it is missing."""
        table = open_ledger(self.spark, self.output("ledger"))
        if not table.exists():
            create_table = partial(table.create, self.published)
            run_concurrently(
                self.spark, create_table, partial(warm_up_workers, self.spark)
            )
        return table

    @cached_property
    def stored_archive(self) -> FileTable:
        """The archive table before file listing, so callers can prune partitions."""
        return stored_archive(self.spark, self.path("forecast_archive"))

    @cached_property
    def archive(self) -> DataFrame:
        """All archived model values, with column types normalized across files."""
        return self.stored_archive.read()

    @cached_property
    def scoped_archive(self) -> DataFrame:
        """The archive pruned to :attr:`scope`, for callers that must not read other partitions."""
        return self.scope.narrow(self.stored_archive).read()

    @cached_property
    def stored_ledger(self) -> FileTable:
        """The published forecasts table before file listing, so callers can prune partitions."""
        return stored_ledger(self.spark, self.path("published_forecasts"))

    @cached_property
    def published(self) -> DataFrame:
        """All published forecast values."""
        return self.stored_ledger.read()

    @cached_property
    def sites(self) -> DataFrame:
        """The configured lake sites."""
        return self.table("lake_sites")

    @cached_property
    def model_map(self) -> DataFrame:
        """The models to process, with their published names."""
        return self.table("model_map")

    @cached_property
    def scope(self) -> readings.Scope:
        """The lakes and models to process."""
        return readings.Scope(self.sites, self.model_map)

    @cached_property
    def bathymetry(self) -> DataFrame:
        """The raw bathymetry measurements of the reservoirs."""
        return self.table("bathymetry")

    @cached_property
    def forecaster(self) -> Forecaster:
        """The forecaster for both the physical metrics and mixing probability products."""
        return Forecaster(self.scope, self.bathymetry, self.project, self.physics)

    @cached_property
    def mixing_forecaster(self) -> Forecaster:
        """The forecaster for mixing probability only, which does not require bathymetry."""
        return Forecaster(self.scope, None, self.project, self.physics)

    @cached_property
    def eligible(self) -> DataFrame:
        """All versions of the temperature forecasts for the configured lakes and models."""
        return readings.filter_eligible_rows(self.scoped_archive, self.scope)

    @cached_property
    def small_ensembles(self) -> bool:
        """Whether each ensemble in the archive fits in a single task."""
        return group_fits_in_task(self.scoped_archive)

    @cached_property
    def profiles(self) -> DataFrame:
        """The latest temperature profile for each member and time."""
        return readings.profiles(self.eligible)

    def measure(self, transform: LakeStep) -> DataFrame:
        """Apply ``transform`` to :attr:`profiles` and the basin geometry of their lakes."""
        return self.forecaster.measure(self.eligible, transform)

    @cached_property
    def member_times(self) -> DataFrame:
        """The top and bottom density for each member and time."""
        return mixing.member_times(mixing.get_profile_boundaries(self.eligible))

    @cached_property
    def mixed_flags(self) -> DataFrame:
        """The mixed flag for each member and time."""
        return mixing.mixed_flags(self.member_times, self.physics)

    @cached_property
    def physical_metrics(self) -> DataFrame:
        """The stability and thermocline submissions for all runs."""
        return self.forecaster.physical_metrics(self.eligible)

    def metric_statistic(self, statistic: Statistic) -> DataFrame:
        """Apply ``statistic`` to each lake's :attr:`physical_metrics` as they are computed."""
        return self.forecaster.physical_metrics(self.eligible, statistic)

    @cached_property
    def mixing_probability(self) -> DataFrame:
        """The mixing probability submissions for all runs."""
        return self.mixing_forecaster.mixing_probability(self.eligible)

    @cached_property
    def submissions(self) -> DataFrame:
        """Both products for all runs, computed in a single scan of the archive."""
        return self.forecaster.both_products(self.eligible)

    @cached_property
    def published_runs(self) -> DataFrame:
        """The published runs per product. Other projects' partitions are not read."""
        project_markers = ledger.filter_by_project(
            self.stored_ledger, self.project
        ).where(
            is_publication_marker()
            & col("model_id").isin(list(self.scope.published_names.values()))
        )
        return published_runs(project_markers.read(), self.model_map, self.project)

    @cached_property
    def current(self) -> DataFrame:
        """The latest value of each published metric forecast."""
        return ledger.get_current_values(
            ledger.get_metric_versions(self.published, self.project)
        )

    @cached_property
    def published_probabilities(self) -> DataFrame:
        """The latest published mixing probabilities."""
        return ledger.get_mixing_probabilities(
            ledger.get_metric_versions(self.published, self.project)
        )

    @cached_property
    def daily_temperatures(self) -> DataFrame:
        """The observed mean temperature per lake, day and depth.

        If each lake-day fits in a task, one shuffle is reused by all steps keyed on lake and day.
        """
        valid_df = observations.get_valid_readings(self.table("buoy_readings"))
        if readings.count_groups_if_unskewed(valid_df, SITE_DAY_KEY) is not None:
            valid_df = valid_df.repartition(
                get_shuffle_partitions(self.spark), *SITE_DAY_KEY
            )
        return observations.daily_temperatures(valid_df)

    @cached_property
    def measured(self) -> DataFrame:
        """The observed temperature profile for each lake and day."""
        return observations.build_daily_profiles(self.daily_temperatures, self.physics)

    @cached_property
    def observed(self) -> DataFrame:
        """The observed stability, thermocline depth and mixed flag for each lake and day."""
        return observations.compute_daily_metrics(
            self.measured, self.forecaster.basins, self.physics
        )

    @cached_property
    def targets(self) -> DataFrame:
        """The observed metrics in long format, used as ground truth for scoring."""
        return verification.targets(self.observed)

    @cached_property
    def temperature_pairs(self) -> DataFrame:
        """Ensemble mean temperatures joined to the matching observations."""
        partition_keys = ENSEMBLE_KEY if self.small_ensembles else MEMBER_KEY
        means = verification.compute_ensemble_means(
            readings.profiles(self.eligible, partition_keys)
        )
        return verification.temperature_pairs(means, self.measured)

    @cached_property
    def scores(self) -> DataFrame:
        """The score of each published forecast that has a matching observation."""
        return self.scores_against(self.targets)

    def scores_against(self, truth: DataFrame) -> DataFrame:
        """Score published forecasts against ``truth``, so callers can reuse stored ``targets``."""
        small_ensembles = group_fits_in_task(self.published)
        return verification.scores(self.current, truth, small_ensembles=small_ensembles)

    @cached_property
    def mixing_scores(self) -> DataFrame:
        """The scores of the published mixing probabilities only."""
        return verification.mixing_scores(self.published_probabilities, self.measured)
