"""Test shuffle counts, write counts and task parallelism for large archives."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from limnoflow.plans.catalog import get_all_queries
from limnoflow.plans.dataset import Dataset
from limnoflow.sizes import MAX_BROADCAST_OPTION, estimate_size_bytes
from limnoflow.sources.archive import stored_archive
from tests import support


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def width(spark, awkward_dir, monkeypatch):
    """Lower the target partition size so the edge-case archive needs the returned task count."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 2
    size_bytes = Path(awkward_dir, "forecast_archive.parquet").stat().st_size
    monkeypatch.setattr(
        "limnoflow.sizes._STORED_BYTES_PER_PARTITION", size_bytes // n_tasks
    )
    return n_tasks


def test_partition_sizing_is_tuned_unless_explicitly_configured(
    spark, awkward_dir, width
):
    min_partitions_key = "spark.sql.files.minPartitionNum"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(min_partitions_key, "3")
    custom_session.conf.set(advisory_size_key, "1g")
    for session in (default_session, custom_session):
        Dataset(session, awkward_dir).table("forecast_archive")
    assert (
        int(default_session.conf.get(min_partitions_key, "1")) >= width // 2
        and default_session.conf.get(advisory_size_key) == "8m"
    )
    assert (
        custom_session.conf.get(min_partitions_key),
        custom_session.conf.get(advisory_size_key),
    ) == ("3", "1g")


def test_basin_shapes_over_broadcast_limit_are_filtered_to_referenced_lakes(
    spark, tmp_path
):
    sites = [{"site_id": f"lake {n}", "reservoir": f"R{n}"} for n in range(2000)]
    curves = [
        support.make_bathymetry_rows({0: 1000 + n / 7, 3: 400, 6: 0}, f"R{n}")
        for n in range(2000)
    ]
    data_dir = support.write_lake_tables(
        tmp_path,
        support.make_profile_rows(support.SUMMER_PROFILE, site_id="lake 7"),
        lake_sites=sites,
        bathymetry=[point for curve in curves for point in curve],
    )
    dataset = Dataset(spark.newSession(), data_dir)
    basins = dataset.forecaster.basins
    broadcast_limit = max(
        estimate_size_bytes(basins.bathymetry), estimate_size_bytes(basins.lakes)
    )
    dataset.spark.conf.set(MAX_BROADCAST_OPTION, broadcast_limit)
    assert [
        shape.site_id for shape in basins.shapes_for(dataset.profiles).collect()
    ] == ["lake 7"]
