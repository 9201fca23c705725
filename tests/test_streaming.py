"""Test that streaming results match batch results regardless of batching, order or failures."""

import random
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from limnoflow import Settings, schemas
from limnoflow.plans import live
from limnoflow.plans.dataset import Dataset
from limnoflow.products import MIXED
from limnoflow.sizes import MAX_BROADCAST_OPTION
from limnoflow.sources import partitioned
from limnoflow.sources.folders import HadoopFolder, get_shared_root
from limnoflow.sources.ledger import COMMON_PARTITION_COLUMNS, open_ledger
from limnoflow.streaming.archive import (
    mixing_probability_job,
    physical_metrics_job,
    run_arrivals_job,
)
from limnoflow.streaming.runner import read_stream
from tests.support import (
    SUMMER_PROFILE,
    UNIFORM_PROFILE,
    make_arrow_table,
    assert_same_rows,
    make_buoy_rows,
    snapshot_files,
    make_df,
    make_ledger_row,
    make_timestamp,
    make_profile_rows,
    collect_records,
    run_reference_sql,
    write_lake_tables,
)

FEEDS_BY_QUERY = {
    "stream_physical_metrics": ["forecast_archive"],
    "stream_mixing_probability": ["forecast_archive"],
    "stream_run_arrivals": ["forecast_archive"],
    "stream_submission_inbox": ["submission_files"],
    "stream_observed_metrics": ["buoy_readings"],
    "stream_mixing_alerts": ["published_forecasts"],
    "stream_mixing_scores": ["published_forecasts", "buoy_readings"],
}


class LandingZone:
    """A data directory whose streaming source tables start empty and grow one file at a time."""

    def __init__(self, spark, name, static_dir, base_dir):
        self.spark = spark
        self.query = getattr(live, name)
        self.folder = base_dir
        stream_tables = [f"{table}.parquet" for table in FEEDS_BY_QUERY[name]]
        shutil.copytree(
            static_dir, base_dir / "data", ignore=shutil.ignore_patterns(*stream_tables)
        )
        for table in stream_tables:
            (base_dir / "data" / table).mkdir()

    def add(self, table, rows):
        table_dir = self.folder / "data" / f"{table}.parquet"
        pq.write_table(make_arrow_table(table, rows), self.folder / "incoming")
        (self.folder / "incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def drain(self):
        settings = Settings(output_dir=f"{self.folder}/out")
        return self.query(self.spark, f"{self.folder}/data", settings).toArrow()


def lakes(spark, name, tmp_path):
    return LandingZone(
        spark, name, write_lake_tables(tmp_path / "static", []), tmp_path
    )


@pytest.fixture(scope="module")
def replayed(spark, awkward_dir, tmp_path_factory):
    """Return a future of each stream's result after two shuffled batches; the second fails once."""
    failing_dirs = set()
    original_write = partitioned.write_partitioned
    lock = threading.Lock()

    def write_and_maybe_fail(df, path, *args):
        original_write(df, path, *args)
        with lock:
            if any(path.startswith(base_dir) for base_dir in failing_dirs):
                raise InterruptedError

    def replay(name, base_dir):
        landing = LandingZone(spark, name, awkward_dir, base_dir)
        for batch_index in range(2):
            for table in FEEDS_BY_QUERY[name]:
                rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
                random.Random(5).shuffle(rows)
                landing.add(table, rows[batch_index::2])
            if batch_index == 0:
                landing.drain()
        with lock:
            failing_dirs.add(str(base_dir))
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            landing.drain()
        with lock:
            failing_dirs.remove(str(base_dir))
        return landing.drain()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(FEEDS_BY_QUERY)
    ) as pool:
        patch.setattr(partitioned, "write_partitioned", write_and_maybe_fail)
        return {
            name: pool.submit(replay, name, tmp_path_factory.mktemp(name))
            for name in FEEDS_BY_QUERY
        }


def test_new_bottom_depth_drops_timestamps_with_shallower_profiles(spark, tmp_path):
    landing = lakes(spark, "stream_mixing_probability", tmp_path)
    landing.add("forecast_archive", make_profile_rows({1: 9, 2: 9}, lead=1))
    assert landing.drain()["datetime"].to_pylist() == [make_timestamp(2)]
    landing.add("forecast_archive", make_profile_rows({0: 9, 3: 9}, lead=2))
    assert landing.drain()["datetime"].to_pylist() == [make_timestamp(3)]


@pytest.mark.parametrize(
    "name, job",
    [
        ("stream_physical_metrics", physical_metrics_job),
        ("stream_mixing_probability", mixing_probability_job),
    ],
)
def test_late_row_rewrites_only_one_bucket_of_one_run(spark, tmp_path, name, job):
    sites = [{"site_id": f"lake {i}", "reservoir": "ALD"} for i in range(9)]
    landing = LandingZone(
        spark,
        name,
        write_lake_tables(tmp_path / "static", [], lake_sites=sites),
        tmp_path,
    )

    def ingest_and_snapshot(rows, lakes_per_bucket):
        landing.add("forecast_archive", rows)
        dataset = Dataset(spark, f"{tmp_path}/data")
        stream_df = dataset.stream("forecast_archive")
        stream_job = job(
            stream_df, dataset.forecaster, f"{tmp_path}/out", lakes_per_bucket
        )
        assert_same_rows(
            stream_job.run().toArrow(), run_reference_sql(name, f"{tmp_path}/data")
        )
        return set(snapshot_files(stream_job.result.path).items())

    initial_rows = make_profile_rows(SUMMER_PROFILE, 1) + make_profile_rows(
        SUMMER_PROFILE, 2
    )
    late_rows = make_profile_rows(
        {0: 10.5}, site_id="lake 4", pub_datetime=make_timestamp(9)
    )
    before = ingest_and_snapshot(
        [row | site for row in initial_rows for site in sites], lakes_per_bucket=3
    )
    after = ingest_and_snapshot(late_rows, lakes_per_bucket=99)
    assert (
        len({path.parent for path, _ in before if "lake_bucket" in path.parent.name})
        == 6
    )
    assert len({path.parent for path, _ in before ^ after}) == 1


def test_new_batch_rewrites_bursts_only_for_affected_run(spark, tmp_path):
    landing = lakes(spark, "stream_run_arrivals", tmp_path)
    other_run_dir = (
        tmp_path
        / "out/live_run_arrivals/bursts/model_id=GOTM/reference_date=2024-11-02"
    )
    landing.add(
        "forecast_archive",
        make_profile_rows(SUMMER_PROFILE, 1) + make_profile_rows(SUMMER_PROFILE, 2),
    )
    assert landing.drain().num_rows == 2
    before = snapshot_files(other_run_dir)
    landing.add(
        "forecast_archive",
        make_profile_rows(SUMMER_PROFILE, 1, pub_datetime=make_timestamp(5)),
    )
    assert landing.drain().num_rows == 3
    assert before and snapshot_files(other_run_dir) == before


def test_newer_forecast_version_retracts_only_alert(spark, tmp_path):
    landing = lakes(spark, "stream_mixing_alerts", tmp_path)
    landing.add("published_forecasts", [make_ledger_row(MIXED, prediction=0.5)])
    assert landing.drain()["kind"].to_pylist() == ["raised"]
    landing.add(
        "published_forecasts",
        [make_ledger_row(MIXED, prediction=0.4, pub_datetime=make_timestamp(9))],
    )
    assert landing.drain().num_rows == 0


@pytest.mark.parametrize("name", ["stream_mixing_alerts", "stream_mixing_scores"])
def test_stream_handles_overwritten_files_in_ledger_with_mixed_partitioning(
    spark, tmp_path, monkeypatch, name
):
    landing = lakes(spark, name, tmp_path)
    path = f"{tmp_path}/data/published_forecasts.parquet"
    if "buoy_readings" in FEEDS_BY_QUERY[name]:
        landing.add("buoy_readings", make_buoy_rows({("alder", 2): UNIFORM_PROFILE}))
    for model, partition_columns in {
        "flat": COMMON_PARTITION_COLUMNS,
        "dated": schemas.LEDGER_PARTITION_COLUMNS,
    }.items():
        rows = [make_ledger_row(MIXED, model_id=model, prediction=0.75)]
        pq.write_to_dataset(
            make_arrow_table("published_forecasts", rows), path, partition_columns
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(partitioned.PartitionedTable, "recover", raise_interrupted)
        landing.drain()
    updated_rows = [
        make_ledger_row(
            MIXED, model_id="flat", prediction=1.0, pub_datetime=make_timestamp(9)
        )
    ]
    open_ledger(spark, path).replace_partitions(
        make_df(spark, "published_forecasts", updated_rows)
    )
    actual = {
        row["model_id"]: row["probability"] for row in landing.drain().to_pylist()
    }
    assert actual == {"flat": 1.0, "dated": 0.75}


def test_late_readings_are_deduplicated_into_side_table(spark, tmp_path):
    landing = lakes(spark, "stream_observed_metrics", tmp_path)
    on_time, late = make_buoy_rows({("alder", 1): {0: 20, 5: 8}})
    on_time["received_at"], late["received_at"] = make_timestamp(4, 2), make_timestamp(
        4, 2.001
    )
    for _ in range(2):
        landing.add("buoy_readings", [on_time, late, late])
        assert landing.drain()["n_readings"].to_pylist() == [1]
    late_df = spark.read.parquet(f"{tmp_path}/out/live_observed_metrics/late_readings")
    assert [row.reading_id for row in late_df.collect()] == [late["reading_id"]]


def test_history_compaction_preserves_result(spark, tmp_path):
    landing = lakes(spark, "stream_physical_metrics", tmp_path)
    for row in make_profile_rows(SUMMER_PROFILE)[:4]:
        landing.add("forecast_archive", [row])
    dataset = Dataset(spark, f"{tmp_path}/data")
    stream_df = read_stream(
        spark, dataset.path("forecast_archive"), schemas.ARCHIVE, bytes_per_batch=1
    )
    job = replace(
        physical_metrics_job(stream_df, dataset.forecaster, f"{tmp_path}/out"),
        compact_every=3,
    )
    expected = run_reference_sql("stream_physical_metrics", f"{tmp_path}/data")
    assert_same_rows(job.run().toArrow(), expected)
    assert len(job.histories[0].read().inputFiles()) == 2


@pytest.mark.parametrize("name", ["stream_physical_metrics", "stream_observed_metrics"])
def test_micro_batch_cleans_up_intermediate_tables(spark, awkward_dir, tmp_path, name):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_OPTION, "-1")
    shared_dir = HadoopFolder(session, get_shared_root(session))
    before = shared_dir.names()
    getattr(live, name)(session, awkward_dir, Settings(output_dir=str(tmp_path)))
    assert shared_dir.names() == before


def test_running_query_merges_bursts_when_late_row_fills_gap(spark, tmp_path):
    landing = lakes(spark, "stream_run_arrivals", tmp_path)
    source_path = f"{tmp_path}/data/forecast_archive.parquet"
    job = run_arrivals_job(
        read_stream(spark, source_path, schemas.ARCHIVE, 1), f"{tmp_path}/out"
    )
    query = job.start(interval="100 milliseconds")

    def ingest_and_get_burst_sizes(*hours):
        for hour in hours:
            landing.add(
                "forecast_archive",
                make_profile_rows(
                    UNIFORM_PROFILE, pub_datetime=make_timestamp(1, hour)
                )[:1],
            )
        query.processAllAvailable()
        return [row["n_rows"] for row in collect_records(job.result.read(), "first_at")]

    try:
        assert ingest_and_get_burst_sizes(0, 2, 3.001) == [1, 1, 1]
        assert ingest_and_get_burst_sizes(1) == [3, 1]
    finally:
        query.stop()
