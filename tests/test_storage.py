"""Tests for partitioned tables, Parquet readers, object store URIs and scratch directories."""

import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from limnoflow import schemas
from limnoflow.session import (
    temporary_default_option,
    run_concurrently,
    apply_session_defaults,
)
from limnoflow.sources import partitioned
from limnoflow.sources.archive import stored_archive
from limnoflow.sources.folders import materialize, scratch_tables, get_shared_root
from limnoflow.sources.ledger import open_ledger
from limnoflow.sources.object_store import Location
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.streaming.runner import read_stream
from tests.support import (
    SUMMER_PROFILE,
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    make_ledger_row,
    make_profile_rows,
    collect_records,
    run_reference_sql,
    cast_columns,
)


def open_partitioned_table(spark, path):
    return PartitionedTable(
        spark, path, schemas.LEDGER, schemas.LEDGER_PARTITION_COLUMNS
    )


parametrize_table_types = pytest.mark.parametrize(
    "open_table", [open_ledger, open_partitioned_table]
)


def published(spark, *values):
    rows = [
        make_ledger_row(issued=issued, site_id=site, prediction=p)
        for issued, site, p in values
    ]
    return make_df(spark, "published_forecasts", rows)


def collect_table_rows(table):
    return sorted(
        (r.reference_date.day, r.site_id, r.prediction) for r in table.read().collect()
    )


@parametrize_table_types
def test_missing_ledger_reads_empty_and_corrupt_ledger_raises(
    spark, tmp_path, open_table
):
    ledger = open_table(spark, f"{tmp_path}/ledger")
    assert ledger.read().columns == schemas.LEDGER.names
    assert collect_table_rows(ledger) == []
    ledger.create(published(spark, (1, "alder", 1.0)))
    # Simulate a corrupt Parquet file with dummy bytes.
    (next(tmp_path.rglob("reference_date=*")) / "damaged.parquet").write_bytes(
        b"not parquet"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="damaged"):
        collect_table_rows(ledger)


@parametrize_table_types
def test_partition_values_round_trip(spark, tmp_path, open_table):
    model_ids = ["", " ", "007", "a/b", "50% {x,y}*", "Åsnes ", "GOTM", "gotm"]
    ledger = open_table(spark, f"{tmp_path}/ledger")
    ledger.create(
        make_df(
            spark,
            "published_forecasts",
            [make_ledger_row(model_id=m) for m in model_ids],
        )
    )
    assert sorted(row.model_id for row in ledger.read().collect()) == sorted(model_ids)

    def read_partition_model_ids(model_id):
        keys_df = make_df(
            spark, "published_forecasts", [make_ledger_row(model_id=model_id)]
        )
        return [row.model_id for row in ledger.read_partitions(keys_df).collect()]

    actual = run_concurrently(
        spark, *[partial(read_partition_model_ids, m) for m in model_ids]
    )
    assert actual == [[m] for m in model_ids]


@parametrize_table_types
def test_extreme_reference_dates_round_trip(spark, tmp_path, open_table):
    dates = [date.min, date(1582, 10, 10), date.max]
    df = make_df(
        spark, "published_forecasts", [make_ledger_row(reference_date=d) for d in dates]
    )
    ledger = open_table(spark, f"{tmp_path}/ledger")
    ledger.create(df)
    assert (
        sorted(row.reference_date for row in ledger.read_partitions(df).collect())
        == dates
    )


@parametrize_table_types
def test_replace_slices_preserves_other_slices_and_partitions(
    spark, tmp_path, open_table
):
    ledger = open_table(spark, f"{tmp_path}/ledger")
    ledger.create(
        published(spark, (1, "alder", 1.0), (1, "birch", 2.0), (2, "alder", 3.0))
    )
    unaffected_files = set(tmp_path.rglob("reference_date=2024-11-02/*"))
    updates_df = published(spark, (1, "alder", 9.0), (3, "birch", 8.0))
    expected = [(1, "alder", 9), (1, "birch", 2), (2, "alder", 3), (3, "birch", 8)]
    for _ in range(2):
        ledger.replace_slices(updates_df, updates_df.select(*schemas.LEDGER_SLICE_KEY))
        assert collect_table_rows(ledger) == expected
    assert set(tmp_path.rglob("reference_date=2024-11-02/*")) == unaffected_files
    assert not [
        *tmp_path.glob("ledger/_pending/*"),
        *tmp_path.glob("ledger/_changes/*"),
    ]


def test_recover_completes_overwrite_interrupted_after_partition_delete(
    spark, tmp_path, monkeypatch
):
    ledger = open_partitioned_table(spark, f"{tmp_path}/ledger")
    ledger.create(published(spark, (1, "alder", 1.0), (1, "birch", 2.0)))
    updates_df = published(spark, (1, "alder", 9.0))

    def delete_partition_and_fail(*_):
        shutil.rmtree(next(tmp_path.rglob("reference_date=*")))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "write_partitioned", delete_partition_and_fail)
        ledger.replace_slices(updates_df, updates_df.select(*schemas.LEDGER_SLICE_KEY))
    assert collect_table_rows(ledger) == []
    ledger.recover()
    assert collect_table_rows(ledger) == [(1, "alder", 9), (1, "birch", 2)]

    ledger.replace_partitions(published(spark, (1, "alder", 5.0)))
    ledger.recover()
    assert collect_table_rows(ledger) == [(1, "alder", 5)]


def test_interrupted_create_can_be_retried(spark, tmp_path, monkeypatch):
    ledger = open_ledger(spark, f"{tmp_path}/ledger")
    df = published(spark, (1, "alder", 1.0), (2, "birch", 2.0))
    original_write = partitioned.write_partitioned

    def write_partially_and_fail(df, *args):
        original_write(df.where("site_id = 'alder'"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "write_partitioned", write_partially_and_fail)
        ledger.create(df)
    assert not ledger.exists()
    ledger.create(df)
    assert ledger.exists() and collect_table_rows(ledger) == [
        (1, "alder", 1),
        (2, "birch", 2),
    ]


@pytest.mark.parametrize(
    "fill", [PartitionedTable.create, PartitionedTable.replace_partitions]
)
def test_create_raises_if_table_exists(spark, tmp_path, fill):
    ledger = open_partitioned_table(spark, f"{tmp_path}/ledger")
    fill(ledger, published(spark, (1, "alder", 1.0)))
    with pytest.raises(FileExistsError):
        ledger.create(published(spark, (1, "birch", 2.0)))
    assert collect_table_rows(ledger) == [(1, "alder", 1)]


def test_compact_only_rewrites_partitions_with_too_many_small_files(spark, tmp_path):
    ledger = open_partitioned_table(spark, f"{tmp_path}/ledger")
    ledger.create(published(spark, (1, "alder", 1.0), (2, "alder", 2.0)))
    for _ in range(2):
        ledger.append(published(spark, (1, "alder", 1.0)))
    rows_before = collect_table_rows(ledger)
    unaffected_files = set(tmp_path.rglob("reference_date=2024-11-02/*"))
    ledger.compact(max_small_files=2)
    assert collect_table_rows(ledger) == rows_before and len(rows_before) == 4
    assert len(list(tmp_path.rglob("reference_date=2024-11-01/*"))) == 1
    assert set(tmp_path.rglob("reference_date=2024-11-02/*")) == unaffected_files


def test_recover_does_not_apply_uncommitted_change(spark, tmp_path):
    ledger = open_partitioned_table(spark, f"{tmp_path}/ledger")
    ledger.create(published(spark, (1, "alder", 1.0)))
    updates_df = published(spark, (1, "birch", 2.0))
    with pytest.raises(InterruptedError), ledger.replacing_partitions(updates_df):
        raise InterruptedError
    ledger.recover()
    assert collect_table_rows(ledger) == [(1, "alder", 1)]


def test_replace_slices_can_delete_last_row_of_partition(spark, tmp_path):
    path = f"{tmp_path}/table"
    table = PartitionedTable(
        spark, path, schemas.PUBLISHED, ["reference_date"], "site_id"
    )
    table.create(published(spark, (1, "alder", 1.0), (2, "alder", 2.0)))
    first_day_df = published(spark, (1, "alder", 7.0))
    table.replace_slices(
        published(spark), first_day_df.select("reference_date", "site_id")
    )
    assert collect_table_rows(table) == [(2, "alder", 2)]
    table.replace_slices(first_day_df, first_day_df.select("reference_date", "site_id"))
    assert spark.read.parquet(table.path).count() == 2


def test_batch_read_conforms_mismatched_files_to_schema(spark, tmp_path):
    expected = make_arrow_table("forecast_archive", make_profile_rows(SUMMER_PROFILE))
    type_overrides = {
        "reference_date": pa.string(),
        "depth": pa.string(),
        "parameter": pa.float64(),
    }
    stored = expected.cast(
        pa.schema(
            [(f.name, type_overrides.get(f.name, f.type)) for f in expected.schema]
        )
    )
    stored = stored.append_column("extra", stored["depth"])
    pq.write_to_dataset(stored, tmp_path / "a b", ["site_id"])
    df = stored_archive(spark, f"{tmp_path}/a b").read()
    assert df.schema.toNullable() == schemas.ARCHIVE
    assert_same_rows(df.toArrow(), expected)


@pytest.mark.parametrize("folders", [[], ["site_id", "model_id"]])
def test_stream_read_conforms_mismatched_files_to_schema(spark, tmp_path, folders):
    string = pa.string()
    type_overrides = {
        "reference_date": string,
        "depth": string,
        "datetime": string,
        "parameter": pa.float64(),
    }
    tables = [
        make_arrow_table(
            "forecast_archive", make_profile_rows(SUMMER_PROFILE, model_id=model)
        )
        for model in "ab"
    ]
    for table in tables:
        pq.write_to_dataset(
            cast_columns(table, **type_overrides), tmp_path / "feed", folders
        )
        stream_df = read_stream(spark, f"{tmp_path}/feed", schemas.ARCHIVE)
        writer = stream_df.writeStream.trigger(availableNow=True)
        writer.start(
            f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/state"
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copy").toArrow(), pa.concat_tables(tables)
    )


def test_anonymous_s3_uri_sets_only_per_bucket_options():
    # The bucket and host are placeholders.
    uri = "s3://anonymous@lakes/a%20b/?endpoint_override=store.example&region=r"
    location = Location.parse(uri)
    assert location.path == "s3a://lakes/a b"
    assert location.options == {
        "fs.s3a.bucket.lakes.aws.credentials.provider": (
            "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
        ),
        "fs.s3a.bucket.lakes.endpoint": "https://store.example",
        "fs.s3a.bucket.lakes.endpoint.region": "r",
        "fs.s3a.bucket.lakes.path.style.access": "true",
    }
    assert Location.parse("hdfs://cluster/lakes/") == Location("hdfs://cluster/lakes")


# The credentials and options in these URIs are dummy values.
@pytest.mark.parametrize(
    "address", ["s3://key:secret@lakes/a", "s3://lakes/a?endpoint=typo"]
)
def test_rejects_uri_with_credentials_or_unknown_options(address):
    with pytest.raises(ValueError):
        Location.parse(address)


def test_materialize_uses_shared_root_and_scratch_tables_are_cleaned_up(spark):
    df = published(spark, (1, "alder", 1.0))
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in uri for uri in materialize(df).inputFiles())
    with scratch_tables(spark):
        scratch_dfs = [
            materialize(df),
            *run_concurrently(spark, lambda: materialize(df)),
        ]
        assert [
            collect_records(table)[0]["reference_date"] for table in scratch_dfs
        ] == [day(1), day(1)]
    files_exist = [
        any(Path(uri.removeprefix("file://")).exists() for uri in table.inputFiles())
        for table in [*scratch_dfs, materialize(df)]
    ]
    assert files_exist == [False, False, True]


def test_temporary_default_option_is_reverted_and_respects_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with temporary_default_option(session, key, "1k"):
        with temporary_default_option(session, key, "1k"):
            pass
        assert session.conf.get(key) == "1k"
    assert session.conf.get(key, None) is None
    session.conf.set(key, "5m")
    with temporary_default_option(session, key, "1k"):
        assert session.conf.get(key) == "5m"
    assert session.conf.get(key) == "5m"


def test_session_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    user_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(user_key, "9m")
    session.conf.unset(unset_key)
    apply_session_defaults(session)
    assert (session.conf.get(user_key), session.conf.get(unset_key)) == (
        "9m",
        "TIMESTAMP_MICROS",
    )


def test_run_concurrently_finishes_other_tasks_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
