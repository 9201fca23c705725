"""Test partition pruning and schema drift handling when reading Parquet directory trees."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException

from limnoflow import Settings, schemas
from limnoflow.jobs.catch_up import catch_up
from limnoflow.plans import live, steps
from limnoflow.plans.dataset import Dataset
from limnoflow.products import MIXED, MIXED_BINARY
from limnoflow.sources import stores
from limnoflow.sources.archive import LAKE_RUN_KEY, stored_archive
from limnoflow.sources.folders import HadoopFolder
from limnoflow.sources.footers import read_footer
from limnoflow.sources.ledger import COMMON_PARTITION_COLUMNS, open_ledger
from limnoflow.sources.object_store import configure_object_store
from tests.support import (
    SITES,
    SUMMER_PROFILE,
    UNIFORM_PROFILE,
    make_arrow_table,
    assert_same_rows,
    corrupt_parquet_data,
    day,
    make_ledger_row,
    make_timestamp,
    make_profile_rows,
    cast_columns,
    write_lake_tables,
)

STRING_TYPE = pa.string()
TYPE_VARIANTS = [
    {},
    {
        "parameter": pa.float64(),
        "reference_date": STRING_TYPE,
        "depth": STRING_TYPE,
        "datetime": STRING_TYPE,
    },
    {"parameter": pa.uint8(), "forecast": pa.int64(), "datetime": pa.timestamp("ns")},
    {
        "variable": pa.dictionary(pa.int8(), STRING_TYPE),
        "pub_datetime": pa.timestamp("ms"),
    },
]


@dataclass(frozen=True)
class RecordingFileSystem:
    """Local file system wrapper that logs every directory listed and every file opened."""

    log: Path

    def get_file_info(self, selector):
        self._note(selector.base_dir)
        entries = fs.LocalFileSystem().get_file_info(selector)
        self._note(*(entry.path for entry in entries if selector.recursive))
        return entries

    def open_input_file(self, path):
        self._note(path)
        return fs.LocalFileSystem().open_input_file(path)

    def _note(self, *paths):
        with self.log.open("a") as log:
            log.writelines(f"{path}\n" for path in paths)


@pytest.fixture
def visits(tmp_path, monkeypatch):
    """Provide a function that returns the log of archive paths listed or opened by tasks."""
    original_direct_store = stores.direct_store

    def recording_direct_store(spark, path):
        if path.endswith("forecast_archive.parquet"):
            return stores.DirectStore(RecordingFileSystem(tmp_path / "visits"), path)
        return original_direct_store(spark, path)

    monkeypatch.setattr(stores, "direct_store", recording_direct_store)
    return (tmp_path / "visits").read_text


def archive_folder(tmp_path, **tables):
    """Write a data directory with an empty archive directory and return the archive path."""
    write_lake_tables(tmp_path, [], **tables)
    (archive := tmp_path / "forecast_archive.parquet").unlink()
    archive.mkdir()
    return archive


def add(archive, rows, partition_columns, **column_types):
    table = make_arrow_table("forecast_archive", rows)
    pq.write_to_dataset(cast_columns(table, **column_types), archive, partition_columns)
    return table


@pytest.mark.parametrize("n_lakes", [256, 257, 5000])
def test_prunes_partitions_of_unregistered_lakes_and_models(
    spark, tmp_path, visits, n_lakes
):
    sites = SITES + [{"site_id": f"idle {i}"} for i in range(n_lakes - len(SITES))]
    archive = archive_folder(tmp_path, lake_sites=sites)
    add(
        archive, make_profile_rows(SUMMER_PROFILE), LAKE_RUN_KEY, parameter=pa.float64()
    )
    unregistered_rows = [
        *make_profile_rows(UNIFORM_PROFILE, site_id="cedar"),
        *make_profile_rows(UNIFORM_PROFILE, model_id="unknown"),
    ]
    add(
        archive,
        unregistered_rows + make_profile_rows(UNIFORM_PROFILE, site_id="alder "),
        LAKE_RUN_KEY,
    )
    actual = steps.filter_temperature(spark, str(tmp_path)).collect()
    assert {row.depth_m: row.prediction for row in actual} == SUMMER_PROFILE and len(
        actual
    ) == len(SUMMER_PROFILE)
    assert "site_id=alder/model_id=GOTM" in visits()
    assert not any(name in visits() for name in ("=cedar", "=unknown", "=alder%20"))


def test_catch_up_reads_only_partitions_of_pending_runs(spark, tmp_path, visits):
    published = [make_ledger_row(MIXED, issued) for issued in (1, 2, 4, 5)]
    archive = archive_folder(tmp_path, published_forecasts=published)
    add(
        archive,
        [
            row
            for issued in range(1, 6)
            for row in make_profile_rows(SUMMER_PROFILE, issued)
        ],
        LAKE_RUN_KEY,
    )
    dataset = Dataset(spark, str(tmp_path))
    ledger = dataset.copy_ledger()
    output_dir = f"{tmp_path}/out"
    result = catch_up(
        dataset.stored_archive,
        ledger,
        dataset.forecaster,
        day(5),
        output_dir,
        [MIXED_BINARY],
    )
    assert {row.reference_date for row in result.report.collect()} == {day(3), day(5)}
    assert [issued for issued in range(1, 6) if f"={day(issued)}" in visits()] == [3, 5]


@pytest.mark.parametrize("habits", TYPE_VARIANTS[:2], ids=["dates", "dates as text"])
def test_footer_statistics_skip_completed_runs_without_date_partitions(
    spark, tmp_path, habits
):
    archive = archive_folder(tmp_path)
    ledger_path = tmp_path / "ledger"
    for issued in (1, 2):
        add(
            archive,
            make_profile_rows(SUMMER_PROFILE, issued),
            ["site_id", "model_id"],
            **habits,
        )
        published = make_arrow_table(
            "published_forecasts", [make_ledger_row(MIXED, issued)]
        )
        date_type = habits.get("reference_date", pa.date32())
        pq.write_to_dataset(
            cast_columns(published, reference_date=date_type),
            ledger_path,
            COMMON_PARTITION_COLUMNS,
        )
    for file in [*archive.rglob("*.parquet"), *ledger_path.rglob("*.parquet")]:
        corrupt_parquet_data(file)
    add(
        archive,
        make_profile_rows(UNIFORM_PROFILE, 2) + make_profile_rows(UNIFORM_PROFILE, 3),
        ["site_id", "model_id"],
        **habits,
    )

    dataset = Dataset(spark, str(tmp_path))
    ledger = open_ledger(spark, str(ledger_path))
    output_dir = f"{tmp_path}/out"
    result = catch_up(
        dataset.stored_archive,
        ledger,
        dataset.forecaster,
        day(9),
        output_dir,
        [MIXED_BINARY],
    )
    assert [
        row.reference_date for row in result.report.where("NOT skipped").collect()
    ] == [day(3)]
    assert [
        row.prediction for row in ledger.read(reference_date=[day(3)]).collect()
    ] == [1]


def test_read_footer_reports_only_columns_proven_constant_by_statistics(tmp_path):
    columns = {
        "Same": ["a", "a", "a"],
        "empty": ["", "", ""],
        "day": [day(1)] * 3,
        "differs_by_row_group": ["a", "a", "b"],
        "has_a_null": ["a", None, "a"],
        "long": ["a" * 300] * 3,
        "time": [make_timestamp(1)] * 3,
        "beyond_the_calendar": pa.array([1 << 30] * 3, pa.date32()),
        "unrecorded": ["a", "a", "a"],
    }
    path = f"{tmp_path}/file.parquet"
    pq.write_table(
        pa.table(columns), path, row_group_size=2, write_statistics=list(columns)[:-1]
    )
    expected = {"same": "a", "empty": "", "day": "2024-11-01"}
    assert read_footer(pa.memory_map(path), path)[1:] == (3, expected)


def test_planning_skips_ledger_partitions_of_other_teams(spark, tmp_path):
    write_lake_tables(
        tmp_path,
        make_profile_rows(SUMMER_PROFILE, 1) + make_profile_rows(SUMMER_PROFILE, 2),
    )
    (ledger_path := tmp_path / "published_forecasts.parquet").unlink()
    rows = [
        make_ledger_row(MIXED),
        make_ledger_row(),
        make_ledger_row(MIXED, 2, model_id="theirs"),
    ]
    pq.write_to_dataset(
        make_arrow_table("published_forecasts", rows),
        ledger_path,
        COMMON_PARTITION_COLUMNS,
    )
    # Simulate a corrupt Parquet file.
    next(ledger_path.rglob("model_id=theirs/*")).write_bytes(b"PAR1 and no more")
    missing = steps.missing_runs(spark, str(tmp_path)).collect()
    assert [row.reference_date for row in missing] == [day(2), day(2)]


def test_reads_files_with_mixed_schemas_and_partition_layouts(
    any_access, tmp_path, monkeypatch
):
    partition_columns = ["site_id", "model_id"]
    tables = [
        add(
            tmp_path,
            make_profile_rows(SUMMER_PROFILE, lead=n),
            partition_columns,
            **types,
        )
        for n, types in enumerate(TYPE_VARIANTS)
    ]
    tables += [
        add(tmp_path, make_profile_rows(SUMMER_PROFILE, site_id=s), LAKE_RUN_KEY)
        for s in ("Åsnes", "a/{b} 5%+*")
    ]
    tables.append(
        add(tmp_path / "2024" / "11", make_profile_rows(UNIFORM_PROFILE), ["variable"])
    )
    (tmp_path / "_notes").mkdir()
    (tmp_path / "_notes" / "draft.parquet").write_text(
        "a made-up file that readers pass over"
    )

    df_class = type(any_access.range(0))
    collected = []

    def recording_collect(self, original_collect=df_class.collect):
        collected.append(original_collect(self))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", recording_collect)
    df = stored_archive(any_access, str(tmp_path)).read()
    assert df.dtypes == any_access.createDataFrame([], schemas.ARCHIVE).dtypes
    assert_same_rows(df.toArrow(), pa.concat_tables(tables))
    assert collected and ".parquet" not in str(collected)


def test_read_error_includes_name_of_corrupt_file(any_access, tmp_path):
    add(tmp_path, make_profile_rows(SUMMER_PROFILE), LAKE_RUN_KEY)
    # Simulate a corrupt Parquet file.
    (next(tmp_path.rglob("reference_date=*")) / "torn.parquet").write_bytes(
        b"PAR1 and no more"
    )
    with pytest.raises(PySparkException, match="torn.parquet"):
        stored_archive(any_access, str(tmp_path)).read()
    with pytest.raises(FileNotFoundError):
        stored_archive(any_access, f"{tmp_path}/absent").read()


def test_stream_handles_schema_drift_and_skips_unregistered_lakes(
    spark, tmp_path, visits
):
    archive = archive_folder(tmp_path)
    settings = Settings(output_dir=f"{tmp_path}/out")
    for member, temperatures in enumerate([SUMMER_PROFILE, UNIFORM_PROFILE]):
        rows = make_profile_rows(temperatures, parameter=member) + make_profile_rows(
            SUMMER_PROFILE, site_id="cedar"
        )
        add(archive, rows, ["site_id", "model_id"], **TYPE_VARIANTS[member])
        actual = live.stream_mixing_probability(
            spark, str(tmp_path), settings
        ).collect()
        assert [row.prediction for row in actual] == [member / 2]
    assert "=alder" in visits() and "=cedar" not in visits()


def test_stream_reads_paths_with_special_characters(any_access, tmp_path):
    archive = archive_folder(tmp_path / "sjö 100%")
    lakes = ["Åsnes", "a/{b} 5%+*", "alder"]
    add(
        archive,
        [
            row
            for lake in lakes
            for row in make_profile_rows(SUMMER_PROFILE, site_id=lake)
        ],
        LAKE_RUN_KEY,
    )
    add(archive / "år 😀 %41+", make_profile_rows(SUMMER_PROFILE), [])
    [arrival] = live.stream_run_arrivals(any_access, str(archive.parent)).collect()
    assert arrival.n_rows == 4 * len(SUMMER_PROFILE)


def test_tasks_access_bucket_using_hadoop_configuration(spark, tmp_path):
    # The bucket and host are fake; a Hadoop ViewFS mount table simulates the object store.
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set("fs.viewfs.mounttable.ponds.link./tables", tmp_path.as_uri())
    path = configure_object_store(
        session, "s3://anonymous@ponds/tables?endpoint_override=store.example&region=r"
    )
    expected = {
        "anonymous": True,
        "endpoint_override": "https://store.example",
        "region": "r",
    }
    assert stores.get_bucket_options(HadoopFolder(session, path)) == expected

    table = add(
        tmp_path,
        make_profile_rows(SUMMER_PROFILE),
        LAKE_RUN_KEY,
        parameter=pa.float64(),
    )
    assert isinstance(stores.open_store(session, path), stores.SparkStore)
    assert_same_rows(stored_archive(session, path).read().toArrow(), table)
