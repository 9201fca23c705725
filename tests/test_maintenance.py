"""Tests for ledger sync and archive compaction: rewritten files and failure recovery."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from limnoflow import cli
from limnoflow.jobs.sync import sync
from limnoflow.operators.ledger import compare_partitions
from limnoflow.operators.readings import Scope
from limnoflow.schemas import LEDGER_PARTITION_COLUMNS
from limnoflow.sources import stores
from limnoflow.sources.archive import stored_archive
from limnoflow.sources.ledger import COMMON_PARTITION_COLUMNS, open_ledger, read_ledger
from tests.support import (
    MODELS,
    SITES,
    SUMMER_PROFILE,
    make_arrow_table,
    assert_same_rows,
    snapshot_files,
    make_df,
    make_ledger_row,
    make_profile_rows,
    cast_columns,
)

LAKE_MODEL_KEY = ["site_id", "model_id"]


def store(path, table_name, rows, partition_cols, **column_types):
    pq.write_to_dataset(
        cast_columns(make_arrow_table(table_name, rows), **column_types),
        path,
        partition_cols,
    )


def snapshot_parquet_files(directory):
    return {path: path.read_bytes() for path in Path(directory).rglob("*.parquet")}


def inject_move_failure(patch, store_class, failing_batch):
    """Make move batch ``failing_batch`` (1-based) raise InterruptedError after moving one file."""
    original_move, calls = store_class.move, []

    def move_with_failure(self, moves):
        calls.append(failing_batch)
        original_move(self, moves.limit(1) if len(calls) == failing_batch else moves)
        if len(calls) == failing_batch:
            raise InterruptedError

    patch.setattr(store_class, "move", move_with_failure)


def lakes(spark):
    return Scope(
        make_df(spark, "lake_sites", SITES), make_df(spark, "model_map", MODELS)
    )


def test_partitions_are_compared_as_multisets(spark):
    one, two, nan, null = (
        {"prediction": value} for value in (1.0, 2.0, math.nan, None)
    )
    cases = [
        ([one, two, nan, null], [null, nan, two, one], "kept"),
        ([one, one, two], [one, two, two], "replaced"),
        ([one, one], [one], "replaced"),
        ([nan], [null], "replaced"),
        ([{"depth_m": 1.0, **null}], [{"depth_m": None, **one}], "replaced"),
        ([{"site_id": None}], [{"site_id": ""}], "replaced"),
        ([one], [], "added"),
        ([], [one], "kept"),
    ]
    source_rows, target_rows = (
        [
            make_ledger_row(issued=n, **row)
            for n, case in enumerate(cases)
            for row in case[side]
        ]
        for side in (0, 1)
    )
    comparison_df = compare_partitions(
        *(make_df(spark, "published_forecasts", r) for r in (source_rows, target_rows))
    )
    actual = [
        (row.action, row.n_before)
        for row in comparison_df.orderBy("reference_date").collect()
    ]
    assert actual == [(action, len(old_rows)) for _, old_rows, action in cases]


def test_sync_rewrites_only_files_of_replaced_runs(spark, tmp_path, monkeypatch):
    source = tmp_path / "source"
    target = tmp_path / "ledger"
    layouts = {"flat": COMMON_PARTITION_COLUMNS, "dated": LEDGER_PARTITION_COLUMNS}
    for model, partition_cols in layouts.items():
        for days in ([1], [2, 3]):
            rows = [make_ledger_row(issued=issued, model_id=model) for issued in days]
            store(
                target,
                "published_forecasts",
                rows,
                partition_cols,
                reference_date=pa.string(),
            )
    values = [(2, 0.5), (3, -7.0), (3, -7.0), (4, math.nan)]
    source_rows = [
        make_ledger_row(issued=n, model_id=m, prediction=p)
        for m in layouts
        for n, p in values
    ]
    store(
        source,
        "published_forecasts",
        source_rows,
        [*COMMON_PARTITION_COLUMNS, "site_id"],
    )
    source_before = snapshot_files(source)
    target_before = snapshot_parquet_files(target)

    actual = sync(
        open_ledger(spark, str(source)), open_ledger(spark, str(target))
    ).collect()
    expected = [*[("kept", 1, 1, 0.5)] * 2, ("replaced", 1, 2, 14), ("added", 0, 1, 0)]
    assert [row[5:] for row in sorted(actual)] == expected * 2
    target_only_rows = [make_ledger_row(model_id=model) for model in layouts]
    target_table = read_ledger(spark, str(target)).toArrow()
    assert_same_rows(
        target_table,
        make_arrow_table("published_forecasts", source_rows + target_only_rows),
    )
    assert (
        len(target_before.items() & snapshot_parquet_files(target).items())
        == len(target_before) - 2
    )
    assert not [
        *target.rglob("model_id=flat/*/"),
        *target.rglob("model_id=dated/*.parquet"),
    ]
    assert snapshot_files(source) == source_before

    target_after = snapshot_files(target)
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    cli.main(
        [
            "sync",
            *(f"--{name}={tmp_path}/{name}" for name in ("source", "ledger", "output")),
        ]
    )
    report = pq.read_table(next(tmp_path.glob("output/sync-*/partitions")))
    assert (
        report["action"].to_pylist() == ["kept"] * 8
        and snapshot_files(target) == target_after
    )


@pytest.mark.parametrize("batch", [1, 2], ids=["while adding", "while retiring"])
def test_interrupted_sync_completes_on_retry(spark, tmp_path, monkeypatch, batch):
    old_rows, new_rows = (
        [make_ledger_row(issued=n, prediction=p) for n in (1, 2)] for p in (1.0, 2.0)
    )
    unaffected_rows = [make_ledger_row(issued=n) for n in (8, 9)]
    store(
        tmp_path / "source", "published_forecasts", new_rows, LEDGER_PARTITION_COLUMNS
    )
    for file_rows in zip(old_rows, unaffected_rows):
        store(
            tmp_path / "target",
            "published_forecasts",
            file_rows,
            COMMON_PARTITION_COLUMNS,
        )
    source, target = (
        open_ledger(spark, f"{tmp_path}/{name}") for name in ("source", "target")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_move_failure(patch, stores.DirectStore, batch)
        sync(source, target)
    with pytest.raises(RuntimeError, match="half changed"):
        sync(target, source)
    actual = sorted(sync(source, target).collect())
    assert [(row.n_after, row.abs_total) for row in actual] == [
        (1, 2),
        (1, 2),
        (1, 0.5),
        (1, 0.5),
    ]


def test_sync_fails_before_writing_on_corrupt_model_partition(spark, tmp_path):
    store(
        tmp_path / "source",
        "published_forecasts",
        [make_ledger_row()],
        COMMON_PARTITION_COLUMNS,
    )
    store(
        tmp_path / "target",
        "published_forecasts",
        [make_ledger_row(model_id="x")],
        COMMON_PARTITION_COLUMNS,
    )
    # Simulate a corrupt Parquet file.
    next(tmp_path.rglob("model_id=x/*")).write_bytes(b"not parquet")
    files_before = snapshot_files(tmp_path)
    with pytest.raises(PySparkException, match="model_id=x"):
        sync(
            *(open_ledger(spark, f"{tmp_path}/{name}") for name in ("source", "target"))
        )
    assert snapshot_files(tmp_path) == files_before
