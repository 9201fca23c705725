"""Tests for the shuffles in large-table plans after the readings are grouped."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from limnoflow.plans.catalog import get_all_queries
from limnoflow.plans.sql import has_sql
from limnoflow.products import PHYSICAL_METRICS
from limnoflow.schemas import LAKE_ISSUE_KEY, SITE_DAY_KEY
from limnoflow.sizes import MAX_BROADCAST_OPTION, MAX_GROUP_OPTION
from limnoflow.sources.bundles import shuffle_packed
from limnoflow.sources.ledger import open_ledger, read_ledger
from limnoflow.sources.submission_csv import write_submission_files
from tests import support
from tests.test_data_movement import get_executed_plan


def capture_write_plans(monkeypatch, method_name):
    """Patch a DataFrameWriter method and return a list that collects each write's executed plan."""
    plans = []
    original_write = getattr(DataFrameWriter, method_name)

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, method_name, capture_and_write)
    return plans


def has_packed_shuffle(plan):
    return re.search(
        r"Generate inline.*\n(.*Project.*\n)?.*Exchange.*\n.*MapInArrow bundle", plan
    )


def make_edge_case_series():
    values = [1.5, None, math.nan, -math.inf, -0.0]
    return [
        support.make_ledger_row(
            lead=5 - n, prediction=value, site_id=site, parameter=member
        )
        for n, value in enumerate(values)
        for site in ("Åsnes", "", None)
        for member in ("1", None)
    ]


def to_sorted_reprs(df):
    return sorted(map(repr, support.collect_records(df)))


def test_packed_shuffle_uses_few_bounded_batches_and_preserves_rows(cramped_spark):
    rows = make_edge_case_series() + [support.make_ledger_row(datetime=None)] * 700
    df = support.make_df(cramped_spark, "published_forecasts", rows).coalesce(1)
    batch_sizes = []

    def shuffle(packed_df):
        batch_sizes.extend(
            size for (size,) in packed_df.select(F.size("prediction")).collect()
        )
        return packed_df.repartition(3, "site_id")

    assert to_sorted_reprs(
        shuffle_packed(df, ["datetime", "prediction"], shuffle)
    ) == to_sorted_reprs(df)
    assert max(batch_sizes) == 7 and len(batch_sizes) < len(rows) / 5


def test_large_csv_write_uses_packed_shuffle_with_identical_output(
    spark, cramped_spark, tmp_path, monkeypatch
):
    plans = capture_write_plans(monkeypatch, "csv")
    for name, session in {"small": spark, "large": cramped_spark}.items():
        df = support.make_df(session, "published_forecasts", make_edge_case_series())
        write_submission_files(df, PHYSICAL_METRICS, str(tmp_path / name))
    [small_file], [large_file] = (tmp_path / "small").iterdir(), (
        tmp_path / "large"
    ).iterdir()
    assert small_file.read_bytes() == large_file.read_bytes()
    assert not has_packed_shuffle(plans[0]) and has_packed_shuffle(plans[1])


@pytest.fixture
def large(spark, awkward_dir):
    """Return a session in which the model map is the only broadcastable edge-case table."""
    session = spark.newSession()
    session.conf.set(
        MAX_BROADCAST_OPTION, Path(awkward_dir, "model_map.parquet").stat().st_size
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_shuffle_keys(plan):
    """Return the set of hash partitioning columns for each shuffle in the plan."""
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [set(re.findall(r"(\w+)#", key)) for key in keys]


def verify_and_get_shuffle_keys(query_name, session, data_dir):
    """Check a query against its reference SQL, if any, and return its last step's shuffle keys."""
    result_df = get_all_queries()[query_name](session, data_dir)
    shuffle_keys = get_shuffle_keys(get_executed_plan(result_df))
    if has_sql(query_name):
        support.assert_same_rows(
            result_df.toArrow(), support.run_reference_sql(query_name, data_dir)
        )
    return shuffle_keys


def test_members_are_flagged_before_metrics_are_materialized(large, awkward_dir):
    calibrated_df = get_all_queries()["calibrated_profile_ensembles"](
        large, awkward_dir
    )
    [keys] = verify_and_get_shuffle_keys("union_metrics", large, awkward_dir)
    assert (
        get_shuffle_keys(get_executed_plan(calibrated_df)) == [keys]
        and "parameter" not in keys
    )


@pytest.fixture
def large_archive(spark, monkeypatch):
    """Return a session that treats the readings as large but still broadcasts lookup tables."""
    monkeypatch.setattr("limnoflow.operators.readings.is_small", lambda df: False)
    return spark.newSession()


def test_high_resolution_bathymetry_is_not_replicated_for_small_issues(large, tmp_path):
    archive = [
        row
        for day in range(20)
        for row in support.make_profile_rows(support.SUMMER_PROFILE, issued=day)
    ]
    bathymetry_rows = support.make_bathymetry_rows(
        {n / 10: 4000 - n * n for n in range(61)}
    )
    data_dir = support.write_lake_tables(tmp_path, archive, bathymetry=bathymetry_rows)
    large.conf.set(MAX_BROADCAST_OPTION, "-1")
    assert (
        verify_and_get_shuffle_keys("attach_bathymetry", large, data_dir).count(
            set(LAKE_ISSUE_KEY)
        )
        == 1
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write 300 synthetic lakes with small ensembles, except for one 30-member forecast issue."""
    lake_ids = range(300)
    member_keys = [(n, day, 1) for n in lake_ids for day in (1, 2)] + [
        (7, 1, m) for m in range(2, 31)
    ]
    archive = [
        row
        for n, day, member in member_keys
        for model, bias in (("GOTM", 0), ("glm_v1", 1.5))
        for row in support.make_profile_rows(
            {
                z: t + bias + (n + member) / 100 - day
                for z, t in support.SUMMER_PROFILE.items()
            },
            issued=day,
            lead=3 - day,
            site_id=f"lake {n}",
            model_id=model,
            parameter=member,
        )
    ]
    curves = [
        support.make_bathymetry_rows(
            {0: 1000 + n / 7, 3: 400 + n / 3, 6: n / 9}, f"R{n}"
        )
        for n in lake_ids
    ]
    return support.write_lake_tables(
        tmp_path_factory.mktemp("crowded"),
        archive,
        lake_sites=[{"site_id": f"lake {n}", "reservoir": f"R{n}"} for n in lake_ids],
        bathymetry=[point for curve in curves for point in curve],
    )


@pytest.fixture
def crowded(large_archive, crowded_dir):
    """Return a session with limits too low for the 30-member issue and a bathymetry broadcast."""
    bathymetry_path = Path(crowded_dir, "bathymetry.parquet")
    large_archive.conf.set(MAX_GROUP_OPTION, "40")
    large_archive.conf.set(MAX_BROADCAST_OPTION, bathymetry_path.stat().st_size - 1)
    large_archive.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return large_archive


# Shuffle keys for non-skewed lakes: readings, replicated basin shapes, and the replication join.
DEFAULT_LAKE_SHUFFLE_KEYS = [
    set(LAKE_ISSUE_KEY),
    set(LAKE_ISSUE_KEY),
    {"site_id", "_key"},
    {"site_id", "_key"},
]


def test_buoy_readings_join_forecasts_with_one_shuffle_per_side(
    large, awkward_dir, monkeypatch
):
    plans = capture_write_plans(monkeypatch, "parquet")
    verify_and_get_shuffle_keys("temperature_bias_fit", large, awkward_dir)
    [join_plan] = [
        plan for plan in plans if "observation" in plan and "prediction" in plan
    ]
    assert [keys for keys in get_shuffle_keys(join_plan) if "obs_date" in keys] == [
        set(SITE_DAY_KEY)
    ] * 2


def test_large_ledger_write_uses_packed_shuffle(cramped_spark, tmp_path, monkeypatch):
    plans = capture_write_plans(monkeypatch, "parquet")
    path = str(tmp_path / "ledger")
    df = support.make_df(
        cramped_spark, "published_forecasts", make_edge_case_series() * 2
    )
    open_ledger(cramped_spark, path).replace_partitions(df)
    assert any(map(has_packed_shuffle, plans))
    assert to_sorted_reprs(read_ledger(cramped_spark, path)) == to_sorted_reprs(df)
