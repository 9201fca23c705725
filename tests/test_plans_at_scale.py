"""Tests for the physical plan properties that jobs rely on for large or skewed tables."""

import re
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    timestamp_add,
    unix_date,
    when,
)

from limnoflow.operators import readings, runs
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.ranking import with_ranks
from limnoflow.plans.dataset import Dataset
from limnoflow.products import MIXED_BINARY
from limnoflow.schemas import PROFILE_KEY
from limnoflow.sizes import MAX_BROADCAST_OPTION, group_fits_in_task
from tests.support import (
    SITES,
    SUMMER_PROFILE,
    assert_same_rows,
    make_bathymetry_rows,
    make_profile_rows,
    run_reference_sql,
    write_lake_tables,
)


def unmerged(spark):
    """Return a new session with the same broadcast limits and AQE partition coalescing disabled."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if "broadcast" in key.lower():
            session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("result", ["physical_metrics", "mixing_probability", "scores"])
def test_products_and_scores_avoid_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, plan, result
):
    plan_text = plan(getattr(Dataset(spark, sample_dir), result))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_filters_are_pushed_down_to_archive_scan(spark, sample_dir, plan):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan(Dataset(spark, sample_dir).eligible))
    )
    assert (
        "EqualTo(forecast,1)" in pushed_filters
        and "In(variable" in pushed_filters
        and "In(model_id" in pushed_filters
    )


def test_pending_run_filter_is_pushed_down_for_unpartitioned_table(
    spark, sample_dir, plan
):
    archive_df = Dataset(spark, sample_dir).archive
    all_runs = (
        archive_df.select("model_id", unix_date("reference_date")).distinct().collect()
    )
    completed_runs = {
        (model, day) for model, day in all_runs if model == "GOTM" and day % 3
    }
    completed_runs |= {("GOTM", day) for day in range(0, 600) if day % 100}
    completed_rows = [
        Row(product=MIXED_BINARY.name, model_id=model, day=day)
        for model, day in completed_runs
    ]
    pending_df = runs.select_pending(archive_df, completed_rows, [MIXED_BINARY])
    [pushed_filters] = re.findall("PushedFilters: .*", plan(pending_df))
    assert (
        "EqualTo(model_id,GOTM)" in pushed_filters
        and "GreaterThan(reference_date," in pushed_filters
    )
    pending_runs = (
        pending_df.select("model_id", unix_date("reference_date")).distinct().collect()
    )
    assert set(pending_runs) == set(all_runs) - completed_runs


def test_stability_and_thermocline_share_one_scan_and_one_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(Dataset(spark, sample_dir).physical_metrics)
    assert len(re.findall(r"Location: .*forecast_archive", plan_text)) == 1
    assert len(re.findall(r"hashpartitioning\(.*model_id", plan_text)) == 1


def test_lookup_is_broadcast_only_within_threshold(
    spark, cramped_spark, sample_dir, plan
):
    assert "BroadcastExchange" in plan(Dataset(spark, sample_dir).physical_metrics)
    assert "BroadcastExchange" not in plan(
        Dataset(cramped_spark, sample_dir).physical_metrics
    )


def test_chained_large_lookups_split_skewed_key_without_replicating_others(
    cramped_spark, plan
):
    session = unmerged(cramped_spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined_df = session.range(40_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 39_990, lit(0))
    )
    for name in ("first", "second"):
        lookup_df = session.range(10).selectExpr("id AS key", f"id AS {name}")
        joined_df = join_lookup(joined_df, lookup_df, ["key"])
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("id")
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    assert sum(row_counts) == 40_000 and max(row_counts) < 40_000 / 3
    final_plan = plan(partition_stats_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") == 2 and "Generate" not in final_plan


def test_each_profile_version_stays_in_one_partition(cramped_spark, sample_dir):
    session = unmerged(cramped_spark)
    dataset = Dataset(session, sample_dir)
    matched_df = join_lookup(dataset.eligible, dataset.sites, ["site_id"], "left_semi")
    tagged_df = matched_df.withColumn("task", spark_partition_id())
    assert tagged_df.select("task").distinct().count() > 1
    partition_counts_df = tagged_df.groupBy(*PROFILE_KEY, "pub_datetime").agg(
        count_distinct("task").alias("n")
    )
    assert partition_counts_df.agg(F.max("n")).first()[0] == 1


def test_semi_join_requires_exact_key_match(spark, cramped_spark):
    site_ids = ["alder", "alder", "Alder", "alder ", "alde", "", "Åsnes", None]
    for session in (spark, cramped_spark):
        df, lookup_df = (
            session.createDataFrame(
                [(site_id,) for site_id in values], "site_id string"
            )
            for values in (site_ids, ["alder", "alder", "Åsnes", "", None])
        )
        matched_rows = join_lookup(df, lookup_df, ["site_id"], "left_semi").collect()
        assert sorted(row.site_id for row in matched_rows) == [
            "",
            "alder",
            "alder",
            "Åsnes",
        ]


def test_lakes_without_forecasts_add_no_archive_shuffle(spark, tmp_path, plan):
    unused_site_ids = [sha256(bytes(n)).hexdigest() for n in range(5000)]
    bathymetry_rows = make_bathymetry_rows({0: 1000, 3: 400, 6: 0})
    data_dir = write_lake_tables(
        tmp_path,
        make_profile_rows(SUMMER_PROFILE)
        + make_profile_rows(SUMMER_PROFILE, site_id="birch")
        + make_profile_rows(SUMMER_PROFILE, site_id="unlisted"),
        lake_sites=SITES
        + [{"site_id": name, "reservoir": name} for name in unused_site_ids],
        bathymetry=bathymetry_rows
        + [
            {**row, "reservoir": name}
            for name in unused_site_ids
            for row in bathymetry_rows
        ],
    )
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_OPTION, "50000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    metrics_df = Dataset(session, data_dir).physical_metrics
    assert plan(metrics_df).count("hashpartitioning") == 1
    assert_same_rows(
        metrics_df.toArrow(), run_reference_sql("physical_metrics_forecast", data_dir)
    )


def test_heavily_revised_readings_are_deduplicated_before_grouping(spark, tmp_path):
    data_dir = write_lake_tables(
        tmp_path,
        make_profile_rows(SUMMER_PROFILE)
        + make_profile_rows(SUMMER_PROFILE, parameter=2) * 2,
    )

    def make_revised_readings(session):
        eligible_df = Dataset(session, data_dir).eligible
        revision_number = col("number")
        revisions_df = (
            eligible_df.where("parameter = 1 AND depth_m < 2")
            .withColumn("number", explode(sequence(lit(1), lit(20_000))))
            .withColumn(
                "prediction", when(revision_number % 7 > 0, revision_number / 1000)
            )
            .withColumn(
                "pub_datetime",
                timestamp_add("SECOND", revision_number % 50, "pub_datetime"),
            )
        )
        return eligible_df.unionByName(revisions_df.drop("number"))

    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(MAX_BROADCAST_OPTION, "-1")
    counts_df = (
        readings.prepare_for_grouping(
            make_revised_readings(no_broadcast_session), PROFILE_KEY
        )
        .groupBy("parameter")
        .count()
    )
    assert dict(counts_df.collect()) == {1: len(SUMMER_PROFILE), 2: len(SUMMER_PROFILE)}
    expected_df = readings.profiles(
        readings.get_latest_versions(make_revised_readings(spark))
    )
    assert_same_rows(
        readings.profiles(make_revised_readings(no_broadcast_session)).toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("read", [Dataset.table, Dataset.stream])
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, sample_dir, monkeypatch, read
):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

    def get_initial_partitions(override=None):
        session = spark.newSession()
        if override:
            session.conf.set(config_key, override)
        for table in ("buoy_readings", "forecast_archive", "model_map"):
            read(Dataset(session, sample_dir), table)
        return session.conf.get(config_key, None)

    assert get_initial_partitions() is None
    monkeypatch.setattr("limnoflow.sizes._STORED_BYTES_PER_PARTITION", 100)
    assert (
        int(get_initial_partitions())
        == Path(sample_dir, "forecast_archive.parquet").stat().st_size // 100
    )
    assert get_initial_partitions(override="3") == "3"


def test_distributed_ranks_match_single_task_ranks(spark, cramped_spark):
    df = spark.range(30_000).select(
        "id",
        least(col("id") % 30, lit(20)).alias("key"),
        (F.hash("id") % 50).alias("value"),
    )
    assert group_fits_in_task(df, "id") and not group_fits_in_task(
        cramped_spark.range(50), "id"
    )
    single_task_df, distributed_df = (
        with_ranks(df, ["key"], ["value", "id"], small_groups=small)
        for small in (True, False)
    )
    assert sorted(single_task_df.collect()) == sorted(distributed_df.collect())
