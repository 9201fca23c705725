"""Tests for the business rules of the mixing probability and physical metrics products."""

import csv

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from limnoflow import Physics, Settings
from limnoflow.operators.readings import Scope
from limnoflow.operators.submissions import Forecaster
from limnoflow.plans import metrics, publishing
from limnoflow.plans.dataset import Dataset
from limnoflow.products import MIXED_BINARY, PHYSICAL_METRICS, STABILITY, THERMOCLINE
from tests.support import (
    SUMMER_PROFILE,
    UNIFORM_PROFILE,
    assert_same_rows,
    make_bathymetry_rows,
    make_timestamp,
    make_profile_rows,
    collect_records,
    write_lake_tables,
)


def compute_probabilities(spark, directory, archive, settings=Settings()):
    df = Dataset(
        spark, write_lake_tables(directory, archive), settings
    ).mixing_probability
    return {row["datetime"]: row["prediction"] for row in collect_records(df)}


def make_ensemble_rows(*profiles, **overrides):
    return [
        row
        for member, profile in enumerate(profiles)
        for row in make_profile_rows(profile, parameter=member, **overrides)
    ]


def test_probability_is_mixed_member_fraction_or_null_if_any_flag_is_null(
    spark, tmp_path
):
    archive = [
        *make_ensemble_rows(
            UNIFORM_PROFILE, UNIFORM_PROFILE, UNIFORM_PROFILE, SUMMER_PROFILE, lead=1
        ),
        *make_ensemble_rows(
            UNIFORM_PROFILE, SUMMER_PROFILE, {**UNIFORM_PROFILE, 6: None}, lead=2
        ),
    ]
    assert compute_probabilities(spark, tmp_path, archive) == {
        make_timestamp(2): 0.75,
        make_timestamp(3): None,
    }


def test_top_and_bottom_depths_are_computed_over_whole_forecast(spark, tmp_path):
    archive = [
        *make_profile_rows(UNIFORM_PROFILE, lead=1),
        *make_profile_rows({0: 10, 5: 10}, lead=2),
        *make_profile_rows({1: 10, 5: 10}, lead=3),
    ]
    assert compute_probabilities(spark, tmp_path, archive) == {
        make_timestamp(2): 1,
        make_timestamp(3): None,
    }


def test_density_cutoff_is_exclusive(spark, tmp_path):
    settings = Settings(physics=Physics(density_cutoff=0))
    assert compute_probabilities(
        spark, tmp_path, make_profile_rows(UNIFORM_PROFILE), settings
    ) == {make_timestamp(2): 0}


def test_later_versions_update_or_retract_readings(spark, tmp_path):
    archive = [
        *[
            row
            for lead in (1, 2, 3)
            for row in make_profile_rows({0: 20, 6: 10}, lead=lead)
        ],
        *make_profile_rows({0: 10}, lead=1, pub_datetime=make_timestamp(5)),
        *make_profile_rows({0: None}, lead=2, pub_datetime=make_timestamp(5)),
        *make_profile_rows({0: None, 6: 20}, lead=3),
    ]
    assert compute_probabilities(spark, tmp_path, archive) == {
        make_timestamp(2): 1,
        make_timestamp(3): None,
        make_timestamp(4): 1,
    }


def test_only_glm_daily_means_shift_back_24_hours_across_dst_transition(
    spark, tmp_path
):
    archive = [
        row
        for model in ("GOTM", "glm_v1")
        for member, variable in enumerate(["temperature", "Temp_C_mean"])
        for row in make_profile_rows(
            SUMMER_PROFILE, lead=3, model_id=model, variable=variable, parameter=member
        )
    ]
    dataset = Dataset(spark, write_lake_tables(tmp_path, archive))
    rows = collect_records(dataset.physical_metrics)
    assert {
        (row["model_id"], row["source_variable"]): row["datetime"] for row in rows
    } == {
        ("ourGOTM", "temperature"): make_timestamp(4),
        ("ourGOTM", "Temp_C_mean"): make_timestamp(4),
        ("glm_v1", "temperature"): make_timestamp(4),
        ("glm_v1", "Temp_C_mean"): make_timestamp(3),
    }
    assert {row["datetime"] for row in collect_records(dataset.mixing_probability)} == {
        make_timestamp(4)
    }


def test_both_variables_yield_two_profiles_and_a_reported_null_flag(spark, tmp_path):
    data_dir = write_lake_tables(
        tmp_path,
        make_profile_rows(SUMMER_PROFILE)
        + make_profile_rows(SUMMER_PROFILE, variable="Temp_C_mean"),
    )
    flags_df = metrics.mixed_binary(
        spark, data_dir, Settings(output_dir=f"{tmp_path}/out")
    )
    assert [row.mixed for row in flags_df.collect()] == [None]
    assert spark.read.parquet(f"{tmp_path}/out/times_with_both_variables").count() == 1
    assert metrics.thermocline_depth(spark, data_dir).count() == 2


def test_writes_standard_csv_format_and_reports_sites_without_curve(spark, tmp_path):
    archive = (
        make_profile_rows(UNIFORM_PROFILE, lead=2)
        + make_profile_rows(UNIFORM_PROFILE)
        + make_profile_rows(UNIFORM_PROFILE, site_id="birch")
    )
    data_dir = write_lake_tables(
        tmp_path,
        archive,
        bathymetry=make_bathymetry_rows({0: 9, 6: 1})
        + make_bathymetry_rows({0: 0}, "BIR"),
    )
    settings = Settings(output_dir=f"{tmp_path}/out")
    publishing.physical_metrics_forecast(spark, data_dir, settings)
    publishing.mixing_probability_forecast(spark, data_dir, settings)

    def read_lines(product):
        path = (
            tmp_path / "out" / "submissions" / f"{product.name}-2024-11-01-ourGOTM.csv"
        )
        return path.read_text().splitlines()

    assert read_lines(MIXED_BINARY)[:2] == [
        "datetime,reference_datetime,variable,site_id,prediction,model_id,project_id,duration,"
        "depth_m,parameter,family",
        "2024-11-02T00:00:00Z,2024-11-01T00:00:00Z,Mixed_binary_mean,alder,1.0,ourGOTM,lakecast,"
        "P1D,NA,prob,bernoulli",
    ]
    rows = list(csv.DictReader(read_lines(PHYSICAL_METRICS)))
    assert [
        (r["variable"], r["site_id"], r["datetime"][:10], r["prediction"]) for r in rows
    ] == [
        (STABILITY, "alder", "2024-11-02", "0.0"),
        (STABILITY, "alder", "2024-11-03", "0.0"),
        (STABILITY, "birch", "2024-11-02", "NA"),
        (THERMOCLINE, "alder", "2024-11-02", "NA"),
        (THERMOCLINE, "alder", "2024-11-03", "NA"),
        (THERMOCLINE, "birch", "2024-11-02", "NA"),
    ]
    assert {row["parameter"] for row in rows} == {"1"}
    report_df = spark.read.parquet(f"{tmp_path}/out/sites_without_curve")
    assert collect_records(report_df) == [{"site_id": "birch", "reservoir": "BIR"}]


def test_products_are_invariant_to_row_order_duplicates_other_lakes_and_area_scale(
    spark, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    single_site_forecaster = Forecaster(
        Scope(dataset.sites.where("site_id = 'alder'"), dataset.model_map),
        dataset.bathymetry.withColumn("sa_m2", col("sa_m2") * 1e6),
    )
    shuffled_df = single_site_forecaster.eligible(
        dataset.archive.union(dataset.archive).repartition(7)
    )
    for compute_product in (Forecaster.physical_metrics, Forecaster.mixing_probability):
        all_sites_table = compute_product(
            dataset.forecaster, dataset.eligible
        ).toArrow()
        expected = all_sites_table.filter(pc.field("site_id") == "alder")
        assert_same_rows(
            compute_product(single_site_forecaster, shuffled_df).toArrow(), expected
        )


def test_stability_requires_bathymetry(spark, tmp_path):
    dataset = Dataset(
        spark, write_lake_tables(tmp_path, make_profile_rows(SUMMER_PROFILE))
    )
    with pytest.raises(ValueError, match="bathymetry"):
        Forecaster(dataset.scope).physical_metrics(dataset.eligible)
