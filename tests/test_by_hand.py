"""Test query results, quarantined rows and reports against hand-computed synthetic cases."""

import math

import pytest

from limnoflow import Settings
from limnoflow.plans.catalog import get_all_queries
from limnoflow.products import MIXED, MIXED_BINARY, THERMOCLINE
from tests.support import (
    SUMMER_PROFILE,
    UNIFORM_PROFILE,
    make_buoy_rows,
    make_bathymetry_rows,
    day,
    make_ledger_row,
    make_timestamp,
    make_profile_rows,
    write_lake_tables,
)

HEADER = ",".join(MIXED_BINARY.csv_columns)
TIMES = "2024-11-02T00:00:00Z,2024-11-01T00:00:00Z"
LINE = f"{TIMES},{MIXED},alder,0.5,m,lakecast,P1D,NA,prob,bernoulli"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns a column reader for the result or a written table."""

    def run_query(query_name, archive=(), **tables):
        data_dir = write_lake_tables(tmp_path, archive, **tables)
        result_df = get_all_queries()[query_name](
            spark, data_dir, Settings(output_dir=f"{tmp_path}/out")
        )

        def read(columns, output_table=None):
            df = (
                spark.read.parquet(f"{tmp_path}/out/{output_table}")
                if output_table
                else result_df
            )
            return sorted(map(tuple, df.select(*columns.split()).collect()), key=repr)

        return read

    return run_query


def uploads(file_name, *csv_texts):
    return [
        {
            "file_id": file_id,
            "file_name": file_name,
            "received_at": make_timestamp(1, file_id),
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts, start=1)
    ]


def test_heat_content_of_box_shaped_lake(run):
    bathymetry = make_bathymetry_rows({0: 100, 2: 100}) + make_bathymetry_rows(
        {0: 7, 2.05: 7}, "BIR"
    )
    archive = make_profile_rows({1: 10}) + make_profile_rows({0: 20, 2: 4}, parameter=2)
    archive += make_profile_rows({1: 10}, parameter=3, site_id="birch")
    read = run("heat_content", archive, bathymetry=bathymetry)
    expected = [
        (1, 10, 4.186 * 2 * 10),
        (2, 12, 4.186 * 2 * 12),
        (3, 10, 4.186 * 2.05 * 10),
    ]
    assert read("parameter mean_temp heat_mj_m2") == [
        pytest.approx(row) for row in expected
    ]


def test_attach_bathymetry_computes_geometry_of_box_shaped_lake(run):
    read = run(
        "attach_bathymetry",
        make_profile_rows({1: 10}),
        bathymetry=make_bathymetry_rows({0: 100, 2: 100}),
    )
    [actual] = read("surface_m2 max_depth_m volume_m3 centre_depth_m")
    assert actual == pytest.approx((100, 2, 21 * 0.1 * 100, 1))


def test_metalimnion_spans_contiguous_steep_layers_around_max_gradient(run):
    stratified_rows = make_profile_rows({0: 24, 1: 22, 2: 21.9, 3: 16, 4: 12, 5: 11.9})
    read = run(
        "metalimnion_bounds",
        stratified_rows + make_profile_rows(UNIFORM_PROFILE, parameter=2),
    )
    assert read("parameter top_m bottom_m") == [(1, 2, 4)]


def test_turnover_lead_time_starts_at_first_sustained_warning(run):
    probabilities = {1: 0.9, 2: 0.1, 3: 0.5, 4: 0.8}
    published = [
        make_ledger_row(MIXED, n, 5 - n, prediction=p) for n, p in probabilities.items()
    ]
    buoy_rows = make_buoy_rows(
        {("alder", 4): SUMMER_PROFILE, ("alder", 5): UNIFORM_PROFILE}
    )
    read = run(
        "turnover_notice", published_forecasts=published, buoy_readings=buoy_rows
    )
    assert read("obs_date n_issues n_warnings notice_days") == [(day(5), 4, 3, 2)]


def test_invalid_buoy_readings_are_quarantined_without_duplicates(run):
    profile = {0: 9, 1: 9, 2: 9, math.nan: 9, 4: 46}
    valid, flagged, missing_time, *others = make_buoy_rows({("alder", 1): profile})
    rows = [
        valid,
        {**flagged, "flag": 2},
        {**missing_time, "datetime": None},
        *others,
        *others,
    ]
    read = run("observed_daily_temperature", buoy_readings=rows)
    reasons = ["flagged", "no_time", "no_depth", "implausible"]
    assert read("reading_id reason", "rejected_readings") == list(
        enumerate(reasons, start=1)
    )


def test_observed_metrics_are_written_as_targets(run):
    read = run(
        "observed_metrics", buoy_readings=make_buoy_rows({("alder", 2): SUMMER_PROFILE})
    )
    [actual] = read("stability thermocline_m mixed", "targets")
    assert actual == pytest.approx((32.885151, 2.549729, 0))


def test_scores_are_partitioned_by_variable_and_model(run):
    members = [
        make_ledger_row(THERMOCLINE, parameter=str(n), prediction=n) for n in (1, 3)
    ]
    published = [*members, make_ledger_row(MIXED, prediction=0.25)]
    buoy_rows = make_buoy_rows({("alder", 2): SUMMER_PROFILE})
    read = run(
        "forecast_scores", published_forecasts=published, buoy_readings=buoy_rows
    )
    for variable, expected in {THERMOCLINE: 1 - 0.5, MIXED: 0.25**2}.items():
        [(actual,)] = read("score", f"scores/variable={variable}/model_id=ourGOTM")
        assert actual == pytest.approx(expected)


def test_saved_bias_correction_is_mean_error_for_two_training_pairs(run):
    buoy_rows = make_buoy_rows({("alder", 2): {0: 21, 5: 13}})
    read = run(
        "temperature_bias_fit",
        make_profile_rows({0: 20, 5: 10}),
        buoy_readings=buoy_rows,
    )
    assert read("site_id n_train intercept slope", "corrections") == [
        ("alder", 2, 2, 1)
    ]


def test_saved_imputation_step_is_difference_between_deepest_temperatures(run):
    read = run("impute_bottom_temperature", make_profile_rows({0: 20, 2: 16, 5: 10}))
    assert read("site_id n_train step coupling", "gaps") == [("alder", 1, -6, 1)]


def test_saved_interval_margins_are_zero_when_ensemble_matches_observation(run):
    members = [make_ledger_row(parameter=str(n), prediction=n) for n in (-1, 0, 1)]
    buoy_rows = make_buoy_rows({("alder", 2): UNIFORM_PROFILE})
    read = run(
        "stability_intervals", published_forecasts=members, buoy_readings=buoy_rows
    )
    levels = [("ourGOTM", "alder"), ("ourGOTM", None), (None, None)]
    expected = [(*level, 1, 0, 0) for level in levels]
    assert read("model_id site_id n_train lower upper", "margins") == expected


def test_saved_baseline_has_zero_coefficients_for_conflicting_labels(run):
    profiles = {
        ("a", -3): SUMMER_PROFILE,
        ("a", 0): UNIFORM_PROFILE,
        ("b", -3): SUMMER_PROFILE,
        ("b", 0): SUMMER_PROFILE,
    }
    read = run("mixing_baseline_model", buoy_readings=make_buoy_rows(profiles))
    assert read("n_train intercept slope", "baseline") == [
        pytest.approx((2, 0, 0), abs=1e-9)
    ]
