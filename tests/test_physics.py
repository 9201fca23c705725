"""Tests for density, stability and thermocline against known values and numerical integration."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from limnoflow import Physics
from limnoflow.functions.numeric import normal_crps
from limnoflow.functions.physics import water_density
from limnoflow.operators import standard, stratification
from limnoflow.operators.basins import Basins
from limnoflow.plans.catalog import get_all_queries
from limnoflow.plans.dataset import Dataset
from limnoflow.products import MIXED, STABILITY, THERMOCLINE
from tests.support import (
    SUMMER_PROFILE,
    assert_same_rows,
    make_bathymetry_rows,
    reference_density,
    make_df,
    make_profile_rows,
    collect_records,
    run_reference_sql,
    write_lake_tables,
)

TWO_STEP_PROFILE = dict(enumerate([28, 27.5, 22, 21.5, 17, 16.5, 16.4]))

# Each case holds temperatures by depth, then the expected stability, thermocline and mixed flag.
REFERENCE_CASES = {
    "uniform": (dict(enumerate([10] * 7)), 0, None, 1),
    "summer": (SUMMER_PROFILE, 32.885151, 2.549729, 0),
    "two steps": (TWO_STEP_PROFILE, 33.031716, 3.491560, 0),
    "weak gradient": ({z: 10.6 - z / 10 for z in range(7)}, 0.490704, None, 1),
    "under ice": (dict(enumerate([0, 2, 3, 3.5, 3.8, 3.9, 4])), 1.263970, 0.5, 0),
    "denser on top": (dict(enumerate([10, 11, 12, 14, 15, 17, 20])), -9.439154, 0.5, 0),
    "null in the middle": ({**SUMMER_PROFILE, 3: None}, 31.036752, 3.168714, 0),
    "NaN at the bottom": ({**SUMMER_PROFILE, 6: math.nan}, 32.846674, 2.549729, None),
    "reading without a depth": ({None: 40, **SUMMER_PROFILE}, 32.885151, 2.549729, 0),
    "upside-down rows": (
        dict(reversed(SUMMER_PROFILE.items())),
        32.885151,
        2.549729,
        0,
    ),
    "partial column": ({1: 20, 4: 10}, 19.672850, None, 0),
    "below the curve": ({0: 20, 4: 12, 8: 8}, 15.807078, 2.0, 0),
    "one depth": ({2: 15}, 0, None, 1),
    "all null": (dict.fromkeys(range(7)), None, None, None),
}


def make_reference_rows():
    return [
        row
        for member, (temperatures, *_) in enumerate(REFERENCE_CASES.values())
        for row in make_profile_rows(temperatures, parameter=member)
    ]


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    dataset = Dataset(
        spark,
        write_lake_tables(tmp_path_factory.mktemp("known"), make_reference_rows()),
    )
    metrics_df = stratification.compute_profile_metrics(
        dataset.profiles, dataset.forecaster.basins
    )
    flags_df = dataset.mixed_flags.select("parameter", "mixed")
    return dict(
        zip(
            REFERENCE_CASES,
            collect_records(metrics_df.join(flags_df, "parameter"), "parameter"),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", REFERENCE_CASES)
def test_profile_metrics_match_reference_values(known, case):
    actual = [known[case][name] for name in ("stability", "thermocline_m", "mixed")]
    assert actual == pytest.approx(REFERENCE_CASES[case][1:], abs=1e-6)


@pytest.mark.parametrize("extra", [[], ["model_id", "variable", "pub_datetime"]])
def test_standard_format_metrics_need_no_site_or_model_lookup(spark, extra):
    key_cols = ["site_id", "reference_datetime", "parameter", "datetime"]
    archive_df = make_df(spark, "forecast_archive", make_reference_rows() * 2)
    depth_as_string = col("depth").cast("string").alias("depth_m")
    forecast_df = archive_df.select(*extra, *key_cols, depth_as_string, "prediction")
    bathymetry_rows = [("alder", 0, 1000), ("alder", 3, 400), ("alder", 6, 0)]
    bathymetry_df = spark.createDataFrame(
        bathymetry_rows, "site_id string, depths int, areas int"
    )
    results = {
        STABILITY: standard.schmidt_stability(forecast_df, bathymetry_df),
        THERMOCLINE: standard.thermocline_depth(forecast_df),
        MIXED: standard.mixed_binary(forecast_df),
    }
    for index, (variable, result_df) in enumerate(results.items(), start=1):
        rows, expected = collect_records(result_df, "parameter"), [
            case[index] for case in REFERENCE_CASES.values()
        ]
        assert result_df.columns == [*extra[:1], *key_cols, "variable", "prediction"]
        assert {row["variable"] for row in rows} == {variable}
        assert [row["prediction"] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_water_density(spark):
    expected = {
        0: 999.867579,
        3.9863: 1000,
        20: 998.233636,
        30: 995.678270,
        -68.12963: None,
    }
    actual = (
        spark.range(1).select(*[water_density(lit(float(t))) for t in expected]).first()
    )
    assert list(actual) == pytest.approx(list(expected.values()), abs=1e-6)


@pytest.mark.parametrize(
    "physics", [Physics(seasonal=False), Physics(min_gradient=1.0)]
)
def test_thermocline_uses_steepest_gradient_when_no_deeper_peak_qualifies(
    spark, tmp_path, physics
):
    profiles_df = Dataset(
        spark, write_lake_tables(tmp_path, make_profile_rows(TWO_STEP_PROFILE))
    ).profiles
    actual = stratification.with_thermocline(profiles_df, physics).first()
    assert actual.thermocline_m == pytest.approx(1.494340, abs=1e-6)


def integrate_by_slice(depths, temperatures, curve_depths, areas, step):
    if depths[-1] > curve_depths[-1]:
        curve_depths = np.append(curve_depths, depths[-1])
        areas = np.append(areas, 0)
    grid = step * np.arange(math.floor(curve_depths[-1] / step + 1e-9) + 1)
    area = np.interp(grid, curve_depths, areas)
    rho = np.interp(grid, depths, reference_density(temperatures))
    stability = (
        9.81
        * step
        / areas[0]
        * np.sum((rho - 1000) * (grid - np.average(grid, weights=area)) * area)
    )
    return stability, grid, area, np.interp(grid, depths, temperatures)


@pytest.mark.parametrize("step", [0.1, 0.37])
def test_closed_form_matches_numerical_integration(spark, step):
    rng = np.random.default_rng(3)

    def sample_depths(max_depth):
        depths = np.round(
            rng.uniform(0, max_depth, rng.integers(1, 25)), rng.integers(0, 4)
        )
        # Include near-duplicate depths that differ only by float32 rounding error.
        return np.unique(np.append(depths, depths[:2].astype(np.float32)))

    lakes = {}
    for lake_index in range(300):
        max_depth = rng.choice([0.05, 3, 20, 150])
        curve_depths, depths = np.union1d(
            [0.0], sample_depths(max_depth)
        ), sample_depths(max_depth * 1.2)
        areas = rng.uniform(0.1, 1, len(curve_depths)) * 10 ** rng.uniform(1, 9)
        areas[1:] *= rng.random(len(curve_depths) - 1) > 0.2
        lakes[str(lake_index)] = (
            depths,
            rng.uniform(0, 30, len(depths)),
            curve_depths,
            areas,
        )

    physics = Physics(grid_step=step)
    bathymetry_rows = [
        p
        for name, lake in lakes.items()
        for p in make_bathymetry_rows(dict(zip(*lake[2:])), name)
    ]
    sites_df = make_df(
        spark, "lake_sites", [{"site_id": name, "reservoir": name} for name in lakes]
    )
    basins = Basins.of(make_df(spark, "bathymetry", bathymetry_rows), sites_df, physics)
    profiles_df = spark.createDataFrame(
        [(name, lake[0].tolist(), lake[1].tolist()) for name, lake in lakes.items()],
        "site_id string, depths array<double>, temperatures array<double>",
    )

    stabilities = collect_records(
        stratification.compute_stability(profiles_df, basins, ["site_id"])
    )
    assert len(stabilities) == len(lakes)
    for row in stabilities:
        expected_stability = integrate_by_slice(*lakes[row["site_id"]], step)[0]
        assert row["stability"] == pytest.approx(expected_stability, rel=1e-8, abs=1e-9)

    layers = collect_records(
        stratification.compute_layer_temperatures(
            profiles_df, basins, physics, ["site_id"]
        )
    )
    assert len(layers) > 200
    for row in layers:
        _, grid, area, temperature = integrate_by_slice(*lakes[row["site_id"]], step)
        upper_mask = grid <= row["thermocline_m"] + 1e-9
        expected = [
            (
                np.average(temperature, weights=area * mask)
                if area[mask].sum() >= 1e-6
                else np.nan
            )
            for mask in (upper_mask, ~upper_mask)
        ]
        actual = np.array([row["upper_temp"], row["lower_temp"]], dtype=float)
        np.testing.assert_allclose(actual, expected, rtol=1e-8)
        assert row["upper_share"] == pytest.approx(
            area[upper_mask].sum() / area.sum(), abs=1e-12
        )


def test_normal_crps_matches_erf_formula(spark):
    z_scores = [float(z) for z in np.linspace(-12, 12, 241)] + [1e200]
    df = spark.createDataFrame([(3 + 2 * z,) for z in z_scores], "y double")
    actual = [
        row[0] for row in df.select(normal_crps(lit(3.0), lit(2.0), df.y)).collect()
    ]
    densities = [math.exp(-z * z / 2) / math.sqrt(2 * math.pi) for z in z_scores]
    expected = [
        2 * (z * math.erf(z / math.sqrt(2)) + 2 * density - 1 / math.sqrt(math.pi))
        for z, density in zip(z_scores, densities, strict=True)
    ]
    assert actual == pytest.approx(expected, rel=1e-13)


def test_grid_step_must_be_positive():
    with pytest.raises(ValueError, match="grid_step"):
        Physics(grid_step=0)
