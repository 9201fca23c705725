"""Test fitted models against reference solutions and check their accuracy on held-out days."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, sin

from limnoflow import Settings
from limnoflow.learning import blending, probability, regimes
from limnoflow.plans import fitting
from limnoflow.products import MIXED, STABILITY, THERMOCLINE
from limnoflow.schemas import PROFILE_KEY
from limnoflow.sizes import MAX_GROUP_OPTION
from tests.support import (
    SUMMER_PROFILE,
    assert_same_rows,
    make_buoy_rows,
    day,
    make_ledger_row,
    make_timestamp,
    make_profile_rows,
    collect_records,
    run_reference_sql,
    write_lake_tables,
    write_tables,
)

CUTOFF = Settings().training_cutoff
LOOKUP_TABLES = ("lake_sites", "model_map")


def arrow_to_pandas(table):
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def sql_to_pandas(query_name, data_dir):
    return arrow_to_pandas(run_reference_sql(query_name, data_dir))


def spark_to_pandas(df):
    return arrow_to_pandas(df.toArrow())


def write_truncated_buoy_data(end_time, data_dir, output_dir):
    shutil.copytree(data_dir, output_dir, ignore=shutil.ignore_patterns("buoy*"))
    output_dir.chmod(0o755)
    readings = pq.read_table(f"{data_dir}/buoy_readings.parquet")
    pq.write_table(
        readings.filter(pc.field("datetime") < end_time),
        output_dir / "buoy_readings.parquet",
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def penalised_gradient(x, y, intercept, slope):
    residual = 1 / (1 + np.exp(-(intercept + slope * x))) - y
    return [residual.sum() + intercept, (residual * x).sum() + slope - 1]


@pytest.mark.parametrize("outcome", ["x > 0", "x < 0", "true"])
def test_logistic_fit_converges_on_separable_data(spark, outcome):
    train_df = spark.range(50_000).withColumns(
        {"model_id": lit("m"), "x": 3 * sin("id")}
    )
    train_df = train_df.withColumn("y", expr(outcome).cast("double"))
    model = probability.fit_logistic(train_df, 1.0, 1e-4).first()
    train_pdf = train_df.toPandas()
    gradient = penalised_gradient(
        train_pdf.x, train_pdf.y, model.intercept, model.slope
    )
    assert gradient == pytest.approx([0, 0], abs=1e-4)


def assert_optimal_blend_weights(weights_pdf, scored_pdf):
    assert set(weights_pdf.site_id) == set(scored_pdf.site_id)
    for site, site_pdf in scored_pdf.groupby("site_id"):
        blend = weights_pdf[weights_pdf.site_id == site].set_index("model_id")
        case_key = ["reference_date", "datetime", "observation"]
        probs = site_pdf.pivot_table("probability", case_key, "model_id").clip(
            0.01, 0.99
        )
        probs = probs.T.fillna(probs.mean(axis=1)).T
        is_positive = (
            probs.index.get_level_values("observation").to_numpy()[:, None] == 1
        )
        likelihoods = np.where(is_positive, probs, 1 - probs)
        mixture = likelihoods @ blend.weight[probs.columns]
        assert len(blend) == probs.shape[1] and set(blend.n_cases) == {len(probs)}
        assert blend.weight.min() >= 0 and blend.weight.sum() == pytest.approx(
            1, abs=1e-9
        )
        assert blend.log_loss.unique() == pytest.approx(
            [-np.log(mixture).mean()], abs=1e-9
        )
        random_weights = np.random.default_rng(0).dirichlet([0.3] * len(blend), 5000)
        assert (
            blend.log_loss.max()
            <= -np.log(likelihoods @ random_weights.T).mean(axis=0).max() + 1e-3
        )
        assert (likelihoods / mixture[:, None]).mean(axis=0).max() <= 1 + 1e-3


def test_blend_weights_are_optimal_when_lake_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_OPTION, "60")
    rng = np.random.default_rng(0)
    true_probs = rng.random(1500)
    outcomes = (rng.random(len(true_probs)) < true_probs).astype(float)
    cases_pdf = pd.DataFrame(
        {"site_id": "hot", "datetime": range(len(true_probs)), "observation": outcomes}
    )
    scored_pdf = pd.concat(
        cases_pdf.assign(
            reference_date=1, model_id=name, probability=rng.normal(true_probs, noise)
        )
        for name, noise in (("sharp", 0.15), ("fair", 0.25), ("wild", 0.6))
    )
    assert_optimal_blend_weights(
        spark_to_pandas(
            blending.fit_blend_weights(session.createDataFrame(scored_pdf))
        ),
        scored_pdf,
    )


def test_regime_clustering_converges(spark, data_dir, tmp_path):
    result_pdf = spark_to_pandas(
        fitting.profile_regimes(spark, data_dir, Settings(output_dir=str(tmp_path)))
    )
    profiles_pdf = sql_to_pandas("order_by_time", data_dir)
    profiles_pdf = profiles_pdf[profiles_pdf.depths.map(len) >= 2]
    assert len(result_pdf) == len(profiles_pdf)
    result_pdf = result_pdf.merge(profiles_pdf, on=PROFILE_KEY)
    profile_arrays = zip(result_pdf.depths, result_pdf.temperatures, strict=True)
    points = np.array(
        [np.interp(np.linspace(z[0], z[-1], 5), z, t) for z, t in profile_arrays]
    )
    centroids = np.array(
        [points[result_pdf.regime == regime].mean(axis=0) for regime in range(1, 7)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.all(np.diff(centroids[:, 0]) > 0)
    assert np.allclose(
        result_pdf.distance,
        distances[np.arange(len(result_pdf)), result_pdf.regime - 1],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result_pdf.regime) >= 0.99
    saved_centroids = collect_records(
        spark.read.parquet(f"{tmp_path}/centres"), "regime"
    )
    assert np.allclose([row["centre"] for row in saved_centroids], centroids)


def test_outlier_member_is_assigned_its_own_regime(spark, tmp_path):
    surface_temps = [*range(4, 30, 3), 1e308]
    archive = [
        row
        for n, t in enumerate(surface_temps)
        for row in make_profile_rows({0: t, 5: 4}, parameter=n)
    ]
    rows = collect_records(
        fitting.profile_regimes(spark, write_lake_tables(tmp_path, archive)),
        "parameter",
    )
    assert {row["regime"] for row in rows[:-1]} == {1, 2, 3, 4, 5} and rows[-1][
        "regime"
    ] == 6


def test_centroid_distances_are_accurate_for_extreme_values(spark, tmp_path):
    surface_temps = [4.0, 6.0, 1e200, 1.1e200, -1e308, 1e308, 1e250, -1e250]
    archive = [
        r
        for n, t in enumerate(surface_temps)
        for r in make_profile_rows({0: t, 4: -t}, parameter=n)
    ]
    rows = collect_records(
        fitting.profile_regimes(spark, write_lake_tables(tmp_path, archive)),
        "parameter",
    )
    assert [row["regime"] for row in rows] == [3, 3, 4, 4, 1, 6, 5, 2]
    centroid_offsets = np.array([1, 1, 0.05e200, 0.05e200, 0, 0, 0, 0])
    assert [row["distance"] for row in rows] == pytest.approx(
        centroid_offsets * 2.5**0.5
    )


@pytest.mark.parametrize("n_distinct", [1, 4, 6, 9])
def test_regimes_are_non_empty_and_independent_of_partitioning(spark, n_distinct):
    points = [[10.1, 10.1 + i / 1000, 10.1, 10.1, 10.1] for i in range(n_distinct)]
    points_df = spark.createDataFrame(pa.table({"point": points + points[:1] * 500}))
    model = regimes.fit_regimes(points_df)
    assert len(np.unique(model.centres, axis=0)) == min(n_distinct, 6)
    assert np.array_equal(
        model.centres, regimes.fit_regimes(points_df.repartition(3)).centres
    )


def test_baseline_beats_climatology_and_persistence_without_leakage(
    spark, sample_dir, tmp_path
):
    result_pdf = spark_to_pandas(fitting.mixing_baseline_model(spark, sample_dir))
    observed_pdf = sql_to_pandas("observed_days", sample_dir)
    labels_pdf = observed_pdf.assign(
        obs_date=observed_pdf.obs_date - pd.Timedelta(days=3), label=observed_pdf.mixed
    )
    labels_pdf = labels_pdf[["site_id", "obs_date", "label"]].merge(
        observed_pdf[["site_id", "obs_date"]]
    )
    climatology = labels_pdf[labels_pdf.obs_date < day(1)].label.mean()
    holdout_pdf = result_pdf.merge(labels_pdf)
    brier = ((holdout_pdf.probability - holdout_pdf.label) ** 2).mean()
    assert len(result_pdf) == (observed_pdf.obs_date >= CUTOFF).sum()
    assert brier <= 0.75 * ((climatology - holdout_pdf.label) ** 2).mean()
    assert brier <= ((holdout_pdf.mixed_now - holdout_pdf.label) ** 2).mean()

    truncated_dir = write_truncated_buoy_data(
        make_timestamp(6), sample_dir, tmp_path / "shorter"
    )
    truncated_pdf = spark_to_pandas(fitting.mixing_baseline_model(spark, truncated_dir))
    truncated_pdf = truncated_pdf.merge(result_pdf, on=["site_id", "obs_date"])
    assert len(truncated_pdf) and np.allclose(
        truncated_pdf.probability_x, truncated_pdf.probability_y, atol=1e-12
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    members = [
        make_ledger_row(issued=5, parameter=str(n), prediction=n) for n in (1, 2, 6)
    ]
    buoy_rows = make_buoy_rows({("alder", 5): {0: 9.0}})
    data_dir = write_tables(
        tmp_path, published_forecasts=members, buoy_readings=buoy_rows
    )
    assert fitting.stability_intervals(spark, data_dir).first()[-3:] == (3, 1, 6)
    assert fitting.mixing_baseline_model(spark, data_dir).first().probability == 0.5


def test_bottom_temperature_imputation_beats_copying_the_value_above(spark, sample_dir):
    result_pdf = spark_to_pandas(fitting.impute_bottom_temperature(spark, sample_dir))
    mae = result_pdf[["estimate", "above"]].sub(result_pdf.actual, axis=0).abs().mean()
    assert mae.estimate <= 0.6 * mae.above


def test_imputation_does_not_leak_target_value(spark, tmp_path):
    def impute(bottom_temp):
        other_member_rows = [
            row
            for issued in (1, 5)
            for member in (2, 3, 4)
            for row in make_profile_rows(
                {0: 20 + member / 3, 5: 10 + member / 7}, issued, parameter=member
            )
        ]
        archive = other_member_rows + make_profile_rows(
            {0: 20.3, 5: bottom_temp}, issued=5
        )
        data_dir = write_lake_tables(tmp_path / str(bottom_temp), archive)
        imputed_df = fitting.impute_bottom_temperature(spark, data_dir)
        return imputed_df.where("parameter = 1").first().estimate

    assert impute(10.123456789) == impute(1e300) == impute(None)


def test_calibration_skill_reflects_removal_of_systematic_bias(spark, tmp_path):
    observed_profiles = {
        ("alder", n): {z: t - n / 10 for z, t in SUMMER_PROFILE.items()}
        for n in range(-4, 8)
    }
    archive = [
        row
        for (_, day_number), profile in observed_profiles.items()
        for row in make_profile_rows(
            {z: 1.2 * t + 1 for z, t in profile.items()}, issued=day_number - 1
        )
        * 2
    ]
    archive += make_profile_rows(dict.fromkeys(SUMMER_PROFILE), issued=5, parameter=2)
    data_dir = write_lake_tables(
        tmp_path, archive, buoy_readings=make_buoy_rows(observed_profiles)
    )
    skill_pdf = spark_to_pandas(fitting.calibration_skill(spark, data_dir)).set_index(
        "variable"
    )

    raw_pdf = sql_to_pandas("physical_metrics_forecast", data_dir).dropna(
        subset="prediction"
    )
    raw_pdf = raw_pdf[
        (raw_pdf.reference_date >= CUTOFF) & (raw_pdf.variable == STABILITY)
    ]
    raw_pdf = raw_pdf.assign(obs_date=raw_pdf.datetime.dt.date).merge(
        sql_to_pandas("observed_targets", data_dir)
    )
    mae = (raw_pdf.prediction - raw_pdf.observation).abs().mean()
    # The all-null member invalidates the mixing probability for its issue date.
    assert skill_pdf.n_forecasts.to_dict() == {STABILITY: 3, THERMOCLINE: 3, MIXED: 2}
    assert skill_pdf.score_before[STABILITY] == pytest.approx(mae) and mae > 5
    assert skill_pdf.skill[STABILITY] == pytest.approx(1)
