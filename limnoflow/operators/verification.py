"""Score forecasts against buoy observations. Lower scores are better."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_and,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    inline,
    last,
    least,
    lit,
    percentile,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zip_with,
)

from limnoflow.functions.dates import utc_date
from limnoflow.functions.numeric import normal_crps
from limnoflow.operators.observations import value_at_day_offset
from limnoflow.operators.ranking import with_ranks
from limnoflow.operators.readings import aligned_time
from limnoflow.products import MIXED, PROBABILITY, STABILITY, THERMOCLINE
from limnoflow.schemas import (
    CELL_KEY,
    ENSEMBLE_KEY,
    FORECAST_KEY,
    ISSUE_KEY,
    SITE_DAY_KEY,
)
from limnoflow.settings import Blocks
from limnoflow.sizes import is_small
from limnoflow.sources.folders import materialize

_N_BINS = 10
_BIN_EDGE_TOLERANCE = 1e-9


def compute_ensemble_means(profiles: DataFrame) -> DataFrame:
    """Compute temperature ``mean``, ``variance`` and member count per issue, time and depth."""
    readings = arrays_zip(
        col("depths").alias("depth_m"), col("temperatures").alias("value")
    )
    return (
        profiles.select(*ISSUE_KEY, "variable", "datetime", inline(readings))
        .groupBy(*CELL_KEY)
        .agg(
            avg("value").alias("mean"),
            var_samp("value").alias("variance"),
            count("*").alias("n_members"),
        )
    )


def temperature_pairs(
    forecasts: DataFrame, observations: DataFrame, max_gap: float = 0.25
) -> DataFrame:
    """Join each forecast row to that day's ``observed`` temperature at the nearest sensor.

    Ties go to the shallower sensor. Rows with no sensor within ``max_gap`` metres are dropped.
    """
    sensors = zip_with(
        "depths",
        "temperatures",
        lambda depth, value: struct(
            F.abs(depth - col("depth_m")).alias("gap"),
            depth.alias("sensor_depth"),
            value.alias("observed"),
        ),
    )
    nearest_sensor = F.slice(
        sort_array(F.filter(sensors, lambda sensor: sensor.gap <= max_gap)), 1, 1
    )
    return (
        forecasts.withColumn("obs_date", utc_date(aligned_time()))
        .join(
            observations.select(*SITE_DAY_KEY, "depths", "temperatures"), SITE_DAY_KEY
        )
        .select(*forecasts.columns, "obs_date", _lead_days(), inline(nearest_sensor))
        .drop("gap", "sensor_depth")
    )


def compute_temperature_errors(pairs: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by model, lake and lead time."""
    error = col("mean") - col("observed")
    return pairs.groupBy("model_id", "site_id", "lead_days").agg(
        count("*").alias("n_pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def targets(observations: DataFrame) -> DataFrame:
    """Unpivot observed metrics to long format under the forecast variable names, dropping nulls."""
    column_by_variable = {
        STABILITY: "stability",
        THERMOCLINE: "thermocline_m",
        MIXED: "mixed",
    }
    value_columns = [
        col(column).cast("double").alias(name)
        for name, column in column_by_variable.items()
    ]
    long_df = observations.unpivot(
        SITE_DAY_KEY, value_columns, "variable", "observation"
    )
    return long_df.where(col("observation").isNotNull())


def with_observation(current: DataFrame, truth: DataFrame) -> DataFrame:
    """Inner join non-null published predictions to the ``observation`` for their target day."""
    return (
        current.where(col("prediction").isNotNull())
        .withColumn("obs_date", utc_date(col("datetime")))
        .join(truth, [*SITE_DAY_KEY, "variable"])
    )


def scores(current: DataFrame, truth: DataFrame, *, small_ensembles: bool) -> DataFrame:
    """Compute one ``score`` per forecast: CRPS for ensemble and normal, Brier for Bernoulli.

    The mean pairwise distance between ensemble members is derived from ranks to avoid a self-join.
    """
    prediction = col("prediction")
    family = col("family")
    observation = col("observation")
    error = prediction - observation
    n_members = col("group_size")
    spread_term = (2 * col("rank") - n_members + 1) / n_members * error

    def pivot_parameter(name: str) -> Column:
        return F.max(when(col("parameter") == name, prediction)).alias(name)

    ranked_df = with_ranks(
        with_observation(current, truth),
        FORECAST_KEY,
        ["prediction", "parameter"],
        small_groups=small_ensembles,
    )
    forecasts = ranked_df.groupBy(*FORECAST_KEY, "obs_date").agg(
        F.max(observation).alias("observation"),
        avg(prediction).alias("ensemble_mean"),
        avg(F.abs(error) - spread_term).alias("ensemble_crps"),
        *map(pivot_parameter, ("mu", "sigma", PROBABILITY)),
    )
    mu, probability = col("mu"), col(PROBABILITY)
    is_probability = (family == "bernoulli") & (col("variable") == MIXED)
    mean = (
        when(family == "ensemble", col("ensemble_mean"))
        .when((family == "normal") & (col("sigma") > 0), mu)
        .when(is_probability, probability)
    )
    score = (
        when(family == "ensemble", col("ensemble_crps"))
        .when(family == "normal", normal_crps(mu, col("sigma"), observation))
        .otherwise(_brier_score(probability, observation))
    )
    return forecasts.where(mean.isNotNull()).select(
        *FORECAST_KEY,
        _lead_days(),
        observation,
        mean.alias("mean"),
        score.alias("score"),
    )


def mixing_scores(probabilities: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the Brier ``score`` of each mixing probability whose target day was observed."""
    outcomes = observations.select(
        *SITE_DAY_KEY, col("mixed").cast("double").alias("observation")
    )
    return (
        probabilities.withColumn("obs_date", utc_date(col("datetime")))
        .join(outcomes, SITE_DAY_KEY)
        .select(
            *ENSEMBLE_KEY,
            _lead_days(),
            "probability",
            "observation",
            _brier_score(col("probability"), col("observation")).alias("score"),
        )
    )


def compute_skill_by_lead(scores_df: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute forecast skill by lead time against a persistence baseline.

    The baseline is the last observation before the issue date. Forecasts are aggregated by issue
    date and lead time, then unioned with the observations, so the as-of lookup is a single
    forward-fill window per lake and variable instead of a range join.
    """
    series_key = ["site_id", "variable"]
    forecasts = scores_df.groupBy(
        *series_key, col("reference_date").alias("day"), "model_id", "lead_days"
    ).agg(
        count("*").alias("n"),
        F.max("observation").alias("observation"),
        F.sum(col("mean") - col("observation")).alias("errors"),
        F.sum("score").alias("scores"),
    )
    prior_observations = truth.select(
        *series_key,
        date_add("obs_date", 1).alias("day"),
        col("observation").alias("known"),
    )
    as_of_window = Window.partitionBy(*series_key).orderBy(
        "day", col("known").asc_nulls_last()
    )
    n = F.sum("n")
    baseline_score = F.sum(col("n") * F.abs(col("baseline") - col("observation"))) / n
    return (
        forecasts.unionByName(prior_observations, allowMissingColumns=True)
        .withColumn("baseline", last("known", ignorenulls=True).over(as_of_window))
        .dropna(subset=["n", "baseline"])
        .groupBy("variable", "model_id", "lead_days")
        .agg(
            n.alias("n_forecasts"),
            (F.sum("errors") / n).alias("bias"),
            (F.sum("scores") / n).alias("mean_score"),
            baseline_score.alias("baseline_score"),
        )
        .withColumn("skill", 1.0 - try_divide("mean_score", "baseline_score"))
    )


def build_leaderboard(scores_df: DataFrame) -> DataFrame:
    """Rank models by score relative to the cross-model mean, on targets with two or more models."""
    target_key = ["variable", "site_id", "reference_date", "datetime"]
    target_window = Window.partitionBy(*target_key)
    rank_window = Window.partitionBy("variable").orderBy(
        F.round("relative_score", 4).asc_nulls_last(), "model_id"
    )
    return (
        scores_df.groupBy(*target_key, "model_id")
        .agg(avg("score").alias("score"))
        .withColumns(
            {
                "field": avg("score").over(target_window),
                "n_models": count("*").over(target_window),
            }
        )
        .where(col("n_models") >= 2)
        .groupBy("variable", "model_id")
        .agg(
            count("*").alias("n_targets"),
            avg("score").alias("mean_score"),
            try_divide(F.sum("score"), F.sum("field")).alias("relative_score"),
        )
        .withColumn("position", row_number().over(rank_window))
    )


def compute_reliability(scores_df: DataFrame) -> DataFrame:
    """Compute observed mixing frequency per model in ten equal-width forecast probability bins."""
    bin_index = least(
        floor(_N_BINS * col("probability") + _BIN_EDGE_TOLERANCE), lit(_N_BINS - 1)
    )
    return scores_df.groupBy("model_id", bin_index.cast("int").alias("bin")).agg(
        count("*").alias("n_forecasts"),
        avg("probability").alias("mean_probability"),
        avg("observation").alias("observed_share"),
        avg("score").alias("brier"),
    )


def is_stability_ensemble() -> Column:
    """Return a predicate matching ledger rows that are members of a stability ensemble."""
    return (col("variable") == STABILITY) & (col("family") == "ensemble")


def compute_rank_histogram(current: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute the rank histogram of observed stability, using ten bins for any ensemble size."""
    prediction = col("prediction")
    observation = col("observation")
    doubled_rank = (
        2 * count_if(prediction < observation) + count_if(prediction == observation) + 1
    )
    bin_counts = array(
        *[count_if(col("bin") == bin_index) for bin_index in range(_N_BINS)]
    )
    return (
        with_observation(current.where(is_stability_ensemble()), truth)
        .groupBy(*ENSEMBLE_KEY)
        .agg(floor(_N_BINS // 2 * doubled_rank / (count("*") + 1)).alias("bin"))
        .groupBy("model_id")
        .agg(bin_counts.alias("counts"), count("*").alias("total"))
        .select("model_id", "total", posexplode("counts").alias("bin", "n_forecasts"))
        .withColumn("share", col("n_forecasts") / col("total"))
        .drop("total")
    )


def check_time_alignment(
    probabilities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute each model's Brier score against both the target day and the previous day."""
    same_day = col("mixed")
    day_before = col("mixed_before")
    prediction = col("prediction")
    outcomes = observations.select(
        *SITE_DAY_KEY, same_day, value_at_day_offset(same_day, -1).alias("mixed_before")
    )
    return (
        probabilities.dropna(subset="prediction")
        .withColumn("obs_date", utc_date(col("datetime")))
        .join(outcomes.dropna(), SITE_DAY_KEY)
        .groupBy("model_id")
        .agg(
            count("*").alias("n_forecasts"),
            count_if(same_day != day_before).alias("n_changes"),
            avg(_brier_score(prediction, same_day)).alias("brier_same_day"),
            avg(_brier_score(prediction, day_before)).alias("brier_day_before"),
        )
    )


def turnover_notice(
    probabilities: DataFrame, observations: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compute how many days ahead each model consistently predicted each observed turnover.

    A turnover is a mixed day that follows a stratified one. An earlier issue date counts as a
    warning if any of its probabilities for that day reaches ``threshold``. ``notice_days`` is
    measured from the start of the final run of consecutive warnings, and is 0 if the latest issue
    gave no warning.
    """
    mixed = col("mixed")
    issue_date = col("reference_date")
    warned = col("warned")
    group_key = [*SITE_DAY_KEY, "model_id"]
    turnovers = observations.withColumn(
        "turned", mixed > value_at_day_offset(mixed, -1)
    ).where("turned")
    notice_days = when(col("upheld"), datediff("obs_date", issue_date)).otherwise(0)
    latest_first_window = Window.partitionBy(*group_key).orderBy(issue_date.desc())
    return (
        probabilities.withColumn("obs_date", utc_date(col("datetime")))
        .where(issue_date < col("obs_date"))
        .groupBy(*group_key, issue_date)
        .agg((F.max("probability") >= threshold).alias("warned"))
        .join(turnovers, SITE_DAY_KEY, "left_semi")
        .withColumn("upheld", bool_and(warned).over(latest_first_window))
        .groupBy(*group_key)
        .agg(
            count("*").alias("n_issues"),
            count_if(warned).alias("n_warnings"),
            F.max(notice_days).alias("notice_days"),
        )
    )


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two scored versions of the same forecasts; ``skill`` above 0 favours ``after``."""
    paired_df = before.select(*FORECAST_KEY, col("score").alias("before")).join(
        after, FORECAST_KEY
    )
    return paired_df.groupBy("variable", "model_id").agg(
        count("*").alias("n_forecasts"),
        avg("before").alias("score_before"),
        avg("score").alias("score_after"),
        (1.0 - try_divide(avg("score"), avg("before"))).alias("skill"),
    )


def bootstrap_brier(
    scores_df: DataFrame,
    resamples: int = 2000,
    seed: int = 0,
    lakes_per_block: int = Blocks.lakes,
) -> DataFrame:
    """Estimate a 95% confidence interval for each model's Brier score by bootstrapping lakes.

    Scores are summed per lake, and the lakes are partitioned into blocks. Each resample's draws are
    randomly allocated across the blocks. Each block is then sampled independently and emits only a
    forecast count and score total per resample. This is statistically equivalent to sampling from
    all lakes at once, regardless of block size.
    """
    lake_totals = materialize(
        scores_df.groupBy("model_id", "site_id").agg(
            count("*").alias("n"), F.sum("score").alias("total")
        )
    )

    def resample_block(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("rank")
        values = np.array([sorted_block["n"], sorted_block["total"]])
        block_id, n_lakes = (block[name][0].as_py() for name in ("block", "group_size"))
        draw_counts = _sample_block_draw_counts(
            block_id, lakes_per_block, n_lakes, resamples, seed
        )
        rng = np.random.default_rng([seed, block_id])
        samples = (rng.integers(len(block), size=n_draws) for n_draws in draw_counts)
        n, total = np.transpose(
            [values.take(indices, axis=1).sum(axis=1) for indices in samples]
        )
        model_ids = pa.repeat(block["model_id"][0], resamples)
        return pa.table(
            {
                "model_id": model_ids,
                "resample": range(resamples),
                "n": n,
                "total": total,
            }
        )

    brier = F.sum("total") / F.sum("n")
    bounds = percentile("brier", [0.025, 0.975])
    intervals = (
        with_ranks(
            lake_totals, ["model_id"], ["site_id"], small_groups=is_small(lake_totals)
        )
        .withColumn("block", floor(col("rank") / lakes_per_block))
        .groupBy("model_id", "block")
        .applyInArrow(
            resample_block, "model_id string, resample long, n double, total double"
        )
        .groupBy("model_id", "resample")
        .agg(brier.alias("brier"))
        .groupBy("model_id")
        .agg(bounds[0].alias("low"), bounds[1].alias("high"))
    )
    return (
        lake_totals.groupBy("model_id")
        .agg(
            F.sum("n").alias("n_forecasts"),
            count("*").alias("n_sites"),
            brier.alias("brier"),
        )
        .join(intervals, "model_id")
    )


def _sample_block_draw_counts(
    block_id: int, lakes_per_block: int, n_lakes: int, resamples: int, seed: int
) -> np.ndarray:
    """Sample how many of each resample's ``n_lakes`` draws fall in the given block.

    The block range is bisected repeatedly, splitting the draws binomially between the halves. Each
    split is seeded deterministically, so all tasks compute the same result without coordination.
    """
    start = 0
    end = -(-n_lakes // lakes_per_block)
    draw_counts = np.full(resamples, n_lakes)
    while end - start > 1:
        mid = (start + end) // 2
        lakes_in_range = min(end * lakes_per_block, n_lakes) - start * lakes_per_block
        rng = np.random.default_rng([seed, start, end])
        left_counts = rng.binomial(
            draw_counts, (mid - start) * lakes_per_block / lakes_in_range
        )
        if block_id < mid:
            end, draw_counts = mid, left_counts
        else:
            start = mid
            draw_counts = draw_counts - left_counts
    return draw_counts


def _lead_days() -> Column:
    return datediff("obs_date", "reference_date").alias("lead_days")


def _brier_score(probability: Column, outcome: Column) -> Column:
    return (probability - outcome) * (probability - outcome)
