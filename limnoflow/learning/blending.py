"""Fit per-lake weights for blending the models' mixing probabilities.

The log loss of a blend is convex in its weights. A model's *gain* is its mean likelihood ratio
against the blend. Multiplying each weight by its gain is one expectation-maximisation (EM) step,
and the log of the maximum gain is an upper bound on the optimality gap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    inline,
    log,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from limnoflow.functions.arrays import array_sum
from limnoflow.functions.numeric import clip
from limnoflow.operators.joins import join_lookup
from limnoflow.sizes import get_max_group_rows, estimate_task_count
from limnoflow.sources.folders import materialize

_CASE_KEY = ["site_id", "reference_date", "datetime"]
_PROBABILITY_RANGE = (0.01, 0.99)


def fit_blend_weights(mixing_scores: DataFrame, tolerance: float = 9e-4) -> DataFrame:
    """Fit per-lake model weights with ``log_loss`` guaranteed within ``tolerance`` of the minimum.

    Each lake's cases are hash-partitioned into blocks that fit in one task; most lakes need only
    one. Blocks are solved independently and their weights averaged. Full passes over the cases
    then check the bound and update the weights until every lake has converged.
    """
    cases = materialize(_build_case_likelihoods(materialize(mixing_scores)))

    def fit_block(block: pa.Table) -> pa.Table:
        likelihoods = block["likelihoods"].combine_chunks().flatten().to_numpy()
        weights = _optimize_weights(
            likelihoods.reshape(block.num_rows, -1), tolerance / 10
        )
        site_ids = pa.repeat(block["site_id"][0], len(weights))
        return pa.table(
            {
                "site_id": site_ids,
                "model_id": block["models"][0].values,
                "weight": weights,
            }
        )

    weights = (
        cases.repartition(estimate_task_count(cases), "site_id", "block")
        .groupBy("site_id", "block")
        .applyInArrow(fit_block, "site_id string, model_id string, weight double")
        .groupBy("site_id", "model_id")
        .agg(avg("weight").alias("weight"))
    )
    while True:
        evaluated = materialize(_evaluate_blend(cases, weights))
        if evaluated.where(log("gain") > tolerance).isEmpty():
            return evaluated.drop("gain")
        weights = evaluated.withColumn("weight", col("weight") * col("gain"))


def _build_case_likelihoods(scores: DataFrame) -> DataFrame:
    """Return each case's likelihood of the observed outcome under each of the lake's ``models``."""
    cases_per_block = get_max_group_rows(scores.sparkSession)
    lakes = scores.groupBy("site_id").agg(
        sort_array(collect_set("model_id")).alias("models"),
        ceil(count_distinct(*_CASE_KEY) / cases_per_block).alias("n_blocks"),
    )
    probability = clip(avg("probability"), *_PROBABILITY_RANGE)
    likelihood = when(F.max("observation") == 1, probability).otherwise(1 - probability)
    cases = (
        scores.groupBy(*_CASE_KEY, "model_id")
        .agg(likelihood.alias("likelihood"))
        .groupBy(*_CASE_KEY)
        .agg(
            map_from_entries(collect_list(struct("model_id", "likelihood"))).alias(
                "given"
            ),
            avg("likelihood").alias("usual"),
        )
    )
    imputed = transform(
        "models", lambda m: coalesce(try_element_at("given", m), "usual")
    )
    return join_lookup(cases, lakes, ["site_id"]).select(
        "site_id",
        pmod(xxhash64(*_CASE_KEY), "n_blocks").alias("block"),
        "models",
        imputed.alias("likelihoods"),
    )


def _optimize_weights(likelihoods: np.ndarray, tolerance: float) -> np.ndarray:
    n_cases, n_models = likelihoods.shape
    weights = np.full(n_models, 1 / n_models)
    while True:
        gains = likelihoods.T @ (1 / (likelihoods @ weights)) / n_cases
        if np.log(gains.max()) <= tolerance:
            return weights
        weights = weights * gains


def _evaluate_blend(cases: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each lake's blended log loss over all its cases, and each model's gain."""
    ordered_weights = sort_array(collect_list(struct("model_id", "weight"))).weight
    blends = materialize(
        weights.groupBy("site_id").agg(ordered_weights.alias("weights"))
    )
    weighted_likelihoods = zip_with(
        "weights", "likelihoods", lambda weight, likelihood: weight * likelihood
    )
    return (
        join_lookup(cases, blends, ["site_id"])
        .withColumn("blend", array_sum(weighted_likelihoods))
        .select(
            "site_id", "blend", inline(arrays_zip("models", "weights", "likelihoods"))
        )
        .groupBy("site_id", col("models").alias("model_id"))
        .agg(
            count("*").alias("n_cases"),
            F.max("weights").alias("weight"),
            avg(-log("blend")).alias("log_loss"),
            avg(col("likelihoods") / col("blend")).alias("gain"),
        )
        .withColumn("log_loss", F.max("log_loss").over(Window.partitionBy("site_id")))
    )
