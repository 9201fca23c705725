"""Test pooled forecasts, energy scores and block resampling against reference calculations."""

import math

import numpy as np
import pytest
from limnoflow.operators.verification import bootstrap_brier
from tests.support import (
    make_ledger_row,
    make_profile_rows,
    collect_records,
    run_reference_sql,
    write_lake_tables,
)

parametrize_datasets = pytest.mark.parametrize(
    "where",
    [("spark", "sample_dir"), ("cramped_spark", "awkward_dir")],
    ids=["sample", "awkward"],
)


def members(values, **overrides):
    return [
        make_ledger_row(parameter=str(n), prediction=v, **overrides)
        for n, v in enumerate(values)
    ]


def normal(mu, sigma, **overrides):
    parameters = {"mu": mu, "sigma": sigma}.items()
    return [
        make_ledger_row(family="normal", parameter=p, prediction=v, **overrides)
        for p, v in parameters
    ]


@pytest.mark.parametrize("lakes_per_block", [1, 7, 100])
def test_blockwise_bootstrap_matches_resampling_all_lakes(spark, lakes_per_block):
    # The first 30 lakes score 1. A fixed sample size per block would underestimate the variance.
    scores_df = spark.range(100).selectExpr(
        "'m' model_id", "id site_id", "double(id < 30) score"
    )
    interval = bootstrap_brier(
        scores_df, resamples=4000, lakes_per_block=lakes_per_block
    ).first()
    binomial_cdf = np.cumsum(
        [math.comb(100, k) * 0.3**k * 0.7 ** (100 - k) for k in range(101)]
    )
    expected = np.searchsorted(binomial_cdf, [0.025, 0.975]) / 100
    assert (interval.low, interval.high) == pytest.approx(expected, abs=0.011)
