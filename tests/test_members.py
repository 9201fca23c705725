"""Tests for per-member metrics, wide tables, single-forecast validation and sampling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit
from limnoflow.functions.text import depth_column_name
from limnoflow.operators import ensembles, members, reshape
from limnoflow.plans.dataset import Dataset
from limnoflow.schemas import ISSUE_KEY, MEMBER_KEY, PROFILE_KEY
from tests.support import (
    SUMMER_PROFILE,
    assert_same_rows,
    make_timestamp,
    make_profile_rows,
    collect_records,
    run_reference_sql,
    write_lake_tables,
)


@pytest.fixture
def two_members(spark, tmp_path):
    archive = [
        *make_profile_rows({10: 5.0, 0.5: 20.0}, lead=2),
        *make_profile_rows({0.5: 21.0, 2: None}, lead=1),
        *make_profile_rows(SUMMER_PROFILE, parameter=2),
    ]
    return Dataset(spark, write_lake_tables(tmp_path, archive))


def test_pandas_metric_receives_sorted_member_rows_and_may_return_empty(two_members):
    def trace_rows(member_pdf):
        labels = [
            f"{row.datetime.day}@{row.depth_m}" for row in member_pdf.itertuples()
        ]
        return pd.DataFrame({"trace": [" ".join(labels)], "n": len(labels)}).query(
            "n < 5"
        )

    result_df = members.apply_per_member(
        two_members.profiles, members.pandas_metric(trace_rows), "n int, trace string"
    )
    assert result_df.columns == [*MEMBER_KEY, "n", "trace"]
    assert [row[-3:] for row in result_df.collect()] == [
        (1, 4, "2@0.5 2@2.0 3@0.5 3@10.0")
    ]


def test_rejects_metric_schema_containing_key_column(two_members):
    with pytest.raises(ValueError, match="parameter"):
        members.apply_per_member(
            two_members.profiles, members.smooth_surface, "parameter int"
        )


def test_pivot_has_one_column_per_depth_and_ascending_times(two_members):
    wide_df = reshape.pivot_profiles(two_members.profiles, [10, 0.5, 2.0])
    assert wide_df.columns == [*PROFILE_KEY, "wtr_0.5", "wtr_2", "wtr_10"]
    assert [list(row.values())[-4:] for row in collect_records(wide_df)] == [
        [make_timestamp(2), 21, None, None],
        [make_timestamp(3), 20, None, 5],
        [make_timestamp(2), None, 23, None],
    ]


def test_depth_column_names_use_shortest_positional_notation(spark):
    rng = np.random.default_rng(0)
    depths = [0.0, 100.0, 0.1 + 0.2, 0.002, 1e-4, -1.25e-7, 1e7, 12345678.9, -3.0]
    depths += (10 ** rng.uniform(-8, 9, 300)).tolist()
    depths += rng.uniform(0, 50, 300).astype(np.float32).tolist()
    df = spark.createDataFrame([(depth,) for depth in depths], "depth double")
    column_names = [row[0] for row in df.select(depth_column_name(df.depth)).collect()]
    assert column_names == [
        f"wtr_{np.format_float_positional(depth, trim='-')}" for depth in depths
    ]


def test_members_are_sampled_uniformly(spark):
    n_issues = 4000
    df = spark.range(n_issues).select(
        *[lit("same").alias(name) for name in ISSUE_KEY if name != "site_id"],
        col("id").cast("string").alias("site_id"),
        explode(lit([1, 2, 3, 4, 5])).alias("parameter"),
    )
    counts_df = (
        ensembles.sample_members(df, small_ensembles=True).groupBy("parameter").count()
    )
    stddev = math.sqrt(n_issues * 0.6 * 0.4)
    assert [abs(n - 0.6 * n_issues) < 4 * stddev for _, n in counts_df.collect()] == [
        True
    ] * 5
