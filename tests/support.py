"""Test helpers for building small input tables and comparing results."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from limnoflow.plans.sql import build_standalone_sql
from limnoflow.products import MIXED, STABILITY
from limnoflow.schemas import TABLES

MODELS = [
    {"model_id": "GOTM", "submission_model_id": "ourGOTM"},
    {"model_id": "glm_v1", "submission_model_id": "glm_v1"},
]
SITES = [
    {"site_id": "alder", "reservoir": "ALD"},
    {"site_id": "birch", "reservoir": "BIR"},
]
SUMMER_PROFILE = {0: 25.0, 1: 24.5, 2: 23.0, 3: 16.0, 4: 12.0, 5: 11.0, 6: 10.5}
UNIFORM_PROFILE = dict.fromkeys(SUMMER_PROFILE, 10.0)


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-11-01."""
    return date(2024, 10, 31) + timedelta(days=day_number)


def make_timestamp(day_number, hours=0.0):
    """Return the UTC timestamp `hours` after midnight on the given day number."""
    return datetime(2024, 10, 31, tzinfo=UTC) + timedelta(days=day_number, hours=hours)


def make_profile_rows(temperatures, issued=1, lead=1, **overrides):
    """Build the archive rows for one profile from a depth-to-temperature mapping."""
    defaults = {
        "site_id": "alder",
        "model_id": "GOTM",
        "reference_date": day(issued),
        "reference_datetime": make_timestamp(issued),
        "datetime": make_timestamp(issued + lead),
        "parameter": 1,
        "variable": "temperature",
        "forecast": 1,
        "pub_datetime": make_timestamp(issued, 6),
    }
    return [
        {**defaults, "depth": z, "prediction": t, **overrides}
        for z, t in temperatures.items()
    ]


def make_bathymetry_rows(areas, reservoir="ALD"):
    """Build bathymetry rows from a depth-to-area mapping."""
    return [
        {"reservoir": reservoir, "depth_m": z, "sa_m2": area}
        for z, area in areas.items()
    ]


def make_ledger_row(variable=STABILITY, issued=1, lead=1, **overrides):
    """Build one published forecast row."""
    family, parameter = (
        ("bernoulli", "prob") if variable == MIXED else ("ensemble", "1")
    )
    return {
        "project_id": "lakecast",
        "duration": "P1D",
        "variable": variable,
        "model_id": "ourGOTM",
        "reference_date": day(issued),
        "site_id": "alder",
        "reference_datetime": make_timestamp(issued),
        "datetime": make_timestamp(issued + lead),
        "family": family,
        "parameter": parameter,
        "prediction": 0.5,
        "pub_datetime": make_timestamp(issued, 12),
        **overrides,
    }


def make_buoy_rows(profiles):
    """Build unflagged buoy readings from `{(site_id, day_number): {depth: temperature}}`."""
    readings = [
        (site, n, z, t)
        for (site, n), profile in profiles.items()
        for z, t in profile.items()
    ]
    return [
        {
            "reading_id": reading_id,
            "site_id": site,
            "datetime": make_timestamp(day_number, 2),
            "depth_m": depth,
            "observation": temperature,
            "flag": 0,
            "received_at": make_timestamp(day_number, 3),
        }
        for reading_id, (site, day_number, depth, temperature) in enumerate(readings)
    ]


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def cast_columns(table, **column_types):
    """Cast the given columns to simulate a table written by other software."""
    return table.cast(
        pa.schema([(f.name, column_types.get(f.name, f.type)) for f in table.schema])
    )


def snapshot_files(directory):
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def corrupt_parquet_data(path):
    """Corrupt a Parquet file's data but keep its footer intact, so that only a scan fails."""
    content = Path(path).read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    Path(path).write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )


def make_df(spark, table_name, rows):
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(data_dir, **tables):
    """Write all input tables to a data directory; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_lake_tables(data_dir, archive, **tables):
    """Write a data directory with default lookup tables for two lakes and two models."""
    bathymetry = make_bathymetry_rows({0: 1000, 3: 400, 6: 0}) + make_bathymetry_rows(
        {0: 500, 8: 300}, "BIR"
    )
    defaults = {"lake_sites": SITES, "model_map": MODELS, "bathymetry": bathymetry}
    return write_tables(data_dir, forecast_archive=archive, **{**defaults, **tables})


def collect_records(df, *sort_columns):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return (df.orderBy(*sort_columns) if sort_columns else df).toArrow().to_pylist()


def run_reference_sql(query_name, data_dir):
    """Run the named reference SQL query against a data directory using DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        return pa.table(connection.sql(build_standalone_sql(query_name)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables are equal, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_fields = [field for field in schema if field.name not in float_columns]
    sort_columns = [
        field.name for field in exact_fields if not pa.types.is_list(field.type)
    ] + float_columns
    actual, expected = (
        table.cast(schema).sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for field in exact_fields:
        if not actual[field.name].equals(expected[field.name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    actual_row[field.name] == expected_row[field.name]
                ), f"{actual_row} is not {expected_row}"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], tolerance, tolerance, err_msg=name
        )


def reference_density(temperature):
    """Compute freshwater density for the brute-force reference implementations."""
    t = np.asarray(temperature, dtype=float)
    return 1000 * (1 - (t + 288.9414) * (t - 3.9863) ** 2 / (508929.2 * (t + 68.12963)))
