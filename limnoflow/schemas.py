"""Table schemas and the key columns for each grain of forecast data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Archive keys, from coarsest to finest grain. A run is one model's output for one day, an issue is
# its forecast for one lake and issue time, a member is one trajectory of that ensemble, a profile
# is the member's water column at one time, and a reading is the profile's value at one depth.
RUN_KEY = ["model_id", "reference_date"]
ISSUE_KEY = [*RUN_KEY, "site_id", "reference_datetime"]
MEMBER_KEY = [*ISSUE_KEY, "parameter"]
PROFILE_KEY = [*MEMBER_KEY, "variable", "datetime"]
READING_KEY = [*PROFILE_KEY, "depth_m"]

# Grouping keys across all members of an issue: per time, and per variable, time and depth.
ENSEMBLE_KEY = [*ISSUE_KEY, "datetime"]
CELL_KEY = [*ISSUE_KEY, "variable", "datetime", "depth_m"]

# Grouping key across all models for one lake and issue time.
LAKE_ISSUE_KEY = ["site_id", "reference_datetime"]

# Ledger keys. A partition is one directory, a slice is one lake within a partition, and a forecast
# is one distribution, with one value per ensemble member or distribution parameter.
LEDGER_PARTITION_COLUMNS = [
    "project_id",
    "duration",
    "variable",
    "model_id",
    "reference_date",
]
LEDGER_SLICE_KEY = [*LEDGER_PARTITION_COLUMNS, "site_id"]
FORECAST_KEY = ["variable", *ENSEMBLE_KEY, "family"]
FORECAST_VALUE_KEY = [*FORECAST_KEY, "parameter"]

# One observation day at one lake.
SITE_DAY_KEY = ["site_id", "obs_date"]

# The two variable names that the lake models use for water temperature in the archive.
DAILY_MEAN_TEMPERATURE = "Temp_C_mean"
TEMPERATURE_VARIABLES = ["temperature", DAILY_MEAN_TEMPERATURE]

_DDL_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def _parse_schema(ddl: str, base: StructType = StructType()) -> StructType:
    """Append ``ddl`` columns to ``base``. Unlike ``StructType.fromDDL``, this needs no session."""
    pairs = (column.split() for column in ddl.split(","))
    return StructType(
        [
            *base,
            *[StructField(name, _DDL_TYPES[type_name]) for name, type_name in pairs],
        ]
    )


ARCHIVE = _parse_schema("""
    site_id string, model_id string, reference_date date, reference_datetime timestamp,
    datetime timestamp, parameter int, variable string, forecast int, depth double,
    prediction double, pub_datetime timestamp""")
PUBLISHED = _parse_schema("""
    project_id string, duration string, variable string, model_id string, reference_date date,
    site_id string, reference_datetime timestamp, datetime timestamp, depth_m double,
    family string, parameter string, prediction double, pub_datetime timestamp""")
SUBMISSION = _parse_schema("""
    project_id string, model_id string, site_id string, reference_datetime timestamp,
    datetime timestamp, duration string, depth_m double, family string, parameter string,
    variable string, prediction double""")
BATHYMETRY = _parse_schema(
    """
    reservoir string, depth_m double, sa_m2 double, volume_layer_l double, volume_below_l double"""
)
SITES = _parse_schema(
    """
    site_id string, reservoir string, site_name string, latitude double, longitude double"""
)
MODEL_MAP = _parse_schema("model_id string, submission_model_id string")
BUOY = _parse_schema("""
    reading_id bigint, site_id string, datetime timestamp, depth_m double, observation double,
    flag int, received_at timestamp""")
UPLOADS = _parse_schema(
    "file_id bigint, file_name string, received_at timestamp, csv_text string"
)

# Input table schemas, keyed by Parquet file or directory name.
TABLES = {
    "forecast_archive": ARCHIVE,
    "published_forecasts": PUBLISHED,
    "bathymetry": BATHYMETRY,
    "lake_sites": SITES,
    "model_map": MODEL_MAP,
    "buoy_readings": BUOY,
    "submission_files": UPLOADS,
    "bathymetry_files": UPLOADS,
}

# Tables maintained by the jobs. The ledger records each row's source upload, if any, as a
# tiebreaker between uploads.
LEDGER = _parse_schema("file_id bigint", PUBLISHED)
REJECTED_FILES = _parse_schema("status string, received_month date", UPLOADS)
LATE_READINGS = _parse_schema("received_month date", BUOY)
VALID_READINGS = _parse_schema(
    """
    reading_id bigint, site_id string, obs_date date, depth_m double, observation double"""
)
DAILY_METRICS = _parse_schema("""
    site_id string, obs_date date, n_readings bigint, n_depths int, stability double,
    thermocline_m double, mixed int""")

_ISSUE_DDL = (
    "model_id string, reference_date date, site_id string, reference_datetime timestamp"
)
READINGS = _parse_schema(f"""
    {_ISSUE_DDL}, parameter int, variable string, datetime timestamp, depth_m double,
    prediction double, pub_datetime timestamp""")
_LEVELS_TYPE = ArrayType(
    _parse_schema("depth_m double, pub_datetime timestamp, prediction double")
)
PROFILES = StructType(
    [*[READINGS[name] for name in PROFILE_KEY], StructField("levels", _LEVELS_TYPE)]
)
METRIC_FORECASTS = _parse_schema(
    f"""
    {_ISSUE_DDL}, parameter string, source_variable string, variable string, datetime timestamp,
    project_id string, duration string, depth_m double, family string, prediction double"""
)
MIXING_FORECASTS = _parse_schema(f"""
    {_ISSUE_DDL}, datetime timestamp, project_id string, duration string, depth_m double,
    family string, parameter string, variable string, prediction double""")
BURSTS = _parse_schema("""
    model_id string, reference_date date, first_at timestamp, last_at timestamp, n_rows bigint,
    n_missing bigint, batch bigint""")
PROBABILITY_VERSIONS = _parse_schema(f"""
    variable string, {_ISSUE_DDL}, datetime timestamp, family string, parameter string,
    prediction double, pub_datetime timestamp, obs_date date""")
ALERTS = _parse_schema(f"""
    {_ISSUE_DDL}, datetime timestamp, kind string, probability double, previous double,
    obs_date date""")
MIXING_SCORES = _parse_schema(f"""
    {_ISSUE_DDL}, datetime timestamp, lead_days int, probability double, observation double,
    score double, obs_date date""")
