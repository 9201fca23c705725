"""Validate uploaded submissions and select the latest upload for each ledger slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from limnoflow.functions.dates import utc_date
from limnoflow.functions.numeric import all_not_null
from limnoflow.operators.ledger import is_mixing_probability
from limnoflow.products import MIXED_BINARY, PHYSICAL_METRICS, PRODUCTS
from limnoflow.schemas import LEDGER_SLICE_KEY, SUBMISSION
from limnoflow.settings import Project

ACCEPTED = "accepted"

_PRODUCT_NAMES = "|".join(product.name for product in PRODUCTS)
_FILE_NAME_PATTERN = rf"(?s)\A({_PRODUCT_NAMES})-\d{{4}}-\d\d-\d\d-.+\.csv\z"


def validate_files(
    files_df: DataFrame, parsed_df: DataFrame, project: Project = Project()
) -> DataFrame:
    """Return one ``status`` per file: the first validation rule it violates, or ``ACCEPTED``."""
    label_columns = [name for name in SUBMISSION.names if name != "prediction"]
    prediction_stats = parsed_df.groupBy(
        "file_id", "file_name", "malformed", *label_columns
    ).agg(
        count("*").alias("n_rows"),
        count("prediction").alias("n_values"),
        F.min("prediction").alias("lowest"),
        F.max("prediction").alias("highest"),
    )
    violations = _violation_conditions(project)
    first_violation = coalesce(
        *[when(bool_or(condition), name) for name, condition in violations.items()]
    )
    file_results = prediction_stats.groupBy("file_id").agg(
        F.sum("n_rows").alias("n_rows"), first_violation.alias("fault")
    )
    status = (
        when(~col("file_name").rlike(_FILE_NAME_PATTERN), "bad_name")
        .when(col("n_rows").isNull(), "no_rows")
        .otherwise(coalesce("fault", lit(ACCEPTED)))
    )
    return files_df.join(file_results, "file_id", "left").select(
        "file_id",
        "file_name",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        status.alias("status"),
    )


def get_rejected_files(files_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return the full record of each rejected file along with its ``status``."""
    rejected_df = status_df.where(col("status") != ACCEPTED).select("file_id", "status")
    return files_df.join(rejected_df, "file_id")


def get_accepted_rows(parsed_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Convert rows from accepted files to ledger rows, with ``received_at`` as publication time."""
    accepted_ids = status_df.where(col("status") == ACCEPTED).select("file_id")
    return parsed_df.join(accepted_ids, "file_id", "left_semi").select(
        *SUBMISSION.names,
        utc_date(col("reference_datetime")).alias("reference_date"),
        col("received_at").alias("pub_datetime"),
        "file_id",
    )


def select_latest_uploads(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ledger slices to upsert, each with the ``file_id`` of its latest upload.

    Incoming and existing versions are compared by publication time, with ties going to the highest
    file ID. This makes merges idempotent and independent of upload order.
    """
    version = struct("pub_datetime", "file_id")
    is_new = col("is_new")
    return (
        incoming_df.withColumn("is_new", lit(True))
        .unionByName(existing_df.withColumn("is_new", lit(False)))
        .select(*LEDGER_SLICE_KEY, "pub_datetime", "file_id", is_new)
        .distinct()
        .groupBy(*LEDGER_SLICE_KEY)
        .agg(
            F.max(version).alias("winner"),
            F.max(when(~is_new, version)).alias("incumbent"),
        )
        .where(~col("winner").eqNullSafe(col("incumbent")))
        .select(*LEDGER_SLICE_KEY, "winner.file_id")
    )


def _violation_conditions(project: Project) -> dict[str, Column]:
    """Return violation predicates in precedence order, for rows grouped by file and labels."""
    file_name = col("file_name")
    min_prediction = col("lowest")
    max_prediction = col("highest")
    required_columns = [
        c for c in SUBMISSION.names if c not in ("prediction", "depth_m")
    ]
    is_probability = file_name.startswith(MIXED_BINARY.name)
    product_name = when(is_probability, MIXED_BINARY.name).otherwise(
        PHYSICAL_METRICS.name
    )
    issue_date = utc_date(col("reference_datetime")).cast("string")
    expected_name = concat(
        concat_ws("-", product_name, issue_date, "model_id"), lit(".csv")
    )
    has_valid_labels = when(is_probability, is_mixing_probability()).otherwise(
        (col("family") == PHYSICAL_METRICS.family)
        & col("variable").isin(*PHYSICAL_METRICS.variables)
    )
    return {
        "malformed": col("malformed"),
        "missing_value": ~all_not_null(required_columns),
        "wrong_run": file_name != expected_name,
        "wrong_format": (col("project_id") != project.project_id)
        | (col("duration") != project.duration)
        | col("depth_m").isNotNull()
        | ~has_valid_labels,
        "out_of_range": is_probability & ((min_prediction < 0) | (max_prediction > 1)),
        "conflict": (min_prediction != max_prediction)
        | col("n_values").between(1, col("n_rows") - 1),
    }
