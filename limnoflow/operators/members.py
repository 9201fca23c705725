"""Apply a user-defined table-to-table metric function to each ensemble member."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from limnoflow.operators.groups import iter_complete_groups
from limnoflow.operators.readings import order_keys_site_first
from limnoflow.schemas import MEMBER_KEY, PROFILE_KEY, READINGS

Metric = Callable[[pa.Table], pa.Table]

SMOOTHED_SURFACE_SCHEMA = (
    "variable string, datetime timestamp, surface_temp double, smoothed double"
)

_SMOOTHED_ROW_TYPE = pa.struct(
    {
        "variable": pa.string(),
        "datetime": pa.timestamp("us", "UTC"),
        "surface_temp": pa.float64(),
        "smoothed": pa.float64(),
    }
)


def apply_per_member(
    profiles: DataFrame, metric: Metric, schema: StructType | str
) -> DataFrame:
    """Apply ``metric`` to each member's readings and return the results with the member key.

    The metric receives an Arrow table with one row per reading, sorted by UTC time, variable and
    depth, and returns any number of rows with the columns of ``schema``. There are many small
    members, so they are sent to Python in shared batches rather than one group at a time as with
    ``applyInPandas``. Each task holds one batch and one member in memory at a time.
    """
    metric_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if conflicts := set(metric_schema.names) & set(MEMBER_KEY):
        raise ValueError(
            f"the member's key is added for you; leave out {sorted(conflicts)}"
        )
    output_schema = StructType(
        [*[profiles.schema[name] for name in MEMBER_KEY], *metric_schema.toNullable()]
    )
    arrow_input_schema = to_arrow_schema(READINGS)
    arrow_output_schema = to_arrow_schema(output_schema)

    def explode_levels(batch: pa.RecordBatch) -> pa.Table:
        keys = batch.select(PROFILE_KEY).take(pc.list_parent_indices(batch["levels"]))
        levels = pa.RecordBatch.from_struct_array(batch["levels"].flatten())
        columns = {
            name: part[name] for part in (keys, levels) for name in part.column_names
        }
        return pa.table(columns, schema=arrow_input_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, offsets in iter_complete_groups(
            map(explode_levels, batches), MEMBER_KEY
        ):
            results = [
                metric(table.slice(start, end - start))
                for start, end in pairwise(offsets)
            ]
            values = pa.concat_tables(results, promote_options="permissive").select(
                metric_schema.names
            )
            key_indices = np.repeat(
                offsets[:-1], [result.num_rows for result in results]
            )
            columns = (
                table.select(MEMBER_KEY).take(key_indices).columns
                + values.combine_chunks().columns
            )
            yield from pa.table(columns, schema=arrow_output_schema).to_batches()

    return (
        profiles.select(*PROFILE_KEY, "levels")
        .repartition(*MEMBER_KEY)
        .sortWithinPartitions(
            *order_keys_site_first(MEMBER_KEY), "datetime", "variable"
        )
        .mapInArrow(process_partition, output_schema)
    )


def pandas_metric(metric: Callable[[pd.DataFrame], pd.DataFrame]) -> Metric:
    """Wrap a pandas metric function for use with :func:`apply_per_member`."""
    return lambda member: pa.Table.from_pandas(
        metric(member.to_pandas()), preserve_index=False
    )


def smooth_surface(member: pa.Table, weight: float = 0.3) -> pa.Table:
    """Exponentially smooth a member's shallowest temperature, separately for each variable."""
    columns = [
        member[name].to_numpy() for name in ("variable", "datetime", "prediction")
    ]
    columns[1] = columns[1].view(np.int64)
    rows, state_by_variable = [], {}
    for variable, time, value in zip(
        *[column.tolist() for column in columns], strict=True
    ):
        prev_time, prev_smoothed = state_by_variable.get(variable, (None, None))
        if time != prev_time and not math.isnan(value):
            smoothed = (
                value
                if prev_smoothed is None
                else weight * value + (1 - weight) * prev_smoothed
            )
            state_by_variable[variable] = time, smoothed
            rows.append((variable, time, value, smoothed))
    return pa.Table.from_struct_array(pa.array(rows, _SMOOTHED_ROW_TYPE))
