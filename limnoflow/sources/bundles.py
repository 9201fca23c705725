"""Reduce shuffle size by packing rows that share column values into arrays.

A published value is one number with a dozen label columns, which would dominate the shuffled data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.types import ArrayType, StructField, StructType

from limnoflow.sizes import has_small_sources


def shuffle_packed(
    df: DataFrame,
    value_columns: Sequence[str],
    shuffle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows of ``shuffle(df)``, where ``shuffle`` must not depend on ``value_columns``.

    For large tables, rows in the same Arrow batch that differ only in those columns are shuffled as
    one row of arrays. A packed row therefore never exceeds a batch, however many rows share a key.
    """
    if has_small_sources(df):
        return shuffle(df)
    key_columns = [name for name in df.columns if name not in value_columns]
    array_fields = [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_columns
    ]
    schema = StructType(
        [*(df.schema[name] for name in key_columns), *array_fields]
    ).toNullable()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            groups = keys.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "list")]
            )
            row_indices = groups["_row_list"].combine_chunks()
            columns = {name: groups[name].combine_chunks() for name in key_columns}
            for name in value_columns:
                values = batch[name].take(row_indices.values)
                columns[name] = pa.ListArray.from_arrays(row_indices.offsets, values)
            yield pa.record_batch(columns)

    shuffled_df = shuffle(df.mapInArrow(pack_batches, schema))
    return shuffled_df.select(*key_columns, inline(arrays_zip(*value_columns))).select(
        *df.columns
    )
