"""Skew-aware lookup joins for large tables in which one lake or run may dominate the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StringType

from limnoflow.sizes import is_small
from limnoflow.sources.folders import materialize


def prune_lookup(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter ``lookup`` to the ``key`` values in ``df`` and materialize it so its size is known.

    Most configured lakes may have no data in a given job. Pruning costs a single-column scan, and
    can avoid the shuffle of ``df`` that a join to the full lookup table would require.
    """
    return materialize(lookup.join(df.select(key).distinct(), key, "left_semi"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key; ``how`` must be inner or a left join type.

    The lookup is broadcast only if it is small. The planner overestimates the size of aggregate
    and join results, so a lookup that appears large is first materialized to get its actual size.

    A large lookup is shuffled once, and adaptive query execution (AQE) splits only the keys that
    it detects as skewed. It does so only if no downstream step relies on the join's partitioning,
    which would also propagate the skew. Adding a temporary join key and then dropping it prevents
    that partitioning from being reused.
    """
    if not is_small(lookup):
        lookup = materialize(lookup)
    if is_small(lookup):
        if len(on) == 1 and df.schema[on[0]].dataType == StringType():
            return _broadcast_join_on_hash(df, lookup, on[0], how)
        return df.join(broadcast(lookup), list(on), how)
    left, right = (side.withColumn("_key", col(on[0])) for side in (df, lookup))
    return left.join(right, [*on, "_key"], how).drop("_key")


def _broadcast_join_on_hash(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast join on the hash of a string key, since Spark looks up numeric keys much faster.

    The strings are then compared with a range predicate, which rules out hash collisions while
    keeping them out of the equi-join key.
    """
    left_key, right_key = col(key), col("_listed")
    condition = (xxhash64(left_key) == xxhash64(right_key)) & left_key.between(
        right_key, right_key
    )
    renamed_lookup = lookup.withColumnRenamed(key, "_listed")
    return df.join(broadcast(renamed_lookup), condition, how).drop("_listed")
