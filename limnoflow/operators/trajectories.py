"""Compute the energy score of temperature ensembles jointly over all depths and times.

The score requires pairwise distances between members. Members are hash-partitioned into *blocks*,
and distances are summed per *tile*: a block paired with itself or with another block. Each tile
needs at most two blocks in memory, and member pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from limnoflow.operators.groups import iter_complete_groups
from limnoflow.operators.joins import join_lookup
from limnoflow.operators.readings import order_keys_site_first
from limnoflow.operators.verification import temperature_pairs
from limnoflow.schemas import ISSUE_KEY, PROFILE_KEY
from limnoflow.settings import Blocks
from limnoflow.sources.folders import materialize

TRAJECTORY_KEY = [*ISSUE_KEY, "variable"]

_TILE_KEY = [*TRAJECTORY_KEY, "low_block", "high_block"]
_INPUT_COLUMNS = ["block", "parameter", "cell", "value", "observed"]
_SUM_COLUMNS = ["n_cells", "n", "n_filled", "errors", "best_error", "distances"]
# Sentinel block ID for the rows that hold each cell's ensemble mean and observation.
_OBSERVED_CELLS_BLOCK = 0


def compute_energy_scores(
    profiles: DataFrame, observations: DataFrame, blocks: Blocks = Blocks()
) -> DataFrame:
    """Score each ensemble over the (time, depth) cells that have a buoy observation.

    Distances are root mean squared differences over those cells, with missing member readings
    imputed from the ensemble mean. ``score`` is the members' mean distance to the observations
    minus half of ``spread``, their mean pairwise distance.

    ``blocks`` controls whether the spread of a large ensemble may be approximated. Members are
    equally weighted either way, and all other terms are always exact.
    """
    readings = arrays_zip(
        col("depths").alias("depth_m"), col("temperatures").alias("value")
    )
    cell_id = xxhash64("datetime", "depth_m").alias("cell")
    paired_df = materialize(
        temperature_pairs(
            profiles.select(*PROFILE_KEY, inline(readings)), observations
        ).select(*TRAJECTORY_KEY, cell_id, "parameter", "value", "observed")
    )
    ddl_fields = [
        paired_df.select(*TRAJECTORY_KEY).schema.toDDL(),
        *(f"{name} double" for name in _SUM_COLUMNS),
    ]
    n = F.sum("n")
    mean_distance_sum = F.sum(col("distances") / greatest(col("n") - 1, lit(1)))
    total_distance = (
        F.sum("distances") if blocks.exact_spread else mean_distance_sum * (n - 1)
    )
    return (
        _replicate_to_tiles(paired_df, blocks)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(order_keys_site_first(_TILE_KEY))
        .mapInArrow(_sum_tiles, ", ".join(ddl_fields))
        .groupBy(*TRAJECTORY_KEY)
        .agg(
            F.max("n_cells").cast("long").alias("n_cells"),
            n.cast("long").alias("n_members"),
            F.sum("n_filled").cast("long").alias("n_filled"),
            (F.sum("errors") / n).alias("mean_error"),
            F.min("best_error").alias("best_error"),
            (total_distance / n / n).alias("spread"),
        )
        .withColumn("score", col("mean_error") - col("spread") / 2)
    )


def _replicate_to_tiles(paired_df: DataFrame, blocks: Blocks) -> DataFrame:
    """Replicate each reading to every tile of its member's block, and each cell to all tiles."""
    n_blocks = ceil(count_distinct("parameter") / blocks.members).alias("n_blocks")
    block_counts = materialize(paired_df.groupBy(*TRAJECTORY_KEY).agg(n_blocks))
    own_block = col("own")
    all_blocks = sequence(lit(1), "n_blocks")
    partner_blocks = all_blocks if blocks.exact_spread else array(own_block)
    members_df = (
        join_lookup(paired_df.drop("observed"), block_counts, TRAJECTORY_KEY)
        .withColumn("own", pmod(xxhash64("parameter"), "n_blocks") + 1)
        .withColumns({"block": own_block, "partner": explode(partner_blocks)})
    )
    cells_df = (
        paired_df.groupBy(*TRAJECTORY_KEY, "cell")
        .agg(avg("value").alias("value"), F.max("observed").alias("observed"))
        .join(block_counts, TRAJECTORY_KEY)
        .withColumn("own", explode(all_blocks))
        .withColumns(
            {"block": lit(_OBSERVED_CELLS_BLOCK), "partner": explode(partner_blocks)}
        )
        .where(own_block <= col("partner"))
    )
    return members_df.unionByName(cells_df, allowMissingColumns=True).select(
        *TRAJECTORY_KEY,
        least(own_block, "partner").alias("low_block"),
        greatest(own_block, "partner").alias("high_block"),
        *_INPUT_COLUMNS,
    )


def _sum_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, offsets in iter_complete_groups(map(pa.table, batches), _TILE_KEY):
        inputs = np.array(
            [table[name].to_numpy() for name in _INPUT_COLUMNS if name != "cell"],
            np.float64,
        )
        cell_ids, tile_keys = table["cell"].to_numpy(), table.select(_TILE_KEY).take(
            offsets[:-1]
        )
        block_pairs = zip(
            tile_keys["low_block"].to_pylist(), tile_keys["high_block"].to_pylist()
        )
        tile_sums = [
            _sum_tile(*block_pair, cell_ids[start:end], *inputs[:, start:end])
            for block_pair, (start, end) in zip(block_pairs, pairwise(offsets))
        ]
        columns = [
            *tile_keys.select(TRAJECTORY_KEY).columns,
            *np.array(tile_sums, np.float64).T.copy(),
        ]
        yield from pa.table(columns, [*TRAJECTORY_KEY, *_SUM_COLUMNS]).to_batches()


def _sum_tile(
    low_block: int, high_block: int, cell_ids: np.ndarray, *columns: np.ndarray
) -> tuple:
    """Compute ``_SUM_COLUMNS`` for one tile. Members are counted only in diagonal tiles."""
    block, parameter, value, observed = columns
    is_cell = block == _OBSERVED_CELLS_BLOCK
    is_reading = block != _OBSERVED_CELLS_BLOCK
    sort_order = np.argsort(cell_ids[is_cell])
    means = value[is_cell][sort_order]
    observations = observed[is_cell][sort_order]
    cell_idx = np.searchsorted(cell_ids[is_cell][sort_order], cell_ids[is_reading])
    _, first_idx, member_idx = np.unique(
        parameter[is_reading], return_index=True, return_inverse=True
    )
    deviations = np.zeros((len(first_idx), len(means)))
    deviations[member_idx, cell_idx] = value[is_reading] - means[cell_idx]
    if low_block != high_block:
        is_low = block[is_reading][first_idx] == low_block
        return (
            len(means),
            0,
            0,
            0,
            np.inf,
            2 * _sum_pairwise_distances(deviations[is_low], deviations[~is_low]),
        )
    errors = np.sqrt(np.mean((deviations + (means - observations)) ** 2, axis=1))
    counts = len(means), len(first_idx), deviations.size - len(member_idx)
    return (
        *counts,
        errors.sum(),
        errors.min(initial=np.inf),
        _sum_pairwise_distances(deviations, deviations),
    )


def _sum_pairwise_distances(left: np.ndarray, right: np.ndarray) -> float:
    """Sum the RMS distances between every row of ``left`` and every row of ``right``."""
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    if left is right:
        np.fill_diagonal(squared_distances, 0)
    return np.sqrt(squared_distances.clip(0) / left.shape[1]).sum()
