"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents longer than the maximum sequence length are split (Ding et al. 2024). Pieces are
hash-partitioned into shards of a few thousand, so each shard reflects the corpus's length
distribution and shard size is independent of corpus size. Each shard is packed with best-fit
decreasing for variable-sized bins (Crainic et al. 2011).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from limnoflow.llm.tables import doc_id, save
from limnoflow.llm.tasks import WorkerSingleton, batch_udf, sanitize_text
from limnoflow.llm.vocabularies import build_tiktoken_tokenizer, read_ranks

CAPACITIES = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = (
    "doc_id long, piece long, doc_offset long, n_tokens long, "
    "sequence_id long, sequence_offset long, capacity long"
)


def training_cost(capacity: int) -> float:
    """Return a sequence's cost in tokens: fixed overhead, length and a quadratic attention term."""
    return 64 + capacity + capacity**2 / 65_536


def token_counts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, including one end token. Null text is empty."""
    ranks = read_ranks(ranks_file)
    tokenizer = WorkerSingleton(
        docs.sparkSession, lambda: build_tiktoken_tokenizer(ranks)
    )
    count_udf = batch_udf(
        lambda texts: pc.list_value_length(tokenizer.get().encode(texts)), "int"
    )
    return docs.select(
        doc_id(), (count_udf(sanitize_text()).cast("long") + 1).alias("n_tokens")
    )


def pack_sequences(
    lengths: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = training_cost,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence.

    The result is independent of row order and partitioning: ties in piece length are broken by
    ``doc_id``. Duplicate rows and rows with a null id are packed like any other. A null or negative
    length is treated as 0, so the document appears in the output but uses no capacity. Extra
    columns are ignored regardless of their names, and empty input returns an empty result.

    Args:
        lengths: ``doc_id`` and ``n_tokens``, as returned by :func:`token_counts`.
        capacities: The allowed sequence lengths.
        cost: Returns the cost of a sequence of a given capacity, regardless of its utilization.
        shard_pieces: The average number of pieces per shard.

    Returns:
        One row per document ``piece``. The ``n_tokens`` tokens starting at ``doc_offset`` are
        placed at ``sequence_offset`` in sequence ``sequence_id``, whose length is ``capacity``.
    """
    if not capacities or min(capacities) < 1 or shard_pieces < 1:
        raise ValueError("capacities and shard_pieces must be positive")
    max_capacity = max(capacities)
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    last_piece = greatest(floor((total_tokens - 1) / max_capacity), lit(0))
    offset = col("piece") * max_capacity
    piece_index = explode(sequence(lit(0), last_piece)).alias("piece")
    pieces = save(
        lengths.select(doc_id(), total_tokens.alias("total"), piece_index).select(
            "doc_id",
            "piece",
            offset.alias("doc_offset"),
            least(col("total") - offset, lit(max_capacity)).alias("n_tokens"),
        )
    )
    n_shards = pieces.count() // shard_pieces + 1
    shard = pmod(xxhash64("doc_id", "piece", "n_tokens"), lit(n_shards))
    costs = {capacity: cost(capacity) for capacity in sorted(capacities)}

    def pack_shard(table: pa.Table) -> pa.Table:
        return _pack_shard(table, costs)

    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack items in the given order and return each item's bin id, offset and bin capacity.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin
    is opened with the capacity that has the lowest cost per token, counting only as many tokens as
    remain to be packed. Finally, each bin is resized to the cheapest capacity that holds its load.
    """

    def cost_per_token(remaining_tokens: int, capacity: int) -> float:
        return costs[capacity] / max(min(capacity, remaining_tokens), 1)

    open_bins: list[tuple[int, int]] = []
    loads, placements, remaining_tokens = [], [], sum(sizes)
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = min(
                (c for c in costs if c >= size),
                key=partial(cost_per_token, remaining_tokens),
            )
            bin_id = len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        remaining_tokens -= size
        insort(open_bins, (free_space - size, bin_id))
    final_capacities = [
        min((c for c in costs if c >= load), key=costs.get) for load in loads
    ]
    return [(bin_id, offset, final_capacities[bin_id]) for bin_id, offset in placements]


def _pack_shard(table: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    base_sequence_id = table["shard"][0].as_py() << 32
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = table.drop_columns("shard").sort_by(sort_keys)
    bin_ids, offsets, capacities = zip(*best_fit(pieces["n_tokens"].to_pylist(), costs))
    return (
        pieces.append_column("sequence_id", pc.add(pa.array(bin_ids), base_sequence_id))
        .append_column("sequence_offset", pa.array(offsets))
        .append_column("capacity", pa.array(capacities))
    )
