"""Find group boundaries in a sorted partition so that many small groups can share a Python call."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_complete_groups(
    batches: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield tables along with the boundary offsets of the complete groups they contain.

    The input must be sorted by ``keys``, which must be non-null. A batch's last group may continue
    in the next batch, so it is buffered until it is complete.
    """
    pending: list[pa.Table] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if all(batch[key][-1] == pending[0][key][0] for key in keys):
            continue
        table = pa.concat_tables(pending).combine_chunks()
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        offsets = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        pending = [table.slice(offsets[-1])]
        yield table, offsets
    if pending:
        table = pa.concat_tables(pending).combine_chunks()
        yield table, [0, table.num_rows]
