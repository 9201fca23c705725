"""Exact substring deduplication, sorting suffixes only to the depth of the minimum match length.

A corpus has too many suffixes to shuffle, so they are first filtered and grouped without missing
any duplicate. The *anchor* of a window is the minimum hash of its substrings of a shorter, fixed
length (Schleimer et al. 2003). Equal windows have the same anchor, as do most adjacent windows; a
run of windows with one anchor is a *segment*. There are three steps:

1. Count the anchors. A segment with a unique anchor contains no duplicate window.
2. Partition the remaining segments by anchor and radix-sort their suffixes. In each group of equal
   windows, all but the earliest are duplicates. Hashes only partition; matches compare bytes.
3. Merge each document's duplicate windows into spans, and remove those spans.

An anchor with too many segments for one task is *hot*. Its windows are first deduplicated map-side,
and only the earliest of each group is sorted again, partitioned by a hash of the whole window. This
prevents skew no matter how many documents contain the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
)

from limnoflow.llm.radix_sort import group_equal_suffixes, concat_ranges
from limnoflow.llm.tables import (
    doc_id,
    with_join_hint,
    save,
    text_hash,
    join_doc_results,
)
from limnoflow.llm.tasks import (
    WorkerSingleton,
    sliding_uint64,
    flatten_bytes,
    iter_list_views,
    map_batches,
    row_udf,
    mix_hash64,
    text_bytes,
)
from limnoflow.sizes import get_shuffle_partitions

_ANCHOR_SHARE = 0.4
_WINDOWS_PER_CHUNK = 1 << 15
_WINDOWS_PER_SEGMENT = 256
_SEGMENTS_PER_SORT = 4096
_HOT_THRESHOLD_RANGE = (256, 32_768)
_HOT_FLAGS = 1 << 27

_SEGMENT_SCHEMA = (
    "route long, doc_id long, text_hash long, start long, end long, data binary"
)
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"


class _Segments(NamedTuple):
    """A text's segments: start offset, anchor, and whether the anchor recurs in the segment."""

    starts: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def repeated_spans(
    docs: DataFrame, length: int = 100, hot_anchor: int | None = None
) -> DataFrame:
    """Find the byte spans of each text covered by ``length``-byte windows that also occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same text.
    Matches never cross documents, may overlap, and are evaluated against the original input. Rows
    with the same ID and text count as one document; other rows that share an ID are ordered by
    text hash. Rows with a null ID cannot be ordered and are ignored. ``docs`` is read twice and
    must have a deterministic order, as a stored table does.

    Args:
        length: Minimum match length, in UTF-8 bytes.
        hot_anchor: Segment count at which an anchor becomes hot. The default is based on the
            average number of segments per task. Does not affect results.

    Returns:
        For each document with duplicates: ``doc_id``, ``text_hash``, and the ``starts`` and
        exclusive ``ends`` of the maximal spans.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    texts = (
        docs.select(doc_id(), text_hash(), text_bytes().alias("text"))
        .where(col("doc_id").isNotNull() & (F.length("text") >= length))
        .withColumn("variant", F.hash("text_hash"))
    )
    candidates = save(_find_candidate_segments(texts, length))
    hot_bitmap = _build_hot_anchor_bitmap(candidates, hot_anchor)
    candidate_ranges = save(_merge_ranges(candidates, "doc_id", "variant"))
    assign_keys = partial(_assign_partition_keys, length, hot_bitmap)
    segments = map_batches(
        texts.join(with_join_hint(candidate_ranges), ["doc_id", "variant"]),
        assign_keys,
        _SEGMENT_SCHEMA,
    )
    sort_columns = ["route", "doc_id", "text_hash", "start"]
    partitioned = segments.repartition("route").sortWithinPartitions(sort_columns)
    spans = map_batches(
        partitioned, partial(_find_duplicates_in_partition, length), _SPAN_SCHEMA
    )
    return save(_merge_ranges(spans, "doc_id", "text_hash"))


def find_duplicate_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Return each row as a ``doc`` struct, with removed ``spans`` and remaining bytes (``left``).

    Null text is treated as empty, and empty input produces an empty result. Extra columns are kept
    in ``doc`` regardless of their names. See :func:`repeated_spans` for what is removed.
    """
    text = text_bytes("doc.text")
    remaining = row_udf(_remove_spans_as_bytes, "binary")(
        when(isnotnull("starts"), text), "starts", "ends"
    )
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    return join_doc_results(docs, repeated_spans(docs, length)).select(
        "doc",
        coalesce(spans, array()).alias("spans"),
        coalesce(remaining, text).alias("left"),
    )


def remove_duplicate_spans(
    docs: DataFrame, length: int = 100, size_column: str | None = None
) -> DataFrame:
    """Remove :func:`repeated_spans` from each document's ``text``, preserving all columns.

    A character split by a span boundary is removed entirely. Documents reduced to whitespace or
    nothing are dropped; those without duplicates are unchanged, even if the text is null or empty.
    If given, ``size_column`` is set to the remaining character count for modified texts.
    """
    affected_text = when(isnotnull("starts"), text_bytes("doc.text"))
    remaining = row_udf(_remove_spans_as_text, "string")(
        affected_text, "starts", "ends"
    )
    deduplicated = join_doc_results(docs, repeated_spans(docs, length)).select(
        "doc", remaining.alias("left")
    )
    retained = deduplicated.where(isnull("left") | col("left").rlike(r"\S"))
    updated_doc = col("doc").withField("text", coalesce("left", "doc.text"))
    if size_column:
        size = F.length("left").cast(docs.schema[size_column].dataType)
        updated_doc = updated_doc.withField(
            size_column, coalesce(size, col("doc")[size_column])
        )
    return retained.select(updated_doc.alias("doc")).select("doc.*")


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor count ``n`` exceeds one, as ranges of segment indices.

    ``variant`` distinguishes texts that share an ID, using half the space of ``text_hash``.
    """
    anchors = map_batches(
        texts.select("doc_id", "variant", "text"),
        partial(_emit_anchor_rows, length),
        "anchor long, doc_id long, variant int, start int, size int, weight int",
    )
    anchor_counts = anchors.withColumn(
        "n", F.sum("weight").over(Window.partitionBy("anchor"))
    )
    end = (col("start") + col("size")).alias("end")
    return anchor_counts.where("n > 1").select(
        "doc_id", "variant", "start", end, "anchor", "n"
    )


def _build_hot_anchor_bitmap(
    candidates: DataFrame, threshold: int | None
) -> WorkerSingleton[np.ndarray]:
    """Build a fixed-size bitmap of hot anchors. A collision only marks an extra anchor as hot."""
    spark = candidates.sparkSession
    if threshold is None:
        [n_segments] = candidates.agg(F.sum(col("end") - col("start"))).first()
        threshold = int(
            np.clip(
                (n_segments or 0) // get_shuffle_partitions(spark),
                *_HOT_THRESHOLD_RANGE,
            )
        )
    bit_index = pmod("anchor", lit(_HOT_FLAGS)).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index % 64))
    words = (
        candidates.where(col("n") >= threshold)
        .groupBy(shiftright(bit_index, 6))
        .agg(bits)
        .toArrow()
    )

    def build() -> np.ndarray:
        bitmap = np.zeros(_HOT_FLAGS // 64, np.int64)
        bitmap[words[0].to_numpy()] = words[1].to_numpy()
        return bitmap

    return WorkerSingleton(spark, build)


def _merge_ranges(rows: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges per key into ``starts``/``ends``."""
    grouped = rows.groupBy(*keys).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    sorted_bounds = grouped.withColumns(
        {"lows": sort_array("ranges.start"), "highs": sort_array("ranges.end")}
    )
    # With both arrays sorted, the union has a gap wherever a start exceeds the previous end.
    starts = F.filter(
        "lows", lambda pos, i: coalesce(pos > get("highs", i - 1), lit(True))
    )
    ends = F.filter(
        "highs", lambda pos, i: coalesce(pos < get("lows", i + 1), lit(True))
    )
    return sorted_bounds.select(*keys, starts.alias("starts"), ends.alias("ends"))


def _iter_uncovered_chunks(
    data: bytes, starts: list[int], ends: list[int]
) -> Iterator[bytes]:
    return (data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))


def _remove_spans_as_bytes(
    data: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    return (
        None if data is None else b"".join(_iter_uncovered_chunks(data, starts, ends))
    )


def _remove_spans_as_text(
    data: bytes | None, starts: list[int], ends: list[int]
) -> str | None:
    if data is None:
        return None
    return "".join(
        part.decode(errors="ignore")
        for part in _iter_uncovered_chunks(data, starts, ends)
    )


def _compute_substring_hashes(data: bytes | np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every position, using prefix doubling."""
    covered = min(length, 8)
    hashes = mix_hash64(sliding_uint64(data) << np.uint64(64 - 8 * covered))
    while step := min(covered, length - covered):
        hashes = mix_hash64(hashes[:-step] * np.uint64(3) + hashes[step:])
        covered += step
    return hashes[: len(data) - length + 1].view(np.int64)


def _split_into_segments(text: bytes, length: int) -> _Segments:
    anchor_length = max(int(length * _ANCHOR_SHARE), 1)
    parts = []
    for base in range(0, len(text) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = text[base : base + _WINDOWS_PER_CHUNK + length - 1]
        hashes = _compute_substring_hashes(chunk, anchor_length)
        min_hashes, covered = hashes, 1
        while step := min(covered, length - anchor_length + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        is_start = np.empty(len(min_hashes), bool)
        is_start[1:] = min_hashes[1:] != min_hashes[:-1]
        is_start[::_WINDOWS_PER_SEGMENT] = True
        starts = np.flatnonzero(is_start)
        # If an anchor slides out of the window but is still the minimum, it must recur inside it.
        recurrences = np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_start[1:]
        )
        recurs = np.zeros(len(starts), bool)
        recurs[np.searchsorted(starts, recurrences, "right") - 1] = True
        parts.append((starts + base, min_hashes[starts], recurs))
    return _Segments(*map(np.concatenate, zip(*parts)))


def _emit_anchor_rows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each anchor's first segment in a batch, weighted by the anchor's count.

    Later segments are known candidates. Each run of them is one row, with a salted key against skew.
    """
    for batch in filter(len, batches):
        doc_segments = [
            _split_into_segments(text, length) for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(segments.starts) for segments in doc_segments])
        _, anchors, recurs = map(np.concatenate, zip(*doc_segments))
        rows = np.repeat(np.arange(len(batch)), counts)
        segment_indices = concat_ranges(np.zeros_like(counts), counts)
        _, first_indices, inverse, _ = np.unique_all(anchors)
        weights = np.zeros(len(anchors), np.int32)
        weights[first_indices] = np.bincount(inverse, 1 + recurs)
        run_starts = np.flatnonzero(
            (weights > 0) | np.roll(weights > 0, 1) | (segment_indices == 0)
        )
        doc_keys = batch.drop_columns("text").take(rows[run_starts])
        is_first = weights[run_starts] > 0
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts] ^ np.where(is_first, 0, run_starts),
                "doc_id": doc_keys["doc_id"],
                "variant": doc_keys["variant"],
                "start": segment_indices[run_starts].astype(np.int32),
                "size": np.diff(run_starts, append=len(anchors)).astype(np.int32),
                "weight": np.where(is_first, weights[run_starts], 2),
            }
        )


def _assign_partition_keys(
    length: int, hot: WorkerSingleton[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the bytes of each candidate segment with its partition key, ``route``."""
    for batch in filter(len, batches):
        columns, data = [], []
        doc_ranges = zip(
            batch["text"].to_pylist(),
            *map(iter_list_views, (batch["starts"], batch["ends"])),
        )
        for row, (text, range_starts, range_ends) in enumerate(doc_ranges):
            starts, anchors, _ = _split_into_segments(text, length)
            ends = np.append(starts[1:] + length - 1, len(text))
            selected = concat_ranges(range_starts, range_ends - range_starts)
            starts, ends = starts[selected], ends[selected]
            columns.append(
                (np.full(len(selected), row), anchors[selected], starts, ends)
            )
            data += [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
        rows, anchors, starts, ends = map(np.concatenate, zip(*columns))
        is_hot = (hot.get()[anchors % _HOT_FLAGS // 64] >> (anchors % 64) & 1).astype(
            bool
        )
        segments = pa.record_batch(
            {
                "route": anchors,
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": starts,
                "end": ends,
                "data": pa.array(data, pa.binary()),
            }
        )
        yield segments.filter(~is_hot)
        for part in _slice_batch(segments.filter(is_hot)):
            yield from _split_into_windows(part, length)


def _split_into_windows(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Emit local duplicate spans with null ``data``, plus each window's first occurrence."""
    windows = _SortedWindows(segments, length)
    duplicates = windows.repeated_spans()
    partition_keys = (
        duplicates["text_hash"].to_numpy() ^ duplicates["doc_id"].to_numpy()
    )
    null_data = pa.nulls(len(duplicates), pa.binary())
    yield pa.record_batch(
        [partition_keys, *duplicates.columns, null_data], schema=segments.schema
    )
    hashes = _compute_substring_hashes(windows.data, length)
    views = np.lib.stride_tricks.sliding_window_view(windows.data, length)
    first_offsets = np.flatnonzero(windows.is_first)
    for offsets in np.array_split(
        first_offsets, len(first_offsets) // _WINDOWS_PER_CHUNK + 1
    ):
        data = pa.Array.from_buffers(
            pa.binary(length), len(offsets), [None, pa.py_buffer(views[offsets])]
        )
        columns = [
            hashes[offsets],
            *windows.spans(offsets, offsets + length).columns,
            data.cast(pa.binary()),
        ]
        yield pa.record_batch(columns, schema=segments.schema)


def _find_duplicates_in_partition(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans, slice by slice, in segments sorted by ``route`` and then by position.

    A slice's last key may continue in the next, so its segments with a first occurrence carry over.
    """
    pending, flush_threshold = [], 0
    for part in chain.from_iterable(map(_slice_batch, batches)):
        yield part.filter(part["data"].is_null()).drop_columns(["route", "data"])
        pending.append(part.filter(part["data"].is_valid()))
        if sum(map(len, pending)) > flush_threshold:
            windows = _SortedWindows(segments := pa.concat_batches(pending), length)
            yield windows.repeated_spans()
            partition_keys = segments["route"].to_numpy()
            has_first = np.logical_or.reduceat(windows.is_first, windows.bounds[:-1])
            pending = [
                segments.filter(has_first & (partition_keys == partition_keys[-1]))
            ]
            flush_threshold = 2 * len(pending[0])
    if flush_threshold and len(pending) > 1:
        yield _SortedWindows(pa.concat_batches(pending), length).repeated_spans()


def _slice_batch(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = range(0, len(segments), _SEGMENTS_PER_SORT)
    return (segments.slice(start, _SEGMENTS_PER_SORT) for start in starts)


class _SortedWindows:
    """The sorted windows of a batch of segments.

    Attributes:
        data: The concatenated bytes of the segments, with their offsets in ``bounds``.
        is_first: For each position, whether the first occurrence of a window starts there.
    """

    def __init__(self, segments: pa.RecordBatch, length: int) -> None:
        self._length = length
        self._ids = segments["doc_id"].to_numpy()
        self._hashes = segments["text_hash"].to_numpy()
        self.data, self.bounds = flatten_bytes(segments["data"])
        self._shifts = segments["start"].to_numpy() - self.bounds[:-1]
        sizes = np.diff(self.bounds)
        suffixes = concat_ranges(self.bounds[:-1], sizes - length + 1)
        matches, group_starts = group_equal_suffixes(self.data, suffixes, length)

        order_keys = (
            np.repeat((self._document_ranks() << 32) + self._shifts, sizes)[matches]
            + matches
        )
        group_sizes = np.diff(group_starts, append=len(matches))
        is_duplicate = order_keys > np.repeat(
            np.minimum.reduceat(order_keys, group_starts), group_sizes
        )
        self._is_repeat = np.zeros(len(self.data), bool)
        self._is_repeat[matches] = is_duplicate
        earliest = np.flatnonzero(~is_duplicate)
        self.is_first = np.zeros(len(self.data), bool)
        self.is_first[suffixes] = True
        self.is_first[matches] = False
        self.is_first[matches[earliest[np.searchsorted(earliest, group_starts)]]] = True

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the byte span covered by each run of duplicate windows."""
        continues_run = np.append(False, self._is_repeat) & np.append(
            self._is_repeat, False
        )
        continues_run[self.bounds] = False
        first_offsets = np.flatnonzero(self._is_repeat & ~continues_run[:-1])
        last_offsets = np.flatnonzero(self._is_repeat & ~continues_run[1:])
        return self.spans(first_offsets, last_offsets + self._length)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """Convert ranges of ``data``, each within one segment, to document-relative ranges."""
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        shifts = self._shifts[rows]
        columns = [self._ids[rows], self._hashes[rows], starts + shifts, ends + shifts]
        return pa.record_batch(columns, names=["doc_id", "text_hash", "start", "end"])

    def _document_ranks(self) -> np.ndarray:
        order = np.lexsort((self._hashes, self._ids))
        is_new_doc = (np.diff(self._ids[order]) != 0) | (
            np.diff(self._hashes[order]) != 0
        )
        ranks = np.zeros(len(order), np.int64)
        ranks[order[1:]] = is_new_doc.cumsum()
        return ranks
