"""Term-usage divergence between the sources of a language, using in-mapper combining and stripes.

Each task aggregates whole documents into a hash table of *stripes*: for each language and term, its
document frequency and its count in each source (Lin and Dyer 2010). A full table is spilled into
the shuffle, so even the most frequent term emits only one row per spill. Stripes are merged by key,
and divergences are computed directly from blocks of merged stripes. No term-by-source or
term-by-source-pair matrix is ever materialized.

A term's *rate* in a group of documents is ``1 + floor(10^9 (count + 1) / (N + V))``, where ``V`` is
the language's vocabulary size after filtering and ``N`` the group's total count of those terms. For
rates ``p`` and ``q``, the term contributes ``floor((p - q)^2 / q)`` to the chi-squared divergence.
All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from limnoflow.llm.tables import with_join_hint, save
from limnoflow.llm.tasks import (
    Batches,
    flatten_bytes,
    map_batches,
    concat_ranges,
    sanitize_text,
)
from limnoflow.sizes import estimate_task_count

_RATE_SCALE = 10**9
_TERM_KEY = ["lang", "term"]
_STRIPE_SCHEMA = "lang string, term string, n_documents long, sources array<string>, counts array<long>"
_RESULT_SCHEMA = "lang string, source string, part string, item string, value long"
# Lowercases A to Z, maps ASCII non-letters to 0 (a separator), and leaves other bytes unchanged.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 0 for b in range(256)
).lower()


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    spill_entries: int = 1 << 19,
    block_entries: int = 1 << 18,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its most distinctive terms.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text,
    language or source is treated as empty, and groups without terms are still included. Every row
    counts as a document, including duplicates; IDs and extra columns are ignored regardless of
    their names. Empty input produces an empty result.

    Args:
        min_documents: Minimum document frequency for a term to be in a language's vocabulary.
        top_terms: Number of terms reported per group.
        spill_entries: Number of counts a task buffers before spilling. Does not affect results.
        block_entries: Approximate number of merged counts per block. Does not affect results.

    Returns:
        ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. When ``part`` is ``pair``,
        the item is another source of the language, and the value is the divergence from it over
        the whole vocabulary. When ``part`` is ``term``, the item is a term with a higher rate in
        the group than in its language. Ranks are by descending value, then by the item's bytes.
    """
    if min(min_documents, top_terms, spill_entries, block_entries) < 1:
        raise ValueError("all limits of an audit must be positive")
    rows = docs.select(
        *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
    )
    stripes = save(
        build_term_stripes(rows, spill_entries).where(
            col("n_documents") >= min_documents
        )
    )
    languages = save(
        _compute_language_totals(stripes, rows.select("lang", "source"), block_entries)
    )

    # Replicate each language's totals to all of its blocks, as a stripe with a null term.
    block_counts = with_join_hint(languages.select("lang", "n_blocks"))
    bucketed = stripes.join(block_counts, "lang").withColumn(
        "block", pmod(xxhash64("term"), "n_blocks")
    )
    totals = languages.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    divergences = (
        bucketed.unionByName(totals, allowMissingColumns=True)
        .drop("n_blocks", "n_documents")
        .repartition(estimate_task_count(stripes, 4 << 20), "lang", "block")
        .groupBy("lang", "block")
        .applyInArrow(_make_block_comparator(top_terms), _RESULT_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    ranked = divergences.withColumn("rank", row_number().over(rank_window))
    return ranked.where((col("part") == "pair") | (col("rank") <= top_terms))


def build_term_stripes(rows: DataFrame, spill_entries: int = 1 << 19) -> DataFrame:
    """Build one stripe per ``lang`` and ``term``, with ``n_documents``, ``sources`` and ``counts``.

    ``rows`` must have non-null ``lang``, ``source`` and ``text`` columns. Uses a single shuffle.
    """
    spilled = map_batches(
        rows, partial(_aggregate_term_counts, spill_entries), _STRIPE_SCHEMA
    ).repartition(*_TERM_KEY)
    entries = spilled.select(
        *_TERM_KEY, "n_documents", posexplode(arrays_zip("sources", "counts"))
    )
    n_documents = F.sum(when(col("pos") == 0, col("n_documents")))
    return (
        entries.groupBy(*_TERM_KEY, "col.sources")
        .agg(n_documents.alias("n_documents"), F.sum("col.counts").alias("counts"))
        .groupBy(*_TERM_KEY)
        .agg(
            F.sum("n_documents").alias("n_documents"),
            _collect_stripes().alias("entries"),
        )
        .select(*_TERM_KEY, "n_documents", "entries.sources", "entries.counts")
    )


def _collect_stripes() -> Column:
    return collect_list(struct("sources", "counts"))


def _compute_language_totals(
    stripes: DataFrame, groups: DataFrame, block_entries: int
) -> DataFrame:
    """Compute each language's ``n_terms``, ``n_blocks``, ``sources`` and their total ``counts``."""
    entries = stripes.select("lang", posexplode(arrays_zip("sources", "counts")))
    return (
        entries.select("lang", "pos", "col.*")
        .unionByName(
            groups.withColumnRenamed("source", "sources"), allowMissingColumns=True
        )
        .groupBy("lang", "sources")
        .agg(
            coalesce(F.sum("counts"), lit(0)).alias("counts"),
            count("counts").alias("n_entries"),
            count_if(col("pos") == 0).alias("n_terms"),
        )
        .groupBy("lang")
        .agg(
            F.sum("n_terms").alias("n_terms"),
            (floor(F.sum("n_entries") / block_entries) + 1).alias("n_blocks"),
            _collect_stripes().alias("entries"),
        )
        .select("lang", "n_terms", "n_blocks", "entries.sources", "entries.counts")
    )


def _aggregate_term_counts(spill_entries: int, batches: Batches) -> Batches:
    buffered = None
    for batch in batches:
        batch_counts = _count_terms(batch)
        buffered = (
            batch_counts
            if buffered is None
            else _sum_counts(pa.concat_tables([buffered, batch_counts]))
        )
        if len(buffered) >= spill_entries:
            yield from _to_stripe_batches(buffered)
            buffered = None
    if buffered is not None:
        yield from _to_stripe_batches(buffered)


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Compute term frequency and document frequency per language, source and term."""
    data, bounds = flatten_bytes(batch["text"])
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8),
        bounds,
        0,
    )
    in_term = normalized > 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    buffers = pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(
        normalized[in_term]
    )
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()

    n_terms = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))
    doc_term_keys = (
        np.repeat(np.arange(len(batch)) << 32, n_terms) | encoded.indices.to_numpy()
    )
    doc_term_keys, counts = np.unique_counts(doc_term_keys)
    doc_indices = doc_term_keys >> 32
    terms = encoded.dictionary.cast(pa.string()).take(doc_term_keys & 0xFFFFFFFF)
    labels = {name: batch[name].take(doc_indices) for name in ("lang", "source")}
    return _sum_counts(
        pa.table({**labels, "term": terms, "n": np.ones_like(counts), "count": counts})
    )


def _sum_counts(entries: pa.Table) -> pa.Table:
    grouped = entries.group_by([*_TERM_KEY, "source"], use_threads=False)
    summed = grouped.aggregate([("n", "sum"), ("count", "sum")])
    return summed.rename_columns({"n_sum": "n", "count_sum": "count"})


def _to_stripe_batches(entries: pa.Table) -> list[pa.RecordBatch]:
    grouped = entries.group_by(_TERM_KEY, use_threads=False)
    stripes = grouped.aggregate([("n", "sum"), ("source", "list"), ("count", "list")])
    names = {"n_sum": "n_documents", "source_list": "sources", "count_list": "counts"}
    return stripes.rename_columns(names).to_batches(1 << 15)


def _make_block_comparator(top_terms: int) -> Callable[[Batches], Batches]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _StripeBlock(pa.Table.from_batches(list(batches)))
        for source in range(len(block.sources)):
            yield block.pairs(source)
            yield block.telling_terms(source, top_terms)

    return compare


class _StripeBlock:
    """A block of merged stripes for one language.

    An *entry* is one source's count in one stripe. A *level* groups a source's equal-rate entries.
    """

    def __init__(self, rows: pa.Table) -> None:
        [totals] = rows.filter(rows["term"].is_null()).to_pylist()
        stripes = rows.filter(rows["term"].is_valid()).sort_by("term").combine_chunks()
        self.lang = totals["lang"]
        self.sources = pa.array(totals["sources"], pa.string())
        self._terms = stripes["term"].combine_chunks()
        self._widths = (
            pc.list_value_length(stripes["counts"]).to_numpy().astype(np.int64)
        )
        self._starts = np.cumsum(self._widths) - self._widths
        self._stripe = np.repeat(np.arange(len(stripes)), self._widths)
        self._source = pc.index_in(
            pc.list_flatten(stripes["sources"]), self.sources
        ).to_numpy()

        counts = pc.list_flatten(stripes["counts"]).to_numpy()
        n_terms = max(totals["n_terms"], 1)
        denominators = np.array(totals["counts"]) + n_terms
        self._rates = smoothed_rates(counts, denominators[self._source])
        self._unused_rates = smoothed_rates(np.zeros_like(denominators), denominators)
        language_counts = _sum_by_index(self._stripe, counts, len(stripes))
        self._language_rates = smoothed_rates(
            language_counts, sum(totals["counts"]) + n_terms
        )

        self._by_source = np.argsort(self._source, kind="stable")
        self._firsts = np.append(
            0, np.bincount(self._source, minlength=len(denominators)).cumsum()
        )
        levels, self._level_sizes = np.unique_counts(self._rates << 32 | self._source)
        self._level_rates = levels >> 32
        self._level_sources = levels & 0xFFFFFFFF

    def pairs(self, source: int) -> pa.RecordBatch:
        """Compute this block's contribution to the divergence of ``source`` from each other source.

        The baseline assumes every term has a zero count in both sources. It is corrected for each
        side's terms, grouped by their few distinct rates, and then for the terms the two share.
        """
        n_sources = len(self.sources)
        zero_rates = self._unused_rates
        baseline = _chi_square_terms(zero_rates[source], zero_rates)
        other_delta = (
            _chi_square_terms(zero_rates[source], self._level_rates)
            - baseline[self._level_sources]
        )
        is_source_level = self._level_sources == source
        source_delta = (
            _chi_square_terms(self._level_rates[is_source_level, None], zero_rates)
            - baseline
        )

        entries = self._entries_of(source)
        stripes = self._stripe[entries]
        stripe_entries = concat_ranges(self._starts[stripes], self._widths[stripes])
        others = self._source[stripe_entries]
        q = self._rates[stripe_entries]
        p = np.repeat(self._rates[entries], self._widths[stripes])
        shared_delta = (
            _chi_square_terms(p, q)
            - _chi_square_terms(p, zero_rates[others])
            - _chi_square_terms(zero_rates[source], q)
        )

        values = (
            len(self._terms) * baseline
            + self._level_sizes[is_source_level] @ source_delta
        )
        values += _sum_by_index(
            self._level_sources, self._level_sizes * other_delta, n_sources
        )
        values += _sum_by_index(others, shared_delta + baseline[others], n_sources)
        is_other = np.arange(n_sources) != source
        return self._findings(
            source, "pair", self.sources.filter(is_other), values[is_other]
        )

    def telling_terms(self, source: int, top_terms: int) -> pa.RecordBatch:
        """Return this block's candidates for the most distinctive ``top_terms`` of ``source``."""
        entries = self._entries_of(source)
        entries = entries[
            self._rates[entries] > self._language_rates[self._stripe[entries]]
        ]
        values = _chi_square_terms(
            self._rates[entries], self._language_rates[self._stripe[entries]]
        )
        top_indices = np.argsort(-values, kind="stable")[:top_terms]
        terms = self._terms.take(self._stripe[entries[top_indices]])
        return self._findings(source, "term", terms, values[top_indices])

    def _entries_of(self, source: int) -> np.ndarray:
        return self._by_source[self._firsts[source] : self._firsts[source + 1]]

    def _findings(
        self, source: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        labels = {"lang": self.lang, "source": self.sources[source], "part": part}
        label_columns = {
            name: pa.repeat(label, len(items)) for name, label in labels.items()
        }
        return pa.record_batch({**label_columns, "item": items, "value": values})


def smoothed_rates(counts: np.ndarray, denominators: np.ndarray | int) -> np.ndarray:
    """Compute smoothed occurrences per billion, using Python integers if int64 would overflow."""
    fits_int64 = counts.max(initial=0) < np.iinfo(np.int64).max // _RATE_SCALE - 1
    exact_counts = counts.astype(np.int64 if fits_int64 else object)
    return (1 + _RATE_SCALE * (exact_counts + 1) // denominators).astype(np.int64)


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums
