"""Quality filters based on tokenizer fertility, measured with public tokenizers.

Prose tokenizes at a compression rate typical of its language. Tables, all-caps text, markup and
mojibake need more tokens per character or trigger byte fallback, and spam repeats a few tokens.
Each script has fixed thresholds, which are independent of the amount of low-quality data. Rates
still vary widely between languages within those thresholds, so narrower per-language bands are
fitted to the documents that pass.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    from_json,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from limnoflow.llm.tables import doc_id, with_join_hint, save
from limnoflow.llm.tasks import (
    WorkerSingleton,
    batch_udf,
    iter_list_views,
    sanitize_text,
)
from limnoflow.llm.vocabularies import WordCache, build_tiktoken_tokenizer, read_ranks

# Maps the first code point of each range of Unicode blocks to its script ("" for non-letters).
_SCRIPT_BLOCKS = {
    0x0000: "",
    0x0041: "Latin",
    0x005B: "",
    0x0061: "Latin",
    0x007B: "",
    0x00C0: "Latin",
    0x02B0: "",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0900: "Devanagari",
    0x0980: "Brahmic",
    0x0E00: "Thai",
    0x0E80: "Brahmic",
    0x10A0: "Georgian",
    0x1100: "Other",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Brahmic",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "",
    0x20000: "Han",
    0xE0000: "",
}
_SCRIPTS = sorted(set(_SCRIPT_BLOCKS.values()))
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_TOKENS_PER_BLOCK = 64

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_pieces",
)
# Minimum margin of each metric's band below and above the quartiles.
_METRIC_BAND_PARAMS = {
    "chars_per_piece": (0.5, 0.8),
    "chars_per_token": (0.4, 0.8),
    "fallback_share": (math.inf, 0.1),
    "token_entropy": (0.05, math.inf),
}


class FertilityThresholds(NamedTuple):
    """Minimum characters per token, maximum byte-fallback rate and minimum entropy for prose."""

    chars_per_token: float
    fallback_share: float
    token_entropy: float


# Keyed by script or language, for a 32,000-piece model and a 50,000-token multilingual vocabulary.
# Both encode Ethiopic and most Brahmic scripts as raw bytes, so for those scripts only the
# per-language band is informative.
DEFAULT_THRESHOLDS = {
    "Latin": FertilityThresholds(1.9, 0.25, 0.75),
    "Cyrillic": FertilityThresholds(1.6, 0.25, 0.6),
    "Greek": FertilityThresholds(1.45, 0.25, 0.55),
    "Armenian": FertilityThresholds(0.72, 0.42, 0.55),
    "Georgian": FertilityThresholds(0.35, 0.15, 0.55),
    "Hebrew": FertilityThresholds(1.45, 0.25, 0.55),
    "Arabic": FertilityThresholds(1.35, 0.25, 0.55),
    "Devanagari": FertilityThresholds(0.75, 0.35, 0.55),
    "Thai": FertilityThresholds(0.85, 0.25, 0.55),
    "Kana": FertilityThresholds(0.7, 0.35, 0.55),
    "Han": FertilityThresholds(0.58, 0.65, 0.55),
    "Hangul": FertilityThresholds(0.9, 0.6, 0.55),
    "Brahmic": FertilityThresholds(0.3, 1, 0.35),
    "Ethiopic": FertilityThresholds(0.3, 1, 0.35),
    "Other": FertilityThresholds(0.3, 0.65, 0.35),
    **dict.fromkeys(
        ["ba", "cv", "kk", "ky", "mn", "sah", "tg", "tt"],
        FertilityThresholds(1.1, 0.35, 0.6),
    ),
    **dict.fromkeys(
        ["az", "ee", "gn", "ig", "mt", "tk", "yo"], FertilityThresholds(1.1, 0.35, 0.7)
    ),
}


@dataclass(frozen=True)
class QualityRules:
    """Criteria a document must meet to pass the quality filter.

    Attributes:
        min_words: The minimum word count.
        max_repeat_percent: The maximum percentage of words covered by repeated 5-grams.
        reach: How far a band extends beyond the quartiles, in interquartile ranges.
        steady_tokens: The token count below which bands widen to allow for sampling noise.
        steady_documents: The sample size at which a band is widened by a factor of 1.4.
        limits: Fixed thresholds by language or script; language takes precedence.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    steady_tokens: int = 150
    steady_documents: int = 10
    limits: Mapping[str, FertilityThresholds] = field(
        default_factory=DEFAULT_THRESHOLDS.copy
    )


class FertilityScorer:
    """Computes text metrics with a byte-fallback SentencePiece model and a byte-level vocabulary."""

    def __init__(self, piece_model: bytes, ranks: dict[bytes, int]) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._is_byte = np.array([model.is_byte(i) for i in range(len(model))])
        self._pieces = WordCache(
            lambda words: model.encode(
                [" ".join(w.split()) for w in words], num_threads=1
            ),
            500_000,
        )
        self._tokens = build_tiktoken_tokenizer(ranks)
        script_ids = np.array(
            [_SCRIPTS.index(name) for name in _SCRIPT_BLOCKS.values()], np.uint8
        )
        self._script_at = np.repeat(script_ids, np.diff([*_SCRIPT_BLOCKS, 0x110000]))

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return the counts, metrics and dominant script of each text."""
        encoded = (
            iter_list_views(cache.encode(texts))
            for cache in (self._pieces, self._tokens)
        )
        fields = dict.fromkeys(_COUNT_COLUMNS, pa.int64()) | dict.fromkeys(
            _METRIC_BAND_PARAMS, pa.float64()
        )
        rows = list(map(self._measure_one, texts.to_pylist(), *encoded))
        return pa.array(rows, pa.struct(fields | {"script": pa.string()}))

    def _measure_one(self, text: str, pieces: np.ndarray, tokens: np.ndarray) -> tuple:
        counts = compute_word_counts(text)
        if not len(pieces):
            return *counts, 0, *(None for _ in _METRIC_BAND_PARAMS), ""
        n_chars = counts[0] + counts[1]
        script_counts = np.bincount(
            self._script_at.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        )
        script_counts[0] = 0
        return (
            *counts,
            len(pieces),
            n_chars / len(pieces),
            len(text) / len(tokens),
            np.count_nonzero(self._is_byte.take(pieces)) / len(pieces),
            token_entropy(pieces),
            _SCRIPTS[script_counts.argmax()],
        )


def token_entropy(ids: np.ndarray) -> float:
    """Compute token entropy within 64-token blocks, normalised so that all-distinct IDs score 1.

    Whole-text entropy grows with text length, so no single band would fit all texts.
    """
    block_ids = np.arange(len(ids)) // _TOKENS_PER_BLOCK
    block_sizes = np.bincount(block_ids)
    counts = np.unique_counts(block_ids << 32 | ids).counts
    return 1 - counts @ np.log2(counts) / max(block_sizes @ np.log2(block_sizes), 1)


def compute_word_counts(text: str) -> tuple[int, int, int, int, int]:
    """A text's words, their characters, symbols, repeated lines and words in repeated windows.

    Words are separated by ASCII white space. A repeated line has a word and equals an earlier
    one. A window of five words is repeated if it occurs twice or more, the first time included.
    """
    data = text.encode()
    words = data.split()
    n_spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    n_repeat_words = 0
    if len(set(ngrams)) < len(ngrams):
        occurrences = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64)
        n_repeat_words = np.count_nonzero(
            np.convolve(occurrences > 1, np.ones(_REPEAT_WINDOW))
        )
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def measure_fertility(
    docs: DataFrame, piece_model_file: str, ranks_file: str
) -> DataFrame:
    """Compute word counts and tokenizer metrics over each row's full text, without a shuffle.

    The counts come from :func:`compute_word_counts`. ``chars_per_piece``, ``fallback_share`` and
    :func:`token_entropy` use the SentencePiece model, with whitespace runs collapsed to one space.
    ``chars_per_token`` uses the byte-level ranks. Null text is treated as empty; a text with no
    words has zero counts and null metrics. ``lang`` is passed through if present, and extra columns
    are ignored regardless of their names.
    """
    piece_model = Path(piece_model_file).read_bytes()
    ranks = read_ranks(ranks_file)
    scorer = WorkerSingleton(
        docs.sparkSession, lambda: FertilityScorer(piece_model, ranks)
    )
    fields = [
        *(f"{n} long" for n in _COUNT_COLUMNS),
        *(f"{n} double" for n in _METRIC_BAND_PARAMS),
        "script string",
    ]
    measure_udf = batch_udf(
        lambda texts: scorer.get().measure(texts), ", ".join(fields)
    )
    lang = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    metrics = docs.select(doc_id(), lang, measure_udf(sanitize_text()).alias("found"))
    return metrics.select("doc_id", "lang", "found.*")


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags, and list the failed checks in ``out_of_band``.

    ``metrics`` is the output of :func:`measure_fertility`. A row must meet its fixed thresholds and
    fall within the band for its language, or for its script if the language is null. Bands are
    fitted to all rows that pass the base rules and thresholds, including duplicates, and are wider
    for small samples. Bounds are inclusive. A text with no letters fails the ``script`` check. Rows
    with a null ID are evaluated like any other, and empty input gives an empty result.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    flagged = save(metrics.withColumn("base_failed", base_failed))
    group_key = coalesce(concat(lit("lang "), "lang"), concat(lit("script "), "script"))
    checked = flagged.withColumn("limits", _lookup_thresholds(rules))
    checked = checked.withColumns(
        {
            "peers": group_key,
            "beyond": _failed_check_names(_threshold_violations(rules)),
        }
    )
    bands = _compute_group_quartiles(
        checked.where(~col("base_failed") & (size("beyond") == 0))
    )
    outlier_metrics = _failed_check_names(
        {name: _is_outlier(name, rules) for name in _METRIC_BAND_PARAMS}
    )
    evaluated = checked.join(with_join_hint(bands), "peers", "left").select(
        *flagged.columns, array_union("beyond", outlier_metrics).alias("out_of_band")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("out_of_band") == 0)
    )


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def _sampling_noise_factor(rules: QualityRules) -> Column:
    return sqrt(greatest(try_divide(lit(rules.steady_tokens), "n_pieces"), lit(1)))


def _lookup_thresholds(rules: QualityRules) -> Column:
    """Look up a row's thresholds by language, falling back to script; null if neither matches."""
    thresholds_json = json.dumps(
        {key: thresholds._asdict() for key, thresholds in rules.limits.items()}
    )
    fields = ", ".join(f"{name}: double" for name in FertilityThresholds._fields)
    threshold_map = from_json(lit(thresholds_json), f"map<string, struct<{fields}>>")
    row_thresholds = coalesce(
        *(try_element_at(threshold_map, col(key)) for key in ("lang", "script"))
    )
    return when(col("script") != "", row_thresholds)


def _threshold_violations(rules: QualityRules) -> dict[str, Column]:
    thresholds = col("limits")
    tolerance = sqrt(_sampling_noise_factor(rules))
    return {
        "script": thresholds.isNull(),
        "chars_per_token": col("chars_per_token") * tolerance
        < thresholds["chars_per_token"],
        "fallback_share": col("fallback_share") > thresholds["fallback_share"],
        "token_entropy": col("token_entropy") * tolerance < thresholds["token_entropy"],
    }


def _compute_group_quartiles(df: DataFrame) -> DataFrame:
    """Compute per-group quartiles. Rounding keeps the aggregation state small for hot keys."""
    quartiles = (
        percentile(F.round(m, 2), [0.25, 0.5, 0.75]).alias(m)
        for m in _METRIC_BAND_PARAMS
    )
    band = struct(count("*").alias("n"), *quartiles)
    return save(df.groupBy("peers").agg(band.alias("band")))


def _is_outlier(metric: str, rules: QualityRules) -> Column:
    """Check whether a metric falls outside its group's band.

    The spread is the distance from the median to the nearer quartile, so outliers on one side must
    make up half of the group to widen the band.
    """
    q1, median, q3 = (col("band")[metric][i] for i in range(3))
    spread = least(median - q1, q3 - median)
    uncertainty = _sampling_noise_factor(rules) * sqrt(
        1 + rules.steady_documents / col("band.n")
    )
    lower_width, upper_width = (
        spread + uncertainty * greatest(2 * rules.reach * spread, lit(min_margin))
        for min_margin in _METRIC_BAND_PARAMS[metric]
    )
    return (col(metric) < median - lower_width) | (col(metric) > median + upper_width)
