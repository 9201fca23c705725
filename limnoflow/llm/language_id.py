"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte 4-grams, and each document as a mixture
of languages (Lui, Lau and Baldwin 2014). Expectation-maximisation (EM) fits the mixture weights for
a given set of languages. The set is built greedily, starting with the most likely language and
adding more while the log-likelihood gain exceeds a penalty. A uniform component models unseen
languages, so that text in an unknown language scores low instead of being mistaken for a known one.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from limnoflow.llm.tables import doc_id, save
from limnoflow.llm.tasks import (
    WorkerSingleton,
    blocks,
    map_rows,
    concat_ranges,
    row_udf,
    sanitize_text,
)

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_LIKELIHOOD_FLOOR = 0.01
_COMMON_SHARE = 0.25
_CHARACTERS_PER_BATCH = 16 << 20
_MAX_EM_STEPS = 100
_EM_TOLERANCE = 1e-3
_CANDIDATE_INITIAL_SHARE = 0.1
# Maps every non-letter ASCII byte to a space.
_LETTERS_ONLY_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram profiles, stored so that memory scales with the n-grams observed.

    An n-gram's likelihood, relative to the uniform distribution, is a floor plus a *boost*.

    Attributes:
        languages: Sorted language names.
        common: Dense boost matrix for the buckets used by many languages. Row 0 is all zeros.
        rows: Each bucket's row index in ``common``.
        starts: CSR-style offsets into ``owners`` and ``boosts`` for the remaining buckets.
        owners: Language index of each sparse entry.
        spare: Per-language boost added to every bucket, redistributing its pruned counts.
    """

    languages: tuple[str, ...]
    common: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    boosts: np.ndarray
    spare: np.ndarray

    @classmethod
    def of(cls, profiles: Mapping[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        """Build a model indexed by bucket from each language's buckets and boosts."""
        languages = sorted(profiles)
        langs_per_bucket = np.zeros(_NUM_BUCKETS, np.int64)
        for buckets, _ in profiles.values():
            langs_per_bucket[buckets] += 1
        is_common = langs_per_bucket >= max(_COMMON_SHARE * len(languages), 1)
        rows = is_common.cumsum() * is_common
        starts = np.append(0, (langs_per_bucket * ~is_common).cumsum())
        common = np.zeros((rows.max() + 1, len(languages)), np.float32)
        owners = np.empty(starts[-1], np.int32)
        boosts = np.empty(starts[-1], np.float32)
        next_slot = starts.copy()
        spare = np.zeros(len(languages), np.float32)
        for lang_idx, lang in enumerate(languages):
            buckets, lang_boosts = profiles[lang]
            common_mask = is_common[buckets]
            common[rows[buckets[common_mask]], lang_idx] = lang_boosts[common_mask]
            slots = next_slot[buckets[~common_mask]]
            owners[slots], boosts[slots] = lang_idx, lang_boosts[~common_mask]
            next_slot[buckets[~common_mask]] += 1
            spare[lang_idx] = round(
                1
                - _LIKELIHOOD_FLOOR
                - lang_boosts.sum(dtype=np.float64) / _NUM_BUCKETS,
                6,
            )
        return cls(
            tuple(languages),
            common,
            rows.astype(np.int32),
            starts,
            owners,
            boosts,
            spare,
        )

    def predict(
        self, text: str, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language, its share and all detected languages by descending share."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        evidence = _NgramEvidence(self, text)
        monolingual_scores = evidence.log_gains(
            np.full_like(evidence.counts, 1 / _LIKELIHOOD_FLOOR)
        )
        selected, shares = _select_languages(
            evidence, _argmax_with_tolerance(monolingual_scores), penalty
        )
        ranked = sorted(
            zip(selected, shares.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        detected = [
            (self.languages[i], min(s, 1.0))
            for i, s in ranked
            if i < len(self.languages)
        ]
        primary_lang, share = (
            detected[0]
            if detected
            else (self.languages[_argmax_with_tolerance(monolingual_scores[:-1])], 0.0)
        )
        return primary_lang, share, detected


class _NgramEvidence:
    """A text's distinct n-grams and their boosts. The unknown language has the last index."""

    def __init__(self, model: LanguageModel, text: str) -> None:
        buckets, counts = np.unique(hash_ngrams(text), return_counts=True)
        self.counts = counts.astype(np.float32)
        self.n_known = len(model.languages)
        self._table = np.full(
            (len(buckets), self.n_known + 1), 1 - _LIKELIHOOD_FLOOR, np.float32
        )
        self._table[:, :-1] = (
            model.common.take(model.rows.take(buckets), axis=0) + model.spare
        )
        starts = model.starts.take(buckets)
        sizes = model.starts.take(buckets + 1) - starts
        entries = concat_ranges(starts, sizes)
        self._grams = np.arange(len(buckets)).repeat(sizes)
        self._owners = model.owners.take(entries)
        self._boosts = model.boosts.take(entries)
        self._spare = model.spare.take(self._owners)

    def likelihoods(self, lang_idx: int) -> np.ndarray:
        """Return each n-gram's likelihood under the given language."""
        result = _LIKELIHOOD_FLOOR + self._table[:, lang_idx]
        lang_mask = self._owners == lang_idx
        result[self._grams[lang_mask]] += self._boosts[lang_mask]
        return result

    def weighted_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of n-gram likelihoods for each language."""
        sparse_sums = self._by_language(weights[self._grams] * self._boosts)
        return _LIKELIHOOD_FLOOR * weights.sum() + weights @ self._table + sparse_sums

    def log_gains(self, scales: np.ndarray) -> np.ndarray:
        """Sum log(1 + boost * scale) over all n-gram occurrences for each language."""
        sparse_ratios = self._boosts / (1 / scales[self._grams] + self._spare)
        sparse_gains = self.counts[self._grams] * np.log(1 + sparse_ratios)
        return self.counts @ np.log(
            1 + self._table * scales[:, None]
        ) + self._by_language(sparse_gains)

    def _by_language(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, values, self.n_known + 1)


def train_language_model(docs: DataFrame, max_entries: int = 1 << 23) -> LanguageModel:
    """Train a model for any number of languages by counting all ``text`` n-grams per ``lang``.

    Rows with a null language or no n-grams are skipped, duplicate rows are counted each time, and
    other columns are ignored. Empty input gives a model with no languages.

    Executors aggregate the counts into one packed array per language. The model is broadcast, so it
    is capped at ``max_entries`` counts of 4 to 16 bytes each. Above the cap, the largest profiles
    prune their rarest n-grams and spread that probability mass uniformly. No language is dropped.
    """
    labelled_df = docs.select(col("lang").cast("string"), sanitize_text()).where(
        "lang IS NOT NULL"
    )
    sorted_counts = sort_array(collect_list(struct("counts", "buckets")), asc=False)
    packed_df = save(
        map_rows(
            labelled_df,
            _count_ngrams,
            "lang string, buckets array<int>, counts array<long>",
        )
        .select("lang", inline(arrays_zip("buckets", "counts")))
        .groupBy("lang", "buckets")
        .agg(F.sum("counts").alias("counts"))
        .groupBy("lang")
        .agg(
            count("*").alias("size"),
            F.sum("counts").alias("n"),
            sorted_counts.alias("seen"),
        )
    )
    entry_limit = _max_entries_per_language(
        [size for (size,) in packed_df.select("size").collect()], max_entries
    )
    pruned_cols = (
        F.slice(f"seen.{name}", 1, entry_limit) for name in ("buckets", "counts")
    )
    profiles = {}
    for lang, n, buckets, counts in zip(
        *packed_df.select("lang", "n", *pruned_cols).toArrow().columns
    ):
        boosts = counts.values.to_numpy() * (
            (1 - _LIKELIHOOD_FLOOR) * _NUM_BUCKETS / n.as_py()
        )
        profiles[lang.as_py()] = buckets.values.to_numpy(), boosts.astype(np.float32)
    return LanguageModel.of(profiles)


def predict_language(
    spark: SparkSession, model: LanguageModel, penalty: float = 2.0
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``languages``, using only the full ``text``.

    ``score`` is the share of the text written in ``lang_pred``. Ties are broken by language name.
    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Each additional language must increase the log-likelihood by ``penalty`` times the
    log of the n-gram count. The default corresponds to the Bayesian information criterion (BIC),
    adjusted for each byte appearing in four n-grams.
    """
    shared_model = WorkerSingleton(spark, lambda: model)
    return row_udf(
        lambda text: shared_model.get().predict(text, penalty), _PREDICTION_SCHEMA
    )(sanitize_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row.

    Duplicate rows and null ids are preserved, and other columns are ignored regardless of name.
    Empty input gives an empty result.
    """
    prediction = predict_language(docs.sparkSession, model, penalty)
    return docs.select(doc_id(), prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows with at least ``min_share`` of their text in the ``wanted`` languages.

    All columns are preserved. ``wanted`` defaults to every language in the model. Rows with none of
    the wanted languages are always dropped.
    """
    detected = predict_language(docs.sparkSession, model)["languages"]
    wanted_langs = list(model.languages if wanted is None else wanted)
    shares = F.filter("found", lambda entry: entry.lang.isin(wanted_langs)).share
    total_share = aggregate(shares, lit(0.0), lambda acc, share: acc + share)
    scored_df = docs.select(struct("*").alias("doc"), detected.alias("found"))
    return scored_df.where((F.size(shares) > 0) & (total_share >= min_share)).select(
        "doc.*"
    )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of each byte 4-gram in the text's lowercased words."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    padded = b" ".join([b"", *words, b""]).ljust(4)
    ngrams = np.ndarray(len(padded) - 3 if words else 0, "<u4", padded, strides=(1,))
    return (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)


def _count_ngrams(rows: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    for batch in blocks(rows, lambda row: max(len(row[1]), 256), _CHARACTERS_PER_BATCH):
        for lang, lang_rows in groupby(sorted(batch, key=itemgetter(0)), itemgetter(0)):
            counts = np.zeros(_NUM_BUCKETS, np.int64)
            for _, text in lang_rows:
                np.add.at(counts, hash_ngrams(text), 1)
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield lang, buckets, counts[buckets]


def _max_entries_per_language(sizes: list[int], budget: int) -> int:
    """Return the per-language entry limit for ``budget``, leaving smaller profiles unpruned."""
    for n_allocated, size in enumerate(sorted(sizes)):
        if size > (fair_share := budget // (len(sizes) - n_allocated)):
            return max(fair_share, 1)
        budget -= size
    return _NUM_BUCKETS


def _argmax_with_tolerance(scores: np.ndarray) -> int:
    """Return the index of the first maximum, treating scores within rounding error as tied."""
    return int((scores >= scores.max() * (1 - 1e-6)).argmax())


def _select_languages(
    evidence: _NgramEvidence, initial_lang_idx: int, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Greedily add languages to the initial one while the penalised likelihood improves."""
    counts = evidence.counts
    total = float(evidence.counts.sum())
    min_gain = penalty * math.log1p(total)
    selected = [initial_lang_idx]
    shares = np.ones(1, np.float32)
    mixture = evidence.likelihoods(initial_lang_idx)
    while len(selected) <= evidence.n_known:
        # By Jensen's inequality, this is an upper bound on the gain from any other mixture.
        if (
            total
            * math.log(evidence.weighted_likelihoods(counts / mixture).max() / total)
            <= min_gain
        ):
            break
        gains = evidence.log_gains(
            1 / ((1 / _CANDIDATE_INITIAL_SHARE - 1) * mixture + _LIKELIHOOD_FLOOR)
        )
        gains[selected] = -np.inf
        candidates = [*selected, _argmax_with_tolerance(gains)]
        initial_shares = np.append(
            (1 - _CANDIDATE_INITIAL_SHARE) * shares,
            np.float32(_CANDIDATE_INITIAL_SHARE),
        )
        components = np.stack(list(map(evidence.likelihoods, candidates)))
        new_shares, new_mixture = _fit_mixture_weights(
            components, counts / total, initial_shares
        )
        if counts @ np.log(new_mixture / mixture) <= min_gain:
            break
        selected = candidates
        shares = new_shares
        mixture = new_mixture
    return selected, shares


def _fit_mixture_weights(
    components: np.ndarray, frequencies: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the mixture weights by EM and return them with each n-gram's mixture likelihood."""
    for _ in range(_MAX_EM_STEPS):
        prev_shares = shares
        shares = shares * (components @ (frequencies / (shares @ components)))
        if abs(shares - prev_shares).max() < _EM_TOLERANCE:
            break
    return shares, shares @ components
