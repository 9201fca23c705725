"""Count byte-pair encoding (BPE) tokens using a min-heap and a doubly linked list.

Each word starts as a list of single symbols, with its adjacent pairs in a heap ordered by merge
rank. The lowest-ranked pair is popped and merged, and the two resulting pairs are pushed. Each
merge removes one symbol, so the token count is the initial symbol count minus the number of merges
and no token id lookup is needed. A word of n symbols takes O(n log n) time, even if it is long and
repetitive.

The tokenizer library is used only for normalisation and pre-tokenisation, as configured in the
tokenizer file. Each worker caches the token counts of the words it has processed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from limnoflow.llm.tables import doc_id
from limnoflow.llm.tasks import WorkerSingleton, batch_udf, text_bytes, sanitize_text
from limnoflow.llm.vocabularies import split_words

MergeRankFn = Callable[[tuple[str, str]], float | None]
TextCounter = Callable[[str], int]
BatchCounter = Callable[[pa.Array], pa.Array]

_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 48
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_RE = re.compile(f" [{_LATIN_LETTERS}]+")
# SentencePiece encodes a space as U+2581, which marks the start of a word.
_SENTENCEPIECE_WORD_RE = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PIECE_RE = re.compile("[^▁]▁")
_PROBE_TEXT = (
    "It's 10 o'clock in  New York , they\nsaid.\n\nA naïve line \n ends in 日本 語 ꧁ ."
)
_PUNCTUATION_PROBE_TEXT = "Wait, what?! See www.example.org: one;two... yes! Done."


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, by_word: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, without a shuffle.

    Counts match the tokenizer library's, without BOS/EOS tokens, truncation or padding. Null text
    is treated as empty and has no tokens. Pairs of equal rank are merged left to right. Duplicate
    rows and rows with a null id are counted normally, extra columns are ignored regardless of
    name, and empty input produces an empty result.

    Args:
        tokenizer_file: A BPE vocabulary: either a tokenizers ``.json`` file (special tokens count
            as one token) or a SentencePiece ``.model`` file (special tokens are plain text).
        limit: Documents with more tokens than this are flagged as ``over_limit``.
        by_word: Normalise each distinct word only once, which is several times faster. Requires a
            ``.json`` tokenizer that uses no context across a space or between a letter and the
            following punctuation. Most incompatible tokenizers are detected and rejected.
    """
    counter_factory = make_counter_factory(tokenizer_file, by_word)
    counter_factory()
    counter = WorkerSingleton(docs.sparkSession, counter_factory)
    n_tokens = batch_udf(lambda texts: counter.get()(texts), "long")(sanitize_text())
    n_bytes = length(text_bytes()).cast("long")
    counts_df = docs.select(
        doc_id(), n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def make_counter_factory(
    tokenizer_file: str, by_word: bool = False
) -> Callable[[], BatchCounter]:
    """Return a picklable factory that builds the counter, or raises for unsupported tokenizers."""
    path = Path(tokenizer_file)
    if path.suffix == ".json":
        return partial(_build_bpe_counter, path.read_text(encoding="utf-8"), by_word)
    if path.suffix == ".model":
        return partial(_build_sentencepiece_counter, path.read_bytes())
    raise ValueError(f"{tokenizer_file} is neither a .json nor a .model file")


def count_bpe_tokens(symbols: list[str], get_rank: MergeRankFn) -> int:
    """Return the token count after applying all BPE merges. Modifies ``symbols`` in place."""
    n_symbols = len(symbols)
    pairs = enumerate(zip(symbols, symbols[1:]))
    heap = [
        (rank, idx, pair) for idx, pair in pairs if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    prev_links = list(range(-1, n_symbols))
    next_links = list(range(1, n_symbols + 1))
    n_merges = 0
    while heap:
        _, idx, (left, right) = heappop(heap)
        # Skip stale entries: a pair stays in the heap after one of its symbols merges elsewhere.
        if symbols[idx] != left or symbols[right_idx := next_links[idx]] != right:
            continue
        n_merges += 1
        symbols[idx] = merged = left + right
        symbols[right_idx] = ""
        prev_idx = prev_links[idx]
        next_idx = next_links[right_idx]
        next_links[idx], prev_links[next_idx] = next_idx, idx
        if (
            prev_idx >= 0
            and (rank := get_rank(pair := (symbols[prev_idx], merged))) is not None
        ):
            heappush(heap, (rank, prev_idx, pair))
        if (
            next_idx < n_symbols
            and (rank := get_rank(pair := (merged, symbols[next_idx]))) is not None
        ):
            heappush(heap, (rank, idx, pair))
    return n_symbols - n_merges


class _TokenCountCache(dict):
    """Token count cache for short words. When full, evicts the newer (typically rarer) half."""

    def __init__(self, count: TextCounter) -> None:
        self._count = count

    def __missing__(self, word: str) -> int:
        n_tokens = self._count(word)
        if len(self) >= _MAX_CACHED_WORDS:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens

    def total(self, words: list[str]) -> int:
        return sum(map(self.__getitem__, words))


def _count_per_text(count: TextCounter, texts: pa.Array) -> pa.Array:
    return pa.array(map(count, texts.to_pylist()), pa.int64())


def _count_by_distinct_word(counts: _TokenCountCache, texts: pa.Array) -> pa.Array:
    words, word_offsets = split_words(texts, at_stops=True)
    dict_encoded = words.dictionary_encode()
    token_counts = np.fromiter(
        map(counts.__getitem__, dict_encoded.dictionary.to_pylist()), np.int64
    )
    return pa.array(
        np.diff(
            np.append(0, token_counts[dict_encoded.indices.to_numpy()].cumsum())[
                word_offsets
            ]
        )
    )


def _build_bpe_counter(definition: str, by_word: bool) -> BatchCounter:
    """Build a counter from tokenizer JSON, ranking merges by their position in the merge list."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    _reject_unsupported_options(model, added_tokens)
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    get_rank = {tuple(pair): rank for rank, pair in enumerate(pairs)}.get
    word_suffix = model.get("end_of_word_suffix") or ""
    alphabet = {
        symbol for symbol in model["vocab"] if len(symbol) in (1, 1 + len(word_suffix))
    }
    drops_unknown = model.get("unk_token") is None

    def count_word(word: str) -> int:
        symbols = [*word[:-1], word[-1] + word_suffix] if word else []
        if drops_unknown and not alphabet.issuperset(symbols):
            symbols = [symbol for symbol in symbols if symbol in alphabet]
        return count_bpe_tokens(symbols, get_rank)

    pre_tokenize = _build_pre_tokenizer(Tokenizer.from_str(definition))
    cache = _TokenCountCache(count_word)
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    special_token_re = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count_text(text: str) -> int:
        total = -1
        for segment in special_token_re.split(text):
            total += 1 + cache.total(pre_tokenize(segment))
        return total

    text_counter = partial(_count_per_text, count_text)
    word_counter = partial(_count_by_distinct_word, _TokenCountCache(count_text))
    probes = pa.array([_PROBE_TEXT, _PUNCTUATION_PROBE_TEXT, *special_tokens])
    if by_word and word_counter(probes) != text_counter(probes):
        raise ValueError("this tokenizer cannot be applied word by word")
    return word_counter if by_word else text_counter


def _build_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalises text and splits it into words that merges never cross.

    Calling the library costs more than merging a word. If the tokenizer maps a space followed by
    Latin letters to a single word, character by character, such inputs take a fast path through
    a precomputed translation table.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    prefix = "".join(pre_tokenize(" a"))[:-1]
    char_map = {
        ord(letter): "".join(pre_tokenize(f" {letter}"))[len(prefix) :]
        for letter in _LATIN_LETTERS
    }

    def pre_tokenize_fast(text: str) -> list[str]:
        return (
            [prefix + text[1:].translate(char_map)]
            if _PLAIN_WORD_RE.fullmatch(text)
            else pre_tokenize(text)
        )

    all_bigrams = " " + "".join(map("".join, product(_LATIN_LETTERS, repeat=2)))
    return (
        pre_tokenize_fast
        if pre_tokenize_fast(all_bigrams) == pre_tokenize(all_bigrams)
        else pre_tokenize
    )


def _reject_unsupported_options(model: dict, added_tokens: list[dict]) -> None:
    if model["type"] != "BPE":
        raise ValueError(f"a {model['type']} vocabulary has no merges to count")
    model_options = (
        "dropout continuing_subword_prefix fuse_unk byte_fallback ignore_merges".split()
    )
    token_options = "single_word lstrip rstrip normalized".split()
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"tokens cannot be counted with the options {', '.join(unsupported)}"
        )


def _build_sentencepiece_counter(serialized: bytes) -> BatchCounter:
    """Build a counter that merges symbol pairs into vocabulary pieces, highest score first."""
    model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in normal_ids}

    def count_word(word: str) -> int:
        extra_byte_tokens = sum(
            len(symbol.encode()) - 1 for symbol in word if symbol not in ranks
        )
        return (
            count_bpe_tokens(list(word), lambda pair: ranks.get("".join(pair)))
            + extra_byte_tokens
        )

    cache = _TokenCountCache(count_word)

    def count_text(text: str) -> int:
        return cache.total(_SENTENCEPIECE_WORD_RE.findall(model.normalize(text)))

    if any(map(_CROSS_WORD_PIECE_RE.search, ranks)) or count_text(_PROBE_TEXT) != len(
        model.encode(_PROBE_TEXT)
    ):
        raise ValueError(
            "only word-wise byte-pair models with byte fallback can be counted"
        )
    return partial(_count_per_text, count_text)
