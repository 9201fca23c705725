"""Load public vocabulary files and tokenise text with a word-level cache."""

from __future__ import annotations

import base64
import os
import re
import string
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from limnoflow.llm.tasks import flatten_bytes, release_memory

# The published pre-tokenisation regex that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_LIST_TYPE = pa.list_(pa.int32())

# Lookup table of bytes that can start a UTF-8 whitespace character or a special token.
_NO_SPLIT_BEFORE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_WORDS_PER_CALL = 8192
_CHAR_CLASS_PATTERN = r"\\p\{.\}|\\s"

WordEncoder = Callable[[list[str]], Sequence[Sequence[int]]]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file; its contents are shipped to the tasks.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def expand_split_pattern() -> str:
    """Return the split pattern for :mod:`re`, with character classes expanded to match tiktoken.

    Regex engines support different Unicode versions. Without explicit code point ranges, a
    recently added letter would get different token ids here than in tiktoken.
    """
    bracketed = re.sub(
        rf"(\[.*?\])|{_CHAR_CLASS_PATTERN}",
        lambda match: match[1] or f"[{match[0]}]",
        SPLIT_PATTERN.replace(r"\S", r"[^\s]"),
    )
    return re.sub(
        _CHAR_CLASS_PATTERN, lambda match: _get_char_class_ranges(match[0]), bracketed
    )


def split_words(texts: pa.Array, at_stops: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the offset of each text's first word, plus an end offset.

    Texts are split before the last space or line feed of each whitespace run. ``at_stops`` also
    splits between an ASCII letter and any of ``.,;:!?``, which yields fewer distinct words.
    """
    data, text_offsets = flatten_bytes(texts)
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_idx[~_NO_SPLIT_BEFORE[data[whitespace_idx + 1]]]] = True
    # The lookahead from a text's last byte reads into the next text, so discard that split.
    is_boundary[text_offsets - 1] = False
    if at_stops:
        before_punct_idx = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
        is_boundary[before_punct_idx[_IS_LETTER[data[before_punct_idx]]] + 1] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)


class WordCache:
    """Tokenises batches of texts, calling the tokenizer only for uncached words.

    The ids match whole-text tokenisation for any tokenizer that uses no context across
    :func:`split_words` boundaries. Beyond ``capacity`` words, the cache evicts the most recently
    added, which tend to be the rarest.
    """

    def __init__(self, encode_words: WordEncoder, capacity: int = 1_000_000) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        ids = self._encode(texts)
        release_memory()
        return ids

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = split_words(texts)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        id_chunks = [self._ids]
        for start in range(n_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL):
            uncached_words = dict_encoded.dictionary.slice(
                start, _WORDS_PER_CALL
            ).to_pylist()
            id_chunks.append(pa.array(self._encode_words(uncached_words), ID_LIST_TYPE))
        ids = pa.concat_arrays(id_chunks)
        self._words, self._ids = (
            dict_encoded.dictionary[: self._capacity],
            ids[: self._capacity],
        )
        ids_per_word = ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )


def build_tiktoken_tokenizer(
    ranks: dict[bytes, int], capacity: int = 250_000
) -> WordCache:
    """Build a tiktoken encoder for ``ranks``, wrapped in a word cache."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return WordCache(lambda words: list(map(encoding.encode_ordinary, words)), capacity)


@cache
def _get_char_class_ranges(name: str) -> str:
    """Return a character class as code point ranges by matching all of Unicode in tiktoken."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    code_points = np.array(
        list(map(ord, bytes(probe.encode_ordinary(all_chars)).decode()))
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
