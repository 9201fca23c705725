"""Word shingling and Jaccard similarity checks for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from limnoflow.llm.tasks import mix_hash64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold that define near-duplicate texts.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size produces a single shingle of all its words; a text without words produces none.

    Attributes:
        words: Number of words per shingle.
        percent: Minimum Jaccard similarity of the two shingle sets, as a percentage.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingles = words
        for offset in range(1, min(self.words, len(words))):
            shingles = mix_hash64(shingles[:-1]) + words[offset:]
        shingles = np.sort(shingles)
        return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts meet the threshold, using their exact, unhashed shingle sets."""
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        return self._suffices(len(left & right), len(left) + len(right))

    def hashes_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Like :meth:`links`, but much faster because it compares results of :meth:`hashes`."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return self._suffices(n_shared, len(left) + len(right))

    def _suffices(self, n_shared: int, total_size: int) -> bool:
        return n_shared > 0 and 100 * n_shared >= self.percent * (total_size - n_shared)

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )
