"""Parity bitmap filter that prunes dissimilar set pairs at a fraction of a full comparison's cost.

Each bit is the parity of the number of a set's shingles in one hash bucket. The Hamming distance
between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al.
2020). Bitmap width scales with set size, so the bound is equally tight for texts of any length.
Widths are powers of two, so a wider bitmap can be XOR-folded to match a narrower one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BITS_PER_SHINGLE = 4


def build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a set's parity bitmap, with four to eight bits per hash and at least 64 bits in total."""
    width = 1 << max(_BITS_PER_SHINGLE * len(hashes) - 1, 63).bit_length()
    counts = np.bincount((hashes % width).astype(np.int64), minlength=width)
    return np.packbits(counts & 1).tobytes()


def find_candidate_matches(
    sizes: np.ndarray, bitmaps: Sequence[bytes], blocks: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Find potentially similar pairs of sets within a single block or across two blocks.

    Yields:
        A set's index and the indices of its candidate matches, closest first. Each pair is yielded
        once, under either of its two sets.
    """
    widths = np.array(list(map(len, bitmaps)))
    for width in np.unique(widths):
        # Each pair is compared at the bitmap width of its smaller set.
        is_eligible = (widths >= width) & (
            sizes * percent <= 100 * sizes[widths == width].max()
        )
        eligible = np.flatnonzero(is_eligible)
        eligible = eligible[np.argsort(blocks[eligible], kind="stable")]
        bits = _drop_constant_bits([_fold_bitmap(bitmaps[i], width) for i in eligible])
        last_block_start = np.searchsorted(blocks[eligible], blocks.max())
        for position, probe in enumerate(eligible[blocks[eligible] == blocks.min()]):
            candidate_slice = slice(max(position + 1, last_block_start), None)
            candidates = eligible[candidate_slice]
            hamming_distances = np.bitwise_count(
                bits[candidate_slice] ^ bits[position]
            ).sum(axis=1, dtype=np.int64)
            min_differences = np.maximum(
                hamming_distances, abs(sizes[candidates] - sizes[probe])
            )
            total_sizes = sizes[candidates] + sizes[probe]
            matches = np.flatnonzero(
                (min_differences * (100 + percent) <= total_sizes * (100 - percent))
                & (np.minimum(widths[candidates], widths[probe]) == width)
            )
            if len(matches):
                yield probe, candidates[
                    matches[np.argsort(min_differences[matches] / total_sizes[matches])]
                ]


def _fold_bitmap(bitmap: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint8).reshape(-1, width))


def _drop_constant_bits(bitmaps: Sequence[np.ndarray]) -> np.ndarray:
    """Pack bitmaps into rows of 64-bit words, dropping bits equal in all (e.g. from a shared template)."""
    stacked = np.stack(bitmaps)
    varying_bits = np.flatnonzero(
        np.unpackbits(np.bitwise_or.reduce(stacked ^ stacked[0]))
    )
    packed = np.stack(
        [np.packbits(np.unpackbits(bitmap)[varying_bits]) for bitmap in bitmaps]
    )
    return np.pad(packed, [(0, 0), (0, 8 - packed.shape[1] % 8)]).view(np.uint64)
