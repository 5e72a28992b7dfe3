"""Shingle sets and their parity sketches.

Each shingle flips one bit of a sketch. A shingle shared by two sets flips the same bit in both, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa

from streamlens.llm import arrays

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_MIN_BAND_SIZE = 8
_BAND_RATIO = Fraction(8, 5)
_FOLDED_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A non-empty text shorter than `shingle_size` words produces one shingle. Only ASCII letters are lowercased.
    """
    data, offsets = arrays.flatten(texts)
    words = arrays.split_words(_ASCII_LOWER[data], offsets)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still produce a full shingle.
    starts = arrays.lengths_to_offsets(word_counts + shingle_size)
    padded, (text_indices, word_indices) = np.zeros(
        starts[-1], np.uint64
    ), arrays.expand_counts(word_counts)
    padded[starts[text_indices] + word_indices] = arrays.word_hashes(words.values)
    hashes = arrays.ngram_hashes(padded, shingle_size)
    sets = []
    for start, count in zip(starts.tolist(), word_counts.tolist()):
        shingles = np.sort(
            hashes[start : start + max(count - shingle_size + 1, min(count, 1))]
        )
        sets.append(shingles[arrays.run_starts(shingles)])
    return sets


class SizeBands:
    """Partitions sets into size bands whose sketch block counts exceed the maximum difference between similar sets.

    Two sets are compared in the smaller set's band. If they differ in at most d shingles, their sketches differ in at
    most d blocks. Under any global block ordering, their first d + 1 blocks must therefore overlap (prefix filtering).
    """

    def __init__(self, threshold: Fraction):
        self._shared = threshold.numerator
        self._whole = threshold.denominator
        self._tops = [_MIN_BAND_SIZE]
        while self._tops[-1] < 1 << 31:
            self._tops.append(ceil(self._tops[-1] * max(_BAND_RATIO, 1 / threshold)))

    def sketches(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (band, block keys, number of skippable keys) for each band in which the set could have a match."""
        size = len(shingles)
        for band, upper_bound in enumerate(self._tops if size else ()):
            if size * self._shared <= upper_bound * self._whole:
                # Extra blocks let even the largest sets in the band skip blocks dominated by boilerplate.
                num_blocks = self._most_differences(upper_bound) * 9 // 8 + 5
                yield band, _block_keys(
                    shingles, band, num_blocks
                ), num_blocks - self._most_differences(min(size, upper_bound)) - 1
            if size <= upper_bound:
                return

    def _most_differences(self, size: int) -> int:
        return size * (self._whole - self._shared) // self._shared


def _block_keys(shingles: np.ndarray, band: int, num_blocks: int) -> np.ndarray:
    """Return one key per 2**32-bit sketch block. The lowest bit of each key is the band's parity.

    The upper 32 bits of a shingle hash select the block and the lower 32 select the bit. The bits are never
    materialized: the XOR of their hashes fingerprints the block, and a bit that is flipped twice cancels out.
    """
    shift = np.uint64(32)
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(arrays.mix64(shingles << shift), out=prefix_xor[1:])
    block_indices = (shingles >> shift) * np.uint64(num_blocks) >> shift
    boundary_xor = prefix_xor[
        np.searchsorted(block_indices, np.arange(num_blocks + 1, dtype=np.uint64))
    ]
    block_ids = np.arange(band << 32, (band << 32) + num_blocks, dtype=np.uint64)
    return (
        arrays.mix64((boundary_xor[1:] ^ boundary_xor[:-1]) + block_ids) << np.uint64(1)
        | np.uint64(band % 2)
    ).view(np.int64)


def folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sets' sketches as rows of 64-bit words, XOR-folded to a common width of a few bits per shingle."""
    width = max(64, 1 << (_FOLDED_BITS_PER_SHINGLE * max(map(len, sets))).bit_length())
    flip_counts = (
        np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
        for shingles in sets
    )
    return np.stack(
        [
            np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)
            for counts in flip_counts
        ]
    )
