"""A compressed FM-index over integer symbols, with vectorized backward search."""

from __future__ import annotations

import numpy as np

from streamlens.llm import arrays
from streamlens.llm.suffix_sort import sort_suffixes

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of `bit_width`-bit values, stored as one packed bit vector and rank directory per level."""

    def __init__(self, values: np.ndarray, bit_width: int):
        self._levels = []
        for level in range(bit_width):
            is_set = (values >> level & 1).astype(bool)
            padded = np.concatenate([is_set, np.zeros(64 - len(is_set) % 64, bool)])
            words = np.packbits(padded, bitorder="little").view("<u8")
            rank_directory = arrays.lengths_to_offsets(np.bitwise_count(words)).astype(
                np.int32
            )
            self._levels.append(
                (words, rank_directory, len(is_set) - int(rank_directory[-1]))
            )
            values = np.concatenate([values[~is_set], values[is_set]])

    @property
    def nbytes(self) -> int:
        """Memory used by the tree, in bytes."""
        return sum(
            words.nbytes + rank_directory.nbytes
            for words, rank_directory, _ in self._levels
        )

    def sorted_rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each value and position, count all smaller values plus the equal values before that position."""
        for level, (words, rank_directory, n_zeros) in enumerate(self._levels):
            word_index = positions >> 6
            ones_before = rank_directory[word_index] + np.bitwise_count(
                words[word_index] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(
                values >> level & 1, n_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of a text in wavelet trees. The text and its suffix array are not stored.

    Symbols are encoded in descending frequency order and grouped by code length. One tree stores the group ids and
    one tree per group stores the remaining bits, so frequent symbols use fewer bits (Barbay et al., 2010).
    """

    def __init__(self, text: np.ndarray, max_match_length: int):
        """Index a non-empty text of small non-negative integers for matches of up to `max_match_length` symbols."""
        self._longest_match = max_match_length
        self._size = len(text) + 1
        counts = np.bincount(text)
        alphabet = np.argsort(-counts)[: np.count_nonzero(counts)]
        # Code 1 is the end-of-text sentinel. Code 0 marks symbols absent from the text and the start of a query.
        self._codes = np.zeros(len(counts) + 1, np.int32)
        self._codes[alphabet] = np.arange(2, len(alphabet) + 2)
        encoded = np.append(self._codes[text], 1)
        bwt = encoded[sort_suffixes(encoded, 1, max_match_length) - 1]
        groups = self._group_of(bwt)
        group_sizes = np.bincount(groups)
        self._group_starts = arrays.lengths_to_offsets(group_sizes)
        self._groups = WaveletTree(groups, (len(group_sizes) - 1).bit_length())
        self._members = [
            WaveletTree(bwt[groups == group], group)
            for group in range(len(group_sizes))
        ]

    @property
    def nbytes(self) -> int:
        """Memory used by the BWT, in bytes."""
        return sum(tree.nbytes for tree in (self._groups, *self._members))

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each end offset, find the longest suffix of `query[:end]` occurring at least `occurrences` times in the text.

        Returns the match lengths and the first row of each match's suffix array interval. Two matches of the same
        length share that row if and only if they are equal.
        """
        lengths = np.zeros(len(ends), np.int64)
        rows = np.zeros(len(ends), np.int64)
        codes = np.append(0, self._codes.take(query, mode="clip"))
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(self._longest_match):
            if not len(active):
                break
            symbols = codes[ends[active] - length]
            intervals = self._step_back(np.maximum(symbols, 1), intervals)
            is_match = (symbols > 0) & (intervals[1] - intervals[0] >= occurrences)
            active = active[is_match]
            intervals = intervals.compress(is_match, axis=1)
            lengths[active], rows[active] = length + 1, intervals[0]
        return lengths, rows

    def _step_back(self, codes: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the intervals of the patterns with `codes` prepended."""
        groups = self._group_of(codes)
        intervals = self._groups.sorted_rank(groups, intervals)
        for group in np.flatnonzero(np.bincount(groups)):
            indices = np.flatnonzero(groups == group)
            start = self._group_starts[group]
            local_intervals = intervals.take(indices, axis=1) - start
            intervals[:, indices] = start + self._members[group].sorted_rank(
                codes[indices], local_intervals
            )
        return intervals

    @staticmethod
    def _group_of(codes: np.ndarray) -> np.ndarray:
        return (np.frexp(codes)[1] - 1).astype(np.uint8)
