"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from streamlens.llm import arrays

_SUFFIX_BATCH_SIZE = 1 << 15


def sort_suffixes(ngrams: np.ndarray, ngram_length: int, depth: int) -> np.ndarray:
    """Return the suffix array of a text, sorted by at least the first `depth` symbols of each suffix.

    `ngrams` packs the first `ngram_length` symbols of each suffix into one number, which defines the initial buckets.
    Every suffix points to its bucket. A bucket with a common prefix of length d is sorted by the pointers at offset
    d, and its sub-buckets are refined until they are singletons or reach `depth`. Pointers are updated immediately,
    so a bucket sorted against an already refined bucket gains that bucket's full depth in a single step.
    """
    size = len(ngrams)
    suffix_array = np.argsort(ngrams)
    is_bucket_start = arrays.run_starts(ngrams[suffix_array])
    # A bucket is identified by its start index in `suffix_array`.
    bucket_starts = np.maximum.accumulate(np.where(is_bucket_start, np.arange(size), 0))
    pointers = np.empty(size, np.int32)
    pointers[suffix_array] = bucket_starts
    bucket_depths = np.full(size, ngram_length, np.int32)

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        """Split the buckets at `indices` and return the indices that need further refinement."""
        suffixes = suffix_array[indices]
        buckets = pointers[suffixes].astype(np.int64)
        offsets = bucket_depths[buckets]
        key_positions = suffixes + offsets
        keys = np.where(
            key_positions < size,
            pointers.take(key_positions, mode="clip"),
            size - 1 - key_positions,
        )
        sort_order = np.argsort((buckets << 32) + keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_boundary = arrays.run_starts(buckets) | arrays.run_starts(keys)
        new_depths = np.minimum(offsets + bucket_depths.take(keys, mode="clip"), depth)
        suffix_array[indices] = suffixes
        pointers[suffixes] = np.maximum.accumulate(np.where(is_boundary, indices, 0))
        bucket_depths[indices[is_boundary]] = new_depths[is_boundary]
        return indices[arrays.has_equal_neighbour(is_boundary) & (new_depths < depth)]

    unsorted = np.flatnonzero(
        arrays.has_equal_neighbour(is_bucket_start) & (ngram_length < depth)
    )
    for indices in np.split(
        unsorted,
        np.flatnonzero(
            arrays.run_starts(bucket_starts[unsorted] // _SUFFIX_BATCH_SIZE)
        ),
    ):
        while len(indices):
            indices = refine_buckets(indices)
    return suffix_array
