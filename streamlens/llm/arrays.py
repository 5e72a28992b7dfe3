"""Executor-side array helpers. A batch of strings is stored as one flat byte array plus start offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_size` bytes, or list items, in `column`."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        slice_starts = np.flatnonzero(run_starts(row_offsets // target_size))
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets plus the end offset. Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from any fixed-width dtype, inverting `flatten`. `offsets` are in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def has_equal_neighbour(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of `run_starts`, return a mask of the values that equal an adjacent value."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, computed by repeatedly doubling the window size."""
    if len(symbols) < ngram_size:
        return np.empty(0, np.uint64)
    unigrams = symbols.astype(np.uint64)
    hashes, window_size = unigrams, 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(_GOLDEN_RATIO, window_size, 1 << 64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_RATIO) + unigrams[window_size:]
            window_size += 1
    return mix64(hashes)


class Words(NamedTuple):
    """Words in a batch of texts: their bytes, their spans in the flattened data, and each text's first word index."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split flattened texts on ASCII whitespace (space, and tab through carriage return)."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        binary_array(data[in_word], lengths_to_offsets(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string. The strings must be non-empty."""
    data, offsets = flatten(words)
    lengths = np.diff(offsets)
    word_idx, block_idx = expand_counts((lengths + 7) // 8)
    unused_bits = (8 * np.maximum(8 * (block_idx + 1) - lengths[word_idx], 0)).astype(
        np.uint64
    )
    blocks = sliding_uint64(data)[offsets[word_idx] + 8 * block_idx] << unused_bits
    return np.add.reduceat(
        mix64(blocks ^ mix64((block_idx << 32) + lengths[word_idx])),
        np.flatnonzero(block_idx == 0),
    )
