"""Exact substring deduplication with suffix arrays: remove long byte sequences that repeat in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamlens.llm import arrays, corpus
from streamlens.llm.shards import (
    SPANS_TYPE,
    Shard,
    WindowConfig,
    plan_span_removal,
    with_covered_ranges,
)
from streamlens.llm.suffix_sort import sort_suffixes

_NGRAM_BYTES = 8


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Substrings never cross document
    boundaries. Each shard's suffix array is built by bucket-pointer refinement, making equal substrings adjacent.

    Returns `doc_id, n_bytes, n_removed, spans, kept`, where `spans` are the maximal removed byte ranges and `kept`
    is binary, since a span may split a multi-byte character. Null text is treated as empty, rows with a null id are
    dropped, other columns are ignored, and empty input returns no rows. Duplicate rows count as separate
    occurrences; rows that share an id have the same ranges removed.
    """
    window_config = WindowConfig(length, of_words=False, shard_bytes=shard_bytes)
    marked = with_covered_ranges(
        corpus.utf8_texts(documents),
        window_config,
        lambda shard: _is_duplicate_window(shard, length),
    )
    return marked.mapInArrow(
        _remove_duplicate_spans,
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary",
    )


def _is_duplicate_window(shard: Shard, length: int) -> np.ndarray:
    """Return a mask of the windows that occur more than once, by grouping equal adjacent suffix array entries."""
    ngrams = arrays.sliding_uint64(shard.symbols, ">").astype(np.uint64)
    position_to_window = np.full(len(ngrams), -1, np.int32)
    position_to_window[shard.windows] = np.arange(len(shard.windows))
    sorted_windows = position_to_window[sort_suffixes(ngrams, _NGRAM_BYTES, length)]
    sorted_windows = sorted_windows[sorted_windows >= 0]

    starts = shard.windows[sorted_windows]
    match_indices = np.arange(1, len(sorted_windows))
    for offset in range(0, length, _NGRAM_BYTES):
        diff_bits = (
            ngrams[starts[match_indices] + offset]
            ^ ngrams[starts[match_indices - 1] + offset]
        )
        excess_bits = np.uint64(8 * max(offset + _NGRAM_BYTES - length, 0))
        match_indices = match_indices[diff_bits >> excess_bits == 0]
    is_group_start = np.ones(len(sorted_windows), bool)
    is_group_start[match_indices] = False
    group_ids = np.empty(len(sorted_windows), np.int64)
    group_ids[sorted_windows] = np.cumsum(is_group_start)
    return np.bincount(group_ids, shard.copies)[group_ids] > 1


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        data, offsets = arrays.flatten(batch["text"])
        spans, keep_mask, output_offsets = plan_span_removal(batch["covered"], offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(offsets - output_offsets),
            "spans": spans,
            "kept": arrays.binary_array(data[keep_mask], output_offsets),
        }
        yield pa.record_batch(columns)
