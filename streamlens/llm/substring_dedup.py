"""Exact substring deduplication that keeps each passage's first occurrence, using one FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamlens.llm import arrays, corpus
from streamlens.llm.fm_index import FMIndex
from streamlens.llm.shards import (
    SPANS_TYPE,
    Shard,
    WindowConfig,
    plan_span_removal,
    with_covered_ranges,
)

_WINDOW_BATCH_SIZE = 1 << 16


def remove_repeated_passages(
    documents: DataFrame, words: int = 20, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every passage of `words` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then position, and the first is kept. Words are split on ASCII
    whitespace and compared exactly. Each shard's text is streamed through its FM-index in corpus order, and
    intervals whose matching statistics reach `words` are reported.

    Returns `doc_id, n_words, n_removed, spans, kept`, where `spans` holds the maximal removed word ranges and `kept`
    holds the remaining words joined by spaces. Null text is treated as empty, rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows. Identical rows do not count as earlier occurrences of each
    other, and rows with the same id have the same ranges removed.
    """
    config = WindowConfig(words, of_words=True, shard_bytes=shard_bytes)
    marked = with_covered_ranges(
        corpus.utf8_texts(documents),
        config,
        lambda shard: _has_earlier_occurrence(shard, words),
    )
    deduplicated = marked.mapInArrow(
        _remove_duplicate_spans,
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept binary",
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def _has_earlier_occurrence(shard: Shard, words: int) -> np.ndarray:
    """Return a mask of windows that fully match elsewhere and share an FM-index interval with an earlier window."""
    index = FMIndex(shard.symbols, words)
    is_duplicate = np.zeros(len(shard.windows), bool)
    first_occurrence = np.full(len(shard.symbols) + 1, len(is_duplicate))
    for offset in range(0, len(is_duplicate), _WINDOW_BATCH_SIZE):
        ends = shard.windows[offset : offset + _WINDOW_BATCH_SIZE] + words
        lengths, rows = index.matching_statistics(shard.symbols, ends, occurrences=2)
        matched = offset + np.flatnonzero(lengths == words)
        rows = rows[lengths == words]
        np.minimum.at(first_occurrence, rows, matched)
        is_duplicate[matched] = first_occurrence[rows] < matched
    return is_duplicate


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        words = arrays.split_words(*arrays.flatten(batch["text"]))
        spans, keep_mask, kept_offsets = plan_span_removal(
            batch["covered"], words.offsets
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - kept_offsets),
            "spans": spans,
            "kept": pc.binary_join(
                arrays.list_array(words.values.filter(keep_mask), kept_offsets), b" "
            ),
        }
        yield pa.record_batch(columns)
