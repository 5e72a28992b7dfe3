"""Corpus sharding that co-locates all occurrences of a text window in one shard of bounded size.

A window's anchor is its minimizer, the minimum hash of its n-grams, so identical windows have the same anchor
(Roberts et al., 2004). Consecutive windows with the same anchor form a fragment, and fragments are sharded by anchor.
A per-shard index therefore finds every duplicate of its windows, and no text is queried against multiple indexes.

Three steps keep shards small without missing duplicates. Fragments whose anchor occurs only once are dropped.
Identical fragments are deduplicated to their first occurrence and a count. If an anchor's text exceeds the shard
size, its fragments are re-split using longer n-grams, up to the full window length, which leaves one fragment per
anchor.

Fragments are also deduplicated map-side as they are split. A later occurrence of a common passage is therefore
emitted as a single run of windows, regardless of how many fragments it spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    regexp_replace,
    struct,
    xxhash64,
)

from streamlens.llm import arrays, corpus
from streamlens.llm.recurring import find_duplicate_key_entries
from streamlens.session import shuffle_partitions
from streamlens.sources.staging import Stage, keep, workspace

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Location of a fragment within its text: anchor, first window, window count, byte offset and byte length.
_LOCATION_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("first", "i4"),
        ("windows", "i4"),
        ("byte", "i4"),
        ("n_bytes", "i4"),
    ]
)
_ORIGIN_COLUMNS = ["doc_id", "start"]
_MAX_WINDOWS_PER_FRAGMENT = 4096
_WINDOWS_PER_STRIDE = 1 << 15


class Shard(NamedTuple):
    """Distinct fragments concatenated in corpus order into one symbol array.

    `windows` holds each window's offset in `symbols`, and `copies` holds its fragment's occurrence count in the corpus.
    """

    symbols: np.ndarray
    windows: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Window size (`length` words or bytes) and target shard size (`shard_bytes` of text)."""

    length: int
    of_words: bool
    shard_bytes: int

    def __post_init__(self) -> None:
        if self.length < 1 or self.shard_bytes < 1:
            raise ValueError("The window length and the shard size must be positive.")

    @property
    def grams(self) -> list[int]:
        """The n-gram sizes for the initial split and each re-split, in ascending order."""
        slack = self.length - max(self.length // 3, 1)
        return sorted({self.length - slack, self.length - isqrt(slack), self.length})


def with_covered_ranges(
    texts: DataFrame,
    config: WindowConfig,
    mark_duplicates: Callable[[Shard], np.ndarray],
) -> DataFrame:
    """Add a `covered` column of duplicate window ranges to the output of `corpus.utf8_texts`.

    Ranges are unordered and may overlap. `mark_duplicates` flags the duplicate windows in a shard. Windows in later
    occurrences of a fragment always count as duplicates.
    """
    with workspace(texts.sparkSession, "repeats") as stage:
        fragments = stage(_find_duplicate_fragments(texts, config, stage))
        distinct, later_copies = _deduplicate_and_split(fragments, config, stage)
        duplicates = _find_duplicates_in_shards(
            distinct, config, mark_duplicates
        ).unionByName(later_copies)
        span = struct(
            "start", (col("start") + col("windows") + (config.length - 1)).alias("end")
        )
        covered = keep(
            duplicates.groupBy("doc_id").agg(collect_list(span).alias("covered"))
        )
    return texts.join(covered, "doc_id", "left")


def plan_span_removal(
    covered: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge the `covered` ranges and return each text's maximal spans, a keep mask and the offsets after removal."""
    ranges, rows = covered.flatten(), np.repeat(
        np.arange(len(covered)), covered.value_lengths().fill_null(0)
    )
    # Pad by one position between texts so that spans never merge across text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        np.minimum(ranges.field(name).to_numpy(), np.diff(offsets)[rows])
        for name in ("start", "end")
    )
    starts, ends = (
        np.sort((bound + padded_offsets[rows])[starts < ends])
        for bound in (starts, ends)
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    rows, span_offsets = np.searchsorted(
        padded_offsets, starts, "right"
    ) - 1, np.searchsorted(starts, padded_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts - rows, ends - rows]).ravel(), offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return (
        arrays.list_array(spans, span_offsets),
        keep_mask,
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )


def _find_duplicate_fragments(
    texts: DataFrame, config: WindowConfig, stage: Stage
) -> DataFrame:
    def extract_locations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            rows, locations, may_self_repeat = _locate_fragments(
                batch["text"], config, config.grams[0]
            )
            indices = np.repeat(np.arange(len(rows)), 1 + may_self_repeat)
            counts = np.bincount(rows[indices], minlength=len(batch))
            entries = arrays.binary_array(
                locations[indices], arrays.lengths_to_offsets(counts)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_entries": counts, "entries": entries}
            )

    with workspace(texts.sparkSession, "anchors") as stage_anchors:
        anchors = stage_anchors(
            texts.mapInArrow(
                extract_locations, "doc_id long, n_entries long, entries binary"
            )
        )
        duplicates = find_duplicate_key_entries(anchors, _LOCATION_DTYPE).repartition(
            "doc_id"
        )
        locations_by_doc = stage(
            duplicates.groupBy("doc_id").agg(
                collect_set(struct(*_LOCATION_DTYPE.names)).alias("places")
            )
        )
    initial_columns = {"start": lit(0).cast("long"), "copies": lit(1).cast("long")}
    return _split_into_fragments(
        texts.join(locations_by_doc, "doc_id").withColumns(initial_columns),
        _read_fragment_locations,
    )


def _read_fragment_locations(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    flattened = batch["places"].flatten()
    locations = np.rec.fromarrays(
        [flattened.field(name).to_numpy() for name in _LOCATION_DTYPE.names],
        dtype=_LOCATION_DTYPE,
    )
    rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
    # Rows with the same id are joined to each other's locations, which may be out of bounds for the shorter text.
    in_bounds = (
        locations["byte"] + locations["n_bytes"]
        <= np.diff(arrays.flatten(batch["text"])[1])[rows]
    )
    return rows[in_bounds], locations[in_bounds]


def _split_into_fragments(
    texts: DataFrame, get_locations: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Split texts into fragments and deduplicate each batch with `_deduplicate_fragments`.

    The input `start` column is each text's window offset within its document.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text"):
            all_rows, all_locations = get_locations(batch)[:2]
            contents = batch["text"].to_pylist()
            for i in range(0, len(all_rows), _WINDOWS_PER_STRIDE):
                rows = all_rows[i : i + _WINDOWS_PER_STRIDE]
                locations = all_locations[i : i + _WINDOWS_PER_STRIDE]
                bounds = zip(
                    rows.tolist(),
                    locations["byte"].tolist(),
                    locations["n_bytes"].tolist(),
                )
                columns = {
                    "anchor": locations["key"].astype(np.int64),
                    "doc_id": batch["doc_id"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + locations["first"],
                    "windows": locations["windows"].astype(np.int64),
                    "copies": batch["copies"].take(rows),
                    "text": pa.array(
                        [
                            contents[row][offset : offset + size]
                            for row, offset, size in bounds
                        ],
                        pa.binary(),
                    ),
                }
                yield from _deduplicate_fragments(pa.record_batch(columns))

    return texts.mapInArrow(
        split_batches,
        "anchor long, doc_id long, start long, windows long, copies long, text binary",
    )


def _deduplicate_fragments(fragments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield first occurrences with summed `copies`, then later ones as window runs with zero `copies` and null text."""
    fragments = fragments.sort_by([(name, "ascending") for name in _ORIGIN_COLUMNS])
    doc_ids, starts, counts, copies = (
        fragments[name].to_numpy() for name in (*_ORIGIN_COLUMNS, "windows", "copies")
    )

    def take_rows(
        rows: np.ndarray, **overrides: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            dict(zip(fragments.schema.names, fragments.take(rows).columns)) | overrides
        )

    anchor_codes, text_codes = (
        fragments[name].dictionary_encode().indices.to_numpy()
        for name in ("anchor", "text")
    )
    dedup_keys = anchor_codes.astype(np.int64) * len(fragments) + text_codes
    _, first_rows, group_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    yield take_rows(first_rows, copies=np.bincount(group_ids, copies).astype(np.int64))

    duplicate_rows = np.flatnonzero(
        (doc_ids != doc_ids[first_rows][group_ids])
        | (starts != starts[first_rows][group_ids])
    )
    if len(duplicate_rows):
        cumulative_gaps = (
            starts[duplicate_rows]
            - arrays.lengths_to_offsets(counts[duplicate_rows])[:-1]
        )
        runs = np.flatnonzero(
            arrays.run_starts(doc_ids[duplicate_rows])
            | arrays.run_starts(cumulative_gaps)
        )
        lengths = np.add.reduceat(counts[duplicate_rows], runs)
        yield take_rows(
            duplicate_rows[runs],
            windows=lengths,
            copies=np.zeros_like(lengths),
            text=pa.nulls(len(runs), pa.binary()),
        )


def _deduplicate_and_split(
    fragments: DataFrame, config: WindowConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fragments and the locations of their later copies, re-splitting anchors that overflow a shard."""
    finalized = []
    later_copies = []
    ngram_sizes = config.grams[1:]
    key_columns = [*_ORIGIN_COLUMNS, xxhash64("text").alias("digest")]
    while True:
        later_copies.append(
            fragments.filter(col("copies") == 0).select(*_ORIGIN_COLUMNS, "windows")
        )
        fragments = fragments.filter(col("copies") > 0)
        aggregated = fragments.groupBy("anchor", "text").agg(
            F.min(struct(*_ORIGIN_COLUMNS)).alias("first"),
            F.sum("copies").alias("copies"),
        )
        distinct = stage(
            aggregated.select(
                "anchor", "first.*", "copies", "text", F.length("text").alias("n_bytes")
            )
        )
        # Include the digest in the join key: rows with the same id can have different fragments at the same start.
        duplicates = fragments.select(*key_columns, "windows").join(
            distinct.select(*key_columns), [*_ORIGIN_COLUMNS, "digest"], "anti"
        )
        later_copies.append(duplicates.drop("digest"))
        anchor_sizes = distinct.groupBy("anchor").agg(F.sum("n_bytes").alias("load"))
        hot_anchors = (
            stage(
                anchor_sizes.filter(col("load") > config.shard_bytes).select("anchor")
            )
            if ngram_sizes
            else None
        )
        if hot_anchors is None or hot_anchors.isEmpty():
            return reduce(DataFrame.unionByName, finalized, distinct), reduce(
                DataFrame.unionByName, later_copies
            )
        unskewed, skewed = (
            corpus.join_lookup_table(
                distinct, hot_anchors, ["anchor"], _ORIGIN_COLUMNS, how
            )
            for how in ("anti", "semi")
        )
        finalized.append(unskewed)
        fragments = stage(_resplit_fragments(skewed, config, ngram_sizes.pop(0)))


def _resplit_fragments(
    fragments: DataFrame, config: WindowConfig, ngram_size: int
) -> DataFrame:
    if config.of_words:
        normalized_text = regexp_replace(
            col("text").cast("string"), r"[\x20\x09-\x0D]+", " "
        )
        fragments = fragments.withColumn("text", normalized_text.cast("binary"))
    return _split_into_fragments(
        fragments.sortWithinPartitions("anchor"),
        lambda batch: _locate_fragments(batch["text"], config, ngram_size),
    )


def _find_duplicates_in_shards(
    fragments: DataFrame,
    config: WindowConfig,
    mark_duplicates: Callable[[Shard], np.ndarray],
) -> DataFrame:
    def find_duplicate_runs(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        symbols, offsets = arrays.flatten(shard["text"])
        if config.of_words:
            words = arrays.split_words(symbols, offsets)
            symbols = words.values.dictionary_encode().indices.to_numpy()
            offsets = words.offsets
        rows, positions = arrays.expand_counts(
            np.maximum(np.diff(offsets) - config.length + 1, 0)
        )
        if len(rows):
            is_duplicate = mark_duplicates(
                Shard(
                    symbols, offsets[rows] + positions, shard["copies"].to_numpy()[rows]
                )
            )
            rows = rows[is_duplicate]
            positions = positions[is_duplicate]
        runs = np.flatnonzero(
            arrays.run_starts(rows)
            | arrays.run_starts(positions - np.arange(len(positions)))
        )
        columns = {
            "doc_id": shard["doc_id"].to_numpy()[rows[runs]],
            "start": shard["start"].to_numpy()[rows[runs]] + positions[runs],
            "windows": np.diff(runs, append=len(rows)),
        }
        return pa.table(columns)

    total_bytes = fragments.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = max(
        total_bytes // config.shard_bytes + 1,
        2 * shuffle_partitions(fragments.sparkSession),
    )
    sharded = fragments.select(
        pmod(xxhash64("anchor"), lit(n_shards)).alias("shard"),
        *_ORIGIN_COLUMNS,
        "copies",
        "text",
    )
    return sharded.groupBy("shard").applyInArrow(
        find_duplicate_runs, "doc_id long, start long, windows long"
    )


def _locate_fragments(
    texts: pa.Array, config: WindowConfig, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's row index, its location in that text, and whether it may contain two identical windows."""
    symbols, byte_offsets = arrays.flatten(texts)
    offsets = byte_offsets
    if config.of_words:
        words = arrays.split_words(symbols, byte_offsets)
        symbols = arrays.word_hashes(words.values)
        offsets = words.offsets
    changes, anchors, anchor_hits = _anchor_changes(symbols, config.length, ngram_size)

    limits = offsets[1:] - config.length + 1
    starts = np.union1d(changes, offsets[:-1][offsets[:-1] < limits])
    rows = np.searchsorted(offsets, starts, "right") - 1
    counts = np.maximum(
        np.minimum(np.append(starts[1:], len(symbols)), limits[rows]) - starts, 0
    )
    run_ids, chunk_ids = arrays.expand_counts(-(-counts // _MAX_WINDOWS_PER_FRAGMENT))
    rows = rows[run_ids]
    starts = starts[run_ids] + chunk_ids * _MAX_WINDOWS_PER_FRAGMENT
    counts = np.minimum(
        counts[run_ids] - chunk_ids * _MAX_WINDOWS_PER_FRAGMENT,
        _MAX_WINDOWS_PER_FRAGMENT,
    )

    last_indices = starts + counts + config.length - 2
    byte_starts, byte_ends = (
        (words.starts[starts], words.ends[last_indices])
        if config.of_words
        else (starts, last_indices + 1)
    )
    keys = anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64)
    fields = [
        keys,
        starts - offsets[rows],
        counts,
        byte_starts - byte_offsets[rows],
        byte_ends - byte_starts,
    ]
    may_self_repeat = np.searchsorted(anchor_hits, starts + counts) > np.searchsorted(
        anchor_hits, starts, "right"
    )
    return rows, np.rec.fromarrays(fields, dtype=_LOCATION_DTYPE), may_self_repeat


def _anchor_changes(
    symbols: np.ndarray, window_length: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the windows where the anchor changes, the new anchors, and the windows whose last n-gram is their anchor.

    A window can only repeat within a fragment if the anchor reappears as the last n-gram of a later window.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    ngrams_per_window = window_length - ngram_size + 1
    prev_anchor = None
    for offset in range(0, len(symbols) - window_length + 1, _WINDOWS_PER_STRIDE):
        hashes = arrays.ngram_hashes(
            symbols[offset : offset + _WINDOWS_PER_STRIDE + window_length - 1],
            ngram_size,
        )
        min_hashes, width = hashes, 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        is_new = arrays.run_starts(min_hashes)
        is_new[0], prev_anchor = min_hashes[0] != prev_anchor, min_hashes[-1]
        ends_with_anchor = hashes[ngrams_per_window - 1 :] == min_hashes
        results.append(
            (
                offset + np.flatnonzero(is_new),
                min_hashes[is_new],
                offset + np.flatnonzero(ends_with_anchor),
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*results))
