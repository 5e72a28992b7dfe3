"""Byte-level BPE encoding and decoding of documents using a token rank file. No shuffle is required."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import BinaryType, StructField, StructType

from streamlens.llm import arrays, corpus
from streamlens.llm.pretokenizer import Pretokenizer

_NO_MERGE = (1 << 31) - 1
_SLICE_BYTES = 1 << 20
_MAX_CACHED_PIECES = 100_000
# Vectorized merging takes one pass per merge, so pieces longer than this are merged individually using a heap.
_LONG_PIECE_BYTES = 64


def default_ranks_path() -> str:
    """Return the path of the 50,000-token vocabulary under the directory in the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file on the driver. Each line holds a Base64-encoded token and its rank."""
    lines = Path(path or default_ranks_path()).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def encode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document into `doc_id, n_tokens, token_ids, token_ends`, without special tokens.

    `token_ends` holds byte offsets that map any token range back to the text. Both list columns are arrays or, if
    `packed`, little-endian int32 buffers that training data loaders can memory-map. `decoded` applies `decode` in the
    same pass, which avoids a second Python worker.

    Null text yields no tokens, invalid UTF-8 is replaced with U+FFFD, and other columns are ignored. Rows are encoded
    independently, so null ids and duplicate rows pass through, and empty input produces empty output.
    """
    pretokenizer = Pretokenizer()
    vocabulary = Vocabulary(ranks)
    build_array = arrays.binary_array if packed else arrays.list_array

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = MergeCache(vocabulary)
        for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
            data, offsets = arrays.flatten(batch["text"])
            ids = cache.token_ids(
                arrays.binary_array(data, pretokenizer.piece_offsets(data, offsets))
            )
            token_ends = np.cumsum(vocabulary.lengths[ids])
            list_offsets = np.searchsorted(token_ends, offsets, "right")
            token_ends -= np.repeat(offsets[:-1], np.diff(list_offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(list_offsets),
                "token_ids": build_array(ids.astype("<i4"), list_offsets),
                "token_ends": build_array(token_ends.astype("<i4"), list_offsets),
            }
            yield pa.record_batch(columns)

    list_type = "binary" if packed else "array<int>"
    texts_df = documents_df.select(
        col("doc_id").cast("long"),
        make_valid_utf8(corpus.null_to_empty("text")).alias("text"),
    )
    schema = (
        f"doc_id long, n_tokens long, token_ids {list_type}, token_ends {list_type}"
    )
    if not decoded:
        return texts_df.mapInArrow(encode_batches, schema)
    tokens = _tokens_by_id(ranks)
    return texts_df.mapInArrow(
        lambda batches: _decode(encode_batches(batches), tokens),
        f"{schema}, decoded binary",
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` (array or packed) into a `decoded` column, replacing any existing one.

    The output is binary because a token range may end mid-character. A null list is treated as empty, and null or
    unknown ids, such as special tokens, are skipped.
    """
    encoded_df = encoded_df.drop("decoded")
    tokens = _tokens_by_id(ranks)
    schema = StructType([*encoded_df.schema, StructField("decoded", BinaryType())])
    return encoded_df.mapInArrow(lambda batches: _decode(batches, tokens), schema)


def _decode(
    batches: Iterable[pa.RecordBatch], tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "token_ids", _SLICE_BYTES):
        ids, list_offsets = _flatten_ids(batch["token_ids"])
        data, token_offsets = arrays.flatten(
            tokens.take(np.minimum(ids, len(tokens) - 1))
        )
        yield batch.append_column(
            "decoded", arrays.binary_array(data, token_offsets[list_offsets])
        )


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup array from token id to bytes, with a trailing empty entry for out-of-range ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
        pa.binary(),
    )


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(id_lists.type):
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        return ids, arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
    data, offsets = arrays.flatten(id_lists)
    return data.view("<u4"), offsets // 4


class Vocabulary:
    """BPE vocabulary and merge rules. The lowest-ranked adjacent pair merges first, with ties going to the leftmost."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokens = pa.array(list(ranks), pa.binary())
        self.ids = np.array(list(ranks.values()), np.int32)
        self.lengths = np.diff(arrays.flatten(_tokens_by_id(ranks))[1])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_MERGE])

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges and return the list of token ids for each piece."""
        data, offsets = arrays.flatten(pieces)
        ids = self._byte_ids[data]
        piece_idx = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        is_short = np.diff(offsets) <= _LONG_PIECE_BYTES
        results = [
            (piece_idx[:0], ids[:0]),
            *self._merge_in_step(
                piece_idx[is_short[piece_idx]], ids[is_short[piece_idx]]
            ),
        ]
        for long_piece_idx in np.flatnonzero(~is_short):
            merged_ids = self._merge_alone(
                ids[offsets[long_piece_idx] : offsets[long_piece_idx + 1]].tolist()
            )
            results.append(
                (np.full(len(merged_ids), long_piece_idx), np.array(merged_ids))
            )
        piece_idx, ids = (np.concatenate(parts) for parts in zip(*results))
        list_offsets = arrays.lengths_to_offsets(
            np.bincount(piece_idx, minlength=len(pieces))
        )
        return arrays.list_array(
            ids[np.argsort(piece_idx, kind="stable")].astype(np.int32), list_offsets
        )

    def _merge_in_step(
        self, piece_idx: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each piece's lowest-ranked pair in repeated vectorized passes, yielding pieces once fully merged."""
        while len(ids):
            piece_starts = np.flatnonzero(arrays.run_starts(piece_idx))
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            ranks[piece_starts - 1] = _NO_MERGE
            merge_pos = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), piece_starts)
                & 0xFFFFFFFF
            )
            is_active = np.repeat(
                ranks[merge_pos] != _NO_MERGE, np.diff(piece_starts, append=len(ids))
            )
            yield piece_idx[~is_active], ids[~is_active]
            merge_pos = merge_pos[is_active[merge_pos]]
            ids[merge_pos], is_active[merge_pos + 1] = ranks[merge_pos], False
            piece_idx = piece_idx[is_active]
            ids = ids[is_active]

    def _merge_alone(self, ids: list[int]) -> list[int]:
        # _NO_MERGE never forms a pair, so it serves as a tombstone for merged tokens and a sentinel for both ends.
        ids.append(_NO_MERGE)
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_pair_rank(pos: int) -> int | None:
            return (
                self._merges.get(ids[pos] << 32 | ids[next_pos[pos]])
                if pos >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = rank, _NO_MERGE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id != _NO_MERGE]


class MergeCache:
    """Per-task LFU cache mapping pieces to token ids. Pieces that are vocabulary tokens are never evicted."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = _MAX_CACHED_PIECES):
        self._vocabulary = vocabulary
        self._capacity = len(vocabulary.tokens) + capacity
        self._pieces = vocabulary.tokens
        self._ids = arrays.list_array(
            vocabulary.ids, np.arange(len(vocabulary.ids) + 1)
        )
        self._uses = np.full(len(vocabulary.ids), np.inf)

    def token_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return the token ids of all pieces in order. Each distinct uncached piece is merged only once."""
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        slots = dict_encoded.indices.to_numpy()[num_cached:]
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._vocabulary.merge(self._pieces[num_cached:])]
        )
        self._uses = np.pad(self._uses, (0, len(self._ids) - num_cached)) + np.bincount(
            slots, minlength=len(self._ids)
        )
        ids = self._ids.take(slots).flatten().to_numpy()
        if len(self._uses) > self._capacity:
            top_slots = np.argpartition(-self._uses, self._capacity)[: self._capacity]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(top_slots),
                self._ids.take(top_slots),
                self._uses[top_slots],
            )
        return ids
