"""Duplicate hash key detection across a corpus.

A corpus has one key for every few words, and nearly all are unique. Keys are therefore shuffled in packed binary
blocks, which is much cheaper than shuffling rows, and only duplicates are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.session import shuffle_partitions

_TARGET_BLOCK_BYTES = 1 << 24
_PARTITIONS_PER_TASK = 4


def find_duplicate_key_entries(df: DataFrame, entry_dtype: np.dtype) -> DataFrame:
    """Return one row per entry with a duplicate `key`, containing `doc_id` and the integer fields of `entry_dtype`.

    `df` has `doc_id`, `n_entries` and `entries` (the bytes of an `entry_dtype` array). It must be materialized to
    storage so that retried tasks produce the same blocks. Within a block, only one entry per key is sent to that
    key's partition. The rest are known duplicates and are distributed evenly to avoid skew from hot keys.
    """
    fields = [
        ("doc_id", np.int64),
        *((name, entry_dtype[name]) for name in entry_dtype.names),
    ]
    record_dtype = np.dtype([*fields, ("recurs", bool)])
    total_bytes = (df.agg(F.sum("n_entries")).first()[0] or 0) * record_dtype.itemsize
    n_partitions = max(
        total_bytes // _TARGET_BLOCK_BYTES + 1,
        _PARTITIONS_PER_TASK * shuffle_partitions(df.sparkSession),
    )

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.slice_batches(
            batches,
            "entries",
            _TARGET_BLOCK_BYTES * entry_dtype.itemsize // record_dtype.itemsize,
        ):
            entries = arrays.flatten(block["entries"])[0].view(entry_dtype)
            doc_ids = np.repeat(
                block["doc_id"].to_numpy(), block["n_entries"].to_numpy()
            )
            key_order = np.argsort(entries["key"])
            keys = entries["key"][key_order]
            is_first = arrays.run_starts(keys)
            partition_ids = (
                arrays.mix64(np.where(is_first, keys, key_order))
                % np.uint64(n_partitions)
            ).astype(np.int64)
            partition_order = np.argsort(partition_ids)
            records = np.empty(len(entries), record_dtype)
            order = key_order[partition_order]
            records["doc_id"], records["recurs"] = (
                doc_ids[order],
                arrays.has_equal_neighbour(is_first)[partition_order],
            )
            for name in entry_dtype.names:
                records[name] = entries[name][order]
            partition_starts = np.flatnonzero(
                arrays.run_starts(partition_ids[partition_order])
            )
            packed = arrays.binary_array(
                records, np.append(partition_starts, len(records))
            )
            yield pa.record_batch(
                {
                    "part": partition_ids[partition_order[partition_starts]],
                    "records": packed,
                }
            )

    def select_duplicates(partition: pa.Table) -> pa.Table:
        records = arrays.flatten(partition["records"])[0].view(record_dtype)
        key_order = np.argsort(records["key"])
        is_duplicate = (
            arrays.has_equal_neighbour(arrays.run_starts(records["key"][key_order]))
            | records["recurs"][key_order]
        )
        return pa.table(
            {
                name: records[name][key_order[is_duplicate]].astype(np.int64)
                for name, _ in fields
            }
        )

    partitioned = df.select("doc_id", "n_entries", "entries").mapInArrow(
        partition_entries, "part long, records binary"
    )
    return partitioned.groupBy("part").applyInArrow(
        select_duplicates, ", ".join(f"{name} long" for name, _ in fields)
    )
