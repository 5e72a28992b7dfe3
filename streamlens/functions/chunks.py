"""Encode and decode frame topic payloads: zlib-compressed pickles of lists of frame dicts.

Spark has no built-in expression for zlib or pickle, so these are Arrow-batched Python functions.
"""

import io
import pickle
import pickletools
import sys
import time
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate size of each decompressed block and of each batch returned to Spark.
_SPLIT_BYTES = 8 * 1024 * 1024
_FIXED_ITEM_BYTES = 40

# Epoch seconds of 10000-01-01 00:00:00 UTC.
_EPOCH_SECONDS_LIMIT = 253_402_300_800

_FRAME_TYPE = pa.struct(
    [
        ("frame", pa.binary()),
        ("timestamp", pa.float64()),
        ("stream_id", pa.string()),
        ("frame_bytes", pa.int64()),
        ("image_bytes", pa.int64()),
    ]
)
_CHUNK_SCHEMA = pa.schema(
    [
        ("reject_reason", pa.string()),
        ("item_count", pa.int32()),
        ("frame_count", pa.int32()),
        ("image_bytes", pa.int64()),
        ("decode_us", pa.int64()),
        ("record_value", pa.binary()),
        ("first_item", pa.int32()),
        ("items", pa.list_(_FRAME_TYPE)),
    ]
)


class _RestrictedUnpickler(pickle.Unpickler):
    """Unpickler limited to built-in containers and scalars. Blocks global lookups to prevent code execution."""

    def find_class(self, module: str, name: str):
        raise pickle.UnpicklingError(f"a chunk may not name {module}.{name}")


class _DecompressingReader(io.RawIOBase):
    """File-like reader that decompresses a value incrementally to avoid holding the full content in memory."""

    def __init__(self, value: bytes):
        self._inflater = zlib.decompressobj()
        self._rest = value
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        content = self.take(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def take(self, max_bytes: int = _SPLIT_BYTES) -> bytes:
        """Return the next decompressed block (empty at EOF). Raise `zlib.error` on corrupt or truncated input."""
        if self._inflater.eof:
            return b""
        content = self._inflater.decompress(self._rest, min(max_bytes, _SPLIT_BYTES))
        self._rest, self._position = (
            self._inflater.unconsumed_tail,
            self._position + len(content),
        )
        if not content and not self._inflater.eof:
            raise zlib.error("the value breaks off")
        return content


def _unpickle(value: bytes) -> object:
    reader = _DecompressingReader(value)
    head = reader.take()
    size = len(head) + sum(map(len, iter(reader.take, b"")))

    def open_payload() -> io.BufferedIOBase:
        return (
            io.BytesIO(head)
            if size == len(head)
            else io.BufferedReader(_DecompressingReader(value), _SPLIT_BYTES)
        )

    # The unpickler trusts lengths and memo indexes when allocating, so six malformed bytes can consume
    # gigabytes. Scan the opcodes first to validate both against the decompressed size.
    for opcode, argument, _ in pickletools.genops(open_payload()):
        if opcode.name in ("PUT", "LONG_BINPUT") and argument > size:
            raise pickle.UnpicklingError("memo index out of range")
    return _RestrictedUnpickler(open_payload()).load()


def _is_valid_frame(item: object) -> bool:
    if type(item) is not dict or type(item.get("frame")) is not bytes:
        return False
    seconds = item.get("timestamp", 0)
    stream_id = item.get("stream_id", "")
    size = item.get("frame_bytes", 0)
    return (
        (type(seconds) in (int, float) and 0 <= seconds < _EPOCH_SECONDS_LIMIT)
        and (type(size) is int and -(2**63) <= size < 2**63)
        and (
            type(stream_id) is str
            and stream_id.encode(errors="replace").decode() == stream_id
        )
    )


def _read_chunk(value: bytes | None) -> tuple[str | None, list | None]:
    """Return `(reject_reason, items)` using the video server's validation rules. Malformed items become None."""
    try:
        items = _unpickle(value or b"")
    except zlib.error:
        return "bad_zlib", None
    except Exception:
        # Corrupt pickles can raise almost any exception type.
        return "bad_pickle", None
    if type(items) is not list:
        return "not_a_list", None
    frames = [item if _is_valid_frame(item) else None for item in items]
    if not frames:
        return "empty_chunk", frames
    return (None if frames[0] and frames[0].get("stream_id") else "bad_frame"), frames


def _split_items(
    items: list | None, with_images: bool
) -> Iterator[tuple[int, list | None, int]]:
    """Yield at least one `(start_index, split, size)` tuple, with each split's items in `_FRAME_TYPE` layout."""
    start_index, split, size = 0, [], 0
    for index, item in enumerate(items or ()):
        if size >= _SPLIT_BYTES:
            yield start_index, split, size
            start_index, split, size = index, [], 0
        size += _FIXED_ITEM_BYTES
        if item is None:
            split.append(None)
            continue
        image = item["frame"] if with_images else None
        stream_id = item.get("stream_id")
        split.append(
            (
                image,
                item.get("timestamp"),
                stream_id,
                item.get("frame_bytes"),
                len(item["frame"]),
            )
        )
        size += len(image or b"") + len(stream_id or "")
    yield start_index, None if items is None else split, size


def decode_chunks(records: DataFrame, with_images: bool, all_items: bool) -> DataFrame:
    """Decode `record_value` into the `_CHUNK_SCHEMA` columns. Malformed or oversized payloads do not fail the task.

    `items` holds the first item, or every item if `all_items` is set, with null for malformed frames. Large chunks
    are split across rows whose `items` start at index `first_item`; counts always cover the whole chunk.
    `record_value` is retained only in the first row of a rejected record. `decode_us` is the decoding time.
    """

    def decode_record(value: bytes | None) -> Iterator[tuple[tuple, int]]:
        start_ns = time.perf_counter_ns()
        reason, items = _read_chunk(value)
        sizes = [len(item["frame"]) for item in items or () if item]
        counts = (
            (None, None, None)
            if items is None
            else (len(items), len(sizes), sum(sizes))
        )
        summary = (reason, *counts, (time.perf_counter_ns() - start_ns) // 1000)
        for start_index, split, size in _split_items(
            items if all_items else items and items[:1], with_images
        ):
            yield (
                *summary,
                value if reason and not start_index else None,
                start_index,
                split,
            ), size

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, pending_bytes = [], [], 0
            for source_index, value in enumerate(batch["record_value"].to_pylist()):
                for row, size in decode_record(value):
                    source_indices.append(source_index)
                    rows.append(row)
                    if (pending_bytes := pending_bytes + size) >= _SPLIT_BYTES:
                        yield _append_decoded_columns(batch, source_indices, rows)
                        source_indices, rows, pending_bytes = [], [], 0
            if rows:
                yield _append_decoded_columns(batch, source_indices, rows)

    return records.mapInArrow(
        decode,
        StructType(
            [*records.drop("record_value").schema, *from_arrow_schema(_CHUNK_SCHEMA)]
        ),
    )


def _append_decoded_columns(
    batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
) -> pa.RecordBatch:
    passthrough = batch.drop_columns("record_value").take(source_indices)
    decoded = pa.array(rows, pa.struct(_CHUNK_SCHEMA)).flatten()
    return pa.record_batch(
        [*passthrough.columns, *decoded],
        [*passthrough.column_names, *_CHUNK_SCHEMA.names],
    )


def encode_chunk(frame: Column) -> Column:
    """Serialize a frame struct as a single-frame record value."""

    def encode(frames: pa.Array) -> pa.Array:
        chunks = [
            zlib.compress(pickle.dumps([item], protocol=4))
            for item in frames.to_pylist()
        ]
        return pa.array(chunks, pa.binary())

    return arrow_udf(encode, "binary")(frame)
