"""Read image dimensions from JPEG headers (ITU-T T.81, annex B) without decoding pixels."""

import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JPEG marker codes. C4, C8 and CC fall in the start-of-frame range but are not frame headers.
_FRAME_HEADERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_START_OF_IMAGE = b"\xff\xd8"
_START_OF_SCAN = 0xDA
_QUANTIZATION_TABLE = 0xDB

_SIZE_TYPE = pa.struct([("width", pa.int32()), ("height", pa.int32())])


def _iter_segments(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield `(marker, body)` pairs until a segment is malformed, truncated or has no data after it."""
    offset = len(_START_OF_IMAGE)
    while offset + 4 <= len(content):
        prefix, marker, length = struct.unpack_from(">BBH", content, offset)
        if prefix == marker == 0xFF:
            offset += 1
            continue
        end = offset + 2 + length
        if prefix != 0xFF or length < 2 or end >= len(content):
            return
        yield marker, content[offset + 4 : end]
        offset = end


def _read_size(content: bytes | None) -> tuple[int, int] | None:
    if not content or not content.startswith(_START_OF_IMAGE):
        return None
    size, has_quantization_table = None, False
    for marker, body in _iter_segments(content):
        if marker == _START_OF_SCAN:
            return size if has_quantization_table else None
        if marker == _QUANTIZATION_TABLE:
            has_quantization_table = True
        elif marker in _FRAME_HEADERS and len(body) > 6:
            height, width, num_components = struct.unpack_from(">xHHB", body)
            size = (
                (width, height)
                if width and height and len(body) == 6 + 3 * num_components
                else None
            )
    return None


def jpeg_size(content: Column | str) -> Column:
    """Return a struct of `width` and `height`, or null unless the JPEG headers are intact up to the scan data."""

    def read_sizes(images: pa.Array) -> pa.Array:
        return pa.array([_read_size(image) for image in images.to_pylist()], _SIZE_TYPE)

    return arrow_udf(read_sizes, "width int, height int")(content)
