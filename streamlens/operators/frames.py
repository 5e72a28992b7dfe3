"""Frame operators: encode captured files as frame topic records, and decode the records for viewers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    split,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from streamlens.functions.chunks import decode_chunks, encode_chunk
from streamlens.functions.clock import (
    from_epoch_seconds,
    millis_between,
    to_epoch_seconds,
)
from streamlens.functions.jpeg import jpeg_size
from streamlens.functions.numbers import floor_div
from streamlens.functions.text import is_non_empty
from streamlens.operators.logs import deduplicate_records
from streamlens.operators.ordered import order_by_offset, first_per_key, running, total
from streamlens.schemas import LOG_POSITION
from streamlens.session import materialize

# Maximum frames per second sent by a producer and by the single-room server, respectively.
PRODUCER_FPS_LIMIT = 30
ROOMLESS_FPS_LIMIT = 20


def files_to_frames(files: DataFrame) -> DataFrame:
    """Convert the non-empty JPEG files in a `<stream id>/<name>` directory tree to timestamped frames."""
    path = lower("file_path")
    frames = files.filter(path.endswith(".jpg") | path.endswith(".jpeg")).select(
        "file_path",
        try_element_at(split("file_path", "/"), lit(-2)).alias("stream_id"),
        col("modified_at").alias("produced_at"),
        octet_length("file_content").cast("bigint").alias("frame_bytes"),
        col("file_content").alias("frame"),
    )
    return frames.filter(is_non_empty("stream_id") & (col("frame_bytes") > 0))


def rate_slot(time: str, fps: int) -> Column:
    """Return the index of the 1/`fps`-second slot that contains `time`, counted from the epoch."""
    return floor_div(unix_micros(time) * fps, 1_000_000)


def cap_frame_rate(
    frames: DataFrame, fps: int, time: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Keep each stream's earliest frame per `slot` of 1/`fps` seconds, or all frames if `fps` is 0 or less."""
    if fps <= 0:
        return frames.withColumn("slot", lit(None).cast("bigint"))
    with_slot = frames.withColumn("slot", rate_slot(time, fps))
    return first_per_key(with_slot, ["slot", "stream_id"], [time, *tie_breakers])


def to_messages(frames: DataFrame) -> DataFrame:
    """Encode captured frames as topic records, one chunk per frame, keyed by stream id."""
    item = struct(
        "frame",
        to_epoch_seconds("produced_at").alias("timestamp"),
        "stream_id",
        "frame_bytes",
    )
    return frames.select(
        col("stream_id").cast("binary").alias("record_key"),
        encode_chunk(item).alias("record_value"),
        col("produced_at").alias("arrived_at"),
        col("file_path").alias("tie_breaker"),
    )


def audit_jpeg_files(files: DataFrame) -> DataFrame:
    """Check whether each captured file is a JPEG image and return its dimensions."""
    return files.withColumn("size", jpeg_size("file_content")).select(
        "file_path",
        col("size.width").isNotNull().alias("decodable"),
        "size.width",
        "size.height",
    )


def decode(
    log: DataFrame, with_images: bool = True, all_items: bool = False
) -> DataFrame:
    """Decode frame topic records into `items`, counts and the video server's `reject_reason`.

    `items` is null if the value is not a list, and contains null for each malformed item. Only the first item is
    included unless `all_items` is set, in which case a large chunk spans several rows. Pass `with_images=False` when
    the image bytes are not needed, as they make up most of the data. Only rejected records keep their `record_value`.
    """
    return decode_chunks(log, with_images, all_items)


def summarize_chunks(chunks: DataFrame) -> DataFrame:
    """Return each decoded record's reject reason, if any, and its item, frame and byte counts."""
    return chunks.filter(col("first_item") == 0).select(
        *LOG_POSITION,
        "reject_reason",
        "item_count",
        "frame_count",
        "image_bytes",
        when(col("reject_reason").isNull(), get("items.stream_id", 0)).alias(
            "stream_id"
        ),
    )


def leading_frame_columns() -> list[Column | str]:
    """Return the columns that a video server derives from a decoded record, using only its first item.

    A missing timestamp defaults to the arrival time, and a missing declared size to the actual image size.
    """
    item = get("items", 0)
    produced_at = coalesce(from_epoch_seconds(item["timestamp"]), "arrived_at")
    return [
        *LOG_POSITION,
        item["stream_id"].alias("stream_id"),
        produced_at.alias("produced_at"),
        col("arrived_at").alias("received_at"),
        millis_between(produced_at, "arrived_at").alias("latency_ms"),
        coalesce(item["frame_bytes"], item["image_bytes"]).alias("frame_bytes"),
        col("decode_us").alias("processing_us"),
        item["frame"].alias("frame"),
    ]


def extract_leading_frames(chunks: DataFrame, need_stream_id: bool = True) -> DataFrame:
    """Return the first item of each decoded record, if it is a well-formed frame."""
    is_valid = (
        col("reject_reason").isNull() if need_stream_id else get("items", 0).isNotNull()
    )
    return chunks.filter(is_valid).select(*leading_frame_columns())


def extract_all_frames(log: DataFrame) -> DataFrame:
    """Explode records into one row per well-formed frame, with its index in the chunk."""
    items = decode(log, all_items=True).select(
        "*", posexplode("items").alias("place", "item")
    )
    produced_at = from_epoch_seconds(col("item.timestamp"))
    return items.filter(col("item").isNotNull()).select(
        *LOG_POSITION,
        (col("first_item") + col("place")).alias("item_index"),
        "item.stream_id",
        produced_at.alias("produced_at"),
        "arrived_at",
        millis_between(produced_at, "arrived_at").alias("latency_ms"),
        "item.frame",
    )


def get_first_frame_per_stream(log: DataFrame) -> DataFrame:
    """Return each stream's earliest frame by arrival time, regardless of its index in the chunk."""
    id_cols = (*LOG_POSITION, "item_index")
    frames = (
        extract_all_frames(log)
        .filter(is_non_empty("stream_id"))
        .select("stream_id", *id_cols, "arrived_at", "frame")
    )
    return first_per_key(frames, ["stream_id"], ["arrived_at", *id_cols])


def compute_running_totals(log: DataFrame) -> DataFrame:
    """Compute running counts of decodable chunks and their items within each log partition."""
    frame_count = col("chunk_frames")
    chunk_sizes = decode(log, with_images=False).select(
        *LOG_POSITION, col("item_count").alias("chunk_frames")
    )
    chunks = materialize(
        deduplicate_records(chunk_sizes.filter(frame_count.isNotNull()))
    )
    return running(
        chunks,
        order_by_offset(),
        chunks_so_far=total(lit(1)),
        frames_so_far=total(frame_count),
    )
