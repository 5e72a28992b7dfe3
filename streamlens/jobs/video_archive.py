"""Batch jobs for the frame topic: converting it to a typed table, saving snapshots, and recording streams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_micros, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from streamlens.functions.clock import SECOND, floor_time, utc_date
from streamlens.functions.text import is_non_empty
from streamlens.operators import frames, logs
from streamlens.operators.skew import join_lookup
from streamlens.schemas import LOG_POSITION
from streamlens.sources.stream_layout import BUCKET, DAY, only_stream, with_bucket
from streamlens.sources.tables import read_or_empty

SEGMENT_LENGTH = 10 * SECOND

_FRAME_KEY = (*LOG_POSITION, "item_index")
_PLAYBACK_ORDER = ("frame_time", *_FRAME_KEY)
_RECORDING_SCHEMA = f"""
    stream_id string, frame_time timestamp, kafka_partition int, kafka_offset bigint, item_index int, frame binary,
    {DAY} date, {BUCKET} int
"""
_MANIFEST_SCHEMA = """
    stream_id string, segment_start timestamp, frame_count bigint, first_frame_at timestamp, last_frame_at timestamp,
    image_bytes bigint, content_sha256 string
"""

# By default Parquet buffers 100 rows before checking their size and reads thousands at once, too many for image data.
_IMAGE_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.row.count.limit": "256",
}


def convert_log(log_df: DataFrame, path: str) -> DataFrame:
    """Decode and append the records missing from the table at `path`, and return the full table.

    Chunks become typed lists in `items`, with large chunks split across rows. Rejected records go to the
    `outcome=quarantined` partition with their reason and raw bytes. Both partitions are written in a single pass,
    so the images are never cached.
    """
    existing_df = read_or_empty(
        log_df.sparkSession, path, log_df.select(*LOG_POSITION).schema.toDDL()
    )
    new_df = logs.deduplicate_records(log_df.drop("topic", "record_key")).join(
        existing_df, list(LOG_POSITION), "left_anti"
    )
    outcome = when(col("reject_reason").isNull(), "decoded").otherwise("quarantined")
    chunks_df = (
        frames.decode(new_df, all_items=True)
        .drop("decode_us")
        .withColumn("outcome", outcome)
    )
    chunks_df.write.options(**_IMAGE_WRITE_OPTIONS).parquet(path, "append", ["outcome"])
    return read_or_empty(log_df.sparkSession, path, chunks_df.schema.toDDL())


def save_snapshots(log_df: DataFrame, path: str) -> DataFrame:
    """Write each stream's first frame to a new table, and return the table."""
    snapshots_df = frames.get_first_frame_per_stream(log_df)
    snapshots_df.write.parquet(path)
    return read_or_empty(log_df.sparkSession, path, snapshots_df.schema.toDDL())


def record_streams(log_df: DataFrame, path: str) -> DataFrame:
    """Append new frames to the recording at `path`, partitioned by day and stream bucket, and return the full table.

    `frame_time` is the producer timestamp, falling back to the arrival time. An interrupted run is safe to retry.
    """
    existing_df = read_or_empty(log_df.sparkSession, path, _RECORDING_SCHEMA)
    overlap_df = existing_df.join(
        log_df.select(*LOG_POSITION).distinct(), list(LOG_POSITION), "semi"
    )
    frames_df = frames.extract_all_frames(logs.deduplicate_records(log_df)).where(
        is_non_empty("stream_id")
    )
    flagged_df = join_lookup(
        frames_df,
        overlap_df.select(*_FRAME_KEY, lit(True).alias("is_recorded")),
        _FRAME_KEY,
        "left",
    )
    unrecorded_df = flagged_df.where(isnull("is_recorded"))
    new_df = with_bucket(unrecorded_df).withColumn(
        "frame_time", coalesce("produced_at", "arrived_at")
    )
    rebalanced_df = (
        new_df.withColumn(DAY, utc_date("frame_time"))
        .select(*existing_df.columns)
        .hint("rebalance", DAY, BUCKET)
    )
    sorted_df = rebalanced_df.sortWithinPartitions(
        DAY, BUCKET, "stream_id", *_PLAYBACK_ORDER
    )
    sorted_df.write.options(**_IMAGE_WRITE_OPTIONS).parquet(
        path, "append", [DAY, BUCKET]
    )
    return read_or_empty(log_df.sparkSession, path, _RECORDING_SCHEMA)


def replay(
    spark: SparkSession, path: str, stream_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Read a stream's recorded frames in [`start`, `end`) in playback order, pruning partitions by day and bucket."""
    frames_df = only_stream(read_or_empty(spark, path, _RECORDING_SCHEMA), stream_id)
    pruned_df = frames_df.where(
        col(DAY).between(utc_date(lit(start)), utc_date(lit(end)))
    ).drop(DAY)
    return pruned_df.where(
        (col("frame_time") >= start) & (col("frame_time") < end)
    ).orderBy(*_PLAYBACK_ORDER)


def build_manifest(
    recording_df: DataFrame, segment_length: timedelta = SEGMENT_LENGTH
) -> DataFrame:
    """Summarize each stream in segments of `segment_length`, hashing the images incrementally in playback order."""
    row_type = to_arrow_type(StructType.fromDDL(_MANIFEST_SCHEMA))

    def aggregate_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for segment_key, segment_rows in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256()
            count = 0
            total_bytes = 0
            first_ts = None
            for _, _, ts, image in segment_rows:
                digest.update(image)
                count = count + 1
                total_bytes = total_bytes + len(image)
                first_ts = ts if first_ts is None else first_ts
            yield *segment_key, count, first_ts, ts, total_bytes, digest.hexdigest()

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = aggregate_segments(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while output_rows := list(islice(summaries, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    segmented_df = recording_df.withColumn(
        "segment", unix_micros(floor_time("frame_time", segment_length))
    )
    sorted_df = segmented_df.repartition("stream_id", "segment").sortWithinPartitions(
        "stream_id", *_PLAYBACK_ORDER
    )
    images_df = sorted_df.select(
        "stream_id", "segment", unix_micros("frame_time"), "frame"
    )
    return images_df.mapInArrow(summarize_batches, _MANIFEST_SCHEMA)
