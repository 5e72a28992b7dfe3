"""Queries on frames and their image data, from captured files and the frame topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import video_archive
from streamlens.operators import frames, logs, presence
from streamlens.operators.skew import join_lookup
from streamlens.session import scratch_folder
from streamlens.sources.tables import read_log, read_table, stream_log, stream_table
from streamlens.sources.topics import FileTopic
from streamlens.streaming import producers, video


def frame_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which captured files are JPEG images and report their sizes."""
    return frames.audit_jpeg_files(read_table(spark, data_dir, "frame_files"))


def frame_folder_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish captured files under the producer's frame rate limit and return the published frames."""
    work_dir = scratch_folder(spark, "producer")
    topic = FileTopic(spark, f"{work_dir}/topic", "video-stream")
    published = producers.publish_frames(
        stream_table(spark, data_dir, "frame_files"), topic, work_dir
    )
    captured = frames.files_to_frames(read_table(spark, data_dir, "frame_files"))
    return join_lookup(captured, published.select("file_path"), ["file_path"])


def video_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the frame topic to a typed table and return a summary of each record."""
    log = read_log(spark, data_dir, "video_log")
    return frames.summarize_chunks(
        video_archive.convert_log(log, scratch_folder(spark, "chunks"))
    )


def frame_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency and size of the frame that the video server extracts from each record."""
    chunks = frames.decode(read_log(spark, data_dir, "video_log"), with_images=False)
    return (
        frames.extract_leading_frames(chunks).drop("processing_us", "frame").distinct()
    )


def frame_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode topic records into one row per frame, including frames that the video server ignores."""
    return frames.extract_all_frames(
        logs.deduplicate_records(read_log(spark, data_dir, "video_log"))
    ).drop("arrived_at")


def chunk_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of chunks and frames at each record, per topic partition."""
    return frames.compute_running_totals(read_log(spark, data_dir, "video_log"))


def first_frame_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each stream's first frame and return the saved snapshots."""
    log = read_log(spark, data_dir, "video_log")
    return video_archive.save_snapshots(log, scratch_folder(spark, "snapshots"))


def roomless_frame_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images relayed by a single-room server."""
    return video.relay_frames(
        stream_table(spark, data_dir, "video_log"), scratch_folder(spark, "relay")
    )


def frame_room_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that the video server delivers to rooms with viewers."""
    audience_changes = presence.compute_audience_changes(
        read_table(spark, data_dir, "viewer_events")
    )
    log = stream_table(spark, data_dir, "video_log")
    return video.deliver_to_rooms(
        log, lambda: audience_changes, scratch_folder(spark, "rooms")
    )


def video_metrics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that the video server publishes from the frame topic and viewer events."""
    work_dir = scratch_folder(spark, "video-metrics")
    log = stream_log(spark, data_dir, "video_log")
    events = stream_table(spark, data_dir, "viewer_events")
    topic = FileTopic(spark, f"{work_dir}/topic", "stream-metrics")
    return video.publish_reports(log, events, topic, work_dir)


def stream_recording_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each stream's frames for replay and return a manifest of ten-second segments."""
    recording = video_archive.record_streams(
        read_log(spark, data_dir, "video_log"), scratch_folder(spark, "recording")
    )
    return video_archive.build_manifest(recording)
