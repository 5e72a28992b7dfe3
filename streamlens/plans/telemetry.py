"""Queries on the video server's frame arrival telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from streamlens.jobs import chains
from streamlens.operators import arrivals, frames, intervals
from streamlens.schemas import LOG_POSITION
from streamlens.session import scratch_folder
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import video

_REPORT_INPUTS = ("frame_arrivals", "viewer_events")


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five-second stream reports in batch mode."""
    return intervals.build_interval_reports(
        *(read_table(spark, data_dir, name) for name in _REPORT_INPUTS)
    )


def live_interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second stream reports emitted by the streaming job."""
    frame_arrivals, events = (
        stream_table(spark, data_dir, name) for name in _REPORT_INPUTS
    )
    return video.track_interval_reports(
        frame_arrivals, events, scratch_folder(spark, "interval-reports")
    )


def frames_to_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the frames -> reports -> metrics topic pipeline and return the health windows."""
    frame_arrivals, events = (
        read_table(spark, data_dir, name) for name in _REPORT_INPUTS
    )
    return chains.frames_to_health(
        frame_arrivals, events, scratch_folder(spark, "telemetry-chain")
    )


def latency_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency jitter at each frame over a trailing 30-frame window."""
    return arrivals.latency_jitter(read_table(spark, data_dir, "frame_arrivals"))


def trailing_fps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frame rate at each frame over a trailing one-second window."""
    return arrivals.trailing_fps(read_table(spark, data_dir, "frame_arrivals"))


def stream_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls in which a stream sent no frames for more than five seconds."""
    return arrivals.stalls(read_table(spark, data_dir, "frame_arrivals"))


def live_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stall alerts emitted by the streaming job."""
    frame_arrivals = stream_table(spark, data_dir, "frame_arrivals")
    return video.alert_stalls(frame_arrivals, scratch_folder(spark, "stalls"))


def last_log_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic partition and offset of each stream's last processed frame."""
    return arrivals.last_log_position(read_table(spark, data_dir, "frame_arrivals"))


def cap_frame_rate(
    spark: SparkSession, data_dir: str, fps: int = frames.ROOMLESS_FPS_LIMIT
) -> DataFrame:
    """Downsample recorded frames to at most `fps`, using `produced_at` and falling back to `received_at`."""
    frame_times = read_table(spark, data_dir, "frame_arrivals").select(
        "stream_id",
        coalesce("produced_at", "received_at").alias("frame_time"),
        *arrivals.ARRIVAL_ORDER,
    )
    downsampled = frames.cap_frame_rate(
        frame_times, fps, "frame_time", arrivals.ARRIVAL_ORDER
    )
    return downsampled.select(
        "stream_id", "slot", "frame_time", *LOG_POSITION, "received_at"
    )


def producer_send_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's send rate, in frames per five seconds and per second."""
    return arrivals.send_rate(read_table(spark, data_dir, "frame_arrivals"))


def live_consumer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's count of frames consumed by the server per five-second window."""
    frame_arrivals = stream_table(spark, data_dir, "frame_arrivals")
    return video.track_throughput(frame_arrivals, scratch_folder(spark, "throughput"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency at three aggregation levels."""
    return arrivals.latency_percentiles(read_table(spark, data_dir, "frame_arrivals"))


def processing_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed and per-kilobyte frame processing costs for sizing each partition's consumer."""
    return arrivals.processing_cost(read_table(spark, data_dir, "frame_arrivals"))


def sender_clocks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producers whose clocks run ahead of the server's. This clock skew understates their latency."""
    return arrivals.detect_clock_skew(read_table(spark, data_dir, "frame_arrivals"))


def frame_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much server processing was spent on redelivered frames."""
    return arrivals.redeliveries(read_table(spark, data_dir, "frame_arrivals"))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the video server's consumer lag in frames, per partition and minute."""
    return arrivals.consumer_backlog(read_table(spark, data_dir, "frame_arrivals"))
