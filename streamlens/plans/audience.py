"""Queries on viewer sessions, audiences and frame delivery."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import audience_graph, delivery, presence
from streamlens.session import scratch_folder
from streamlens.sources.tables import read_log, read_table, stream_table
from streamlens.streaming.audience import track_viewer_counts

DEFAULT_SNAPSHOT_TIME = datetime(2025, 6, 15, tzinfo=timezone.utc)


def viewer_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each viewer event was applied and, if not, the reason."""
    return presence.classify_events(read_table(spark, data_dir, "viewer_events"))


def viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per viewer session in a stream's room, with its duration."""
    return presence.with_session_duration(
        presence.viewer_sessions(read_table(spark, data_dir, "viewer_events"))
    )


def viewer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's viewer count over time."""
    return presence.build_viewer_timeline(
        presence.compute_audience_changes(read_table(spark, data_dir, "viewer_events"))
    )


def live_viewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewer count updates that the streaming job sends to rooms."""
    events = stream_table(spark, data_dir, "viewer_events")
    return track_viewer_counts(events, scratch_folder(spark, "presence"))


def current_viewers(
    spark: SparkSession, data_dir: str, then: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """Return each stream's current viewer count and its count as of `then`."""
    return presence.count_current_viewers(
        presence.viewer_sessions(read_table(spark, data_dir, "viewer_events")), then
    )


def audience_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no viewers on any stream, when the video server could be idle."""
    return presence.find_idle_periods(read_table(spark, data_dir, "viewer_events"))


def watch_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watch time and viewer count per stream and hour."""
    return presence.compute_hourly_watch_time(
        read_table(spark, data_dir, "viewer_events")
    )


def distinct_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewer counts by stream, by hour, by both and overall."""
    return presence.estimate_distinct_viewers(
        read_table(spark, data_dir, "viewer_events")
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers shared by each pair of streams."""
    return audience_graph.audience_overlap(read_table(spark, data_dir, "viewer_events"))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of streams connected by shared viewers."""
    return audience_graph.audience_communities(
        read_table(spark, data_dir, "viewer_events")
    )


def watched_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that arrived while their stream had at least one viewer."""
    audience_changes = presence.compute_audience_changes(
        read_table(spark, data_dir, "viewer_events")
    )
    return delivery.filter_watched_frames(
        read_table(spark, data_dir, "frame_arrivals"), audience_changes
    )


def delivery_egress_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video server ingress and egress per stream and hour."""
    audience_changes = presence.compute_audience_changes(
        read_table(spark, data_dir, "viewer_events")
    )
    return delivery.compute_hourly_egress(
        read_table(spark, data_dir, "frame_arrivals"), audience_changes
    )


def report_audience_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the viewer count in each published report with the actual count."""
    audience_changes = presence.compute_audience_changes(
        read_table(spark, data_dir, "viewer_events")
    )
    return delivery.reconcile_viewer_counts(
        read_log(spark, data_dir, "metrics_log"), audience_changes
    )


def viewer_receive_fps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames sent to each viewer per second."""
    sessions = presence.viewer_sessions(read_table(spark, data_dir, "viewer_events"))
    return delivery.compute_receive_rates(
        sessions, read_table(spark, data_dir, "frame_arrivals")
    )


def viewer_session_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality-of-service metrics for each viewer session."""
    sessions = presence.viewer_sessions(read_table(spark, data_dir, "viewer_events"))
    return delivery.compute_session_quality(
        sessions, read_table(spark, data_dir, "frame_arrivals")
    )


def stall_audience_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewers and watch time lost to each stall."""
    sessions = presence.viewer_sessions(read_table(spark, data_dir, "viewer_events"))
    return delivery.compute_stall_impact(
        sessions, read_table(spark, data_dir, "frame_arrivals")
    )


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's viewer retention at thresholds from 10 seconds to 30 minutes."""
    return presence.compute_retention(read_table(spark, data_dir, "viewer_events"))
