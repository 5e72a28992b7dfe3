"""Queries on producers and their broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import broadcasts
from streamlens.session import scratch_folder
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.producers import track_broadcast_status


def live_broadcast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status messages that the streaming job derives from control events."""
    events = stream_table(spark, data_dir, "control_events")
    return track_broadcast_status(events, scratch_folder(spark, "broadcast-status"))


def broadcast_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per broadcast with its start, end and end reason."""
    return broadcasts.broadcast_sessions(read_table(spark, data_dir, "control_events"))


def producer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure frequency and errors for each producer."""
    return broadcasts.producer_reliability(
        read_table(spark, data_dir, "control_events")
    )


def broadcast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize frame, viewer and chat activity for each broadcast."""
    fact_tables = (
        read_table(spark, data_dir, name)
        for name in ("frame_arrivals", "viewer_events", "chat_inputs")
    )
    return broadcasts.build_scorecard(broadcast_sessions(spark, data_dir), *fact_tables)


def frames_outside_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streams with frames that do not belong to any recorded broadcast."""
    frame_arrivals = read_table(spark, data_dir, "frame_arrivals")
    return broadcasts.find_streams_with_orphan_frames(
        broadcast_sessions(spark, data_dir), frame_arrivals
    )


def broadcast_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when multiple producers were broadcasting under the same stream ID."""
    return broadcasts.find_producer_conflicts(broadcast_sessions(spark, data_dir))
