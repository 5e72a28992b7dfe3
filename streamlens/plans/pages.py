"""Queries on the events received and displayed by viewers' browser pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import chat_activity, fps_meter, pages
from streamlens.session import scratch_folder
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming.chat import deliver_deduplicated, track_chat_lists


def viewer_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status bar state for each page."""
    return pages.get_final_status_bars(read_table(spark, data_dir, "page_receipts"))


def page_fps_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FPS readings displayed by each page."""
    return fps_meter.compute_fps_readings(read_table(spark, data_dir, "page_receipts"))


def page_display_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-frame latency displayed by each page."""
    return pages.compute_display_latency(read_table(spark, data_dir, "page_receipts"))


def page_chat_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 distinct chat messages received by each page."""
    return pages.get_recent_page_messages(read_table(spark, data_dir, "page_receipts"))


def live_chat_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated chat messages that the streaming job delivers to each page."""
    return deliver_deduplicated(
        stream_table(spark, data_dir, "page_receipts"),
        scratch_folder(spark, "page-chat"),
    )


def live_chat_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling chat list that the streaming job maintains for each page."""
    receipts = stream_table(spark, data_dir, "page_receipts")
    return track_chat_lists(receipts, scratch_folder(spark, "chat-lists"))


def page_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stall notices shown on each page and the events that cleared them."""
    return pages.compute_stall_notices(read_table(spark, data_dir, "page_receipts"))


def chat_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency of chat delivery to pages, per stream and hour."""
    return chat_activity.compute_delivery_latency(
        read_table(spark, data_dir, "page_receipts")
    )
