"""End-to-end pipelines whose stages exchange data through topics or tables under one directory.

Each streaming stage has its own checkpoint, so rerunning a pipeline does not write duplicates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from streamlens.jobs.reporting import write_report
from streamlens.operators import chat, reports
from streamlens.operators.health import HealthWindowConfig, aggregate_health_windows
from streamlens.operators.intervals import ReportingConfig, build_interval_reports
from streamlens.sources.topics import FileTopic
from streamlens.streaming.chat import publish_submissions
from streamlens.streaming.writers import CHAT_WRITER, METRICS_WRITER, store_topic


def _generate_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")


def frames_to_health(
    frame_arrivals_df: DataFrame,
    viewer_events_df: DataFrame,
    base_dir: str,
    reporting_config: ReportingConfig = ReportingConfig(),
    window_config: HealthWindowConfig = HealthWindowConfig(),
) -> DataFrame:
    """Build reports from frame and viewer events, publish them to a metrics topic, and aggregate health windows.

    Each run processes the full input tables and publishes to a new topic under `base_dir`/topics.
    """
    topic = FileTopic(
        frame_arrivals_df.sparkSession,
        f"{base_dir}/topics/{_generate_run_id()}",
        "stream-metrics",
    )
    topic.publish(
        reports.to_messages(
            build_interval_reports(
                frame_arrivals_df, viewer_events_df, reporting_config
            )
        ),
        batch_id=0,
    )
    return aggregate_health_windows(reports.parse(topic.replay()), window_config).drop(
        "last_ingested_at"
    )


def submissions_to_history(
    submissions_df: DataFrame, base_dir: str, limit: int = chat.HISTORY_LIMIT
) -> DataFrame:
    """Stream submissions through the chat topic into the chat table, and return each stream's history."""
    topic = FileTopic(submissions_df.sparkSession, f"{base_dir}/topic", "chat")
    publish_submissions(submissions_df, topic, f"{base_dir}/intake")
    messages_df = store_topic(topic.subscribe(), CHAT_WRITER, f"{base_dir}/writer")
    # Log positions depend on how the records were partitioned, so break timestamp ties by content.
    latest_df = chat.get_latest_messages(
        messages_df, limit, tie_breakers=["sender_sid", "message_text"]
    )
    return latest_df.select(
        "stream_id", "history_position", "sender", "message_text", "sent_at"
    )


def metrics_to_report(log_df: DataFrame, base_dir: str) -> DataFrame:
    """Stream the metrics topic into the metrics table and summarize it.

    Each run writes its summaries to a new directory under `base_dir`/summaries and returns the overall summary.
    """
    metrics_df = store_topic(log_df, METRICS_WRITER, f"{base_dir}/writer")
    return write_report(
        metrics_df, f"{base_dir}/summaries/{_generate_run_id()}", rows_to_print=0
    )
