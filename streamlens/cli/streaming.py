"""Streaming commands that consume a topic or table incrementally and resume from their last checkpoint."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from streamlens.cli.batch import require_database_table
from streamlens.jobs import chains
from streamlens.operators import logs
from streamlens.operators.arrivals import STALL_THRESHOLD
from streamlens.operators.chat import HISTORY_LIMIT, LIVE_MESSAGE_LIMIT
from streamlens.operators.frames import PRODUCER_FPS_LIMIT
from streamlens.operators.health import HealthWindowConfig
from streamlens.operators.intervals import ReportingConfig
from streamlens.schemas import TABLES
from streamlens.sources.database import get_configured_table
from streamlens.sources.frame_folders import stream_frame_folder
from streamlens.sources.tables import stream_parquet
from streamlens.sources.topics import (
    FileTopic,
    KafkaTopic,
    StartingOffsets,
    Topic,
    open_topic,
)
from streamlens.streaming import (
    audience,
    chat,
    monitoring,
    producers,
    service_tables,
    subscription,
    video,
    writers,
)
from streamlens.streaming.runner import Schedule


def _resolve_starting_offsets(spark: SparkSession, start: str) -> StartingOffsets:
    return (
        start
        if start in ("earliest", "latest")
        else logs.get_max_offsets(spark.read.parquet(start))
    )


def _subscribe(
    spark: SparkSession, topic: str, folder: str, start: str = "earliest"
) -> DataFrame:
    return open_topic(spark, topic).subscribe(
        _resolve_starting_offsets(spark, start), folder
    )


def _read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return stream_parquet(spark, path, TABLES[table_name])


def _resolve_target_topic(
    spark: SparkSession, target: str | None, folder: str, topic_name: str
) -> Topic:
    return (
        KafkaTopic.at(spark, target)
        if target
        else FileTopic(spark, f"{folder}/topic", topic_name)
    )


def monitor_health(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
    window: timedelta = HealthWindowConfig.length,
    slide: timedelta = HealthWindowConfig.slide,
    allowance: timedelta = HealthWindowConfig.allowance,
    rows: int = 100,
) -> None:
    """Consume the metrics topic and print updates to the sliding health windows."""
    records = _subscribe(spark, topic, folder, start)
    monitoring.monitor_health(
        records, folder, schedule, HealthWindowConfig(window, slide, allowance), rows
    )


def store_metrics(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Validate metrics topic records and write them to a table, and to the database if configured."""
    records = _subscribe(spark, topic, folder, start)
    db_table = get_configured_table(spark, "stream_metrics")
    writers.store_topic(records, writers.METRICS_WRITER, folder, schedule, db_table)


def store_chat(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
    source: str | None = None,
) -> None:
    """Write valid chat topic records to a table (seeded from the source if given) and to the database if configured."""
    if source:
        writers.import_chat(spark.read.parquet(source), folder)
    records = _subscribe(spark, topic, folder, start)
    db_table = get_configured_table(spark, "chat_messages")
    writers.store_topic(records, writers.CHAT_WRITER, folder, schedule, db_table)


def append_chat(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Validate chat topic records and append them to the service's existing database table."""
    table = service_tables.chat_table(require_database_table(spark, "chat_messages"))
    service_tables.append_chat(
        _subscribe(spark, topic, folder, start), table, folder, schedule
    )


def append_metrics(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Validate metrics topic records and append them to the service's existing database table."""
    table = service_tables.metrics_table(
        require_database_table(spark, "stream_metrics")
    )
    service_tables.append_metrics(
        _subscribe(spark, topic, folder, start), table, folder, schedule
    )


def count_outcomes(
    spark: SparkSession,
    chat_topic: str,
    metrics_topic: str,
    folder: str,
    schedule: Schedule,
) -> None:
    """Count valid and rejected records per minute for the chat and metrics topics."""
    topics = {writers.CHAT_WRITER: chat_topic, writers.METRICS_WRITER: metrics_topic}
    writers.count_outcomes(
        {writer: _subscribe(spark, topic, folder) for writer, topic in topics.items()},
        folder,
        schedule,
    )


def track_latest(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Maintain a table of the latest report for each stream."""
    monitoring.track_latest_reports(
        _subscribe(spark, topic, folder, start), folder, schedule
    )


def track_chat_health(
    spark: SparkSession,
    chat_topic: str,
    metrics_topic: str,
    folder: str,
    schedule: Schedule,
) -> None:
    """Maintain per-minute aggregates of chat activity and stream health."""
    chat_records, metrics_records = (
        _subscribe(spark, topic, folder) for topic in (chat_topic, metrics_topic)
    )
    monitoring.track_chat_with_health(chat_records, metrics_records, folder, schedule)


def follow_topic(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Copy a topic's records to Parquet exactly once."""
    subscription.consume_topic(
        open_topic(spark, topic),
        folder,
        _resolve_starting_offsets(spark, start),
        schedule,
    )


def publish_frames(
    spark: SparkSession,
    folder: str,
    schedule: Schedule,
    captures: str | None = None,
    source: str | None = None,
    target: str | None = None,
    fps: int = PRODUCER_FPS_LIMIT,
) -> None:
    """Publish frames from a capture directory tree or a source table of frame files."""
    if (captures is None) == (source is None):
        raise SystemExit("Give either --captures or --source.")
    frame_files = (
        stream_frame_folder(spark, captures)
        if captures
        else _read_table_stream(spark, source, "frame_files")
    )
    producers.publish_frames(
        frame_files,
        _resolve_target_topic(spark, target, folder, "video-stream"),
        folder,
        schedule,
        fps,
    )


def track_broadcasts(
    spark: SparkSession, source: str, folder: str, schedule: Schedule
) -> None:
    """Build the broadcast status changelog from control events."""
    producers.track_broadcast_status(
        _read_table_stream(spark, source, "control_events"), folder, schedule
    )


def track_viewers(
    spark: SparkSession, source: str, folder: str, schedule: Schedule
) -> None:
    """Compute viewer counts from viewer events."""
    audience.track_viewer_counts(
        _read_table_stream(spark, source, "viewer_events"), folder, schedule
    )


def deliver_frames(
    spark: SparkSession,
    topic: str,
    viewer_counts: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Deliver images from the frame topic to rooms that have viewers."""
    count_updates = audience.open_count_updates(spark, viewer_counts)
    video.deliver_to_rooms(
        _subscribe(spark, topic, folder, start), count_updates.read, folder, schedule
    )


def relay_frames(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Relay images from the frame topic to a single shared room."""
    video.relay_frames(_subscribe(spark, topic, folder, start), folder, schedule)


def publish_reports(
    spark: SparkSession,
    topic: str,
    viewer_events: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
    target: str | None = None,
    period: timedelta = ReportingConfig.period,
    jitter_samples: int = ReportingConfig.jitter_samples,
) -> None:
    """Compute metrics from the frame topic and publish a report per stream and period."""
    records = _subscribe(spark, topic, folder, start)
    events = _read_table_stream(spark, viewer_events, "viewer_events")
    metrics_topic = _resolve_target_topic(spark, target, folder, "stream-metrics")
    video.publish_reports(
        records,
        events,
        metrics_topic,
        folder,
        schedule,
        ReportingConfig(period, jitter_samples),
    )


def report_intervals(
    spark: SparkSession,
    source: str,
    viewer_events: str,
    folder: str,
    schedule: Schedule,
    period: timedelta = ReportingConfig.period,
    jitter_samples: int = ReportingConfig.jitter_samples,
) -> None:
    """Aggregate frame arrivals into a table of reports per stream and period."""
    arrivals = _read_table_stream(spark, source, "frame_arrivals")
    events = _read_table_stream(spark, viewer_events, "viewer_events")
    video.track_interval_reports(
        arrivals, events, folder, schedule, ReportingConfig(period, jitter_samples)
    )


def alert_stalls(
    spark: SparkSession,
    source: str,
    folder: str,
    schedule: Schedule,
    threshold: timedelta = STALL_THRESHOLD,
) -> None:
    """Raise an alert when a stream's frames stop arriving."""
    video.alert_stalls(
        _read_table_stream(spark, source, "frame_arrivals"), folder, schedule, threshold
    )


def track_throughput(
    spark: SparkSession, source: str, folder: str, schedule: Schedule
) -> None:
    """Count frame arrivals in five-second windows."""
    video.track_throughput(
        _read_table_stream(spark, source, "frame_arrivals"), folder, schedule
    )


def publish_chat(
    spark: SparkSession,
    source: str,
    folder: str,
    schedule: Schedule,
    target: str | None = None,
) -> None:
    """Clean and publish submitted chat messages."""
    submissions = _read_table_stream(spark, source, "chat_inputs")
    chat.publish_submissions(
        submissions,
        _resolve_target_topic(spark, target, folder, "chat"),
        folder,
        schedule,
    )


def broadcast_chat(
    spark: SparkSession,
    topic: str,
    folder: str,
    schedule: Schedule,
    start: str = "earliest",
) -> None:
    """Forward messages from the chat topic to the live feed."""
    chat.broadcast_messages(_subscribe(spark, topic, folder, start), folder, schedule)


def deliver_page_chat(
    spark: SparkSession, source: str, folder: str, schedule: Schedule
) -> None:
    """Deduplicate chat messages in page receipts and deliver them to their pages."""
    chat.deliver_deduplicated(
        _read_table_stream(spark, source, "page_receipts"), folder, schedule
    )


def keep_chat_lists(
    spark: SparkSession,
    source: str,
    folder: str,
    schedule: Schedule,
    limit: int = LIVE_MESSAGE_LIMIT,
    output: str | None = None,
) -> None:
    """Maintain each page's rolling chat list from page receipts, optionally writing the lists when the run ends."""
    chat_lists = chat.track_chat_lists(
        _read_table_stream(spark, source, "page_receipts"), folder, schedule, limit
    )
    if output:
        chat_lists.write.parquet(output)


def chat_chain(
    spark: SparkSession,
    source: str,
    folder: str,
    output: str,
    limit: int = HISTORY_LIMIT,
) -> None:
    """Run the chat pipeline from submissions to per-stream history, via the chat topic and table."""
    chains.submissions_to_history(
        _read_table_stream(spark, source, "chat_inputs"), folder, limit
    ).write.parquet(output)


def metrics_chain(spark: SparkSession, topic: str, folder: str) -> None:
    """Ingest the metrics topic into a table and build the overall and hourly summaries."""
    chains.metrics_to_report(_subscribe(spark, topic, folder), folder)


COMMANDS = (
    monitor_health,
    store_metrics,
    store_chat,
    append_chat,
    append_metrics,
    count_outcomes,
    track_latest,
    track_chat_health,
    follow_topic,
    publish_frames,
    track_broadcasts,
    track_viewers,
    deliver_frames,
    relay_frames,
    publish_reports,
    report_intervals,
    alert_stalls,
    track_throughput,
    publish_chat,
    broadcast_chat,
    deliver_page_chat,
    keep_chat_lists,
    chat_chain,
    metrics_chain,
)
