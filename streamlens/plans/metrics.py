"""Queries on stream reports: the metrics topic, the metrics table and models trained on it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import chains, reporting, training
from streamlens.operators import health, incidents, logs, reports, rollups
from streamlens.session import scratch_folder
from streamlens.sources import database
from streamlens.sources.tables import read_log, read_table, stream_log, stream_table
from streamlens.streaming import monitoring, writers

DEFAULT_TRAINING_END = datetime(2025, 6, 12, tzinfo=timezone.utc)


def metrics_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metrics topic records into typed columns. Unparseable values become null."""
    return reports.parse(read_log(spark, data_dir, "metrics_log")).distinct()


def metrics_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by the metrics writer, with their rejection reasons."""
    return logs.deduplicate_records(
        reports.rejected(reports.validate(read_log(spark, data_dir, "metrics_log")))
    )


def metrics_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the metrics topic with the metrics writer and return the resulting table."""
    log = stream_table(spark, data_dir, "metrics_log")
    return writers.store_topic(
        log, writers.METRICS_WRITER, scratch_folder(spark, "metrics-writer")
    )


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming monitor's latest update for each health window."""
    log = stream_log(spark, data_dir, "metrics_log")
    return monitoring.monitor_health(log, scratch_folder(spark, "health-monitor"))


def sliding_health_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's health windows from stored reports."""
    metrics = read_table(spark, data_dir, "stream_metrics")
    return health.aggregate_health_windows(
        metrics, event_time="metrics_timestamp", ingestion_time="created_at"
    )


def health_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the output of each monitor refresh from report arrival times."""
    return health.rebuild_update_log(
        reports.parse(read_log(spark, data_dir, "metrics_log"))
    )


def health_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that the monitor drops as late, to check whether its allowed lateness is sufficient."""
    return health.find_late_reports(
        reports.parse(read_log(spark, data_dir, "metrics_log"))
    )


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each stream's latest report from the topic and return the resulting table."""
    log = stream_log(spark, data_dir, "metrics_log")
    return monitoring.track_latest_reports(log, scratch_folder(spark, "latest-reports"))


def live_chat_with_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine per-minute chat volume and stream health from the chat and metrics topics."""
    chat_log, metrics_log = (
        stream_log(spark, data_dir, name) for name in ("chat_log", "metrics_log")
    )
    return monitoring.track_chat_with_health(
        chat_log, metrics_log, scratch_folder(spark, "chat-with-health")
    )


def metrics_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary report on the metrics table and return the per-stream summary."""
    return reporting.write_report(
        read_table(spark, data_dir, "stream_metrics"), scratch_folder(spark, "report")
    )


def metrics_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize metrics by hour and stream, with rows numbered in display order."""
    return rollups.build_hourly_report(read_table(spark, data_dir, "stream_metrics"))


def metrics_log_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic -> table -> report pipeline and return the per-stream summary."""
    log = stream_table(spark, data_dir, "metrics_log")
    return chains.metrics_to_report(log, scratch_folder(spark, "metrics-chain"))


def hourly_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly summary table incrementally, applying batches of reports in ingestion order."""
    summary = reporting.HourlySummary(spark, scratch_folder(spark, "hourly-summary"))
    for batch_id, batch in reporting.loads_by_storage_time(
        read_table(spark, data_dir, "stream_metrics")
    ):
        summary.apply(batch_id, batch)
    return summary.read()


def metrics_catch_up_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the retained topic records into a copy of the metrics table and return the result."""
    work_dir = scratch_folder(spark, "metrics-merge")
    table = reporting.ReportTable(spark, f"{work_dir}/table")
    table.create_from(read_table(spark, data_dir, "stream_metrics"))
    table.catch_up(read_log(spark, data_dir, "metrics_log"), f"{work_dir}/quarantine")
    return table.read().drop("id", "created_at")


def metrics_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the metrics table, then return a summary per day and stream."""
    metrics = read_table(spark, data_dir, "stream_metrics")
    return reporting.archive_reports(metrics, scratch_folder(spark, "metrics-archive"))


def metrics_database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metrics table into a relational database and read it back.

    The database is configured by the session's `spark.streamlens.database.*` settings. Local sessions
    fall back to an embedded database if none is configured.
    """
    table_name = "stream_metrics"
    table = database.get_configured_table(spark, table_name)
    table = table or database.get_embedded_table(
        spark, scratch_folder(spark, "database"), table_name
    )
    return reporting.load_database(read_table(spark, data_dir, table_name), table)


def report_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between each stream's stored reports to identify missing reports."""
    return incidents.compute_report_intervals(
        read_table(spark, data_dir, "stream_metrics")
    )


def degraded_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents during which a stream's latency stayed above 500 ms."""
    return incidents.detect_degraded_episodes(
        read_table(spark, data_dir, "stream_metrics")
    )


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reports whose latency is an outlier for their stream."""
    return incidents.detect_latency_anomalies(
        read_table(spark, data_dir, "stream_metrics")
    )


def stream_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten streams by audience size for each day."""
    metrics, messages = (
        read_table(spark, data_dir, name)
        for name in ("stream_metrics", "chat_messages")
    )
    return rollups.build_daily_leaderboard(metrics, messages)


def stream_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four quality clusters and return each stream's quality profile and cluster assignment."""
    metrics = read_table(spark, data_dir, "stream_metrics")
    return training.train_quality_clusters(
        metrics, scratch_folder(spark, "quality-clusters")
    )


def silence_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train on earlier reports, then score each report for the risk that its stream misses the next one."""
    metrics = read_table(spark, data_dir, "stream_metrics")
    return training.train_silence_risk(
        metrics, scratch_folder(spark, "silence-risk"), train_before
    )
