"""Batch commands that run once over stored data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import chains, chat_store, reporting, training, video_archive
from streamlens.operators import frames, logs, reports
from streamlens.operators.chat import HISTORY_LIMIT
from streamlens.plans.catalog import discover_queries
from streamlens.schemas import LOG_POSITION, TABLES
from streamlens.sources import database
from streamlens.sources.frame_folders import read_frame_folder
from streamlens.sources.topics import DEFAULT_PARTITIONS, open_topic

_METRICS_TABLE = "stream_metrics"


def require_database_table(
    spark: SparkSession, name: str = _METRICS_TABLE
) -> database.DatabaseTable:
    """Return a table from the database configured in the Spark session, or exit if none is configured."""
    table = database.get_configured_table(spark, name)
    if table is None:
        raise SystemExit(f"No database is named; set {database.SETTINGS_PREFIX}url.")
    return table


def _read_stored_reports(spark: SparkSession, source: str | None) -> DataFrame:
    if source is None:
        return require_database_table(spark).scan(TABLES[_METRICS_TABLE])
    return spark.read.parquet(source)


def _write_or_show(df: DataFrame, output: str | None, rows: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(rows, truncate=False)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None, rows: int = 20
) -> None:
    """Run a built-in query and print or write its result."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; see list-queries.")
    _write_or_show(queries[name](spark, data), output, rows)


def report(
    spark: SparkSession, output: str, source: str | None = None, rows: int = 20
) -> None:
    """Write overall and hourly summaries of stored reports. The source defaults to the database."""
    reporting.write_report(_read_stored_reports(spark, source), output, rows)


def telemetry_chain(
    spark: SparkSession, source: str, viewer_events: str, folder: str, output: str
) -> None:
    """Run the telemetry pipeline from frame arrivals to health windows, via reports and the metrics topic."""
    arrivals = spark.read.parquet(source)
    events = spark.read.parquet(viewer_events)
    chains.frames_to_health(arrivals, events, folder).write.parquet(output)


def update_hourly(spark: SparkSession, source: str, load_id: str, table: str) -> None:
    """Incrementally update the hourly summary table with a batch of newly stored reports."""
    reporting.HourlySummary(spark, table).apply(
        load_id, _read_stored_reports(spark, source)
    )


def merge_metrics(
    spark: SparkSession,
    topic: str,
    table: str,
    quarantine: str,
    source: str | None = None,
) -> None:
    """Upsert the metrics topic's retained records into a report table, initializing it from the source if given."""
    report_table = reporting.ReportTable(spark, table)
    if source:
        report_table.create_from(_read_stored_reports(spark, source))
    report_table.catch_up(open_topic(spark, topic).replay(), quarantine)


def archive_metrics(
    spark: SparkSession, table: str, source: str | None = None, day: date | None = None
) -> None:
    """Deduplicate stored reports and archive them by day. The source defaults to the database."""
    reporting.archive_reports(_read_stored_reports(spark, source), table, day)


def load_database(spark: SparkSession, source: str) -> None:
    """Insert stored reports into the database configured in the Spark session."""
    reporting.load_database(
        _read_stored_reports(spark, source), require_database_table(spark)
    )


def train_clusters(spark: SparkSession, output: str, source: str | None = None) -> None:
    """Cluster streams by quality using stored reports, and save the model and cluster assignments."""
    training.train_quality_clusters(
        _read_stored_reports(spark, source), output
    ).write.parquet(f"{output}/streams")


def train_risk(
    spark: SparkSession, output: str, train_before: datetime, source: str | None = None
) -> None:
    """Train a model to predict missed reports, and save the model and each report's risk score."""
    scored = training.train_silence_risk(
        _read_stored_reports(spark, source), output, train_before
    )
    scored.write.parquet(f"{output}/reports")


def merge_chat(spark: SparkSession, topic: str, table: str, quarantine: str) -> None:
    """Insert the chat topic's retained records that are missing from a chat table."""
    chat_store.catch_up(open_topic(spark, topic).replay(), table, quarantine)


def upgrade_chat(spark: SparkSession, source: str, table: str) -> None:
    """Migrate stored chat messages, with or without stream ids, into a table with the current schema."""
    chat_store.migrate_chat_tables(table, spark.read.parquet(source))


def build_history(spark: SparkSession, source: str, table: str) -> None:
    """Write stored chat messages to a new table that serves history requests."""
    chat_store.write_history_store(spark.read.parquet(source), table)


def history(
    spark: SparkSession, table: str, stream_id: str, limit: int = HISTORY_LIMIT
) -> None:
    """Print a stream's latest messages from a table written by build-history."""
    chat_store.read_history(spark, table, stream_id, limit).show(limit, truncate=False)


def live_history(
    spark: SparkSession, folder: str, stream_id: str, limit: int = HISTORY_LIMIT
) -> None:
    """Print a stream's latest messages from the table in a store-chat job's directory."""
    chat_store.read_live_history(spark, folder, stream_id, limit).orderBy(
        "history_position"
    ).show(limit, truncate=False)


def publish_metrics(
    spark: SparkSession,
    topic: str,
    load_number: int,
    source: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Publish a batch of stored reports to a topic, keyed by stream and ordered by timestamp."""
    messages = reports.to_messages(
        _read_stored_reports(spark, source), "metrics_timestamp", "id"
    )
    open_topic(spark, topic, partitions).publish(messages, load_number)


def replay_topic(
    spark: SparkSession, topic: str, output: str | None = None, rows: int = 20
) -> None:
    """Print or write a topic's records as text, in log order."""
    _write_or_show(
        logs.replay_as_text(open_topic(spark, topic).replay()).orderBy(*LOG_POSITION),
        output,
        rows,
    )


def convert_frames(spark: SparkSession, topic: str, table: str) -> None:
    """Append the frame topic's new records to a typed table."""
    video_archive.convert_log(open_topic(spark, topic).replay(), table)


def save_snapshots(spark: SparkSession, topic: str, output: str) -> None:
    """Write each stream's first frame."""
    video_archive.save_snapshots(open_topic(spark, topic).replay(), output)


def record_streams(spark: SparkSession, topic: str, table: str) -> None:
    """Append the frame topic's new frames to a recording table."""
    video_archive.record_streams(open_topic(spark, topic).replay(), table)


def replay_stream(
    spark: SparkSession,
    table: str,
    stream_id: str,
    since: datetime,
    until: datetime,
    output: str,
) -> None:
    """Write a stream's recorded frames within a time range, in order."""
    video_archive.replay(spark, table, stream_id, since, until).write.parquet(output)


def audit_frames(
    spark: SparkSession, captures: str, output: str | None = None, rows: int = 20
) -> None:
    """Validate captured files as JPEG images and print or write the results, invalid files first."""
    _write_or_show(
        frames.audit_jpeg_files(read_frame_folder(spark, captures)).orderBy(
            "decodable", "file_path"
        ),
        output,
        rows,
    )


COMMANDS = (
    list_queries,
    query,
    report,
    telemetry_chain,
    update_hourly,
    merge_metrics,
    archive_metrics,
    load_database,
    train_clusters,
    train_risk,
    merge_chat,
    upgrade_chat,
    build_history,
    history,
    live_history,
    publish_metrics,
    replay_topic,
    convert_frames,
    save_snapshots,
    record_streams,
    replay_stream,
    audit_frames,
)
