"""Streaming views of the metrics topic: sliding-window health, latest report per stream, and health with chat counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from streamlens.functions.clock import MINUTE, floor_time
from streamlens.operators import chat, reports, rollups
from streamlens.operators.health import HealthWindowConfig, aggregate_health_windows
from streamlens.schemas import LOG_POSITION, REPORT_SCHEMA
from streamlens.session import cached
from streamlens.sources.batch_table import CompactedTable
from streamlens.sources.stream_layout import BUCKET, with_bucket
from streamlens.sources.upsert_table import UpsertTable
from streamlens.streaming.redeliveries import run_on_new_records
from streamlens.streaming.runner import Schedule, run_batches, store_updates


def monitor_health(
    log: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    window_config: HealthWindowConfig = HealthWindowConfig(),
    rows_to_print: int = 100,
) -> DataFrame:
    """Print the health windows updated by each micro-batch and append all updates to `folder`/updates.

    Returns the latest value of every window.
    """

    def show_updates(updated_df: DataFrame) -> None:
        updated_df.show(rows_to_print, truncate=False)

    health_df = aggregate_health_windows(reports.parse(log), window_config)
    updates_table = store_updates(
        health_df,
        folder,
        "updates",
        schedule,
        show_updates if rows_to_print > 0 else None,
    )
    return updates_table.read_latest("window_start", "stream_id")


def track_latest_reports(
    log: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Upsert each stream's latest valid report into `folder`/latest and return that table."""
    schema = f"{REPORT_SCHEMA}, log_partition int, log_offset bigint, {BUCKET} int"
    table = UpsertTable(log.sparkSession, f"{folder}/latest", schema, BUCKET)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_bucket(reports.get_latest_per_stream(batch_df))) as latest_df:
            table.upsert(
                str(batch_id),
                latest_df,
                lambda existing_df: reports.get_latest_per_stream(
                    existing_df.unionByName(latest_df)
                ),
            )

    run_batches(
        reports.accepted(reports.validate(log)).drop("id", "arrived_at"),
        folder,
        schedule,
        upsert_batch,
    )
    return table.read().drop("log_partition", "log_offset", BUCKET)


def track_chat_with_health(
    chat_log: DataFrame,
    metrics_log: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Aggregate chat counts and report metrics per stream and minute of event time.

    One sender with clock skew could advance a watermark by years and cause all other events to be dropped. So no
    window state is kept: each micro-batch appends partial aggregates to `folder`/totals, which are merged on read.
    """
    group_keys = ["stream_id", "minute_start"]
    is_chat = col("is_chat")
    messages_df = chat.accepted(chat.validate(chat_log)).select(
        lit(True).alias("is_chat"),
        *LOG_POSITION,
        "stream_id",
        floor_time("sent_at", MINUTE).alias("minute_start"),
    )
    metrics_df = reports.accepted(reports.validate(metrics_log)).select(
        lit(False).alias("is_chat"),
        col("log_partition").alias("kafka_partition"),
        col("log_offset").alias("kafka_offset"),
        "stream_id",
        floor_time("metrics_timestamp", MINUTE).alias("minute_start"),
        "metrics_timestamp",
        "processing_fps",
        "average_latency_ms",
        "viewer_count",
    )
    combined_df = messages_df.unionByName(metrics_df, allowMissingColumns=True)
    schema = f"stream_id string, minute_start timestamp, chat_count bigint, {rollups.TOTALS_SCHEMA}"
    totals_table = CompactedTable(chat_log.sparkSession, f"{folder}/totals", schema)
    dedup_keys = ["is_chat", *LOG_POSITION]

    def append_totals(batch_df: DataFrame, batch_id: int) -> None:
        chat_count = count_if(is_chat).alias("chat_count")
        totals_table.write(
            rollups.aggregate_totals(
                batch_df.dropDuplicates(dedup_keys), group_keys, chat_count
            ),
            batch_id,
        )

    run_on_new_records(combined_df, folder, schedule, append_totals, dedup_keys)
    return rollups.combine_totals(totals_table.read(), group_keys).select(
        *group_keys,
        "chat_count",
        "report_count",
        rollups.mean_of("fps").alias("avg_fps"),
        rollups.mean_of("latency").alias("avg_latency"),
        "max_viewers",
    )
