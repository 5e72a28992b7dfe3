"""Queries on chat submissions, the chat topic and the chat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamlens.jobs import chains, chat_store
from streamlens.operators import chat, chat_activity, logs
from streamlens.schemas import LOG_POSITION
from streamlens.session import scratch_folder
from streamlens.sources.tables import read_log, read_table, stream_table
from streamlens.sources.topics import FileTopic
from streamlens.streaming import writers
from streamlens.streaming.chat import broadcast_messages, publish_submissions

DEFAULT_STREAM = "main_stage"


def chat_intake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chat intake job and read the published submissions back from the topic."""
    work_dir = scratch_folder(spark, "chat-intake")
    topic = FileTopic(spark, f"{work_dir}/topic", "chat")
    publish_submissions(stream_table(spark, data_dir, "chat_inputs"), topic, work_dir)
    return chat.from_messages(topic.replay())


def roomless_chat_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages broadcast by a single-room server."""
    return chat.clean_roomless_submissions(
        read_table(spark, data_dir, "chat_inputs")
    ).distinct()


def chat_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected by the chat writer, with their rejection reasons."""
    return logs.deduplicate_records(
        chat.get_rejected_records(chat.validate(read_log(spark, data_dir, "chat_log")))
    )


def chat_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the chat topic with the chat writer and return the resulting table."""
    log = stream_table(spark, data_dir, "chat_log")
    return writers.store_topic(
        log, writers.CHAT_WRITER, scratch_folder(spark, "chat-writer")
    )


def chat_live_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chat feed: every parseable topic record, with an ID."""
    return broadcast_messages(
        stream_table(spark, data_dir, "chat_log"), scratch_folder(spark, "chat-feed")
    )


def chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat history served on page load, for all streams."""
    return chat.get_history(read_table(spark, data_dir, "chat_messages"))


def chat_history_lookup(
    spark: SparkSession,
    data_dir: str,
    stream_id: str = DEFAULT_STREAM,
    limit: int = chat.HISTORY_LIMIT,
) -> DataFrame:
    """Build the history store and look up the chat history for one stream."""
    store_dir = scratch_folder(spark, "chat-history")
    chat_store.write_history_store(
        read_table(spark, data_dir, "chat_messages"), store_dir
    )
    history = chat_store.read_history(spark, store_dir, stream_id, limit)
    return history.select(
        "history_position", "id", "stream_id", "sender", "message_text", "epoch_sec"
    )


def chat_merged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stream's chat feed from its stored history followed by messages from the topic."""
    return chat.build_merged_feed(
        read_table(spark, data_dir, "chat_messages"),
        read_log(spark, data_dir, "chat_log"),
    )


def chat_submit_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the submission -> topic -> table pipeline and return each stream's chat history."""
    submissions = stream_table(spark, data_dir, "chat_inputs")
    return chains.submissions_to_history(
        submissions, scratch_folder(spark, "chat-chain")
    )


def chat_catch_up_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the chat table with the records its writer missed, flagging them as `added`."""
    work_dir = scratch_folder(spark, "chat-merge")
    read_table(spark, data_dir, "chat_messages").write.parquet(f"{work_dir}/table")
    log = read_log(spark, data_dir, "chat_log")
    return chat_store.catch_up(
        log, f"{work_dir}/table", f"{work_dir}/quarantine"
    ).select(
        col("id").alias("stored_id"),
        *LOG_POSITION,
        *chat.STORED_MESSAGE_COLUMNS,
        col("id").isNull().alias("added"),
    )


def chat_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy and current chat messages into one table with the current schema."""
    legacy, current = (
        read_table(spark, data_dir, name)
        for name in ("chat_messages_old", "chat_messages")
    )
    return chat_store.migrate_chat_tables(
        scratch_folder(spark, "chat-upgrade"), legacy, current
    )


def chat_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the chat table and the records retained in the topic."""
    return chat.reconcile(
        read_log(spark, data_dir, "chat_log"),
        read_table(spark, data_dir, "chat_messages"),
    )


def frequent_chatters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that account for at least 0.5% of stored messages. These are usually bots."""
    return chat.find_frequent_senders(read_table(spark, data_dir, "chat_messages"))


def chat_double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages that a browser resubmitted within two seconds."""
    return chat.find_duplicate_submissions(read_table(spark, data_dir, "chat_inputs"))


def live_chat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with stored messages, ingest the topic into it and return each stream's chat history."""
    work_dir = scratch_folder(spark, "chat-table")
    writers.import_chat(read_table(spark, data_dir, "chat_messages"), work_dir)
    writers.store_topic(
        stream_table(spark, data_dir, "chat_log"), writers.CHAT_WRITER, work_dir
    )
    return chat_store.read_live_history(spark, work_dir)


def chat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each stream's chat volume as highlight candidates."""
    return chat_activity.detect_bursts(read_table(spark, data_dir, "chat_messages"))
