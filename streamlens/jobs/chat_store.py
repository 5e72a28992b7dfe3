"""Batch jobs for the chat table: backfilling from the topic, migrating legacy rows, and serving history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnull, lit, struct

from streamlens.operators import chat, logs
from streamlens.schemas import LOG_POSITION, TABLES
from streamlens.session import cached
from streamlens.sources import files
from streamlens.sources.stream_layout import BUCKET, arrange_by_stream, only_stream
from streamlens.sources.tables import append_missing, read_or_empty
from streamlens.streaming.writers import CHAT_WRITER

_CHAT_TABLE = TABLES["chat_messages"]


def catch_up(log_df: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Backfill retained records whose log position is missing from the chat table, and return the full table.

    Backfilled rows have a null `id`. Existing rows are never modified, so an interrupted run is safe to retry.
    """
    with cached(chat.validate(logs.deduplicate_records(log_df))) as validated_df:
        append_missing(
            chat.get_rejected_records(validated_df), quarantine_path, LOG_POSITION
        )
        metadata_columns = {
            "id": lit(None).cast("bigint"),
            "created_at": current_timestamp(),
        }
        append_missing(
            chat.accepted(validated_df).withColumns(metadata_columns),
            table_path,
            LOG_POSITION,
        )
    return read_or_empty(log_df.sparkSession, table_path, _CHAT_TABLE)


def migrate_chat_tables(target_path: str, *source_dfs: DataFrame) -> DataFrame:
    """Merge chat tables with the legacy or current schema into one table with stream ids, and return it.

    `is_old` flags legacy rows, which had no stream id and used a separate `id` sequence. Rows already in the
    target are left unchanged.
    """

    def upgrade_schema(df: DataFrame) -> DataFrame:
        if "is_old" not in df.columns:
            df = df.withColumn("is_old", lit("stream_id" not in df.columns))
        return chat.with_stream_ids(df)

    combined_df = reduce(DataFrame.unionByName, map(upgrade_schema, source_dfs))
    append_missing(combined_df, target_path, ["is_old", "id"])
    return read_or_empty(
        combined_df.sparkSession, target_path, f"is_old boolean, {_CHAT_TABLE}"
    )


def write_history_store(messages_df: DataFrame, path: str) -> None:
    """Write all messages to a new table, partitioned by stream bucket so single-stream reads can prune partitions."""
    arrange_by_stream(messages_df, "sent_at").write.parquet(path, partitionBy=[BUCKET])


def read_history(
    spark: SparkSession, path: str, stream_id: str, limit: int = chat.HISTORY_LIMIT
) -> DataFrame:
    """Read a stream's latest messages from the history store, oldest first. An empty `stream_id` is rejected."""
    # Ids are numbers or log positions depending on the writer, so infer the schema from the files if there are any.
    has_messages = files.has_glob_match(spark, f"{path}/{BUCKET}=*")
    reader = (
        spark.read
        if has_messages
        else spark.read.schema(f"{_CHAT_TABLE}, {BUCKET} int")
    )
    messages_df = only_stream(reader.parquet(path), stream_id)
    return chat.get_history(messages_df, limit).orderBy("history_position")


def read_live_history(
    spark: SparkSession,
    writer_dir: str,
    stream_id: str | None = None,
    limit: int = chat.HISTORY_LIMIT,
) -> DataFrame:
    """Read the latest messages for one stream, or for all streams, from the chat writer's table in `writer_dir`.

    Timestamp ties are broken by stored id, then log position, with nulls last. An empty `stream_id` is rejected.
    """
    messages_df = CHAT_WRITER.table(spark, writer_dir).read()
    filtered_df = (
        messages_df if stream_id is None else only_stream(messages_df, stream_id)
    )
    key_columns = ("stored_id", *LOG_POSITION)
    tie_breaker = struct(
        *(sort_key for name in key_columns for sort_key in (isnull(name), col(name)))
    )
    latest_df = chat.get_latest_messages(
        filtered_df.withColumn("tie_breaker", tie_breaker), limit, ["tie_breaker"]
    )
    return latest_df.select(
        "stream_id",
        "history_position",
        *key_columns,
        "sender",
        "message_text",
        "sent_at",
    )
