"""Live chat jobs: publish submissions to the topic, build the feed from it, and deliver messages to pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, rank, struct

from streamlens.operators import chat, pages
from streamlens.schemas import LOG_POSITION
from streamlens.session import materialize
from streamlens.sources.batch_table import CompactedTable
from streamlens.sources.topics import Topic
from streamlens.streaming.redeliveries import convert_new_records, run_on_new_records
from streamlens.streaming.revisions import Revision, AffectedKeys, run_revisions
from streamlens.streaming.runner import Schedule, store_updates

_MESSAGE_SCHEMA = """
    page_id bigint, receipt_id bigint, received_at timestamp, message_id string, sender string, message_text string
"""


def publish_submissions(
    input_df: DataFrame, topic: Topic, folder: str, schedule: Schedule = Schedule()
) -> None:
    """Clean and deduplicate browser submissions, then publish them to the chat topic."""

    def publish_batch(submissions_df: DataFrame, batch_id: int) -> None:
        topic.publish(
            chat.to_messages(submissions_df.dropDuplicates(["seq"])), batch_id
        )

    run_on_new_records(
        chat.clean_submissions(input_df), folder, schedule, publish_batch, ["seq"]
    )


def broadcast_messages(
    log: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Append every parseable chat record, with an id, to `folder`/feed, and return the feed."""
    return convert_new_records(
        log,
        folder,
        "feed",
        schedule,
        lambda df: chat.build_live_feed(df).drop(*LOG_POSITION),
    )


def deliver_deduplicated(
    receipts_df: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Write each page's accepted messages to `folder`/delivered, dropping duplicates however late they arrive.

    Deduplication state never expires. A message is rewritten only if an earlier receipt for it arrives late,
    in which case the returned table contains that receipt.
    """
    key_columns = ("page_id", "message_id")
    receipt = struct(*pages.RECEIPT_ORDER, "read_at", "sender", "message_text")
    first_receipts_df = (
        pages.filter_accepted_chat(receipts_df)
        .withColumn("read_at", current_timestamp())
        .groupBy(*key_columns)
        .agg(F.min(receipt).alias("first"), F.max("read_at").alias("last_read_at"))
        .filter(col("first.read_at") == col("last_read_at"))
        .select(
            *key_columns,
            "first.receipt_id",
            "first.received_at",
            "first.sender",
            "first.message_text",
        )
    )
    return store_updates(first_receipts_df, folder, "delivered", schedule).read_latest(
        *key_columns
    )


def track_chat_lists(
    receipts_df: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    limit: int = chat.LIVE_MESSAGE_LIMIT,
) -> DataFrame:
    """Maintain a rolling list of the last `limit` messages for each page, and return the lists.

    Lists are updated incrementally. If a message arrives out of order, its page's list is rebuilt from history.
    """
    history = CompactedTable(
        receipts_df.sparkSession,
        f"{folder}/messages",
        _MESSAGE_SCHEMA,
        sort_by=["page_id"],
    )
    lists_table = CompactedTable(
        history.spark,
        f"{folder}/lists",
        f"{_MESSAGE_SCHEMA}, tail_position int",
        sort_by=["page_id"],
    )

    def get_latest_lists(versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy("page_id").orderBy(desc("batch_id"))
        )
        return versions_df.withColumn("age", version_rank).filter(col("age") == 1)

    def apply_revision(revision: Revision) -> None:
        messages_df = revision.new_rows(history)
        if not revision.is_first:
            affected_pages = AffectedKeys(messages_df, "page_id", "received_at")
            prior_df = revision.earlier_rows(history)
            overlap_df = materialize(
                affected_pages.rows_since(prior_df, "received_at").select(
                    "page_id", "received_at"
                )
            )
            replay_df = AffectedKeys(overlap_df, "page_id", "received_at").rows_of(
                prior_df
            )
            current_lists_df = get_latest_lists(
                affected_pages.rows_of(lists_table.read_batches())
            )
            for seed_df in (
                replay_df,
                current_lists_df.join(
                    overlap_df.select("page_id").distinct(), "page_id", "anti"
                ),
            ):
                messages_df = messages_df.union(seed_df.select(*messages_df.columns))
            messages_df = materialize(messages_df)
        lists_table.write(
            pages.build_rolling_lists(messages_df, limit), revision.number
        )

    run_revisions(
        pages.filter_accepted_chat(receipts_df),
        folder,
        schedule,
        inputs=history,
        results=lists_table,
        revise=apply_revision,
    )
    return get_latest_lists(lists_table.read_batches()).select(
        "page_id", "tail_position", "receipt_id", "message_id", "sender", "message_text"
    )
