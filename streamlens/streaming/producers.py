"""Producer-side streaming jobs: publish captured frames and track broadcast status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from streamlens.operators import broadcasts, frames
from streamlens.operators.skew import join_lookup
from streamlens.schemas import TABLES
from streamlens.session import cached, materialize
from streamlens.sources.batch_table import CompactedTable, ChangelogTable
from streamlens.sources.topics import Topic
from streamlens.streaming.revisions import Revision, AffectedKeys, run_revisions
from streamlens.streaming.runner import Schedule, run_batches

_SENT_FRAME_SCHEMA = "file_path string, stream_id string, produced_at timestamp, frame_bytes bigint, slot bigint"
_STATUS_SCHEMA = """
    seq bigint, emit_index int, producer_id string, ts timestamp, active boolean, error string, stream_id string
"""


def publish_frames(
    captured_files: DataFrame,
    topic: Topic,
    folder: str,
    schedule: Schedule = Schedule(),
    fps: int = frames.PRODUCER_FPS_LIMIT,
) -> DataFrame:
    """Publish captured files, rate-limited to `fps` frames per second per stream; 0 or less disables the limit.

    Frames are selected by path and timestamp only, and committed to `folder`/sent before publishing, so neither a
    retry nor a late-arriving file can reuse a time slot. Returns that table, which contains no image data.
    """
    sent_table = CompactedTable(
        captured_files.sparkSession,
        f"{folder}/sent",
        _SENT_FRAME_SCHEMA,
        sort_by=["slot"],
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            earliest_micros = batch_df.agg(unix_micros(F.min("produced_at"))).first()[0]
            recently_sent_df = sent_table.read().filter(
                col("slot") >= (earliest_micros or 0) * fps // 1_000_000
            )
            rate_limited_df = frames.cap_frame_rate(
                batch_df.drop("frame"), fps, "produced_at", ["file_path"]
            )
            sent_table.write(
                rate_limited_df.join(
                    recently_sent_df, ["stream_id", "slot"], "left_anti"
                ),
                batch_id,
            )
            selected_df = join_lookup(
                batch_df,
                sent_table.read_batch(batch_id).select("file_path"),
                ["file_path"],
            )
            topic.publish(frames.to_messages(selected_df), batch_id)

    run_batches(frames.files_to_frames(captured_files), folder, schedule, publish_batch)
    return sent_table.read().drop("slot")


def track_broadcast_status(
    events: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Append status messages derived from control events to `folder`/changelog and return those not retracted."""
    spark = events.sparkSession
    sort_columns = ["producer_id", "ts"]
    history_table = CompactedTable(
        spark,
        f"{folder}/control_events",
        TABLES["control_events"],
        sort_by=sort_columns,
    )
    changelog = ChangelogTable(
        spark, f"{folder}/changelog", _STATUS_SCHEMA, sort_columns
    )

    def apply_revision(revision: Revision) -> None:
        if revision.is_first:
            changelog.revise(
                revision.number, broadcasts.status_changelog(history_table.read())
            )
            return
        affected_producers = AffectedKeys(
            revision.new_rows(history_table), "producer_id", "ts"
        )
        history_df = affected_producers.rows_of(history_table.read())
        # Any end action resets a producer to idle, so events before the last one cannot affect the new events.
        end_events_df = history_df.filter(
            col("action").isin(*broadcasts.END_ACTIONS) & (col("ts") < col("since"))
        )
        idle_since_df = end_events_df.groupBy("producer_id").agg(
            F.max("ts").alias("idle_since")
        )
        replay_df = join_lookup(
            history_df, idle_since_df, ["producer_id"], "left"
        ).filter("idle_since IS NULL OR ts >= idle_since")
        statuses_df = affected_producers.rows_since(
            broadcasts.status_changelog(materialize(replay_df)), "ts"
        )
        changelog.revise(
            revision.number,
            statuses_df,
            changelog.read(lambda df: affected_producers.rows_since(df, "ts")),
        )

    run_revisions(
        events,
        folder,
        schedule,
        inputs=history_table,
        results=changelog.log,
        revise=apply_revision,
    )
    return changelog.read()
