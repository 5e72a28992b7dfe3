"""Live presence tracking: emit each stream's viewer count whenever it changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamlens.operators import presence
from streamlens.schemas import TABLES
from streamlens.session import materialize, run_concurrently
from streamlens.sources.batch_table import BatchTable, CompactedTable, ChangelogTable
from streamlens.sources.stream_layout import BUCKET, with_bucket
from streamlens.streaming.revisions import Revision, AffectedKeys, run_revisions
from streamlens.streaming.runner import Schedule


def open_event_history(spark: SparkSession, folder: str) -> CompactedTable:
    """Open the table of viewer events ingested by the job in `folder`."""
    return CompactedTable(
        spark, f"{folder}/viewer_events", TABLES["viewer_events"], sort_by=["sid"]
    )


def compute_incremental_viewer_changes(
    history: BatchTable, revision: Revision
) -> DataFrame:
    """Return the viewer count deltas from new events, plus retractions of the deltas they invalidate.

    For example, a late disconnect ends a session earlier, so the disconnect that previously ended it becomes a no-op.
    """

    def compute_changes(events_df: DataFrame) -> DataFrame:
        return presence.sessions_to_viewer_changes(presence.viewer_sessions(events_df))

    new_df = revision.new_rows(history)
    if revision.is_first:
        return compute_changes(new_df)
    prior_df = materialize(
        AffectedKeys(new_df, "sid", "ts")
        .rows_of(revision.earlier_rows(history))
        .drop("since")
    )
    tasks = [
        partial(compute_changes, events_df)
        for events_df in (prior_df, prior_df.unionByName(new_df))
    ]
    before_df, after_df = run_concurrently(history.spark, tasks)
    return _netted(
        after_df, before_df.withColumn("viewer_change", -col("viewer_change"))
    )


def _netted(changes_df: DataFrame, other_df: DataFrame) -> DataFrame:
    by_event = changes_df.unionByName(other_df, allowMissingColumns=True).groupBy(
        "stream_id", "sid", "seq", "ts"
    )
    return by_event.agg(
        F.sum("viewer_change").cast("int").alias("viewer_change")
    ).filter(col("viewer_change") != 0)


def open_count_updates(spark: SparkSession, folder: str) -> ChangelogTable:
    """Open the output table of `track_viewer_counts`, partitioned and sorted for single-stream reads."""
    schema = "stream_id string, seq bigint, ts timestamp, sid string, viewer_change int, viewer_count int"
    return ChangelogTable(
        spark,
        f"{folder}/counts",
        f"{schema}, {BUCKET} int",
        ["stream_id", "ts"],
        [BUCKET],
    )


def track_viewer_counts(
    events_df: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Write the viewer count at every session start and end to `folder`/counts, and return all counts.

    Join events without a stream id are quarantined in `folder`/refused.
    """
    spark = events_df.sparkSession
    history = open_event_history(spark, folder)
    counts_table = open_count_updates(spark, folder)
    quarantine = BatchTable(spark, f"{folder}/refused", TABLES["viewer_events"])

    def write_batch(df: DataFrame, batch_id: int) -> None:
        invalid_df = df.filter(presence.is_roomless_join()).distinct()
        run_concurrently(
            spark,
            [
                lambda: quarantine.write(invalid_df, batch_id),
                lambda: history.write(df, batch_id),
            ],
        )

    def apply_revision(revision: Revision) -> None:
        changes_df = compute_incremental_viewer_changes(history, revision)
        stale_df = None
        if not revision.is_first:
            changes_df = materialize(changes_df)
            affected_streams = AffectedKeys(changes_df, "stream_id", "ts")
            stale_df = counts_table.read(
                lambda log_df: affected_streams.rows_since(log_df, "ts")
            )
            prior_by_stream = (
                affected_streams.rows_of(counts_table.log.read())
                .filter(col("ts") < col("since"))
                .groupBy("stream_id")
            )
            # Seed the running count with the prior total, as a delta whose null timestamp sorts first.
            baseline_df = prior_by_stream.agg(
                F.sum(col("change") * col("viewer_change")).alias("viewer_change")
            )
            changes_df = _netted(
                changes_df, stale_df.unionByName(baseline_df, allowMissingColumns=True)
            )
        counts_df = presence.viewer_counts(materialize(changes_df)).filter(
            col("ts").isNotNull()
        )
        counts_table.revise(revision.number, with_bucket(counts_df), stale_df)

    run_revisions(
        events_df,
        folder,
        schedule,
        inputs=history,
        results=counts_table.log,
        revise=apply_revision,
        record=write_batch,
    )
    return counts_table.read().drop(BUCKET)
