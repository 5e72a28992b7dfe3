"""Video server streaming jobs: frame delivery, stream reporting and stall detection."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from streamlens.functions.clock import to_micros, shift_time
from streamlens.functions.text import jpeg_data_url
from streamlens.operators import arrivals, delivery, frames, intervals, logs, reports
from streamlens.operators.intervals import ReportingConfig
from streamlens.operators.skew import join_lookup
from streamlens.schemas import LOG_POSITION, QUARANTINE_SCHEMA, REPORT_MEASURE_COLUMNS
from streamlens.session import cached, materialize, run_concurrently
from streamlens.sources import files
from streamlens.sources.batch_table import BatchTable, CompactedTable, ChangelogTable
from streamlens.sources.stream_layout import BUCKET, with_bucket
from streamlens.sources.topics import Topic
from streamlens.streaming import audience
from streamlens.streaming.redeliveries import convert_new_records, run_on_new_records
from streamlens.streaming.revisions import Revision, AffectedKeys, run_revisions
from streamlens.streaming.runner import Schedule, run_batches

_DELIVERY_SCHEMA = """
    kafka_partition int, kafka_offset bigint, stream_id string, arrived_at timestamp,
    image string, latency_ms double, viewer_count int
"""
_INTERVAL_REPORT_SCHEMA = (
    f"stream_id string, report_time timestamp, {REPORT_MEASURE_COLUMNS}"
)
_ALERT_SCHEMA = "stream_id string, last_frame_at timestamp, alert_at timestamp, status string, fps double"
_FRAME_TIME_SCHEMA = "stream_id string, received_at timestamp"


def relay_frames(
    log: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Run the single-room relay: append each record's first frame to `folder`/deliveries and return that table."""

    def build_deliveries(records: DataFrame) -> DataFrame:
        return frames.extract_leading_frames(
            frames.decode(records), need_stream_id=False
        ).select(
            *LOG_POSITION,
            col("received_at").alias("relayed_at"),
            jpeg_data_url("frame").alias("image"),
            "latency_ms",
        )

    return convert_new_records(log, folder, "deliveries", schedule, build_deliveries)


def open_room_deliveries(spark: SparkSession, folder: str) -> BatchTable:
    """Open the output table of `deliver_to_rooms`, partitioned by bucket for efficient single-stream reads."""
    return BatchTable(
        spark, f"{folder}/deliveries", f"{_DELIVERY_SCHEMA}, {BUCKET} int", [BUCKET]
    )


def build_room_deliveries(records: DataFrame, viewer_counts_df: DataFrame) -> DataFrame:
    """Build deliveries for the log positions that have a `viewer_count` in `viewer_counts_df`.

    Only those records are shuffled, once and while still compressed.
    """
    watched_df = logs.deduplicate_records(
        join_lookup(
            records,
            viewer_counts_df.select(*LOG_POSITION, "viewer_count"),
            LOG_POSITION,
        )
    )
    images_df = frames.decode(watched_df).select(
        *frames.leading_frame_columns(), "arrived_at", "viewer_count"
    )
    sorted_df = with_bucket(images_df).sortWithinPartitions(
        BUCKET, "stream_id", "arrived_at"
    )
    return sorted_df.withColumn("image", jpeg_data_url("frame"))


def deliver_to_rooms(
    log: DataFrame,
    get_audience_changes: Callable[[], DataFrame],
    folder: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Write each frame that has viewers to `folder`/deliveries as a data URL and return all deliveries.

    `get_audience_changes` is called for every micro-batch to fetch the viewer changes known so far.
    """
    deliveries_table = open_room_deliveries(log.sparkSession, folder)

    def deliver_batch(records: DataFrame, batch_id: int) -> None:
        frame_metadata_df = frames.extract_leading_frames(
            frames.decode(records, with_images=False)
        )
        arrivals_df = materialize(
            frame_metadata_df.select(
                *LOG_POSITION, "stream_id", "received_at"
            ).distinct()
        )
        # Sum all changes before a stream's first frame in this batch into one row with a null timestamp.
        changes_df = AffectedKeys(arrivals_df, "stream_id", "received_at").rows_of(
            get_audience_changes()
        )
        grouped_changes = changes_df.groupBy(
            "stream_id", when(col("ts") >= col("since"), col("ts")).alias("ts")
        )
        viewer_counts_df = delivery.filter_watched_frames(
            arrivals_df,
            grouped_changes.agg(F.sum("viewer_change").alias("viewer_change")),
        )
        deliveries_table.write(
            build_room_deliveries(records, viewer_counts_df), batch_id
        )

    run_on_new_records(log, folder, schedule, deliver_batch)
    return deliveries_table.read().drop(BUCKET)


class _ReportJob:
    """Computes partial aggregates for each micro-batch and merges them into the reports that are due."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schedule: Schedule,
        reporting_config: ReportingConfig,
    ):
        self._spark = spark
        self._folder = folder
        self._schedule = schedule
        self._reporting = reporting_config
        sort_columns = ["stream_id", "report_time"]
        self._viewer_events = audience.open_event_history(spark, folder)
        self._tallies = CompactedTable(
            spark,
            f"{folder}/tallies",
            intervals.PARTIAL_AGGREGATE_SCHEMA,
            sort_by=sort_columns,
        )
        self._held_back = BatchTable(
            spark, f"{folder}/held_back", "stream_id string, report_time timestamp"
        )
        self._reports = ChangelogTable(
            spark, f"{folder}/reports", _INTERVAL_REPORT_SCHEMA, sort_columns
        )

    def run(self, frame_arrivals: DataFrame, viewer_events: DataFrame) -> DataFrame:
        combined_df = frame_arrivals.unionByName(
            viewer_events, allowMissingColumns=True
        )
        tables = {"inputs": self._tallies, "results": self._reports.log}
        run_revisions(
            combined_df,
            self._folder,
            self._schedule,
            **tables,
            revise=self._revise,
            record=self._record,
        )
        return self._reports.read()

    def _side_outputs(self, batch_df: DataFrame) -> list[tuple[BatchTable, DataFrame]]:
        return [(self._viewer_events, batch_df.filter(col("sid").isNotNull()))]

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_tasks = [
                partial(table.write, output_df, batch_id)
                for table, output_df in self._side_outputs(batch_df)
            ]
            run_concurrently(self._spark, write_tasks)
            changes_df = audience.compute_incremental_viewer_changes(
                self._viewer_events, Revision.of_batch(batch_id)
            )
            self._tallies.write(
                intervals.compute_partial_aggregates(
                    batch_df.filter(col("sid").isNull()), changes_df, self._reporting
                ),
                batch_id,
            )

    def _revise(self, revision: Revision) -> None:
        deferred_df = self._held_back.read_batch(revision.previous).withColumn(
            "frame_count", lit(1)
        )
        pending_df = (
            revision.new_rows(self._tallies)
            .select(*deferred_df.columns)
            .union(deferred_df)
        )
        if revision.input_ended:
            self._reports.revise(
                revision.number, *self._new_and_old_reports(pending_df, revision)
            )
            return

        def compute_changes() -> DataFrame:
            return materialize(
                self._reports.changes(*self._new_and_old_reports(pending_df, revision))
            )

        changes_df, is_due = run_concurrently(
            self._spark, [compute_changes, partial(self._is_due, pending_df)]
        )
        self._held_back.write(changes_df.filter(~is_due), revision.number)
        self._reports.log.write(changes_df.filter(is_due), revision.number)

    def _new_and_old_reports(
        self, pending_df: DataFrame, revision: Revision
    ) -> tuple[DataFrame, DataFrame | None]:
        if revision.is_first:
            return self._reports_from(self._tallies.read()), None
        affected_streams = AffectedKeys(pending_df, "stream_id", "report_time")
        aggregates_df = intervals.compact_past_aggregates(
            affected_streams.rows_of(self._tallies.read()), self._reporting
        )
        filter_affected = partial(affected_streams.rows_since, time="report_time")
        return filter_affected(self._reports_from(aggregates_df)), self._reports.read(
            filter_affected
        )

    def _is_due(self, pending_df: DataFrame) -> Column:
        # Viewer events are low-volume and read quickly. If they advanced event time, backlogged frames would seem late.
        latest_micros = (
            pending_df.filter(col("frame_count") > 0)
            .agg(unix_micros(F.max("report_time")))
            .first()[0]
        )
        delay_micros = to_micros(self._reporting.period + self._schedule.lateness)
        return (
            lit(True)
            if latest_micros is None
            else unix_micros("report_time") <= latest_micros - delay_micros
        )

    def _reports_from(self, aggregates_df: DataFrame) -> DataFrame:
        return intervals.to_reports(
            intervals.merge_partial_aggregates(aggregates_df, self._reporting),
            self._reporting,
        )


class _PublishingJob(_ReportJob):
    """A report job that also quarantines undecodable records and publishes every new or corrected report."""

    def __init__(
        self,
        topic: Topic,
        folder: str,
        schedule: Schedule,
        reporting_config: ReportingConfig,
    ):
        super().__init__(topic.spark, folder, schedule, reporting_config)
        self._topic = topic
        self._quarantine = BatchTable(
            topic.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    def run(self, frame_arrivals: DataFrame, viewer_events: DataFrame) -> DataFrame:
        # The previous run may have stopped between storing its reports and publishing them.
        for revision_number in self._reports.log.batch_ids()[-1:]:
            self._publish(revision_number)
        return super().run(frame_arrivals, viewer_events)

    def _side_outputs(self, batch_df: DataFrame) -> list[tuple[BatchTable, DataFrame]]:
        rejected_df = logs.deduplicate_records(
            batch_df.filter(col("reject_reason").isNotNull())
        )
        return [*super()._side_outputs(batch_df), (self._quarantine, rejected_df)]

    def _revise(self, revision: Revision) -> None:
        super()._revise(revision)
        self._publish(revision.number)

    def _publish(self, revision_number: int) -> None:
        marker_path = f"{self._folder}/published/{revision_number}"
        if not files.exists(self._spark, marker_path):
            added_df = self._reports.log.read_batch(revision_number).filter(
                col("change") > 0
            )
            self._topic.publish(reports.to_messages(added_df), revision_number)
            files.write_text(self._spark, marker_path)


def track_interval_reports(
    frame_arrivals: DataFrame,
    viewer_events: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    reporting_config: ReportingConfig = ReportingConfig(),
) -> DataFrame:
    """Append each stream's periodic reports to `folder`/reports as they become due and return those not retracted."""
    return _ReportJob(
        frame_arrivals.sparkSession, folder, schedule, reporting_config
    ).run(frame_arrivals, viewer_events)


def publish_reports(
    log: DataFrame,
    viewer_events: DataFrame,
    topic: Topic,
    folder: str,
    schedule: Schedule = Schedule(),
    reporting_config: ReportingConfig = ReportingConfig(),
) -> DataFrame:
    """Compute reports from the frame topic and publish them to the metrics topic.

    A report is republished for the same stream and time only if late data has changed it. Processing time is
    the time spent decoding. Records without a valid frame are written to `folder`/quarantine.
    """
    decoded_df = frames.decode(log, with_images=False)
    arrivals_df = decoded_df.select(
        *frames.leading_frame_columns(), "reject_reason", "record_value"
    )
    return _PublishingJob(topic, folder, schedule, reporting_config).run(
        arrivals_df, viewer_events
    )


def alert_stalls(
    frame_arrivals: DataFrame,
    folder: str,
    schedule: Schedule = Schedule(),
    threshold: timedelta = arrivals.STALL_THRESHOLD,
) -> DataFrame:
    """Append one alert per stall to `folder`/alerts and return those not retracted.

    Frames from any stream advance event time, so an alert does not wait for the stalled stream's next frame. It is
    retracted if late frames show that there was no stall.
    """
    spark = frame_arrivals.sparkSession
    frame_times_table = CompactedTable(
        spark, f"{folder}/frame_times", _FRAME_TIME_SCHEMA, sort_by=["received_at"]
    )
    # Each stream's last frame, if too recent for an alert. Includes the latest frame overall, even without a stream ID.
    recent_table = BatchTable(spark, f"{folder}/recent", _FRAME_TIME_SCHEMA)
    alerts_table = ChangelogTable(
        spark, f"{folder}/alerts", _ALERT_SCHEMA, ["last_frame_at"]
    )
    alert_columns = {
        "alert_at": shift_time("last_frame_at", threshold),
        "status": lit("paused"),
        "fps": lit(0.0),
    }

    def write_frame_times(batch_df: DataFrame, batch_id: int) -> None:
        frame_times_table.write(arrivals.slot_bounds(batch_df, threshold), batch_id)

    def apply_revision(revision: Revision) -> None:
        pending_df = revision.new_rows(frame_times_table).union(
            recent_table.read_batch(revision.previous)
        )
        max_event_time = timestamp_micros(
            lit(pending_df.agg(unix_micros(F.max("received_at"))).first()[0]).cast(
                "long"
            )
        )
        affected_streams = AffectedKeys(
            pending_df.withColumn("reach", shift_time("received_at", -threshold)),
            "stream_id",
            "reach",
        )
        gaps_df = materialize(
            arrivals.find_arrival_gaps(
                affected_streams.rows_since(frame_times_table.read(), "received_at"),
                threshold,
            )
        )
        is_stall = arrivals.is_stall(
            "last_frame_at", coalesce("resumed_at", max_event_time), threshold
        )
        active_streams_df = gaps_df.filter(~is_stall).select(
            "stream_id", col("last_frame_at").alias("received_at")
        )
        recent_table.write(
            active_streams_df.union(
                spark.range(0, 1, 1, 1).select(lit(None), max_event_time)
            ),
            revision.number,
        )
        previous_alerts_df = alerts_table.read(
            lambda df: affected_streams.rows_since(df, "last_frame_at")
        )
        alerts_table.revise(
            revision.number,
            gaps_df.filter(is_stall).withColumns(alert_columns),
            previous_alerts_df,
        )

    stream = frame_arrivals.select("stream_id", "received_at")
    run_revisions(
        stream,
        folder,
        schedule,
        inputs=frame_times_table,
        results=alerts_table.log,
        revise=apply_revision,
        record=write_frame_times,
    )
    return alerts_table.read()


def track_throughput(
    frame_arrivals: DataFrame, folder: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Append each micro-batch's frame totals per five-second window to `folder`/throughput and return their sums."""
    schema = arrivals.throughput_totals(frame_arrivals).schema.toNullable().toDDL()
    totals_table = CompactedTable(
        frame_arrivals.sparkSession, f"{folder}/throughput", schema
    )

    def append_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.write(arrivals.throughput_totals(batch_df), batch_id)

    run_batches(frame_arrivals, folder, schedule, append_totals)
    return arrivals.consumer_throughput(totals_table.read())
