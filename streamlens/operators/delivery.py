"""Frame delivery metrics, computed from each stream's frames, viewer sessions and audience size.

A busy stream has both the most frames and the most viewers, so frames are never joined directly to sessions.
Session totals are the difference between the running totals at the session's end and start.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from streamlens.functions.clock import (
    HOUR,
    SECOND,
    floor_time,
    micros_between,
    millis_between,
)
from streamlens.functions.numbers import floor_div
from streamlens.functions.text import JPEG_URL_PREFIX
from streamlens.operators import presence, reports
from streamlens.operators.arrivals import (
    STALL_THRESHOLD,
    latency_us,
    find_arrival_gaps,
    stream_frames,
)
from streamlens.operators.ordered import (
    order_by_time,
    running_max,
    reverse_running_min,
    running,
    total,
)
from streamlens.operators.spans import with_scans_at_bounds, delta_over_span
from streamlens.schemas import LOG_POSITION
from streamlens.session import materialize

# Block size and number of salt buckets for joining sessions to a stream's active seconds.
_SECONDS_PER_BLOCK = 64
_SESSION_SALTS = 16


def filter_watched_frames(
    arrivals: DataFrame, audience_changes: DataFrame
) -> DataFrame:
    """Return the frames that arrived while their stream had at least one viewer, with the viewer count."""
    frames = stream_frames(arrivals).select(*LOG_POSITION, "received_at", "stream_id")
    return presence.with_audience(frames, "received_at", audience_changes).filter(
        col("viewer_count") > 0
    )


def compute_hourly_egress(
    arrivals: DataFrame, audience_changes: DataFrame
) -> DataFrame:
    """Aggregate ingress bytes, data URL deliveries, egress bytes and unwatched frames per stream and UTC hour."""
    frames = stream_frames(arrivals).select("stream_id", "received_at", "frame_bytes")
    viewer_count = col("viewer_count")
    url_bytes = len(JPEG_URL_PREFIX) + 4 * floor_div(col("frame_bytes") + 2, 3)
    return (
        presence.with_audience(frames, "received_at", audience_changes)
        .groupBy("stream_id", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("frame_count"),
            F.sum("frame_bytes").alias("ingress_bytes"),
            count_if(viewer_count == 0).alias("unwatched_frames"),
            F.sum(viewer_count).alias("deliveries"),
            F.sum(viewer_count * url_bytes).alias("egress_bytes"),
        )
    )


def reconcile_viewer_counts(
    metrics_log: DataFrame, audience_changes: DataFrame
) -> DataFrame:
    """Return each valid report's viewer count alongside the count derived from viewer events at report time."""
    reported_counts = reports.accepted(reports.validate(metrics_log)).select(
        "log_partition",
        "log_offset",
        "stream_id",
        col("metrics_timestamp").alias("report_time"),
        col("viewer_count").alias("reported_viewers"),
    )
    return presence.with_audience(
        materialize(reported_counts.distinct()),
        "report_time",
        audience_changes,
        "actual_viewers",
    )


def _find_completed_stalls(arrivals: DataFrame, threshold: timedelta) -> DataFrame:
    return find_arrival_gaps(arrivals, threshold).filter(col("resumed_at").isNotNull())


def compute_session_quality(
    sessions: DataFrame, arrivals: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Compute frames and bytes received, stall count, time to first frame and average latency per session."""
    frames = stream_frames(arrivals).select(
        "stream_id",
        "received_at",
        "frame_bytes",
        latency_us().cast("decimal(20,0)").alias("latency_us"),
    )
    stall_boundaries = materialize(_find_completed_stalls(arrivals, threshold)).select(
        "stream_id",
        stack(lit(2), "last_frame_at", lit(False), "resumed_at", lit(True)).alias(
            "received_at", "is_resumption"
        ),
    )
    is_frame = col("frame_bytes").isNotNull()
    is_resumption = col("is_resumption")
    session_metrics = with_scans_at_bounds(
        materialize(sessions.drop("left_seq")),
        ("joined_at", "left_at"),
        frames.unionByName(stall_boundaries, allowMissingColumns=True),
        "received_at",
        facts_first=True,
        frames=total(is_frame.cast("int")),
        bytes=total(col("frame_bytes")),
        latency_us=total(col("latency_us")),
        stalls_begun=total((~is_resumption).cast("int")),
        stalls_ended=total(is_resumption.cast("int")),
        next_frame_at=reverse_running_min(col("received_at")),
    )
    # Stalls never overlap, so a session contains those ended by its end minus those started before its start.
    enclosed_stalls = zeroifnull("at_end.stalls_ended") - zeroifnull(
        "at_start.stalls_begun"
    )
    frames_received = delta_over_span("frames")
    return session_metrics.select(
        "join_seq",
        "sid",
        "stream_id",
        frames_received.alias("frames_received"),
        delta_over_span("bytes").alias("bytes_received"),
        greatest(enclosed_stalls, lit(0)).alias("stall_count"),
        when(
            frames_received > 0, millis_between("joined_at", "at_start.next_frame_at")
        ).alias("first_frame_ms"),
        try_divide(
            delta_over_span("latency_us").cast("double"), frames_received * 1e3
        ).alias("avg_latency_ms"),
    )


def _index_active_seconds(frames: DataFrame) -> DataFrame:
    """Return each clock second in which a stream had frames, with a cumulative frame count and zero-based block index."""
    second_start = floor_time("received_at", SECOND).alias("second_start")
    active_seconds = frames.groupBy("stream_id", second_start).agg(
        count("*").alias("frames")
    )
    cumulative_counts = running(
        active_seconds,
        order_by_time(["stream_id"], "second_start", width=HOUR),
        number=total(lit(1)),
        frames_through=total(col("frames")),
    )
    return cumulative_counts.withColumn(
        "block", floor_div(col("number"), _SECONDS_PER_BLOCK)
    ).drop("number")


def compute_receive_rates(sessions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count the frames received per viewer, stream and clock second.

    Each session and each second covers a range of the stream's frames; the count is the overlap of the two.
    Sessions are joined only to seconds that had frames, so the cost scales with the output size.
    """
    frames = stream_frames(arrivals).select("stream_id", "received_at")
    active_seconds = materialize(_index_active_seconds(frames))
    block_markers = active_seconds.select(
        "stream_id", col("second_start").alias("received_at"), "block"
    )
    frame_ranges = with_scans_at_bounds(
        materialize(sessions.drop("left_seq")),
        ("joined_at", "left_at"),
        frames.unionByName(block_markers, allowMissingColumns=True),
        "received_at",
        facts_first=True,
        frames=total(col("block").isNull().cast("int")),
        block=running_max(col("block")),
    ).filter(delta_over_span("frames") > 0)
    session_blocks = frame_ranges.select(
        "sid",
        "stream_id",
        explode(sequence(zeroifnull("at_start.block"), "at_end.block")).alias("block"),
        pmod(F.hash("sid"), lit(_SESSION_SALTS)).alias("salt"),
        zeroifnull("at_start.frames").alias("after_frame"),
        col("at_end.frames").alias("through_frame"),
    )
    salted_blocks = (
        active_seconds.groupBy("stream_id", "block")
        .agg(
            collect_list(struct("second_start", "frames", "frames_through")).alias(
                "seconds"
            )
        )
        .withColumn("salt", explode(sequence(lit(0), lit(_SESSION_SALTS - 1))))
    )
    overlap_start = greatest("after_frame", col("frames_through") - col("frames"))
    overlap = least("through_frame", "frames_through") - overlap_start
    # Including the join keys in the grouping lets Spark aggregate a viewer's sessions without another shuffle.
    join_keys = ["stream_id", "block", "salt"]
    return (
        session_blocks.join(salted_blocks.hint("merge"), join_keys)
        .select(*session_blocks.columns, inline("seconds"))
        .filter(overlap > 0)
        .groupBy(*join_keys, "sid", "second_start")
        .agg(F.sum(overlap).alias("frames_received"))
        .select("sid", "stream_id", "second_start", "frames_received")
    )


def compute_stall_impact(
    sessions: DataFrame, arrivals: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Compute each stall's affected viewers, how many of them left during it, and the viewing time lost."""
    viewer_deltas = stack(lit(2), "joined_at", lit(1), "left_at", lit(-1)).alias(
        "ts", "viewer_change"
    )
    changes = sessions.select("stream_id", "joined_at", viewer_deltas).filter(
        col("ts").isNotNull()
    )
    stalls = _find_completed_stalls(arrivals, threshold).withColumn(
        "ts", col("last_frame_at")
    )
    # Stall rows have a null `viewer_change`, so they sort before viewer changes with the same timestamp.
    timeline = running(
        materialize(stalls.unionByName(changes, allowMissingColumns=True)),
        order_by_time(["stream_id"], "ts", "viewer_change"),
        viewers=total(col("viewer_change")),
        last_frame_at=running_max(col("last_frame_at")),
        resumed_at=running_max(col("resumed_at")),
    )
    change = col("viewer_change")
    # Each row adds or subtracts viewer time for the remainder of the stall.
    viewer_us = coalesce(change, "viewers").cast("decimal(10,0)") * micros_between(
        "ts", "resumed_at"
    )

    def sum_or_zero(value: Column) -> Column:
        return zeroifnull(F.sum(value))

    return (
        timeline.filter(col("ts") < col("resumed_at"))
        .groupBy("stream_id", "last_frame_at", "resumed_at")
        .agg(
            sum_or_zero(when(change.isNull(), col("viewers"))).alias("viewers_hit"),
            count_if((change < 0) & (col("joined_at") < col("last_frame_at"))).alias(
                "viewers_left"
            ),
            (sum_or_zero(viewer_us).cast("double") / 1e6).alias("stalled_viewer_sec"),
        )
    )
