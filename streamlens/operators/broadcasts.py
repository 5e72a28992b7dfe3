"""Broadcast sessions derived from producer control events, and per-broadcast metrics.

A producer is active if and only if its latest start or end event is a start. This needs no sequential
state machine, so even a producer in a crash loop is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    md5,
    min_by,
    posexplode,
    stack,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from streamlens.functions.clock import micros_between, millis_between, seconds_between
from streamlens.functions.text import default_if_empty, is_non_empty
from streamlens.operators import chat, presence
from streamlens.operators.arrivals import latency_us, stream_frames
from streamlens.operators.ordered import (
    Ordering,
    as_of_join,
    order_by_time,
    running_max,
    apply_in_key_order,
    last_non_null,
    reverse_running_min,
    running,
    total,
)
from streamlens.operators.spans import (
    with_scans_at_bounds,
    count_enclosed,
    delta_over_span,
    fill_open_end,
)
from streamlens.session import materialize

END_ACTIONS = ("stop", "fail", "source_end")

# The status messages that producers send to their control page.
ALREADY_ACTIVE = "Producer already active"
ENDED_UNEXPECTEDLY = "Stream ended unexpectedly"


def _default_stream_id() -> Column:
    """Return the producer's configured stream id, or a deterministic fallback such as 'stream_1a2b3c4d'."""
    return coalesce(
        "default_stream_id", concat(lit("stream_"), substring(md5("producer_id"), 1, 8))
    )


def _apply_in_call_order(
    events: DataFrame,
    actions: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply `transform` to each producer's deduplicated calls for `actions`, with stream ids resolved."""
    stream_id = default_if_empty("stream_id", _default_stream_id()).alias("stream_id")
    matching_events = events.filter(col("action").isin(*actions))
    calls = matching_events.select(
        "seq", "producer_id", "ts", "action", stream_id, "error"
    )
    ordering = order_by_time(["producer_id"], "ts", "seq")
    return apply_in_key_order(
        calls, ordering, lambda df, order: transform(df.distinct(), order)
    )


def _with_producer_state(calls: DataFrame, order: Ordering) -> DataFrame:
    """Add `was_active` (the producer's state before the call) and `current_stream` to each call."""
    action = col("action")
    is_active_after = when(action != "connect", action == "start")
    calls = running(
        calls, order, was_active=last_non_null(is_active_after, inclusive=False)
    ).fillna(False, ["was_active"])
    started_stream_id = when((action == "start") & ~col("was_active"), col("stream_id"))
    return running(calls, order, current_stream=last_non_null(started_stream_id))


def status_changelog(events: DataFrame) -> DataFrame:
    """Return the status messages that producers emit for control events. A failure emits two messages."""
    calls = _apply_in_call_order(
        events, ["connect", "start", *END_ACTIONS], _with_producer_state
    )
    action = col("action")
    was_active = col("was_active")
    current_stream = col("current_stream")

    def make_status(
        active: bool | Column, error: str | Column | None, stream_id: Column | None
    ) -> Column:
        return struct(
            lit(active).alias("active"),
            lit(error).cast("string").alias("error"),
            lit(stream_id).cast("string").alias("stream_id"),
        )

    ended_status = make_status(False, ENDED_UNEXPECTEDLY, current_stream)
    responses = (
        when(
            action == "connect",
            array(make_status(was_active, None, when(was_active, current_stream))),
        )
        .when(
            action == "start",
            array(make_status(True, when(was_active, ALREADY_ACTIVE), current_stream)),
        )
        .when(was_active & (action == "stop"), array(make_status(False, None, None)))
        .when(was_active & (action == "source_end"), array(ended_status))
        .when(
            was_active & (action == "fail"),
            array(make_status(False, col("error"), current_stream), ended_status),
        )
    )
    emitted = calls.select(
        "seq", "producer_id", "ts", posexplode(responses).alias("emit_index", "status")
    )
    return emitted.select("seq", "emit_index", "producer_id", "ts", "status.*")


def broadcast_sessions(events: DataFrame) -> DataFrame:
    """Return one row per broadcast by grouping starts on their next end event; all but the first were refused."""
    is_start = col("action") == "start"
    end_action = col("ending.action")

    def sessionize(calls: DataFrame, order: Ordering) -> DataFrame:
        next_end_event = reverse_running_min(
            when(~is_start, struct("ts", "seq", "action", "error"))
        )
        starts = (
            running(calls, order, ending=next_end_event)
            .filter(is_start)
            .groupBy("producer_id", "ending")
        )
        return starts.agg(
            F.min(struct("ts", "seq", "stream_id")).alias("opening"),
            count("*").alias("starts"),
        )

    error = when(end_action == "fail", col("ending.error")).when(
        end_action == "source_end", ENDED_UNEXPECTEDLY
    )
    return _apply_in_call_order(events, ["start", *END_ACTIONS], sessionize).select(
        col("opening.seq").alias("start_seq"),
        "producer_id",
        "opening.stream_id",
        col("opening.ts").alias("started_at"),
        col("ending.ts").alias("ended_at"),
        end_action.alias("end_action"),
        error.alias("error"),
        seconds_between("opening.ts", "ending.ts").alias("duration_sec"),
        (col("starts") - 1).alias("refused_starts"),
    )


def producer_reliability(events: DataFrame) -> DataFrame:
    """Aggregate broadcast outcomes, total broadcast time and the most frequent failure error per producer."""
    end_action = col("end_action")
    count_exprs = {
        "broadcasts": count("*"),
        "stopped": count_if(end_action == "stop"),
        "failed": count_if(end_action == "fail"),
        "source_ended": count_if(end_action == "source_end"),
    }
    failure = when((end_action == "fail") & is_non_empty("error"), col("error")).alias(
        "failure"
    )
    stats_by_failure = (
        broadcast_sessions(events)
        .groupBy("producer_id", failure)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            bool_or(end_action.isNull()).alias("active_now"),
            F.sum(micros_between("started_at", "ended_at")).alias("on_air_us"),
        )
    )
    frequency_sort_key = when(
        col("failure").isNotNull(), struct(-col("failed"), "failure")
    )
    return (
        stats_by_failure.unionByName(
            events.select("producer_id").distinct(), allowMissingColumns=True
        )
        .groupBy("producer_id")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_exprs),
            coalesce(bool_or("active_now"), lit(False)).alias("active_now"),
            (zeroifnull(F.sum("on_air_us")) / 1e6).alias("on_air_sec"),
            min_by("failure", frequency_sort_key).alias("top_error"),
        )
    )


def find_streams_with_orphan_frames(
    broadcasts: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return the streams that received frames outside any recorded broadcast."""
    boundaries = stack(
        lit(2), "started_at", lit(1), fill_open_end("ended_at"), lit(-1)
    ).alias("ts", "change")
    frames = as_of_join(
        stream_frames(arrivals).select("stream_id", "received_at"),
        "received_at",
        materialize(broadcasts.select("stream_id", boundaries)),
        "ts",
        on=["stream_id"],
        facts_first=True,
        on_air=total(col("change")),
    )
    orphan_received_at = when(zeroifnull("on_air") == 0, col("received_at"))
    return (
        frames.groupBy("stream_id")
        .agg(
            count(orphan_received_at).alias("outside_frames"),
            count("*").alias("total_frames"),
            F.min(orphan_received_at).alias("first_outside_at"),
            F.max(orphan_received_at).alias("last_outside_at"),
        )
        .filter(col("outside_frames") > 0)
    )


def _count_viewer_rejoins(spans: DataFrame, viewer_joins: DataFrame) -> DataFrame:
    """Count each broadcast's repeat joins: those by a viewer who had already joined during that broadcast."""
    with_previous_ts = partial(
        running, previous_ts=running_max(col("ts"), inclusive=False)
    )
    lagged_joins = apply_in_key_order(
        viewer_joins, order_by_time(["sid", "stream_id"], "ts"), with_previous_ts
    )
    rejoins = materialize(lagged_joins.filter(isnotnull("previous_ts")).drop("sid"))
    rejoin_counts = count_enclosed(
        spans,
        ("started_at", "ended_at"),
        rejoins,
        ("previous_ts", "ts"),
        "repeated_joins",
    )
    return rejoin_counts.select("start_seq", "repeated_joins")


def build_scorecard(
    broadcasts: DataFrame,
    arrivals: DataFrame,
    viewer_events: DataFrame,
    chat_inputs: DataFrame,
) -> DataFrame:
    """Compute frame count, time to first frame, latency, distinct viewers joined and chat count per broadcast."""
    spans = materialize(
        broadcasts.select(
            "start_seq", "producer_id", "stream_id", "started_at", "ended_at"
        )
    )
    frames = stream_frames(arrivals).select(
        "stream_id",
        col("received_at").alias("ts"),
        latency_us().cast("decimal(20,0)").alias("latency_us"),
    )
    viewer_joins = materialize(
        viewer_events.filter(presence.is_join())
        .select("stream_id", "ts", "sid")
        .distinct()
    )
    messages = chat.clean_submissions(chat_inputs).select(
        "stream_id", col("sent_at").alias("ts"), "seq"
    )
    facts = frames.unionByName(viewer_joins, True).unionByName(
        messages.distinct(), True
    )
    is_frame = col("latency_us").isNotNull()
    span_metrics = with_scans_at_bounds(
        spans,
        ("started_at", "ended_at"),
        facts,
        "ts",
        facts_first=False,
        frames=total(is_frame.cast("int")),
        latency_us=total(col("latency_us")),
        joins=total(col("sid").isNotNull().cast("int")),
        messages=total(col("seq").isNotNull().cast("int")),
        next_frame_at=reverse_running_min(when(is_frame, col("ts"))),
    )
    frame_count = delta_over_span("frames")
    first_frame_ms = when(
        frame_count > 0, millis_between("started_at", "at_start.next_frame_at")
    )
    return span_metrics.join(
        _count_viewer_rejoins(spans, viewer_joins), "start_seq", "left"
    ).select(
        "start_seq",
        "producer_id",
        "stream_id",
        frame_count.alias("frame_count"),
        first_frame_ms.alias("first_frame_ms"),
        try_divide(
            delta_over_span("latency_us").cast("double"), frame_count * 1e3
        ).alias("avg_latency_ms"),
        (delta_over_span("joins") - zeroifnull("repeated_joins")).alias(
            "viewers_joined"
        ),
        delta_over_span("messages").alias("chat_count"),
    )


def find_producer_conflicts(broadcasts: DataFrame) -> DataFrame:
    """Find periods in which multiple producers shared a stream id, so viewers received interleaved frames.

    Each period has a constant number of `producers`; `until` is null if the period is still open.
    """
    boundaries = stack(lit(2), "started_at", lit(1), "ended_at", lit(-1)).alias(
        "since", "change"
    )
    deltas = (
        broadcasts.select("stream_id", boundaries)
        .groupBy("stream_id", "since")
        .agg(F.sum("change").alias("change"))
    )
    periods = running(
        materialize(deltas.filter(isnotnull("since") & (col("change") != 0))),
        order_by_time(["stream_id"], "since"),
        producers=total(col("change")),
        until=reverse_running_min(col("since"), inclusive=False),
    )
    return periods.filter(col("producers") > 1).select(
        "stream_id", "since", "until", "producers"
    )
