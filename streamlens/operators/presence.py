"""Sessionize viewer join and disconnect events, and compute audience metrics from the sessions.

A join adds a connection (`sid`) to one stream's room and is a no-op if it is already there. A
disconnect has no stream id and leaves every room. A running sum over raw events would miscount, so
viewer counts are derived from sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    sequence,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from streamlens.functions.clock import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
    shift_time,
)
from streamlens.functions.text import is_non_empty
from streamlens.operators.ordered import (
    Ordering,
    as_of_join,
    order_by_time,
    apply_in_key_order,
    reverse_running_min,
    running,
    total,
)
from streamlens.session import materialize


def is_join() -> Column:
    """Whether an event is a join with a stream id. Ids are not trimmed, so a whitespace-only id is valid."""
    return (col("action") == "join") & is_non_empty("stream_id")


def is_roomless_join() -> Column:
    """Whether an event is a join that the server rejects because it has no stream id."""
    return (col("action") == "join") & ~is_non_empty("stream_id")


def is_disconnect() -> Column:
    """Whether an event is a disconnect, which ends all sessions of its connection."""
    return col("action") == "disconnect"


def viewer_sessions(events: DataFrame) -> DataFrame:
    """Build one row per session of a connection in a room. `left_at` and `left_seq` are null for open sessions.

    Joins to one stream that share the same next disconnect form one session, which starts at the earliest join.
    """
    sort_key = struct("ts", "seq")
    is_leave_event = isnull("stream_id")

    def sessionize(df: DataFrame, order: Ordering) -> DataFrame:
        with_disconnect = running(
            df.distinct(),
            order,
            closing=reverse_running_min(when(is_leave_event, sort_key)),
        )
        return (
            with_disconnect.filter(~is_leave_event)
            .groupBy("sid", "stream_id", "closing")
            .agg(F.min(sort_key).alias("opening"))
        )

    joined_stream_id = when(is_join(), col("stream_id")).alias("stream_id")
    valid_events = events.filter(is_join() | is_disconnect()).select(
        "sid", "ts", "seq", joined_stream_id
    )
    return apply_in_key_order(
        valid_events, order_by_time(["sid"], "ts", "seq"), sessionize
    ).select(
        col("opening.seq").alias("join_seq"),
        "sid",
        "stream_id",
        col("opening.ts").alias("joined_at"),
        col("closing.ts").alias("left_at"),
        col("closing.seq").alias("left_seq"),
    )


def with_session_duration(sessions: DataFrame) -> DataFrame:
    """Add `duration_sec`, which is null for open sessions, and drop `left_seq`."""
    return sessions.drop("left_seq").withColumn(
        "duration_sec", seconds_between("joined_at", "left_at")
    )


def sessions_to_viewer_changes(sessions: DataFrame) -> DataFrame:
    """Emit a `viewer_change` of 1 per session start and -1 per session end, with the event's `seq` and `ts`."""

    def make_change(seq_col: str, ts_col: str, delta: int) -> Column:
        return struct(
            col(seq_col).alias("seq"),
            col(ts_col).alias("ts"),
            lit(delta).alias("viewer_change"),
        )

    opened = make_change("join_seq", "joined_at", 1)
    closed = make_change("left_seq", "left_at", -1)
    changes = when(col("left_at").isNull(), array(opened)).otherwise(
        array(opened, closed)
    )
    return sessions.select("stream_id", "sid", inline(changes))


def classify_events(events: DataFrame) -> DataFrame:
    """Label each event with its `outcome` and the number of sessions it closed."""
    changes = sessions_to_viewer_changes(viewer_sessions(events))
    effects = changes.groupBy("seq").agg(F.sum("viewer_change").alias("effect"))
    had_effect = col("effect").isNotNull()
    outcome = (
        when(is_join(), when(had_effect, "joined").otherwise("already_joined"))
        .when(is_disconnect(), when(had_effect, "left").otherwise("not_joined"))
        .when(is_roomless_join(), "no_stream_id")
        .otherwise("unknown_action")
    )
    sessions_closed = greatest(-col("effect"), lit(0)).cast("int")
    return (
        events.dropDuplicates(["seq"])
        .join(effects, "seq", "left")
        .select(
            "seq",
            "sid",
            outcome.alias("outcome"),
            sessions_closed.alias("sessions_closed"),
        )
    )


def viewer_counts(changes: DataFrame) -> DataFrame:
    """Compute each stream's running `viewer_count` after every change."""
    counted = running(
        changes,
        order_by_time(["stream_id"], "ts", "seq"),
        viewers=total(col("viewer_change")),
    )
    viewer_count = col("viewers").cast("int").alias("viewer_count")
    return counted.select(
        "stream_id", "seq", "ts", "sid", "viewer_change", viewer_count
    )


def aggregate_net_changes(
    changes: DataFrame, keys: Sequence[str] = ("stream_id",)
) -> DataFrame:
    """Sum changes per key and timestamp and materialize them. A mass disconnect on restart becomes one row per key."""
    return materialize(
        changes.groupBy(*keys, "ts").agg(F.sum("viewer_change").alias("viewer_change"))
    )


def compute_audience_changes(events: DataFrame) -> DataFrame:
    """Compute the net viewer change per stream and timestamp from raw viewer events."""
    return aggregate_net_changes(sessions_to_viewer_changes(viewer_sessions(events)))


def with_audience(
    df: DataFrame, time: str, changes: DataFrame, output_col: str = "viewer_count"
) -> DataFrame:
    """Add the viewer count of each row's stream, using only changes strictly before the row's `time`."""
    aggregates = {output_col: total(col("viewer_change"))}
    counted = as_of_join(
        df, time, changes, "ts", on=["stream_id"], facts_first=False, **aggregates
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)).cast("int"))


def build_viewer_timeline(changes: DataFrame) -> DataFrame:
    """Convert net changes into maximal intervals of constant viewer count per stream."""
    change, time = col("viewer_change"), col("ts")
    running_counts = running(
        changes,
        order_by_time(["stream_id"], "ts"),
        viewers=total(change),
        step=total(lit(1)),
        valid_until=reverse_running_min(when(change != 0, time), inclusive=False),
    )
    return running_counts.filter((change != 0) | (col("step") == 1)).select(
        "stream_id",
        time.alias("valid_from"),
        "valid_until",
        col("viewers").cast("int").alias("viewer_count"),
    )


def count_current_viewers(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each stream's exact viewer count after all events, and after those strictly before `cutoff`."""
    is_open = col("left_at").isNull()
    was_open = (col("joined_at") < cutoff) & (is_open | (col("left_at") >= cutoff))
    return sessions.groupBy("stream_id").agg(
        count_if(is_open).cast("int").alias("viewers_now"),
        count_if(was_open).cast("int").alias("viewers_then"),
    )


def find_idle_periods(events: DataFrame) -> DataFrame:
    """Find the periods between the first and the last event during which no stream had viewers."""
    time_range = events.agg(array(F.min("ts"), F.max("ts")).alias("ends"))
    bounds = time_range.select(
        explode("ends").alias("ts"), lit(0).alias("viewer_change")
    )
    change = col("viewer_change")
    net_changes = (
        sessions_to_viewer_changes(viewer_sessions(events))
        .select("ts", change)
        .unionByName(bounds)
        .groupBy(col("ts").alias("idle_from"))
        .agg(F.sum(change).alias("net"), bool_or(change == 0).alias("is_bound"))
        .filter((col("net") != 0) | col("is_bound"))
    )
    periods = running(
        materialize(net_changes),
        order_by_time([], "idle_from"),
        viewers=total(col("net")),
        idle_until=reverse_running_min(col("idle_from"), inclusive=False),
    )
    return periods.filter((col("viewers") == 0) & col("idle_until").isNotNull()).select(
        "idle_from",
        "idle_until",
        seconds_between("idle_from", "idle_until").alias("idle_sec"),
    )


def _split_sessions_by_hour(events: DataFrame) -> DataFrame:
    """Split sessions of positive duration at hour boundaries. Open sessions end at the last event."""
    last_event_ts = events.agg(F.max("ts")).scalar()
    first_hour = unix_micros(floor_time("joined_at", HOUR))
    last_instant = unix_micros("left_at") - 1
    return (
        viewer_sessions(events)
        .withColumn("left_at", coalesce("left_at", last_event_ts))
        .filter(col("left_at") > col("joined_at"))
        .withColumn(
            "hour", explode(sequence(first_hour, last_instant, lit(to_micros(HOUR))))
        )
        .withColumn("hour_start", timestamp_micros("hour"))
        .select(
            "stream_id",
            "hour_start",
            "sid",
            greatest("joined_at", "hour_start").alias("since"),
            least("left_at", shift_time("hour_start", HOUR)).alias("until"),
        )
    )


def compute_hourly_watch_time(events: DataFrame) -> DataFrame:
    """Compute seconds watched, distinct viewers and peak concurrent viewers per stream and UTC hour."""
    keys = ["stream_id", "hour_start"]
    hourly_sessions = materialize(_split_sessions_by_hour(events))
    watch_time = hourly_sessions.groupBy(*keys).agg(
        (F.sum(micros_between("since", "until")) / 1e6).alias("watch_sec"),
        count_distinct("sid").alias("distinct_viewers"),
    )
    changes = stack(lit(2), "since", lit(1), "until", lit(-1)).alias(
        "ts", "viewer_change"
    )
    net_changes = aggregate_net_changes(hourly_sessions.select(*keys, changes), keys)
    peaks = (
        running(
            net_changes, order_by_time(keys, "ts"), viewers=total(col("viewer_change"))
        )
        .groupBy(*keys)
        .agg(F.max("viewers").cast("int").alias("peak_viewers"))
    )
    return watch_time.join(peaks, keys)


def estimate_distinct_viewers(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct viewers per stream and hour, with subtotals for each dimension and a grand total.

    HyperLogLog sketches are built once per stream and hour and merged for the totals. With 14 bits
    their standard error is 0.8%, and low-cardinality sketches stay compact and nearly exact.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketches = (
        events.filter(is_join())
        .groupBy("stream_id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(hll_sketch_agg(xxhash64("sid"), precision_bits).alias("sketch"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("stream_id", "hour_start").agg(
        estimate.alias("approx_viewers")
    )


def compute_retention(
    events: DataFrame, thresholds_sec: Sequence[int] = (10, 30, 60, 300, 1800)
) -> DataFrame:
    """Compute, per stream, the fraction of sessions that reached each duration threshold.

    Only sessions that began at least that long before the last event count, so recent ones do not bias the result.
    """
    threshold = col("after_sec")
    retained = count_if(
        isnull("left_at") | (seconds_between("joined_at", "left_at") >= threshold)
    )
    return (
        viewer_sessions(events)
        .withColumn("after_sec", explode(lit(list(thresholds_sec))))
        .filter(
            seconds_between("joined_at", events.agg(F.max("ts")).scalar()) >= threshold
        )
        .groupBy("stream_id", "after_sec")
        .agg(
            count("*").alias("sessions"),
            retained.alias("stayed"),
            (retained / count("*")).alias("retention"),
        )
    )
