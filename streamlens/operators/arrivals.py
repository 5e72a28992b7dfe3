"""Frame arrival metrics for the video server: rates, latency, jitter and stalls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lead,
    least,
    lit,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    stack,
    stddev_samp,
    struct,
    unix_micros,
    when,
)

from streamlens.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
    shift_time,
)
from streamlens.functions.text import is_non_empty
from streamlens.operators.ordered import (
    SLICE_WIDTH,
    order_by_time,
    first_per_key,
    apply_in_key_order,
    running,
    total,
    with_lookback,
)
from streamlens.schemas import LOG_POSITION
from streamlens.session import materialize

# The order in which the server processed frames. A redelivered frame is processed and counted again.
ARRIVAL_ORDER = ("received_at", *LOG_POSITION)

# The number of latency samples used for jitter, and the arrival gap after which a stream is considered stalled.
JITTER_SAMPLES = 30
STALL_THRESHOLD = timedelta(seconds=5)


def stream_frames(arrivals: DataFrame) -> DataFrame:
    """Filter to arrivals with a non-empty `stream_id`, which excludes those from legacy producers."""
    return arrivals.filter(is_non_empty("stream_id"))


def latency_us() -> Column:
    """Return latency in microseconds: 0 without a producer timestamp, negative if that timestamp is after arrival."""
    return coalesce(micros_between("produced_at", "received_at"), lit(0))


def latency_ms() -> Column:
    """Return `latency_us` converted to milliseconds."""
    return latency_us() / 1e3


def latency_jitter(arrivals: DataFrame, samples: int = JITTER_SAMPLES) -> DataFrame:
    """Compute jitter per frame as the sample standard deviation of its stream's last `samples` latencies."""
    frames = stream_frames(arrivals).select(
        *LOG_POSITION, "received_at", "stream_id", latency_ms().alias("latency_ms")
    )

    def build_jitter_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "sample_count": least(row_number().over(window), lit(samples)),
            "jitter_ms": stddev_samp("latency_ms").over(
                window.rowsBetween(1 - samples, 0)
            ),
        }

    add_jitter = partial(with_lookback, depth=samples - 1, columns=build_jitter_columns)
    # Slices must be much longer than the lookback, or boundary rows would make up most of each slice.
    return apply_in_key_order(
        frames, order_by_time(["stream_id"], *ARRIVAL_ORDER, width=MINUTE), add_jitter
    )


def trailing_fps(arrivals: DataFrame, span: timedelta = SECOND) -> DataFrame:
    """For each frame, count its stream's frames in the trailing `span`, including both bounds and the frame itself."""
    # Each time slice is counted independently, with the end of the previous slice replicated into it.
    slice_width = 20 * span
    current_slice = floor_time("received_at", slice_width)
    overlap_slice = floor_time(shift_time("received_at", span), slice_width)
    replicated = arrivals.select(
        *ARRIVAL_ORDER,
        "stream_id",
        unix_micros("received_at").alias("instant"),
        explode(array_distinct(array(current_slice, overlap_slice))).alias("slice"),
    )
    # Two cumulative counts cost O(1) per row; a sliding window would recount the whole span for every row.
    slice_window = Window.partitionBy("slice", "stream_id")
    expired_window = slice_window.orderBy("instant").rangeBetween(
        Window.unboundedPreceding, -to_micros(span) - 1
    )
    return (
        replicated.withColumn(
            "arrived", row_number().over(slice_window.orderBy("instant", *LOG_POSITION))
        )
        .withColumn("trailing_fps", col("arrived") - count("*").over(expired_window))
        .filter(col("slice") == current_slice)
        .select(*LOG_POSITION, "received_at", "stream_id", "trailing_fps")
    )


def slot_bounds(
    arrivals: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return each stream's first and last `received_at` per `threshold`-wide slot (all `find_arrival_gaps` needs)."""
    slots = arrivals.groupBy("stream_id", floor_time("received_at", threshold))
    bounds = slots.agg(
        array_distinct(array(F.min("received_at"), F.max("received_at"))).alias("ends")
    )
    return bounds.select("stream_id", explode("ends").alias("received_at"))


def find_arrival_gaps(
    arrivals: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return each stream's gaps longer than `threshold`, plus its last frame with a null `resumed_at`.

    Such a gap cannot fit inside a `threshold`-wide slot, so only each slot's first and last timestamps are shuffled.
    A stream has at most one slot per `threshold` interval, regardless of its frame rate.
    """
    slots = (
        stream_frames(arrivals)
        .groupBy("stream_id", floor_time("received_at", threshold).alias("slot"))
        .agg(
            F.min("received_at").alias("first_frame_at"),
            F.max("received_at").alias("last_frame_at"),
        )
    )
    resumed_at = lead("first_frame_at").over(
        Window.partitionBy("stream_id").orderBy("slot")
    )
    return slots.select(
        "stream_id", "last_frame_at", resumed_at.alias("resumed_at")
    ).filter(
        col("resumed_at").isNull() | is_stall("last_frame_at", "resumed_at", threshold)
    )


def is_stall(
    start: Column | str, end: Column | str, threshold: timedelta = STALL_THRESHOLD
) -> Column:
    """Check whether the gap from `start` to `end` is strictly longer than `threshold`."""
    return micros_between(start, end) > to_micros(threshold)


def stalls(arrivals: DataFrame, threshold: timedelta = STALL_THRESHOLD) -> DataFrame:
    """Return arrival gaps longer than `threshold`, including those still open at the table's latest arrival."""
    gap_end = coalesce("resumed_at", arrivals.agg(F.max("received_at")).scalar())
    return (
        find_arrival_gaps(arrivals, threshold)
        .filter(is_stall("last_frame_at", gap_end, threshold))
        .withColumn("gap_sec", seconds_between("last_frame_at", gap_end))
    )


def last_log_position(arrivals: DataFrame) -> DataFrame:
    """Return the Kafka position of each stream's last processed frame, which may not be the largest offset."""
    streams = stream_frames(arrivals).groupBy("stream_id")
    return streams.agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("last"), count("*").alias("frames")
    ).select(
        "stream_id",
        "last.kafka_partition",
        col("last.kafka_offset").alias("kafka_last_offset"),
        col("last.received_at").alias("last_received_at"),
        col("frames").alias("frames_processed"),
    )


def send_rate(arrivals: DataFrame, window_seconds: Sequence[int] = (5, 1)) -> DataFrame:
    """Compute each stream's frames per second by producer time, over tumbling windows of each given width."""
    windows = (
        struct(
            lit(width).alias("window_sec"),
            floor_time("produced_at", width * SECOND).alias("window_start"),
        )
        for width in window_seconds
    )
    return (
        arrivals.filter(col("produced_at").isNotNull())
        .select("stream_id", inline(array(*windows)), *LOG_POSITION)
        .groupBy("stream_id", "window_sec", "window_start")
        .agg(count_distinct(*LOG_POSITION).alias("frames_sent"))
        .withColumn("send_fps", col("frames_sent") / col("window_sec"))
    )


def throughput_totals(
    arrivals: DataFrame, period: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Compute the frame count and `last` frame per period, as partial aggregates for `consumer_throughput`."""
    last_frame = F.max(struct(*ARRIVAL_ORDER, latency_ms().alias("latency_ms")))
    periods = arrivals.groupBy(floor_time("received_at", period).alias("window_start"))
    return periods.agg(count("*").alias("frames"), last_frame.alias("last"))


def consumer_throughput(totals: DataFrame) -> DataFrame:
    """Return the number of frames consumed per period across all streams, and the last frame's latency."""
    return totals.groupBy("window_start").agg(
        F.sum("frames").alias("frames_consumed"),
        F.max("last")["latency_ms"].alias("last_latency_ms"),
    )


def _queue_deltas(frames: DataFrame) -> DataFrame:
    """Return queue deltas at each `time`, in frames (`step`) and bytes (`byte_step`), with the `frames` received.

    The result is partitioned by `slice` and Kafka partition. A frame enqueued and dequeued in the same slice is
    shuffled as one row and only then expanded into two deltas. Deltas for longer waits are pre-aggregated by
    timestamp, since a stopped clock or the end of a pause gives many of them the same timestamp.
    """
    enqueue_delta = coalesce(col("produced_at") < col("received_at"), lit(False)).cast(
        "int"
    )
    crosses_slice = coalesce(
        col("produced_at") < floor_time("received_at", SLICE_WIDTH), lit(False)
    )
    queue_events = stack(
        lit(2),
        "produced_at",
        enqueue_delta,
        lit(0),
        "received_at",
        -enqueue_delta,
        lit(1),
    )
    cross_slice_deltas = (
        frames.filter(crosses_slice)
        .select(
            "kafka_partition",
            "frame_bytes",
            queue_events.alias("time", "step", "frames"),
        )
        .withColumn("byte_step", col("step") * col("frame_bytes"))
        .groupBy("kafka_partition", "time")
        .agg(*(F.sum(name).alias(name) for name in ("step", "byte_step", "frames")))
    )
    same_slice_deltas = frames.filter(~crosses_slice).select(
        "kafka_partition",
        col("received_at").alias("time"),
        (-enqueue_delta).alias("step"),
        (-enqueue_delta * col("frame_bytes")).alias("byte_step"),
        lit(1).alias("frames"),
        when(enqueue_delta > 0, col("produced_at")).alias("joined_at"),
    )
    delta_cols = ("time", "step", "byte_step", "frames")
    expanded_deltas = stack(
        lit(2),
        *delta_cols,
        "joined_at",
        -col("step"),
        -col("byte_step"),
        lit(0).cast("long"),
    )
    return (
        same_slice_deltas.unionByName(cross_slice_deltas, allowMissingColumns=True)
        .withColumn("slice", floor_time("time", SLICE_WIDTH))
        .repartition("slice", "kafka_partition")
        .select("slice", "kafka_partition", expanded_deltas.alias(*delta_cols))
        .filter(isnotnull("time") | (col("frames") > 0))
    )


def _slice_backlogs(deltas: DataFrame) -> DataFrame:
    """Aggregate each slice's net deltas and its backlog at frame arrivals, relative to the start of the slice."""
    keys = ("slice", "kafka_partition")
    # A range frame includes all deltas with the same timestamp.
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    backlogs = deltas.withColumns(
        {
            "backlog": F.sum("step").over(running_window),
            "bytes": F.sum("byte_step").over(running_window),
        }
    )
    when_received = partial(when, col("frames") > 0)
    return backlogs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("step", "byte_step", "frames")),
        F.sum(col("backlog").cast("double") * col("frames")).alias("backlog_sum"),
        F.max(when_received(col("backlog"))).alias("peak"),
        F.max(when_received(col("bytes"))).alias("peak_bytes"),
        F.max(when_received(coalesce("bytes", lit(0)))).alias("peak_added_bytes"),
        min_by("time", when_received(struct(-col("backlog"), "time"))).alias("peak_at"),
    )


def consumer_backlog(arrivals: DataFrame) -> DataFrame:
    """Compute the backlog in frames and bytes per Kafka partition and minute, sampled at each frame arrival.

    A frame is enqueued on its partition when produced and dequeued when first received. The backlog is the running
    sum of these deltas, which avoids a self-join. Each slice of a minute is aggregated independently: its initial
    backlog is a constant offset for the whole slice, so it is added afterwards.
    """
    deliveries = arrivals.select(
        *LOG_POSITION, "produced_at", "received_at", "frame_bytes"
    )
    frames = materialize(
        first_per_key(deliveries, LOG_POSITION, ["received_at"]).drop("kafka_offset")
    )
    slices = running(
        materialize(_slice_backlogs(_queue_deltas(frames))),
        order_by_time(["kafka_partition"], "slice", width=HOUR),
        waiting=total(col("step"), inclusive=False),
        waiting_bytes=total(col("byte_step"), inclusive=False),
    ).filter(col("frames") > 0)
    initial_backlog = coalesce("waiting", lit(0))
    peak = initial_backlog + col("peak")
    # Byte counts are null until the partition has had a frame of known size.
    peak_bytes = coalesce(col("waiting_bytes") + col("peak_added_bytes"), "peak_bytes")
    return slices.groupBy(
        "kafka_partition", floor_time("slice", MINUTE).alias("minute_start")
    ).agg(
        F.sum("frames").alias("frame_count"),
        (
            F.sum(initial_backlog.cast("double") * col("frames") + col("backlog_sum"))
            / F.sum("frames")
        ).alias("avg_backlog"),
        F.max(peak).alias("peak_backlog"),
        F.max(peak_bytes).alias("peak_backlog_bytes"),
        min_by("peak_at", struct(-peak, "peak_at")).alias("peak_at"),
    )


def latency_percentiles(arrivals: DataFrame, sketch_size: int = 8_000) -> DataFrame:
    """Estimate median and tail latency per stream and hour, per stream, and overall.

    KLL sketches are built once per stream and hour and merged for the rollups. At the default size their
    rank error is about 0.04%, and results are exact for groups of up to `sketch_size` frames.
    """
    percentiles = (50, 95, 99)
    sketches = (
        stream_frames(arrivals)
        .groupBy("stream_id", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(kll_sketch_agg_double(latency_ms(), sketch_size).alias("sketch"))
        .rollup("stream_id", "hour_start")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percent / 100 for percent in percentiles])
    )
    return sketches.select(
        "stream_id",
        "hour_start",
        kll_sketch_get_n_double("sketch").alias("frame_count"),
        *(
            estimates[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percentiles)
        ),
    )


def processing_cost(arrivals: DataFrame) -> DataFrame:
    """Fit a least-squares regression of processing time on frame size for each Kafka partition."""
    cost = col("processing_us")
    kbytes = col("frame_bytes") / 1024
    sizes_vary, costs_vary = (F.min(value) < F.max(value) for value in (kbytes, cost))
    return arrivals.groupBy("kafka_partition").agg(
        count("*").alias("frame_count"),
        when(sizes_vary, regr_intercept(cost, kbytes)).alias("base_us"),
        when(sizes_vary, regr_slope(cost, kbytes)).alias("us_per_kbyte"),
        when(sizes_vary & costs_vary, regr_r2(cost, kbytes)).alias("r_squared"),
    )


def detect_clock_skew(arrivals: DataFrame) -> DataFrame:
    """Find streams and UTC hours with producer timestamps later than arrival, meaning latency is underestimated.

    True latency is never negative, so the minimum latency gives a lower bound on the producer's clock skew.
    """
    return (
        stream_frames(arrivals)
        .filter(isnotnull("produced_at"))
        .groupBy("stream_id", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("stamped_frames"),
            count_if(latency_us() < 0).alias("frames_ahead"),
            (-F.min(latency_ms())).alias("ahead_by_ms"),
        )
        .filter(col("frames_ahead") > 0)
    )


def redeliveries(arrivals: DataFrame) -> DataFrame:
    """Summarize redelivered frames and their processing cost per Kafka partition and UTC hour of first arrival."""
    frames = arrivals.groupBy(*LOG_POSITION).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        (count("*") - 1).alias("repeats"),
        (F.sum("processing_us") - min_by("processing_us", "received_at")).alias(
            "wasted_us"
        ),
    )
    return frames.groupBy(
        "kafka_partition", floor_time("first_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("frames"),
        count_if(col("repeats") > 0).alias("redelivered_frames"),
        F.sum("repeats").alias("redeliveries"),
        F.sum("wasted_us").alias("wasted_processing_us"),
        F.max(seconds_between("first_at", "last_at")).alias("longest_delay_sec"),
    )
