"""Build the video server's periodic per-stream reports from frame arrivals and viewer changes.

Aggregation has two stages. Frames and viewer changes are first reduced in parallel to partial aggregates,
one per stream and report period. Metrics that span periods (elapsed time, jitter samples, viewer count) are
then computed from those aggregates alone, whose number is bounded by a stream's duration, not its traffic.
The streaming job reuses both stages and keeps the partial aggregates between micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    greatest,
    lag,
    lit,
    rank,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from streamlens.functions.clock import floor_time, micros_between, shift_time
from streamlens.functions.numbers import array_stddev, rounded_ratio
from streamlens.operators import presence
from streamlens.operators.arrivals import (
    ARRIVAL_ORDER,
    JITTER_SAMPLES,
    latency_us,
    stream_frames,
)

# Sums are doubles: exact for integers below 2^53, and no declared frame size can overflow them.
PARTIAL_AGGREGATE_SCHEMA = """
    stream_id string, report_time timestamp, first_seen_at timestamp,
    frame_count bigint, latency_us double, processing_us double, frame_bytes double, viewer_change bigint,
    samples array<struct<received_at timestamp, kafka_partition int, kafka_offset bigint, latency_us bigint>>
"""
_FRAME_SUM_COLUMNS = ("latency_us", "processing_us", "frame_bytes")


@dataclass(frozen=True)
class ReportingConfig:
    """Report settings: interval (`period`), jitter sample size (`jitter_samples`), minimum stream age (`warm_up`)."""

    period: timedelta = timedelta(seconds=5)
    jitter_samples: int = JITTER_SAMPLES
    warm_up: timedelta = timedelta(seconds=0.1)

    def __post_init__(self) -> None:
        if self.period <= self.warm_up or self.jitter_samples < 1:
            raise ValueError(
                "The period must exceed the warm-up, and jitter needs at least one sample."
            )

    def next_report(self, time: Column | str) -> Column:
        """Return the first report time strictly after `time`."""
        return shift_time(floor_time(time, self.period), self.period)

    def newest_samples(self, sample_arrays: Column) -> Column:
        """Flatten the sample arrays and return the latest `jitter_samples` entries, newest first."""
        return F.slice(
            sort_array(flatten(sample_arrays), asc=False), 1, self.jitter_samples
        )


def compute_partial_aggregates(
    arrivals: DataFrame, viewer_changes: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Reduce frames and viewer changes to `PARTIAL_AGGREGATE_SCHEMA` rows: sums, latest samples, and viewer deltas.

    Rows are reduced map-side first, so each task shuffles only a few sample frames per period.
    """
    group_cols = ["report_time", "stream_id"]
    frames = stream_frames(arrivals).withColumns(
        {"report_time": config.next_report("received_at"), "latency_us": latency_us()}
    )
    sums = frames.groupBy(*group_cols).agg(
        F.min("received_at").alias("first_seen_at"),
        count("*").alias("frame_count"),
        *(F.sum(col(name).cast("double")).alias(name) for name in _FRAME_SUM_COLUMNS),
    )
    recency = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*map(desc, ARRIVAL_ORDER))
    )
    samples = (
        frames.withColumn("recency", recency)
        .filter(col("recency") <= config.jitter_samples)
        .groupBy(*group_cols)
        .agg(collect_list(struct(*ARRIVAL_ORDER, "latency_us")).alias("samples"))
    )
    viewer_deltas = viewer_changes.groupBy(
        config.next_report("ts").alias("report_time"), "stream_id"
    ).agg(
        F.min("ts").alias("first_seen_at"),
        F.sum("viewer_change").alias("viewer_change"),
    )
    return sums.unionByName(samples, allowMissingColumns=True).unionByName(
        viewer_deltas, allowMissingColumns=True
    )


def merge_partial_aggregates(
    partial_aggs: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Merge partial aggregates into one row per stream and report time, with the stream's start as `counted_from`.

    Aggregates whose report time falls within the warm-up are merged into the next report.
    """
    stream_start = F.min("first_seen_at").over(Window.partitionBy("stream_id"))
    first_report_time = config.next_report(shift_time("counted_from", config.warm_up))
    return (
        partial_aggs.withColumn("counted_from", stream_start)
        .groupBy(
            "stream_id",
            greatest("report_time", first_report_time).alias("report_time"),
            "counted_from",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("frame_count", *_FRAME_SUM_COLUMNS, "viewer_change")
            ),
            config.newest_samples(collect_list("samples")).alias("samples"),
        )
    )


def to_reports(merged_aggs: DataFrame, config: ReportingConfig) -> DataFrame:
    """Build one report per aggregate with frames. Idle periods lengthen the next interval, lowering its frame rate."""
    stream_window = Window.partitionBy("stream_id").orderBy("report_time")
    recent_latencies = collect_list("latencies").over(
        stream_window.rowsBetween(1 - config.jitter_samples, 0)
    )
    interval_start = coalesce(lag("report_time").over(stream_window), "counted_from")
    frame_count = col("frame_count")
    return (
        merged_aggs.withColumn("latencies", col("samples.latency_us"))
        .withColumn("viewers", F.sum("viewer_change").over(stream_window))
        .filter(size("samples") > 0)
        .withColumn(
            "latencies",
            F.slice(flatten(reverse(recent_latencies)), 1, config.jitter_samples),
        )
        .filter(frame_count > 0)
        .withColumn("elapsed_us", micros_between(interval_start, "report_time"))
        .select(
            "stream_id",
            "report_time",
            rounded_ratio(col("elapsed_us"), 1e6, 3).alias("interval_sec"),
            frame_count.cast("int").alias("frame_count"),
            rounded_ratio(frame_count * 1e6, col("elapsed_us"), 2).alias(
                "processing_fps"
            ),
            rounded_ratio(col("latency_us"), frame_count * 1e3, 2).alias(
                "average_latency_ms"
            ),
            rounded_ratio(col("processing_us"), frame_count * 1e3, 3).alias(
                "average_processing_time_ms"
            ),
            rounded_ratio(col("frame_bytes"), frame_count * 1024, 2).alias(
                "average_frame_kbytes"
            ),
            coalesce("viewers", lit(0)).cast("int").alias("viewer_count"),
            rounded_ratio(array_stddev(col("latencies")), 1e3, 2).alias(
                "latency_stddev_ms"
            ),
            get("samples", 0)["kafka_offset"].alias("kafka_last_offset"),
            get("samples", 0)["kafka_partition"].alias("kafka_partition"),
        )
    )


def compact_past_aggregates(
    partial_aggs: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Compact each stream's past aggregates into a few rows without changing its reports from `since` onward.

    Later reports need only the stream's start time, viewer count, last report time, and latest samples.
    """
    time = col("report_time")
    is_past = col("report_time") < shift_time("since", -config.period)
    history = partial_aggs.filter(is_past)
    sums = history.groupBy("stream_id").agg(
        coalesce(F.max(when(col("frame_count") > 0, time)), F.min(time)).alias(
            "report_time"
        ),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("frame_count").alias("frame_count"),
        F.sum("viewer_change").alias("viewer_change"),
    )
    recency = rank().over(Window.partitionBy("stream_id").orderBy(time.desc()))
    samples = history.filter(col("samples").isNotNull()).select(
        "stream_id", time, "samples", recency.alias("recency")
    )
    latest_samples = samples.filter(col("recency") <= config.jitter_samples).drop(
        "recency"
    )
    return (
        partial_aggs.filter(~is_past)
        .unionByName(sums, True)
        .unionByName(latest_samples, True)
        .drop("since")
    )


def build_interval_reports(
    arrivals: DataFrame,
    viewer_events: DataFrame,
    config: ReportingConfig = ReportingConfig(),
) -> DataFrame:
    """Build every stream's reports from the full arrivals and viewer events tables."""
    changes = presence.sessions_to_viewer_changes(
        presence.viewer_sessions(viewer_events)
    )
    return to_reports(
        merge_partial_aggregates(
            compute_partial_aggregates(arrivals, changes, config), config
        ),
        config,
    )
