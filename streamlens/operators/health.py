"""Stream health metrics over sliding windows, and the live monitor's handling of late reports."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window

from streamlens.functions.clock import (
    HOUR,
    floor_time,
    format_interval,
    to_micros,
    shift_time,
)
from streamlens.operators import rollups
from streamlens.operators.ordered import order_by_time, running_max, running
from streamlens.operators.skew import join_lookup
from streamlens.session import materialize


@dataclass(frozen=True)
class HealthWindowConfig:
    """Sliding window settings: window duration (`length`), slide interval (`slide`), watermark delay for
    late reports (`allowance`) and trigger interval (`refresh`)."""

    length: timedelta = timedelta(seconds=30)
    slide: timedelta = timedelta(seconds=10)
    allowance: timedelta = timedelta(seconds=10)
    refresh: timedelta = timedelta(seconds=5)

    def containing(self, time: str) -> Column:
        """Return a `window` column that expands each row into one row per window containing `time`."""
        return window(time, format_interval(self.length), format_interval(self.slide))

    @property
    def pane(self) -> timedelta:
        """The width of the largest time bucket whose timestamps all fall in the same windows."""
        return timedelta(
            microseconds=math.gcd(to_micros(self.length), to_micros(self.slide))
        )


def _window_bounds() -> tuple[Column, Column]:
    return col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )


def aggregate_health_windows(
    reports: DataFrame,
    config: HealthWindowConfig = HealthWindowConfig(),
    event_time: str = "event_timestamp",
    ingestion_time: str = "ingestion_time",
) -> DataFrame:
    """Aggregate frame rate, viewers, latency and frame count per window and stream, skipping null event times.

    In a streaming query, a window is closed and evicted from state once the watermark passes its end.
    """
    aggregations = {
        "avg_fps": avg("processing_fps"),
        "max_viewers": F.max("viewer_count"),
        "avg_latency": avg("average_latency_ms"),
        "frames_in_window": F.sum("frame_count"),
        "last_ingested_at": F.max(ingestion_time),
    }
    return (
        reports.filter(col(event_time).isNotNull())
        .withWatermark(event_time, format_interval(config.allowance))
        .groupBy(config.containing(event_time), "stream_id")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .select(*_window_bounds(), "stream_id", *aggregations)
    )


def _with_batch_watermark(
    df: DataFrame, time: str, config: HealthWindowConfig
) -> DataFrame:
    """Add each batch's watermark as `cutoff`: the maximum `time` in earlier batches minus the watermark delay."""
    batches = df.groupBy("batch_start").agg(F.max(time).alias("newest"))
    watermark = running_max(shift_time("newest", -config.allowance), inclusive=False)
    watermarks = running(
        batches, order_by_time([], "batch_start", width=HOUR), cutoff=watermark
    ).drop("newest")
    return join_lookup(df, watermarks, ["batch_start"])


def _assign_batches(parsed_reports: DataFrame, config: HealthWindowConfig) -> DataFrame:
    with_event_time = parsed_reports.filter(col("event_timestamp").isNotNull())
    return with_event_time.withColumn(
        "batch_start", floor_time("ingestion_time", config.refresh)
    )


def rebuild_update_log(
    parsed_reports: DataFrame, config: HealthWindowConfig = HealthWindowConfig()
) -> DataFrame:
    """Rebuild the updates emitted by each micro-batch of the live monitor, for any period in one pass.

    Each row holds a window's aggregates after a batch that updated it. Reports that arrived after the
    window closed are dropped, matching the live monitor.
    """
    reports = _assign_batches(parsed_reports, config).withColumnRenamed(
        "event_timestamp", "metrics_timestamp"
    )
    panes = rollups.aggregate_totals(
        reports,
        [
            "batch_start",
            "stream_id",
            floor_time("metrics_timestamp", config.pane).alias("pane_start"),
        ],
        F.sum("frame_count").alias("frames"),
        F.max("metrics_timestamp").alias("newest_report"),
    )
    on_time_panes = (
        _with_batch_watermark(materialize(panes), "newest_report", config)
        .withColumn("window", config.containing("pane_start"))
        .filter(col("cutoff").isNull() | (col("window.end") > col("cutoff")))
    )
    # The default RANGE frame includes all rows of the current batch, so they all get the same values.
    cumulative_window = Window.partitionBy("window", "stream_id").orderBy("batch_start")
    sum_cols = ("fps_sum", "fps_count", "latency_sum", "latency_count", "frames")
    return (
        on_time_panes.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in sum_cols}
        )
        .withColumn("max_viewers", F.max("max_viewers").over(cumulative_window))
        .dropDuplicates(["window", "stream_id", "batch_start"])
        .select(
            "batch_start",
            *_window_bounds(),
            "stream_id",
            rollups.mean_of("fps").alias("avg_fps"),
            "max_viewers",
            rollups.mean_of("latency").alias("avg_latency"),
            col("frames").alias("frames_in_window"),
        )
    )


def find_late_reports(
    parsed_reports: DataFrame, config: HealthWindowConfig = HealthWindowConfig()
) -> DataFrame:
    """Return the reports that arrived after any of their windows closed, with the number of windows missed."""
    reports = _assign_batches(parsed_reports, config).select(
        col("log_partition").alias("kafka_partition"),
        col("log_offset").alias("kafka_offset"),
        "stream_id",
        "event_timestamp",
        "batch_start",
    )
    late_reports = (
        _with_batch_watermark(materialize(reports), "event_timestamp", config)
        .filter(col("event_timestamp") < col("cutoff"))
        .drop("batch_start")
        .distinct()
    )
    return (
        late_reports.withColumn("window", config.containing("event_timestamp"))
        .filter(col("window.end") <= col("cutoff"))
        .groupBy(*late_reports.columns)
        .agg(count("*").cast("int").alias("windows_lost"))
    )
