"""Incident detection on stored reports: coverage gaps, high-latency episodes, and outliers."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    try_divide,
    when,
)

from streamlens.functions.clock import to_micros, micros_between
from streamlens.operators.ordered import Ordering, running_max, running
from streamlens.operators.reports import REPORT_KEY, apply_in_report_order
from streamlens.operators.skew import join_lookup, split_by_skew

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826

_SKETCH_ACCURACY = 10_000


def compute_report_intervals(
    stored_reports: DataFrame, tolerance: timedelta = timedelta(seconds=2.5)
) -> DataFrame:
    """Compute the gap between each stream's reports, flagged `uncovered` if over `interval_sec` plus `tolerance`."""
    add_previous_time = partial(
        running, previous=running_max(col("metrics_timestamp"), inclusive=False)
    )
    with_previous = apply_in_report_order(
        stored_reports, ["interval_sec"], add_previous_time
    )
    elapsed_us = micros_between("previous", "metrics_timestamp")
    has_gap = (elapsed_us - to_micros(tolerance)) / 1e6 > col("interval_sec")
    return with_previous.select(
        *REPORT_KEY,
        "interval_sec",
        (elapsed_us / 1e6).alias("since_previous_sec"),
        coalesce(has_gap, lit(False)).alias("uncovered"),
    )


def detect_degraded_episodes(
    stored_reports: DataFrame,
    latency_threshold_ms: float = 500.0,
    max_gap: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Group consecutive high-latency reports into episodes, ended by a healthy report or a gap over `max_gap`."""
    time = col("metrics_timestamp")
    is_degraded = col("average_latency_ms") > latency_threshold_ms
    follows_degraded = col("previous") == col("previous_degraded")
    same_episode = coalesce(
        follows_degraded & (micros_between("previous", time) <= to_micros(max_gap)),
        lit(False),
    )

    def aggregate_episodes(reports: DataFrame, ordering: Ordering) -> DataFrame:
        degraded_reports = running(
            reports,
            ordering,
            previous=running_max(time, inclusive=False),
            previous_degraded=running_max(when(is_degraded, time), inclusive=False),
        ).filter(is_degraded)
        with_start = running(
            degraded_reports,
            ordering,
            first_report_at=running_max(when(~same_episode, time)),
        )
        return with_start.groupBy("stream_id", "first_report_at").agg(
            F.max(time).alias("last_report_at"),
            count("*").alias("report_count"),
            F.max("average_latency_ms").alias("peak_latency_ms"),
            F.min("processing_fps").alias("min_fps"),
            F.max("viewer_count").alias("max_viewers"),
        )

    return apply_in_report_order(
        stored_reports,
        ["average_latency_ms", "processing_fps", "viewer_count"],
        aggregate_episodes,
    )


def _approx_median_bounds(value: Column) -> Column:
    """Return tight lower and upper bounds on the median, guaranteed by the quantile sketch's error bound."""
    margin = 4 / _SKETCH_ACCURACY
    return percentile_approx(value, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY)


def _exact_median(value: Column) -> Column:
    """Return the exact median, given the group's median bounds (`bracket`) and row count (`size`).

    Spark's `median` holds every distinct value of a group in one task. Clamping values to the bounds
    preserves the median and leaves fewer than one distinct value per thousand rows.
    """
    clamped = least(greatest(value, col("bracket")[0]), col("bracket")[1])
    return median(when(col("size") > _SKETCH_ACCURACY, clamped).otherwise(value))


def detect_latency_anomalies(
    stored_reports: DataFrame, score_threshold: float = 3.5
) -> DataFrame:
    """Return reports whose absolute robust z-score (from the stream's exact median and MAD) exceeds the threshold."""
    latency = col("average_latency_ms")
    abs_deviation = F.abs(latency - col("median_ms"))

    def add_stats_with_window(reports: DataFrame) -> DataFrame:
        stream_window = Window.partitionBy("stream_id")
        with_median = reports.withColumn(
            "median_ms", median(latency).over(stream_window)
        )
        return with_median.withColumn(
            "mad_ms", median(abs_deviation).over(stream_window)
        )

    def add_stats_with_bounds(reports: DataFrame) -> DataFrame:
        def add_statistic(current_stats: DataFrame, agg_expr: Column) -> DataFrame:
            group_cols = [name for name in current_stats.columns if name != "bracket"]
            return (
                join_lookup(reports, current_stats, ["stream_id"])
                .groupBy(*group_cols)
                .agg(agg_expr)
            )

        stats = reports.groupBy("stream_id").agg(
            count("*").alias("size"), _approx_median_bounds(latency).alias("bracket")
        )
        stats = add_statistic(stats, _exact_median(latency).alias("median_ms"))
        stats = add_statistic(
            stats, _approx_median_bounds(abs_deviation).alias("bracket")
        )
        stats = add_statistic(stats, _exact_median(abs_deviation).alias("mad_ms"))
        return join_lookup(reports, stats.drop("size"), ["stream_id"])

    latencies = stored_reports.select("id", "stream_id", latency).filter(
        latency.isNotNull()
    )
    score = try_divide(latency - col("median_ms"), MAD_TO_SIGMA * col("mad_ms"))
    return (
        split_by_skew(
            latencies,
            ["stream_id"],
            calm=add_stats_with_window,
            busy=add_stats_with_bounds,
        )
        .select(*latencies.columns, "median_ms", "mad_ms", score.alias("score"))
        .filter(F.abs("score") > score_threshold)
    )
