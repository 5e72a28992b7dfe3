"""Aggregations of stored reports. Means are over reports and are not weighted by frame count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    try_divide,
)

from streamlens.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    utc_date,
    utc_hour_label,
)
from streamlens.operators.ordered import with_global_row_number

# Partial aggregates that can be merged across loads and used to derive the means.
TOTALS_SCHEMA = """
    report_count bigint, fps_sum double, fps_count bigint,
    latency_sum double, latency_count bigint, max_viewers int
"""


def summarize_streams(reports: DataFrame) -> DataFrame:
    """Aggregate all-time mean frame rate, peak viewers, mean latency and total frames per stream."""
    return reports.groupBy("stream_id").agg(
        avg("processing_fps").alias("overall_avg_fps"),
        F.max("viewer_count").alias("overall_max_viewers"),
        avg("average_latency_ms").alias("overall_avg_latency"),
        F.sum("frame_count").alias("total_frames_recorded"),
        count("*").alias("report_count"),
    )


def aggregate_totals(
    reports: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the `TOTALS_SCHEMA` columns per key. Rows without `metrics_timestamp` count only in `extra_aggs`."""
    return reports.groupBy(*keys).agg(
        count("metrics_timestamp").alias("report_count"),
        F.sum("processing_fps").alias("fps_sum"),
        count("processing_fps").alias("fps_count"),
        F.sum("average_latency_ms").alias("latency_sum"),
        count("average_latency_ms").alias("latency_count"),
        F.max("viewer_count").alias("max_viewers"),
        *extra_aggs,
    )


def combine_totals(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge totals that were computed over disjoint sets of reports."""
    sums = [
        F.sum(name).alias(name)
        for name in partial_totals.columns
        if name not in (*keys, "max_viewers")
    ]
    return partial_totals.groupBy(*keys).agg(
        *sums, F.max("max_viewers").alias("max_viewers")
    )


def mean_of(measure: str) -> Column:
    """Return the mean 'fps' or 'latency' from a row of totals; null if the count is zero."""
    return try_divide(col(f"{measure}_sum"), col(f"{measure}_count"))


def aggregate_hourly_totals(reports: DataFrame) -> DataFrame:
    """Aggregate totals per `hour_start` (UTC) and stream."""
    return aggregate_totals(
        reports,
        [floor_time("metrics_timestamp", HOUR).alias("hour_start"), "stream_id"],
    )


def compute_hourly_means(hourly_totals: DataFrame) -> DataFrame:
    """Derive mean frame rate, peak viewers and mean latency from hourly totals."""
    return hourly_totals.select(
        "hour_start",
        "stream_id",
        mean_of("fps").alias("hourly_avg_fps"),
        col("max_viewers").alias("hourly_max_viewers"),
        mean_of("latency").alias("hourly_avg_latency"),
        "report_count",
    )


def build_hourly_report(reports: DataFrame) -> DataFrame:
    """Build the hourly summary for display, with formatted hours and rows sorted and numbered by hour and stream."""
    formatted = (
        compute_hourly_means(aggregate_hourly_totals(reports))
        .withColumn("hour_start", utc_hour_label("hour_start"))
        .withColumnRenamed("hour_start", "hour")
        .drop("report_count")
    )
    return with_global_row_number(formatted, ["hour", "stream_id"], "row_position")


def build_daily_leaderboard(
    reports: DataFrame, chat: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each UTC day's `top_n` streams by peak viewers, breaking ties by chat message count."""
    audience = (
        reports.groupBy(utc_date("metrics_timestamp").alias("report_date"), "stream_id")
        .agg(
            F.max("viewer_count").alias("peak_viewers"),
            avg("processing_fps").alias("avg_fps"),
        )
        .filter(col("peak_viewers").isNotNull())
    )
    chat_activity = chat.groupBy(
        utc_date("sent_at").alias("report_date"), "stream_id"
    ).agg(
        count("*").alias("chat_count"),
        count_distinct("sender_sid").alias("chatter_count"),
    )
    rank_window = Window.partitionBy("report_date").orderBy(
        desc("peak_viewers"), desc("chat_count"), "stream_id"
    )
    return (
        audience.join(chat_activity, ["report_date", "stream_id"], "left")
        .fillna(0, ["chat_count", "chatter_count"])
        .withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top_n)
        .select(
            "report_date",
            "day_rank",
            "stream_id",
            "peak_viewers",
            "avg_fps",
            "chat_count",
            "chatter_count",
        )
    )


def compute_storage_lag(
    stored: DataFrame, event_time: str, threshold: timedelta = MINUTE
) -> DataFrame:
    """Compute storage lag statistics per UTC hour of `event_time`, and count rows whose lag exceeds `threshold`."""
    lag = seconds_between(event_time, "created_at")
    return stored.groupBy(floor_time(event_time, HOUR).alias("hour_start")).agg(
        count("*").alias("stored_rows"),
        avg(lag).alias("avg_lag_sec"),
        F.max(lag).alias("max_lag_sec"),
        count_if(lag > threshold.total_seconds()).alias("overdue_rows"),
    )
