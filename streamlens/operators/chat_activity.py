"""Chat activity metrics: burst detection and delivery latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    log1p,
    min_by,
    nullifzero,
    row_number,
    signum,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from streamlens.functions.clock import (
    HOUR,
    SECOND,
    floor_time,
    from_epoch_seconds,
    to_micros,
    micros_between,
)
from streamlens.functions.numbers import floor_div
from streamlens.operators.ordered import Ordering, Scan, first_per_key, running, total
from streamlens.operators.pages import RECEIPT_ORDER, filter_accepted_chat
from streamlens.operators.skew import join_lookup
from streamlens.session import materialize


def detect_bursts(
    stored: DataFrame,
    slot: timedelta = 10 * SECOND,
    baseline_slots: int = 30,
    min_chatters: int = 5,
    factor: int = 2,
) -> DataFrame:
    """Find consecutive time slots where a stream's sender count reaches `min_chatters` and `factor` times its baseline.

    The baseline is the mean over the preceding `baseline_slots` slots, ignoring empty ones. The window functions
    process only one row per stream and slot, regardless of message volume.
    """
    slot_index = floor_div(unix_micros("sent_at"), to_micros(slot)).alias("slot")
    sender_counts = materialize(
        stored.groupBy("stream_id", slot_index, "sender_sid").agg(
            count("*").alias("messages")
        )
    )
    stream_window = Window.partitionBy("stream_id").orderBy("slot")
    baseline_window = stream_window.rangeBetween(-baseline_slots, -1)
    chatters = col("chatters")
    burst_window = Window.partitionBy("stream_id", "run")
    burst_slots = (
        sender_counts.groupBy("stream_id", "slot")
        .agg(count("*").alias("chatters"))
        .withColumn("baseline", avg(chatters).over(baseline_window))
        .filter((chatters >= min_chatters) & (chatters >= factor * col("baseline")))
        .withColumn("run", col("slot") - row_number().over(stream_window))
        .select(
            "stream_id",
            "slot",
            timestamp_micros(F.min("slot").over(burst_window) * to_micros(slot)).alias(
                "burst_start"
            ),
            timestamp_micros(
                (F.max("slot").over(burst_window) + 1) * to_micros(slot)
            ).alias("burst_end"),
            F.max(chatters).over(burst_window).alias("peak"),
            min_by("baseline", "slot").over(burst_window).alias("first_baseline"),
        )
    )
    return (
        join_lookup(sender_counts, burst_slots, ["stream_id", "slot"])
        .groupBy("stream_id", "burst_start", "burst_end")
        .agg(
            F.sum("messages").alias("message_count"),
            count_distinct("sender_sid").alias("chatter_count"),
            F.max("peak").alias("peak_chatters"),
            F.max("first_baseline").alias("baseline_chatters"),
        )
    )


def compute_delivery_latency(receipts: DataFrame) -> DataFrame:
    """Aggregate message latency, from send to first receipt on each page, per stream and UTC hour.

    Percentiles are exact. They use cumulative counts over latency buckets, so no single task holds a whole hour.
    """
    keys = ["stream_id", "hour_start"]
    latency = col("latency_us")
    deliveries = col("deliveries")
    messages = filter_accepted_chat(receipts).select(
        "page_id", "message_id", "stream_id", *RECEIPT_ORDER, "epoch_sec"
    )
    latencies = first_per_key(
        messages, ["page_id", "message_id"], RECEIPT_ORDER
    ).select(
        "stream_id",
        floor_time("received_at", HOUR).alias("hour_start"),
        micros_between(
            from_epoch_seconds(nullifzero("epoch_sec")), "received_at"
        ).alias("latency_us"),
    )
    timed_deliveries = when(latency.isNotNull(), deliveries)
    cumulative_counts = running(
        materialize(
            latencies.groupBy(*keys, latency).agg(count("*").alias("deliveries"))
        ),
        Ordering(
            keys, ["latency_us"], floor(64 * signum(latency) * log1p(F.abs(latency)))
        ),
        up_to=total(timed_deliveries),
        beyond=Scan(timed_deliveries, F.sum, backward=True, inclusive=False),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("up_to") >= percent * (
            col("up_to") + zeroifnull("beyond")
        )
        return (F.min(when(reaches_percentile, latency)) / 1e3).alias(f"p{percent}_ms")

    return cumulative_counts.groupBy(*keys).agg(
        F.sum(deliveries).alias("deliveries"),
        zeroifnull(F.sum(timed_deliveries)).alias("timed_deliveries"),
        (
            F.sum(latency.cast("double") * deliveries) / F.sum(timed_deliveries) / 1e3
        ).alias("avg_latency_ms"),
        percentile(50),
        percentile(95),
        (F.max(latency) / 1e3).alias("max_latency_ms"),
    )
