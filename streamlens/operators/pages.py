"""Reconstruct the state of viewers' browser pages from the events that the pages received."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    max_by,
    nullifzero,
    row_number,
    struct,
    when,
    zeroifnull,
)

from streamlens.functions.clock import (
    HOUR,
    SECOND,
    from_epoch_seconds,
    millis_since,
    shift_time,
    utc_minute_label,
)
from streamlens.functions.text import is_non_empty
from streamlens.operators.arrivals import STALL_THRESHOLD, is_stall
from streamlens.operators.chat import LIVE_MESSAGE_LIMIT, sender_display_name
from streamlens.operators.ordered import (
    order_by_time,
    first_per_key,
    apply_in_key_order,
    last_non_null,
    reverse_running_min,
    running,
    tail_per_key,
    with_lookback,
)
from streamlens.operators.skew import join_lookup
from streamlens.session import materialize

RECEIPT_ORDER = ("received_at", "receipt_id")

# How often a page checks whether its stream has stalled.
STALL_CHECK_INTERVAL = 2 * SECOND


def is_connect() -> Column:
    """Whether a receipt is a (re)connection to the video server, which resets the page's status bar."""
    return col("event_name") == "connect"


def is_displayed_frame() -> Column:
    """Whether a receipt is a frame with an image; pages ignore frames without one."""
    return (col("event_name") == "video_frame") & is_non_empty("payload.image")


def _is_for_own_stream() -> Column:
    return col("payload.stream_id") == col("page_stream_id")


def _frame_latency() -> Column:
    """Return a frame's reported latency or derive it from the sender's timestamp; null if both are missing."""
    return coalesce(
        "payload.latency", millis_since(col("payload.epoch_sec"), "received_at")
    )


def compute_display_latency(receipts: DataFrame) -> DataFrame:
    """Compute the latency displayed with each frame and its source: 'reported', 'derived' or 'carried' forward."""
    latency_source = (
        when(is_connect(), None)
        .when(col("payload.latency").isNotNull(), "reported")
        .when(col("payload.epoch_sec").isNotNull(), "derived")
        .otherwise("carried")
    )
    updates = receipts.filter(is_displayed_frame() | is_connect()).select(
        "receipt_id",
        "page_id",
        "received_at",
        when(is_connect(), 0.0).otherwise(_frame_latency()).alias("latency_ms"),
        latency_source.alias("latency_source"),
    )
    forward_fill = partial(running, latency_ms=last_non_null(col("latency_ms")))
    # Filtering for displayed frames scans the images, so materialize to scan them only once.
    filled = apply_in_key_order(
        materialize(updates), order_by_time(["page_id"], *RECEIPT_ORDER), forward_fill
    )
    return filled.filter(col("latency_source").isNotNull()).fillna(0.0, ["latency_ms"])


def get_final_status_bars(
    receipts: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return each page's status, latency and viewer count after its last receipt."""
    sort_key = struct(*RECEIPT_ORDER)
    connects = (
        receipts.filter(is_connect())
        .groupBy("page_id")
        .agg(F.max(sort_key).alias("last_connect"))
    )
    is_current = col("last_connect").isNull() | (sort_key > col("last_connect"))
    is_frame = is_current & is_displayed_frame()
    is_count_update = (
        is_current & (col("event_name") == "viewer_count_update") & _is_for_own_stream()
    )

    def last_value(value: Column, condition: Column) -> Column:
        return zeroifnull(max_by(value, when(condition & value.isNotNull(), sort_key)))

    by_page = join_lookup(receipts, connects, ["page_id"], "left").groupBy("page_id")
    bars = by_page.agg(
        F.max("received_at").alias("last_seen_at"),
        F.max(when(is_frame, col("received_at"))).alias("last_frame_at"),
        count_if(is_frame).alias("frames_shown"),
        last_value(_frame_latency(), is_frame).alias("latency_ms"),
        last_value(col("payload.viewer_count"), is_count_update).alias("viewer_count"),
    )
    status = (
        when(col("frames_shown") == 0, "waiting")
        .when(is_stall("last_frame_at", "last_seen_at", threshold), "paused")
        .otherwise("receiving")
    )
    return bars.select(
        "page_id",
        "last_seen_at",
        status.alias("status"),
        "frames_shown",
        "latency_ms",
        "viewer_count",
    )


def compute_stall_notices(
    receipts: DataFrame, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return one row per paused notice that a page showed, with the frame or connect that cleared it, if any.

    The notice appears at the first check that finds the last frame older than `threshold`. A gap with no later
    frame or connect extends to the page's last receipt.
    """
    delay = (threshold // STALL_CHECK_INTERVAL + 1) * STALL_CHECK_INTERVAL
    ends_gap = is_displayed_frame() | is_connect()
    events = receipts.filter(ends_gap).select(
        "page_id", "page_stream_id", *RECEIPT_ORDER, "event_name"
    )
    end_markers = receipts.groupBy("page_id").agg(
        F.max("received_at").alias("received_at"), lit(True).alias("is_end")
    )
    order_cols = ("received_at", "is_end", "receipt_id")
    with_next_event = partial(
        running,
        next=reverse_running_min(struct(*order_cols, "event_name"), inclusive=False),
    )
    # Filtering for displayed frames scans the images, so materialize to scan them only once.
    timeline = materialize(events.unionByName(end_markers, allowMissingColumns=True))
    gaps = apply_in_key_order(
        timeline, order_by_time(["page_id"], *order_cols), with_next_event
    )
    return gaps.filter(
        ~is_connect() & is_stall("received_at", "next.received_at", delay)
    ).select(
        "receipt_id",
        "page_id",
        "page_stream_id",
        col("received_at").alias("last_frame_at"),
        shift_time("received_at", delay).alias("alert_at"),
        when(isnull("next.is_end"), col("next.received_at")).alias("cleared_at"),
        col("next.event_name").alias("cleared_by"),
    )


def filter_accepted_chat(receipts: DataFrame) -> DataFrame:
    """Keep chat receipts that have a message id and match the page's stream. Supports streaming DataFrames."""
    is_chat = (col("event_name") == "new_chat_message") & is_non_empty(
        "payload.message_id"
    )
    return receipts.filter(
        is_chat & is_non_empty("page_stream_id") & _is_for_own_stream()
    ).select(
        "page_id",
        "payload.stream_id",
        "payload.message_id",
        "receipt_id",
        "received_at",
        sender_display_name("payload.sender").alias("sender"),
        "payload.message_text",
        "payload.epoch_sec",
    )


def get_recent_page_messages(
    receipts: DataFrame, limit: int = LIVE_MESSAGE_LIMIT
) -> DataFrame:
    """Return each page's last `limit` messages, deduplicated by first arrival, with their displayed time labels."""
    deduplicated = first_per_key(
        filter_accepted_chat(receipts), ["page_id", "message_id"], RECEIPT_ORDER
    )
    time_label = utc_minute_label(from_epoch_seconds(nullifzero("epoch_sec"))).alias(
        "time_label"
    )
    return tail_per_key(
        deduplicated, ["page_id"], RECEIPT_ORDER, limit, "tail_position"
    ).select(
        "page_id",
        "tail_position",
        "receipt_id",
        "message_id",
        "sender",
        "message_text",
        time_label,
    )


def prune_evicted_messages(
    messages: DataFrame, limit: int = LIVE_MESSAGE_LIMIT
) -> DataFrame:
    """Return the ids and sort keys of the messages that can affect a page's final list.

    A run of `limit` consecutive messages that the page has never seen evicts every earlier entry,
    so all messages before the last such run can be dropped.
    """
    ids = messages.select("page_id", "message_id", *RECEIPT_ORDER)
    sort_key = struct(*RECEIPT_ORDER)
    first_receipts = ids.groupBy("page_id", "message_id").agg(
        F.min(sort_key)["receipt_id"].alias("receipt_id")
    )
    flagged = ids.join(
        first_receipts.select("receipt_id", lit(True).alias("is_new")),
        "receipt_id",
        "left",
    )

    def mark_flush_start(window: WindowSpec) -> dict[str, Column]:
        is_flush = count("is_new").over(window.rowsBetween(1 - limit, 0)) == limit
        return {"flush": when(is_flush, lag(sort_key, limit - 1).over(window))}

    with_flush_start = partial(with_lookback, depth=limit - 1, columns=mark_flush_start)
    runs = apply_in_key_order(
        materialize(flagged),
        order_by_time(["page_id"], *RECEIPT_ORDER, width=HOUR / 4),
        with_flush_start,
    )
    last_flushes = (
        runs.filter(col("flush").isNotNull())
        .groupBy("page_id")
        .agg(F.max("flush").alias("flush"))
    )
    is_candidate = col("flush").isNull() | (sort_key >= col("flush"))
    return (
        join_lookup(ids, last_flushes, ["page_id"], "left")
        .filter(is_candidate)
        .drop("flush")
    )


def _compute_retained_receipts(ids: DataFrame, limit: int) -> DataFrame:
    """Replay each page's message ids in order and return the retained receipts. A task buffers one page at a time."""

    def iter_retained_ids(rows: Iterator[tuple]) -> Iterator[int]:
        for _, page_rows in groupby(rows, itemgetter(0)):
            retained = {}
            for _, message_id, receipt_id in page_rows:
                retained.setdefault(message_id, receipt_id)
                if len(retained) > limit:
                    del retained[next(iter(retained))]
            yield from retained.values()

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        receipt_ids = iter_retained_ids(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(receipt_ids, 10_000)):
            yield pa.record_batch({"receipt_id": chunk})

    sorted_ids = ids.repartition("page_id").sortWithinPartitions(
        "page_id", *RECEIPT_ORDER
    )
    return sorted_ids.select("page_id", "message_id", "receipt_id").mapInArrow(
        replay_partition, "receipt_id bigint"
    )


def build_rolling_lists(
    messages: DataFrame, limit: int = LIVE_MESSAGE_LIMIT
) -> DataFrame:
    """Build each page's final list from `filter_accepted_chat` rows. An id is deduplicated only until it is evicted.

    Whether a message is retained depends on all earlier ones. Messages that cannot affect the result are pruned in
    parallel, and only the remaining ids are replayed sequentially.
    """
    retained = messages.join(
        _compute_retained_receipts(prune_evicted_messages(messages, limit), limit),
        "receipt_id",
        "semi",
    )
    return retained.withColumn(
        "tail_position",
        row_number().over(Window.partitionBy("page_id").orderBy(*RECEIPT_ORDER)),
    )
