"""Chat from submission to display: cleaning, validation, the live feed, history and audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    substring,
    timestamp_seconds,
    when,
)

from streamlens.functions.clock import (
    SECOND,
    from_epoch_seconds,
    to_micros,
    micros_between,
    millis_between,
    to_epoch_seconds,
    to_exact_epoch_seconds,
)
from streamlens.functions.json import JsonRecords, to_json_bytes, with_typed_object
from streamlens.functions.text import (
    default_if_empty,
    is_non_empty,
    log_position_id,
    strip,
    decode_utf8_or_null,
)
from streamlens.operators import logs
from streamlens.operators.ordered import (
    Ordering,
    order_by_time,
    running_max,
    apply_in_key_order,
    running,
    tail_per_key,
)
from streamlens.schemas import (
    LOG_POSITION,
    MAX_SENDER_CHARS,
    MAX_STREAM_ID_CHARS,
    MAX_TEXT_BYTES,
)
from streamlens.session import materialize

# The fields of a message on the chat topic; `timestamp` is in epoch seconds.
MESSAGE_FIELDS = ("stream_id", "sender", "text", "timestamp")

# Sender names are derived from the connection id, with separate fallbacks for storage and display.
SENDER_PREFIX = "User_"
SENDER_SID_CHARS = 6
UNKNOWN_STORED_SENDER = "Unknown"
UNKNOWN_DISPLAY_SENDER = "User"

# How many messages a page loads as history, and how many it retains once live messages arrive.
HISTORY_LIMIT = 100
LIVE_MESSAGE_LIMIT = 20

STORED_MESSAGE_COLUMNS = ("stream_id", "sender_sid", "message_text", "sent_at")


def _short_sid() -> Column:
    return substring("sid", 1, SENDER_SID_CHARS)


def sender_display_name(column: str) -> Column:
    """Return the sender's display name, falling back to a default if it is empty."""
    return default_if_empty(column, lit(UNKNOWN_DISPLAY_SENDER))


def _filter_valid_submissions(inputs: DataFrame) -> DataFrame:
    stripped = inputs.withColumns(
        {"stream_id": strip("stream_id"), "message_text": strip("message")}
    )
    return stripped.filter(
        is_non_empty("stream_id") & is_non_empty("message_text")
    ).drop("message")


def clean_submissions(inputs: DataFrame) -> DataFrame:
    """Trim browser submissions, derive sender names, and drop rows with blank text or a blank stream id."""
    sender = concat(lit(SENDER_PREFIX), _short_sid()).alias("sender")
    sent_at = col("ts").alias("sent_at")
    return _filter_valid_submissions(inputs).select(
        "seq", "stream_id", sender, "message_text", sent_at
    )


def clean_roomless_submissions(inputs: DataFrame) -> DataFrame:
    """Clean submissions for a single-room server, building `id` from the connection id and timestamp."""
    return inputs.select(
        "seq",
        concat("sid", to_exact_epoch_seconds("ts").cast("string")).alias("id"),
        _short_sid().alias("sender"),
        strip("message").alias("message_text"),
        col("ts").alias("sent_at"),
    ).filter(is_non_empty("message_text"))


def find_duplicate_submissions(
    inputs: DataFrame, within: timedelta = 2 * SECOND
) -> DataFrame:
    """Find submissions with the same connection, stream and text as one sent at most `within` earlier.

    Duplicates have their own sequence numbers, so ingestion publishes them and pages show them twice.
    """
    dedup_keys = ("sid", "stream_id", "message_text")

    def with_previous(submissions: DataFrame, order: Ordering) -> DataFrame:
        return running(
            submissions.distinct(),
            order,
            previous=running_max(struct("ts", "seq"), inclusive=False),
        )

    return (
        apply_in_key_order(
            _filter_valid_submissions(inputs),
            order_by_time(dedup_keys, "ts", "seq"),
            with_previous,
        )
        .filter(micros_between("previous.ts", "ts") <= to_micros(within))
        .withColumns(
            {
                "repeats_seq": col("previous.seq"),
                "gap_ms": millis_between("previous.ts", "ts"),
            }
        )
        .select("seq", "repeats_seq", "gap_ms", *dedup_keys)
    )


def to_messages(submissions: DataFrame) -> DataFrame:
    """Serialize cleaned submissions as unkeyed topic records. A file-backed topic uses `seq` as the offset."""
    text = col("message_text").alias("text")
    timestamp = to_exact_epoch_seconds("sent_at")
    return submissions.select(
        col("seq").alias("kafka_offset"),
        lit(None).cast("binary").alias("record_key"),
        to_json_bytes("stream_id", "sender", text, timestamp.alias("timestamp")).alias(
            "record_value"
        ),
        col("sent_at").alias("arrived_at"),
    )


def from_messages(log: DataFrame) -> DataFrame:
    """Deserialize `to_messages` records. Assumes a file-backed topic written only by chat ingestion."""
    schema = "stream_id string, sender string, text string, timestamp decimal(19,6)"
    return with_typed_object(
        log, "message", col("record_value").cast("string"), schema
    ).select(
        col("kafka_offset").alias("seq"),
        "message.stream_id",
        "message.sender",
        col("message.text").alias("message_text"),
        timestamp_seconds("message.timestamp").alias("sent_at"),
    )


def _parse_json_records(log: DataFrame) -> JsonRecords:
    return JsonRecords(log, decode_utf8_or_null(col("record_value")), MESSAGE_FIELDS)


def validate(log: DataFrame) -> DataFrame:
    """Validate each record for storage. Split the result with `accepted` and `get_rejected_records`."""
    records = _parse_json_records(log)
    stream_id, sender, text, timestamp = (records[name] for name in MESSAGE_FIELDS)
    format_error = (
        when(coalesce(octet_length("record_value"), lit(0)) == 0, "empty")
        .when(~records.is_text, "bad_utf8")
        .when(~records.is_json, "bad_json")
        .when(stream_id.is_falsy, "no_stream_id")
        .when(sender.is_absent | text.is_absent | timestamp.is_absent, "missing_field")
    )
    sender_sid = coalesce(
        substring(sender.text(), 1, MAX_SENDER_CHARS), lit(UNKNOWN_STORED_SENDER)
    )
    normalized = records.select(
        *LOG_POSITION,
        "arrived_at",
        "record_value",
        format_error.alias("reject_reason"),
        strip(stream_id.text()).alias("stream_id"),
        sender_sid.alias("sender_sid"),
        coalesce(text.text(), lit("")).alias("message_text"),
        from_epoch_seconds(timestamp.decimal()).alias("sent_at"),
    )
    constraint_error = (
        when(col("stream_id") == "", "blank_stream_id")
        .when(col("sent_at").isNull(), "bad_timestamp")
        .when(char_length("stream_id") > MAX_STREAM_ID_CHARS, "too_long")
        .when(octet_length("message_text") > MAX_TEXT_BYTES, "too_long")
    )
    return normalized.withColumn(
        "reject_reason", coalesce("reject_reason", constraint_error)
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid messages in the storage schema, with their log position as `id`."""
    valid_records = validated.filter(col("reject_reason").isNull())
    return valid_records.select(
        log_position_id().alias("id"), *STORED_MESSAGE_COLUMNS, *LOG_POSITION
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their first failed check and raw payload."""
    invalid_records = validated.filter(col("reject_reason").isNotNull())
    return invalid_records.select(*LOG_POSITION, "reject_reason", "record_value")


def build_live_feed(log: DataFrame, addressed_only: bool = False) -> DataFrame:
    """Return every record that is a JSON object, without cleaning, using its log position as `id`.

    With `addressed_only`, keep only records that a page can match: those whose stream id is a non-empty string.
    """
    records = _parse_json_records(log)
    stream_id, sender, text, timestamp = (records[name] for name in MESSAGE_FIELDS)
    should_include = records.is_object
    if addressed_only:
        should_include &= stream_id.is_string & ~stream_id.is_falsy
    feed = records.select(
        log_position_id().alias("id"),
        stream_id.text().alias("stream_id"),
        sender.text().alias("sender"),
        text.text().alias("message_text"),
        timestamp.number().alias("epoch_sec"),
        "arrived_at",
        *LOG_POSITION,
        should_include.alias("is_wanted"),
    )
    return feed.filter("is_wanted").drop("is_wanted")


def get_latest_messages(
    stored: DataFrame, limit: int = HISTORY_LIMIT, tie_breakers: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the latest `limit` stored messages per stream, numbered oldest first in `history_position`."""
    latest = tail_per_key(
        stored, ["stream_id"], ["sent_at", *tie_breakers], limit, "history_position"
    )
    return latest.withColumnRenamed("sender_sid", "sender")


def get_history(stored: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """Return each stream's history as served to pages: latest messages, oldest first, with times in epoch seconds."""
    epoch_sec = to_epoch_seconds("sent_at").alias("epoch_sec")
    return get_latest_messages(stored, limit).select(
        "stream_id", "history_position", "id", "sender", "message_text", epoch_sec
    )


def build_merged_feed(
    stored: DataFrame,
    log: DataFrame,
    history_limit: int = HISTORY_LIMIT,
    tail_limit: int = LIVE_MESSAGE_LIMIT,
) -> DataFrame:
    """Build each stream's chat panel feed: its history, followed by live messages not already in the history.

    The panel shows the full history until a live message arrives, then only the last `tail_limit` messages.
    """
    imported_id = concat_ws(
        "-", to_exact_epoch_seconds("sent_at").cast("string"), "sender"
    )
    history = get_latest_messages(stored, history_limit).select(
        "stream_id",
        coalesce(log_position_id(), imported_id).alias("message_id"),
        lit("history").alias("origin"),
        col("history_position").alias("place"),
        "sender",
        "message_text",
    )
    history = materialize(history)
    # At most `history_limit` live messages duplicate the history, so only that many extra rows are needed.
    live_messages = logs.deduplicate_records(build_live_feed(log, addressed_only=True))
    new_messages = (
        tail_per_key(
            live_messages,
            ["stream_id"],
            ["arrived_at", *LOG_POSITION],
            history_limit + tail_limit,
            "place",
        )
        .withColumns({"message_id": col("id"), "origin": lit("live")})
        .join(history, ["stream_id", "message_id"], "left_anti")
    )
    stream_window = Window.partitionBy("stream_id")
    is_live = col("origin") == "live"
    recency_rank = row_number().over(
        stream_window.orderBy(is_live.desc(), desc("place"))
    )
    return (
        history.unionByName(new_messages.select(*history.columns))
        .withColumn(
            "is_shown",
            ~bool_or(is_live).over(stream_window) | (recency_rank <= tail_limit),
        )
        .filter("is_shown")
        .select(
            "stream_id",
            row_number()
            .over(stream_window.orderBy(is_live, "place"))
            .alias("feed_position"),
            "message_id",
            "origin",
            sender_display_name("sender").alias("sender"),
            "message_text",
        )
    )


def with_stream_ids(stored: DataFrame) -> DataFrame:
    """Upgrade legacy chat rows to the current schema by adding an empty `stream_id` if the column is missing."""
    return (
        stored
        if "stream_id" in stored.columns
        else stored.withColumn("stream_id", lit(""))
    )


def reconcile(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Find log positions, up to the highest stored offsets, whose rows are lost, unexpected, mismatched or duplicated."""
    payload = struct(*STORED_MESSAGE_COLUMNS)
    consumed_records = validate(
        logs.deduplicate_records(
            logs.filter_up_to_offsets(log, logs.get_max_offsets(stored))
        )
    )
    # All rows at a position match the log record if and only if both their min and max do.
    stored_summary = stored.groupBy(*LOG_POSITION).agg(
        count("*").alias("stored_rows"),
        F.min(payload).alias("smallest"),
        F.max(payload).alias("largest"),
    )
    is_valid = col("reject_reason").isNull()
    stored_rows = col("stored_rows")
    finding = (
        when(stored_rows == 0, when(is_valid, "lost"))
        .when(~is_valid, "unexpected")
        .when((col("smallest") != payload) | (col("largest") != payload), "differs")
        .when(stored_rows > 1, "duplicated")
    )
    return (
        consumed_records.join(stored_summary, list(LOG_POSITION), "left")
        .fillna(0, ["stored_rows"])
        .select(*LOG_POSITION, finding.alias("finding"), stored_rows)
        .filter(col("finding").isNotNull())
    )


def find_frequent_senders(stored: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find senders with at least `min_share` of all messages, without shuffling a count for every sender.

    A frequent-items sketch yields at most `2 / min_share` candidates with no false negatives; only those are counted.
    """
    sketch = stored.freqItems(["sender_sid"], min_share / 2)
    candidates = sketch.first()[0]
    sender = when(col("sender_sid").isin(candidates), col("sender_sid")).alias(
        "sender_sid"
    )
    counts = stored.groupBy(sender).agg(count("*").alias("approx_messages"))
    total_messages = stored.agg(count("*")).scalar()
    return counts.filter(
        col("sender_sid").isNotNull()
        & (col("approx_messages") / total_messages >= min_share)
    )
