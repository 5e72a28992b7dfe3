"""Serialization, lenient parsing and validation of stream reports on the metrics topic."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    char_length,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    timestamp_seconds,
    try_add,
    when,
)

from streamlens.functions.clock import (
    MINUTE,
    from_epoch_seconds,
    to_exact_epoch_seconds,
)
from streamlens.functions.json import JsonRecords, to_json_bytes, with_typed_object
from streamlens.functions.text import (
    decode_json_utf8_ignore,
    log_position_id,
    decode_utf8_or_null,
    decode_utf8_replace,
)
from streamlens.operators.ordered import (
    Ordering,
    order_by_offset,
    order_by_time,
    apply_in_key_order,
    last_per_key,
    running,
    total,
)
from streamlens.schemas import (
    LOG_POSITION,
    MAX_STREAM_ID_CHARS,
    REPORT_MEASURE_COLUMNS,
    REPORT_MEASURES,
    REPORT_MESSAGE_SCHEMA,
)

# A stream's first report may have too few samples for jitter.
OPTIONAL_FIELD = "latency_stddev_ms"

# A stream emits at most one report per timestamp; rows with the same key are versions of one report.
REPORT_KEY = ("stream_id", "metrics_timestamp")


def to_messages(
    reports: DataFrame, time: str = "report_time", tie_breaker: str | None = None
) -> DataFrame:
    """Serialize reports as JSON topic records keyed by stream id, preserving null fields."""
    timestamp = to_exact_epoch_seconds(time).alias("timestamp")
    return reports.select(
        col("stream_id").cast("binary").alias("record_key"),
        to_json_bytes("stream_id", timestamp, *REPORT_MEASURES).alias("record_value"),
        col(time).alias("arrived_at"),
        *([col(tie_breaker).alias("tie_breaker")] if tie_breaker else []),
    )


def from_messages(log: DataFrame) -> DataFrame:
    """Deserialize records written by `to_messages`, adding each one's position in the topic and within its stream."""
    schema = f"stream_id string, timestamp decimal(19,6), {REPORT_MEASURE_COLUMNS}"
    numbered = running(
        log, order_by_offset("record_key"), stream_position=total(lit(1))
    )
    return with_typed_object(
        numbered, "report", col("record_value").cast("string"), schema
    ).select(
        col("kafka_partition").alias("log_partition"),
        col("kafka_offset").alias("log_offset"),
        "record_key",
        "report.stream_id",
        "stream_position",
        timestamp_seconds("report.timestamp").alias("metrics_timestamp"),
        *(f"report.{name}" for name in REPORT_MEASURES),
    )


def parse(log: DataFrame) -> DataFrame:
    """Parse every record into typed columns for monitoring. Malformed or mistyped values become null."""
    parsed = with_typed_object(
        log, "report", decode_utf8_replace(col("record_value")), REPORT_MESSAGE_SCHEMA
    )
    return parsed.select(
        col("kafka_partition").alias("log_partition"),
        col("kafka_offset").alias("log_offset"),
        "report.stream_id",
        col("report.timestamp").alias("epoch_sec"),
        *(f"report.{name}" for name in REPORT_MEASURES),
        from_epoch_seconds(col("report.timestamp")).alias("event_timestamp"),
        col("arrived_at").alias("ingestion_time"),
    )


def _with_well_typed_report(log: DataFrame) -> DataFrame:
    """Add `regular`: the parsed report if every field is present and matches the schema (the common case)."""
    typed = with_typed_object(
        log, "regular", decode_utf8_or_null(col("record_value")), REPORT_MESSAGE_SCHEMA
    )
    # Null and non-finite values propagate to the sum, so one check covers all numeric fields.
    numeric_sum = reduce(
        try_add, (f"regular.{name}" for name in ("timestamp", *REPORT_MEASURES))
    )
    is_well_typed = isnotnull("regular.stream_id") & (F.abs(numeric_sum) < math.inf)
    return typed.withColumn("regular", when(is_well_typed, col("regular")))


def _coerce_reports(log: DataFrame) -> DataFrame:
    """Build each record's `report`, with null where coercion fails. Well-typed records are parsed only once."""
    field_names = ("stream_id", "timestamp", *REPORT_MEASURES)
    needs_coercion = isnull("regular")
    json_text = when(needs_coercion, decode_json_utf8_ignore(col("record_value")))
    records = JsonRecords(_with_well_typed_report(log), json_text, field_names)
    parse_error = when(~records.is_json, "bad_json").when(
        ~records.is_object, "not_an_object"
    )
    missing = (
        when(records.is_object & records[name].is_null, name)
        for name in field_names
        if name != OPTIONAL_FIELD
    )
    coerced = struct(
        records["stream_id"].text().alias("stream_id"),
        records["timestamp"].coerced("double").alias("timestamp"),
        *(
            records[name].coerced(sql_type).alias(name)
            for name, sql_type in REPORT_MEASURES.items()
        ),
    )
    return records.select(
        *LOG_POSITION,
        "arrived_at",
        "record_value",
        when(needs_coercion, parse_error).alias("reject_reason"),
        array_compact(array(*missing)).alias("missing_fields"),
        records[OPTIONAL_FIELD].is_null.alias("omits_optional"),
        coalesce("regular", coerced).alias("report"),
    )


def validate(log: DataFrame) -> DataFrame:
    """Validate every record for storage. Split the result with `accepted` and `rejected`.

    Unlike `parse`, this coerces values where possible ("7.5" to a frame rate, `true` to one viewer)
    and rejects the whole record if a required field is missing or any field cannot be coerced.
    """
    coerced = _coerce_reports(log).withColumn(
        "metrics_timestamp", from_epoch_seconds(col("report.timestamp"))
    )
    failures = [
        char_length("report.stream_id") > MAX_STREAM_ID_CHARS,
        isnull("metrics_timestamp"),
        isnull(f"report.{OPTIONAL_FIELD}") & ~col("omits_optional"),
        *(
            isnull(f"report.{name}")
            for name in REPORT_MEASURES
            if name != OPTIONAL_FIELD
        ),
    ]
    field_error = when(size("missing_fields") > 0, "missing_field").when(
        reduce(or_, failures), "bad_value"
    )
    return coerced.withColumn(
        "reject_reason", coalesce("reject_reason", field_error)
    ).drop("omits_optional")


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid reports, with their record's `id`, `log_partition`, `log_offset` and `arrived_at`."""
    return validated.filter(col("reject_reason").isNull()).select(
        log_position_id().alias("id"),
        col("kafka_partition").alias("log_partition"),
        col("kafka_offset").alias("log_offset"),
        "arrived_at",
        "report.stream_id",
        "metrics_timestamp",
        *(f"report.{name}" for name in REPORT_MEASURES),
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with the reason and their original bytes."""
    failed = validated.filter(col("reject_reason").isNotNull())
    return failed.select(
        *LOG_POSITION, "reject_reason", "missing_fields", "record_value"
    )


def apply_in_report_order(
    stored: DataFrame,
    measures: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply `transform` to each stream's reports in time order, after deduplicating them by keeping the largest id."""
    # Reports are seconds apart, so they use wider time buckets than frames.
    ordering = order_by_time(["stream_id"], "metrics_timestamp", width=10 * MINUTE)
    versions = stored.select("id", *REPORT_KEY, *measures)
    return apply_in_key_order(
        versions,
        ordering,
        lambda df, order: transform(last_per_key(df, REPORT_KEY, ["id"]), order),
    )


def get_latest_per_stream(reports: DataFrame) -> DataFrame:
    """Return the latest accepted report for each stream, breaking ties by log position."""
    return last_per_key(
        reports, ["stream_id"], ["metrics_timestamp", "log_partition", "log_offset"]
    )


def merge(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Upsert accepted reports into stored ones, returning one row per report with its `merge_action`.

    Topic records take precedence over stored rows, later records over earlier ones, and larger ids over smaller.
    A replaced report keeps its stored id; an inserted one has a null id.
    """
    incoming = published.drop("id").withColumn("created_at", current_timestamp())
    latest_versions = last_per_key(
        stored.unionByName(incoming, allowMissingColumns=True),
        REPORT_KEY,
        ["arrived_at", "log_partition", "log_offset", "id"],
        F.max("id").alias("stored_id"),
        bool_or(col("arrived_at").isNull()).alias("was_stored"),
    )
    action = when(col("arrived_at").isNull(), "kept").when(
        col("was_stored"), "replaced"
    )
    return latest_versions.select(
        col("stored_id").alias("id"),
        *REPORT_KEY,
        *REPORT_MEASURES,
        "created_at",
        action.otherwise("inserted").alias("merge_action"),
    )
