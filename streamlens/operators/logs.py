"""Operators on raw topic records, independent of the payload format."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length

from streamlens.functions.text import decode_utf8_or_null
from streamlens.operators.ordered import order_by_offset, running_max, running, total
from streamlens.operators.skew import join_lookup
from streamlens.schemas import LOG_POSITION


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset. Rows that share both are redeliveries of the same record."""
    return records.dropDuplicates(list(LOG_POSITION))


def replay_as_text(log: DataFrame) -> DataFrame:
    """Deduplicate records, number them within each partition, and decode their values as UTF-8 (null if invalid)."""
    value = col("record_value")
    return running(
        deduplicate_records(log), order_by_offset(), replay_index=total(lit(1))
    ).select(
        *LOG_POSITION,
        "replay_index",
        "arrived_at",
        decode_utf8_or_null(value).alias("value_text"),
        octet_length(value).alias("value_bytes"),
    )


def get_max_offsets(records: DataFrame) -> DataFrame:
    """Return the maximum offset per log partition, as `kafka_partition, recorded_offset`."""
    with_position = records.dropna(subset=list(LOG_POSITION))
    return with_position.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("recorded_offset")
    )


def filter_after_offsets(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records after their partition's recorded offset. Partitions without one are kept in full.

    The offsets, one per topic partition, become a predicate that is pushed down to the scan to skip older files.
    """
    filters = (
        f"(kafka_partition <> {partition} OR kafka_offset > {offset})"
        for partition, offset in offsets.collect()
    )
    return log.filter(" AND ".join(filters) or "true")


def filter_up_to_offsets(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the records at or below their partition's recorded offset. Partitions without one are dropped."""
    is_in_range = col("kafka_offset") <= col("recorded_offset")
    return (
        join_lookup(log, offsets, ["kafka_partition"])
        .filter(is_in_range)
        .select(*log.columns)
    )


def audit_offsets(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing and duplicate offsets per partition of each named log. Record values are not read."""
    named_logs = (
        log.select(lit(name).alias("log_name"), *LOG_POSITION)
        for name, log in logs.items()
    )
    offsets = (
        reduce(DataFrame.unionByName, named_logs)
        .groupBy("log_name", *LOG_POSITION)
        .count()
    )
    with_previous = running(
        offsets,
        order_by_offset("log_name"),
        previous=running_max(col("kafka_offset"), inclusive=False),
    )
    gap = coalesce(col("kafka_offset") - col("previous") - 1, lit(0))
    return with_previous.groupBy("log_name", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        count("*").alias("record_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        F.sum(gap).alias("missing_offsets"),
        count_if(gap > 0).alias("gap_count"),
        F.max(gap).alias("longest_gap"),
    )
