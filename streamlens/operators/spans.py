"""Aggregations over a stream's time spans, such as sessions and broadcasts, without a range join."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from streamlens.functions.clock import floor_time
from streamlens.operators.ordered import SLICE_WIDTH, Scan, as_of_join, total
from streamlens.session import materialize

# Sentinel that is later than any real timestamp but leaves enough headroom to avoid overflow.
_FOREVER_MICROS = 2**62


def fill_open_end(end_col: str) -> Column:
    """Return the span's end time, replacing null with a far-future sentinel."""
    return coalesce(end_col, timestamp_micros(lit(_FOREVER_MICROS)))


def _preaggregate_facts(
    facts: DataFrame,
    time: str,
    bounds: DataFrame,
    facts_first: bool,
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Pre-aggregate facts by stream and time slice, starting a new group at each `_bound`.

    This is the only pass over the facts. It outputs roughly one row per bound plus one per slice.
    """
    value_cols = (scan.value.alias(name) for name, scan in scans.items())
    fact_values = facts.select("stream_id", col(time).alias("_time"), *value_cols)
    timeline = fact_values.unionByName(
        bounds.select("stream_id", col("_bound").alias("_time"), "_bound"), True
    )
    is_fact = isnull("_bound")
    window = Window.partitionBy("_slice_start", "stream_id").orderBy(
        "_time", is_fact != facts_first
    )
    return (
        timeline.withColumn("_slice_start", floor_time("_time", SLICE_WIDTH))
        .withColumn(
            "_bounds_passed",
            count("_bound").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(is_fact)
        .groupBy("_slice_start", "stream_id", "_bounds_passed")
        .agg(
            F.min("_time").alias("_time"),
            *(s.summarize(name, ["_time"]).alias(name) for name, s in scans.items()),
        )
    )


def with_scans_at_bounds(
    spans: DataFrame,
    bound_cols: tuple[str, str],
    facts: DataFrame,
    fact_time_col: str,
    *,
    facts_first: bool,
    **scans: Scan,
) -> DataFrame:
    """Add `at_start` and `at_end` structs with the running aggregates of the stream's facts at each bound.

    Spans are (start, end] if `facts_first` is true and [start, end) otherwise. The rows of
    `spans` must be distinct. The cost does not depend on how many spans overlap.
    """
    start, end = bound_cols
    stacked_bounds = stack(
        lit(2), start, lit(False), fill_open_end(end), lit(True)
    ).alias("_bound", "_is_end")
    probes = spans.select("*", stacked_bounds)
    partials = materialize(
        _preaggregate_facts(facts, fact_time_col, probes, facts_first, scans)
    )
    merge_scans = {name: replace(scan, value=col(name)) for name, scan in scans.items()}
    joined = as_of_join(
        probes,
        "_bound",
        partials,
        "_time",
        on=["stream_id"],
        facts_first=facts_first,
        **merge_scans,
    )

    def get_bound_values(is_end: bool) -> Column:
        at_bound = col("_is_end") == is_end
        return struct(*(F.max(when(at_bound, col(name))).alias(name) for name in scans))

    return joined.groupBy(*spans.columns).agg(
        get_bound_values(False).alias("at_start"),
        get_bound_values(True).alias("at_end"),
    )


def delta_over_span(scan_name: str) -> Column:
    """Return the change over the span in a running total from `with_scans_at_bounds`."""
    return zeroifnull(f"at_end.{scan_name}") - zeroifnull(f"at_start.{scan_name}")


def _dyadic_boundaries(time: str, upward: bool) -> Column:
    """Round epoch microseconds up or down to a multiple of each power of two and return the distinct values."""

    def round_to_multiple(exponent: Column) -> Column:
        micros = unix_micros(time)
        step = F.pow(2, exponent).cast("bigint")
        return micros + pmod(-micros, step) if upward else micros - pmod(micros, step)

    return array_distinct(transform(sequence(lit(0), lit(60)), round_to_multiple))


def count_enclosed(
    spans: DataFrame,
    bound_cols: tuple[str, str],
    inner: DataFrame,
    inner_bound_cols: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the number of `inner` spans of the same stream that lie within each span's [start, end).

    An outer span starts at or before an inner span if and only if they share a pivot, and they share at most
    one. As in a Fenwick tree, this turns the start condition into a join key; an as-of count handles the end
    condition. Each row is exploded into a few dozen copies, but no pairwise join is needed.
    """
    (start, end), (inner_start, inner_end) = bound_cols, inner_bound_cols
    probes = spans.withColumn("_end", fill_open_end(end)).withColumn(
        "_pivot", explode(_dyadic_boundaries(start, upward=True))
    )
    pivot_counts = as_of_join(
        probes.filter(col("_pivot") <= unix_micros("_end")),
        "_end",
        inner.withColumn(
            "_pivot", explode(_dyadic_boundaries(inner_start, upward=False))
        ),
        inner_end,
        on=["_pivot", "stream_id"],
        facts_first=False,
        _count=total(lit(1)),
    )
    return pivot_counts.groupBy(*spans.columns).agg(
        zeroifnull(F.sum("_count")).alias(output_col)
    )
