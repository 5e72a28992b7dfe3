"""Reconstruct the frame rate that a viewer page displays.

The page's meter emits a reading on the first frame at least one second after its timer started, then
restarts the timer. Each reading therefore depends on the previous one. To replay a page of any length in parallel
and in linear time, its events are partitioned into time slices:

1. Build a transition table per slice. Only a few receipts, the slice's `crossings`, can be the first to restart
   the timer. Compute the meter's exit state for each of them.
2. Compose the slice tables into one table per block of slices (the `stretch` column), and collect the block tables
   per page. A top-down pass then gives the entry state of each block, and then of each slice.
3. Replay each slice from its entry state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from streamlens.functions.clock import SECOND, to_micros
from streamlens.functions.numbers import floor_div, rounded_ratio
from streamlens.operators.pages import is_connect, is_displayed_frame
from streamlens.session import materialize

_READING_INTERVAL_US = to_micros(SECOND)
_METER_STATE_TYPE = "struct<since bigint, frames int>"
_SLICES_PER_BLOCK = 128


def _make_meter_state(since: Column, frames: Column | int) -> Column:
    return struct(since, lit(frames)).cast(_METER_STATE_TYPE)


def _should_restart(meter: Column, tick: Column) -> Column:
    return tick["is_reset"] | (tick["instant"] - meter["since"] >= _READING_INTERVAL_US)


def _advance_meter(meter: Column, tick: Column) -> Column:
    incremented_state = _make_meter_state(meter["since"], meter["frames"] + 1)
    return when(
        _should_restart(meter, tick), _make_meter_state(tick["instant"], 0)
    ).otherwise(incremented_state)


def _apply_transition(meter: Column, part: Column) -> Column:
    """Return the exit state of the slice or block `part`, given the entry state `meter`."""
    first_restart = get(
        F.filter(part["crossings"], lambda tick: _should_restart(meter, tick)), 0
    )
    return coalesce(
        first_restart["exit"],
        _make_meter_state(meter["since"], meter["frames"] + part["size"]),
    )


def _build_slices(events: DataFrame, width: timedelta) -> DataFrame:
    """Collect sorted `ticks` per page and slice. A tick's `hop` is the index of the first tick at least a second later."""
    slice_window = Window.partitionBy("page_id", "start").orderBy("instant")
    lookahead_window = slice_window.rangeBetween(
        Window.unboundedPreceding, _READING_INTERVAL_US - 1
    )
    sliced = events.withColumn(
        "start", col("instant") - pmod("instant", lit(to_micros(width)))
    )
    ticks = sort_array(
        collect_list(struct("instant", "receipt_id", "is_reset", "hop"))
    ).alias("ticks")
    return (
        sliced.withColumn("hop", count("*").over(lookahead_window))
        .groupBy("page_id", "start")
        .agg(ticks)
    )


def _build_slice_transitions(slices: DataFrame, width: timedelta) -> DataFrame:
    """Build each slice's transition table: its `size` and its `crossings`, each with the resulting `exit` state."""
    ticks, size = col("ticks"), F.size("ticks")

    def get_next_restart(index: Column, _: Column) -> Column:
        next_index = get(ticks, index)["hop"].cast("int")
        return when(next_index < size, next_index).otherwise(index)

    def get_exit_state(last_restart: Column) -> Column:
        return _make_meter_state(
            get(ticks, last_restart)["instant"], size - 1 - last_restart
        )

    def build_crossing(tick: Column, index: Column) -> Column:
        previous_us = get(ticks, index - 1)["instant"]
        is_reachable = (previous_us < col("start") + _READING_INTERVAL_US) & (
            tick["is_reset"] | (previous_us < tick["instant"])
        )
        steps = array_repeat(lit(0), least(size, lit(width // SECOND)))
        start_index = greatest(index, "last_reset")
        return when(
            (index == 0) | is_reachable,
            tick.withField(
                "exit", aggregate(steps, start_index, get_next_restart, get_exit_state)
            ),
        )

    last_reset = array_max(
        transform(ticks, lambda tick, index: when(tick["is_reset"], index))
    )
    # Without the explode, Spark would recompute `last_reset` for every crossing.
    return slices.withColumn("last_reset", explode(array(last_reset))).select(
        "page_id",
        "start",
        size.alias("size"),
        array_compact(transform(ticks, build_crossing)).alias("crossings"),
    )


def _collect_transition_tables(tables: DataFrame, *group_cols: Column) -> DataFrame:
    """Collect tables into sorted `parts` per page and `group_cols`, with their earliest `start` and total `size`."""
    parts = sort_array(collect_list(struct("start", "size", "crossings"))).alias(
        "parts"
    )
    return tables.groupBy("page_id", *group_cols).agg(
        parts, F.min("start").alias("start"), F.sum("size").alias("size")
    )


def _compose_block_transitions() -> Column:
    """Return the crossings of the `parts` that can hold the block's first restart, each with the block's exit state."""
    parts = col("parts")

    def compose_crossings(part: Column, index: Column) -> Column:
        def with_block_exit(tick: Column) -> Column:
            return tick.withField(
                "exit",
                aggregate(
                    F.slice(parts, index + 2, F.size(parts)),
                    tick["exit"],
                    _apply_transition,
                ),
            )

        is_reachable = (index == 0) | (
            get(parts, index - 1)["start"] < col("start") + _READING_INTERVAL_US
        )
        return when(is_reachable, transform(part["crossings"], with_block_exit))

    return flatten(array_compact(transform(parts, compose_crossings)))


def _propagate_entry_states(parents: DataFrame) -> DataFrame:
    """Derive the `entry` state of each element of `parts` from that of its parent page or block."""

    def append_next_state(states: Column, part: Column) -> Column:
        return array_append(states, _apply_transition(element_at(states, -1), part))

    states = F.slice(
        aggregate("parts", array("entry"), append_next_state), 1, F.size("parts")
    )
    return parents.select(
        "page_id",
        inline(arrays_zip(col("parts.start").alias("start"), states.alias("entry"))),
    )


def _replay_ticks() -> Column:
    """Replay a slice's `ticks` from its `entry` state and return the readings, at most one per second."""

    def apply_tick(acc: Column, tick: Column) -> Column:
        meter, readings = acc["meter"], acc["readings"]
        reading = struct(
            tick["receipt_id"].alias("receipt_id"),
            tick["instant"].alias("instant"),
            (meter["frames"] + 1).alias("frame_count"),
            (tick["instant"] - meter["since"]).alias("elapsed_us"),
        )
        emits_reading = ~tick["is_reset"] & _should_restart(meter, tick)
        updated_readings = when(
            emits_reading, array_append(readings, reading)
        ).otherwise(readings)
        return struct(
            _advance_meter(meter, tick).alias("meter"),
            updated_readings.alias("readings"),
        )

    empty_readings = array().cast(
        "array<struct<receipt_id bigint, instant bigint, frame_count int, elapsed_us bigint>>"
    )
    return aggregate(
        "ticks",
        struct(col("entry").alias("meter"), empty_readings.alias("readings")),
        apply_tick,
    )["readings"]


def compute_fps_readings(
    receipts: DataFrame, slice_width: timedelta = 30 * SECOND
) -> DataFrame:
    """Return one row per reading of each page's FPS meter, with the frame that triggered it."""
    # The timer starts on a page's first receipt of any kind and resets on every connect.
    first_receipts = receipts.groupBy("page_id").agg(
        F.min("received_at").alias("received_at")
    )
    meter_events = (
        receipts.filter(is_displayed_frame() | is_connect())
        .select("page_id", "received_at", "receipt_id", is_connect().alias("is_reset"))
        .unionByName(
            first_receipts.withColumn("is_reset", lit(True)), allowMissingColumns=True
        )
        .select(
            "page_id",
            unix_micros("received_at").alias("instant"),
            "receipt_id",
            "is_reset",
        )
    )
    # Filtering for displayed frames reads the image data, so materialize to scan it only once.
    slices = materialize(_build_slices(meter_events, slice_width))
    join_keys = ["page_id", "start"]
    block_index = floor_div(
        col("start"), _SLICES_PER_BLOCK * to_micros(slice_width)
    ).alias("stretch")
    blocks = _collect_transition_tables(
        _build_slice_transitions(slices, slice_width), block_index
    )
    pages = _collect_transition_tables(
        blocks.withColumn("crossings", _compose_block_transitions())
    )

    blocks_with_entry = blocks.join(
        _propagate_entry_states(
            pages.withColumn("entry", lit(None).cast(_METER_STATE_TYPE))
        ),
        join_keys,
    )
    readings = slices.join(
        _propagate_entry_states(blocks_with_entry), join_keys
    ).select("page_id", inline(_replay_ticks()))
    return readings.select(
        "receipt_id",
        "page_id",
        timestamp_micros("instant").alias("received_at"),
        "frame_count",
        (col("elapsed_us") / 1e6).alias("elapsed_sec"),
        rounded_ratio(col("frame_count") * 1e6, col("elapsed_us"), 1).alias("fps"),
    )
