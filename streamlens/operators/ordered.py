"""Order-dependent calculations that avoid processing all rows of a skewed key in one task.

`Window.partitionBy("stream_id")` sorts a whole stream in one task, and one stream can be a third of a
table. These operators split each key's rows into slices (ranges of the ordering column, usually time).
Slices are processed in parallel; only a fixed-size summary of each passes through a per-key window,
so that window's size scales with the time span rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from streamlens.functions.clock import floor_time
from streamlens.operators.skew import split_by_skew
from streamlens.session import materialize

# At this width, a few hours of a skewed key can be spread over more than a thousand tasks.
SLICE_WIDTH = timedelta(seconds=10)

_SLICE = "_slice"
_IS_SEED = "_is_seed"


@dataclass(frozen=True)
class Ordering:
    """A row ordering: partitioned by `keys` and sorted ascending by `columns`, nulls first.

    `slice` must be non-decreasing in that order. If it is None, each key is processed without slicing.
    """

    keys: Sequence[str]
    columns: Sequence[str]
    slice: Column | None


def order_by_time(
    keys: Sequence[str], time: str, *tie_breakers: str, width: timedelta = SLICE_WIDTH
) -> Ordering:
    """Order each key's rows by a timestamp column, in slices of `width`."""
    return Ordering(keys, (time, *tie_breakers), floor_time(time, width))


def order_by_offset(*keys: str) -> Ordering:
    """Order each log partition's records by offset, in slices of 65,536 offsets."""
    return Ordering(
        (*keys, "kafka_partition"), ("kafka_offset",), shiftright("kafka_offset", 16)
    )


def apply_in_key_order(
    rows: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, ordering)`, slicing only the skewed keys.

    Most viewers, producers and pages have few rows, and slicing them would only add shuffles. They are
    repartitioned once, after which `transform`'s windows and aggregations by key need no further shuffle.
    """
    return split_by_skew(
        rows,
        ordering.keys,
        calm=lambda df: transform(
            df.repartition(*ordering.keys), replace(ordering, slice=None)
        ),
        busy=lambda df: transform(df, ordering),
    )


@dataclass(frozen=True)
class Scan:
    """A running aggregate of `value` that ignores nulls. Without `aggregate`, it takes the nearest non-null value."""

    value: Column
    aggregate: Callable[[str], Column] | None = None
    backward: bool = False
    inclusive: bool = True

    def summarize(self, column: str, order_cols: Sequence[str]) -> Column:
        """Aggregate `column` over a whole slice. The rows do not need to be sorted."""
        if self.aggregate:
            return self.aggregate(column)
        agg_func = min_by if self.backward else max_by
        return agg_func(column, when(col(column).isNotNull(), struct(*order_cols)))

    def accumulate(self, column: str, window: WindowSpec) -> Column:
        """Return the running aggregate from the start of `window` to each row."""
        agg_expr = (
            self.aggregate(column) if self.aggregate else last(column, ignorenulls=True)
        )
        return agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )

    def direct(self, column: str) -> Column:
        """Return `column` as a sort key in the scan's direction."""
        return desc(column) if self.backward else asc(column)


def total(value: Column, inclusive: bool = True) -> Scan:
    """Return a scan for the running sum of `value`."""
    return Scan(value, F.sum, inclusive=inclusive)


def running_max(value: Column, inclusive: bool = True) -> Scan:
    """Return a scan for the running maximum of `value`."""
    return Scan(value, F.max, inclusive=inclusive)


def reverse_running_min(value: Column, inclusive: bool = True) -> Scan:
    """Return a scan for the minimum of `value` from each row onward."""
    return Scan(value, F.min, backward=True, inclusive=inclusive)


def last_non_null(value: Column, inclusive: bool = True) -> Scan:
    """Return a scan that forward-fills the last non-null `value`."""
    return Scan(value, inclusive=inclusive)


def running(rows: DataFrame, ordering: Ordering, **scans: Scan) -> DataFrame:
    """Add one column per scan, named by its keyword, equivalent to a running aggregate over a per-key window.

    Each slice gets a seed row holding the aggregate of the preceding slices, and is then scanned
    independently. `rows` is read twice, so materialize it first if it is expensive to compute.
    """
    keys, order_cols = ordering.keys, ordering.columns
    with_values = rows.withColumns({name: scan.value for name, scan in scans.items()})

    def apply_scans(
        df: DataFrame, window: WindowSpec, *sort_prefix: Column
    ) -> DataFrame:
        windows = {
            name: window.orderBy(*sort_prefix, *map(scan.direct, order_cols))
            for name, scan in scans.items()
        }
        return df.withColumns(
            {name: scan.accumulate(name, windows[name]) for name, scan in scans.items()}
        )

    if ordering.slice is None:
        return apply_scans(with_values, Window.partitionBy(*keys))

    def aggregate_preceding_slices(name: str, scan: Scan) -> Column:
        return replace(scan, inclusive=False).accumulate(
            name, Window.partitionBy(*keys).orderBy(scan.direct(_SLICE))
        )

    sliced = with_values.withColumn(_SLICE, ordering.slice)
    seeds = (
        sliced.groupBy(_SLICE, *keys)
        .agg(
            *(
                scan.summarize(name, order_cols).alias(name)
                for name, scan in scans.items()
            )
        )
        .withColumns(
            {
                name: aggregate_preceding_slices(name, scan)
                for name, scan in scans.items()
            }
        )
        .withColumn(_IS_SEED, lit(True))
    )
    # Partition by the slice first, so most sort comparisons resolve on a number without comparing the keys.
    with_seeds = sliced.unionByName(seeds, allowMissingColumns=True)
    scanned = apply_scans(with_seeds, Window.partitionBy(_SLICE, *keys), desc(_IS_SEED))
    return scanned.filter(isnull(_IS_SEED)).drop(_SLICE, _IS_SEED)


def as_of_join(
    probes: DataFrame,
    probe_time: str,
    facts: DataFrame,
    fact_time: str,
    *,
    on: Sequence[str],
    facts_first: bool,
    **scans: Scan,
) -> DataFrame:
    """Add to each probe row the scan values over the facts with the same join key, as of the probe's time.

    `facts_first` controls whether a fact with the same timestamp as a probe sorts before or after it.
    Both sides are unioned and sorted, so no probe-fact pairs are generated.
    """
    values = (scan.value.alias(name) for name, scan in scans.items())
    fact_rows = facts.select(
        *on, col(fact_time).alias("_time"), lit(not facts_first).alias("_turn"), *values
    )
    probe_rows = probes.withColumns(
        {"_time": col(probe_time), "_turn": lit(facts_first)}
    )
    scanned = running(
        probe_rows.unionByName(fact_rows, allowMissingColumns=True),
        order_by_time(on, "_time", "_turn"),
        **{
            name: Scan(col(name), scan.aggregate, scan.backward)
            for name, scan in scans.items()
        },
    )
    return scanned.filter(col("_turn") == facts_first).drop("_time", "_turn")


def with_lookback(
    rows: DataFrame,
    ordering: Ordering,
    depth: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window expressions `columns(window)`, which may look back at most `depth` rows.

    The first `depth` rows of each slice are computed in a per-key window over only the first and last `depth`
    rows of every slice. All other rows are computed within their slice. The ordering must be total (no ties).
    """
    key_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.columns)
    if ordering.slice is None:
        return rows.withColumns(dict(columns(key_window)))
    slice_window = Window.partitionBy(_SLICE, *ordering.keys).orderBy(*ordering.columns)
    is_head = row_number().over(slice_window) <= depth
    is_tail = lead(lit(False), depth, True).over(slice_window)
    sliced = rows.withColumn(_SLICE, ordering.slice)
    interior_rows = sliced.withColumns(
        {"_is_head": is_head, **columns(slice_window)}
    ).filter(~col("_is_head"))
    head_rows = (
        sliced.withColumns({"_is_head": is_head, "_is_tail": is_tail})
        .filter(col("_is_head") | col("_is_tail"))
        .withColumns(dict(columns(key_window)))
        .filter("_is_head")
    )
    return interior_rows.unionByName(head_rows.drop("_is_tail")).drop(
        _SLICE, "_is_head"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, with any `extra_aggs`. Rows are reduced map-side before the shuffle."""
    return _pick_row_per_key(rows, keys, min_by, order_cols, extra_aggs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, with any `extra_aggs`. Rows are reduced map-side before the shuffle."""
    return _pick_row_per_key(rows, keys, max_by, order_cols, extra_aggs)


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_cols: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    result = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_cols)).alias("_row"), *extra_aggs
    )
    original_cols = (name if name in keys else f"_row.{name}" for name in rows.columns)
    return result.select(*original_cols, *result.columns[len(keys) + 1 :])


def tail_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    n: int,
    index_col: str,
) -> DataFrame:
    """Return the last `n` rows per key, numbered from 1 in `index_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each task's output to
    `n` rows per key before the shuffle.
    """
    key_window = Window.partitionBy(*keys)
    return (
        rows.withColumn(
            index_col, row_number().over(key_window.orderBy(*map(desc, order_cols)))
        )
        .filter(col(index_col) <= n)
        .withColumn(index_col, row_number().over(key_window.orderBy(desc(index_col))))
    )


def with_global_row_number(
    rows: DataFrame, order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Sort all rows and number them from 1 in `index_col`, without moving them to a single partition."""
    id_cols = {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_rows = materialize(rows.orderBy(*order_cols).withColumns(id_cols))
    # Collects only one row per sort partition, regardless of data size.
    partition_stats = sorted(
        sorted_rows.groupBy("_part").agg(count("*"), F.max("_serial")).collect()
    )
    running_counts = accumulate(row_count for _, row_count, _ in partition_stats)
    offsets = {
        partition: end - max_id
        for (partition, _, max_id), end in zip(partition_stats, running_counts)
    }
    offset = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[col("_part")]
    return sorted_rows.select(*rows.columns, (col("_serial") + offset).alias(index_col))
