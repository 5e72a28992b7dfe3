"""Handle data skew by detecting hot keys, which are too large for one task, and giving them a separate plan.

Both plans always return the same rows. Which keys are classified as hot affects performance only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from streamlens.session import materialize, shuffle_partitions

# Session settings: the row count threshold for a hot key, and the maximum lookup size (as JSON) to broadcast.
HOT_KEY_ROWS_SETTING = "spark.streamlens.busyKeyRows"
BROADCAST_BYTES_SETTING = "spark.streamlens.broadcastBytes"
_DEFAULTS = {HOT_KEY_ROWS_SETTING: 50_000, BROADCAST_BYTES_SETTING: 32 * 1024 * 1024}

_MOST_KEYS_NAMED = 1_000
_SAMPLES_PER_HOT_KEY = 50
# Sampling is skipped if the input is estimated to be smaller than one hot key at this many bytes per row.
_BYTES_PER_STORED_ROW = 16
_SALT = "_salt"

Transform = Callable[[DataFrame], DataFrame]
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of the most frequent hot keys. A small sample is enough to detect keys this frequent."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes < _BYTES_PER_STORED_ROW * _get_int_setting(
        rows, HOT_KEY_ROWS_SETTING
    ):
        return []
    fraction = min(
        1.0, _SAMPLES_PER_HOT_KEY / _get_int_setting(rows, HOT_KEY_ROWS_SETTING)
    )
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = sample_counts.filter(
        col("count") >= fraction * _get_int_setting(rows, HOT_KEY_ROWS_SETTING)
    )
    return [row.key for row in hot_keys.orderBy(desc("count")).take(_MOST_KEYS_NAMED)]


def split_by_skew(
    rows: DataFrame, keys: Sequence[str], *, calm: Transform, busy: Transform
) -> DataFrame:
    """Apply `busy` to hot keys and `calm`, which may process a whole key in one task, to all other keys.

    If the number of hot keys reaches `_MOST_KEYS_NAMED`, `busy` is applied to all keys.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = _find_hot_key_hashes(rows, key_hash)
    if not hot_hashes:
        return calm(rows)
    if len(hot_hashes) == _MOST_KEYS_NAMED:
        return busy(rows)
    is_hot = key_hash.isin(hot_hashes)
    return busy(rows.filter(is_hot)).unionByName(calm(rows.filter(~is_hot)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with one row per join key, tolerating key skew in `rows`.

    The lookup is measured first, and broadcast if it is small. Otherwise only its rows for the
    hot keys are broadcast, and the remaining keys use a shuffle join without significant skew.
    """
    keys, lookup = list(on), materialize(lookup)
    lookup_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if lookup_bytes <= _get_int_setting(rows, BROADCAST_BYTES_SETTING):
        return rows.join(broadcast(lookup), keys, how)
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    hot_hashes = [] if rows.isStreaming else _find_hot_key_hashes(rows, key_hash)
    if not hot_hashes:
        return rows.join(lookup, keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = rows.filter(is_hot).join(broadcast(lookup.filter(is_hot)), keys, how)
    return hot_joined.unionByName(rows.filter(~is_hot).join(lookup, keys, how))


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        _SALT, pmod(xxhash64(*salt_cols), lit(shuffle_partitions(rows.sparkSession)))
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggs: AggregateSpec,
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling the whole group to one task.

    Each aggregate is `(F.sum | F.min | F.max, column)`. Groups are salted by `salt_cols` and pre-aggregated, so
    the final merge reads only one subtotal per salt. Keys must not be null.
    """
    salted = _with_salt(rows, salt_cols)
    window = Window.partitionBy(*keys)
    subtotals = salted.groupBy(*keys, _SALT).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    merged = subtotals.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, [*keys, _SALT]).drop(_SALT)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, replicating that row for each salt that the key has in `rows`."""
    salted = _with_salt(rows, salt_cols)
    replicated_lookup = salted.select(*on, _SALT).distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)
