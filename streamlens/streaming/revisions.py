"""Incremental recomputation for order-dependent streaming jobs that accept arbitrarily late events.

Spark's checkpoint tracks the input, and each micro-batch is appended to a table. The job then reruns its batch operator
on the keys with new rows, starting from the earliest of those rows, and writes the diff against its previous result.
Keyed state would instead send all rows of a hot key to one task, and could not retract rows it has already emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from streamlens.operators.skew import join_lookup
from streamlens.sources.batch_table import BatchTable
from streamlens.streaming.runner import Mode, Schedule, run_batches

_MOST_KEYS_NAMED = 1_000


@dataclass(frozen=True)
class Revision:
    """One update of a job's result. Revision 2n covers batches up to n, and 2n + 1 also marks the end of input."""

    number: int
    previous: int

    @classmethod
    def of_batch(cls, batch_id: int) -> Revision:
        """Return the revision that adds only this batch."""
        return cls(2 * batch_id, 2 * batch_id - 2)

    @property
    def is_first(self) -> bool:
        """Whether there is no previous result."""
        return self.previous < 0

    @property
    def input_ended(self) -> bool:
        """Whether the input is complete, so all pending results should be emitted."""
        return self.number % 2 == 1

    def new_rows(self, table: BatchTable) -> DataFrame:
        """Return the rows added since the previous revision, up to this one."""
        is_new = col("batch_id").between(self.previous // 2 + 1, self.number // 2)
        return table.read_batches().filter(is_new).drop("batch_id")

    def earlier_rows(self, table: BatchTable) -> DataFrame:
        """Return the rows already covered by the previous revision."""
        return (
            table.read_batches()
            .filter(col("batch_id") <= self.previous // 2)
            .drop("batch_id")
        )


def run_revisions(
    stream: DataFrame,
    folder: str,
    schedule: Schedule,
    *,
    inputs: BatchTable,
    results: BatchTable,
    revise: Callable[[Revision], None],
    record: Callable[[DataFrame, int], object] | None = None,
) -> None:
    """Append each micro-batch to `inputs`, using `record` if given, and call `revise` to update `results`.

    Live mode revises after every batch. Other modes revise once, after reading all input, so a multi-batch backlog
    needs no corrections. Writing `results` under the revision's number must be the last step of `revise`.
    """
    previous_number = max(results.batch_ids(), default=-1)

    def revise_up_to(last_batch_id: int, input_ended: bool) -> None:
        nonlocal previous_number
        if (revision_number := 2 * last_batch_id + input_ended) > previous_number:
            revise(Revision(revision_number, previous_number))
            previous_number = revision_number

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        (record or inputs.write)(rows, batch_id)
        if schedule.mode is Mode.LIVE:
            revise_up_to(batch_id, input_ended=False)

    run_batches(stream, folder, schedule, process_batch)
    if schedule.mode is not Mode.LIVE:
        revise_up_to(
            max(inputs.batch_ids(), default=-1),
            input_ended=schedule.mode is Mode.BACKLOG,
        )


def _is_in(key: str, values: Sequence[str] | Sequence[int]) -> Column:
    """Build the equivalent of `Column.isin` as one SQL expression, avoiding several JVM calls per value."""
    # Hex-encode strings so that no character of a key is interpreted as SQL.
    literals = (
        (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in values
    )
    return expr(f"`{key}` IN ({', '.join(literals)})") if values else lit(False)


class AffectedKeys:
    """The distinct non-null keys in `rows`, each with its earliest `time` as `since`.

    Small key sets are pushed down as an IN filter, so Parquet can skip other keys in a table sorted by key.
    """

    def __init__(self, rows: DataFrame, key: str, time: str):
        self._key = key
        self._earliest = (
            rows.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(time).alias("since"))
        )
        self._named = self._earliest.limit(_MOST_KEYS_NAMED + 1).toArrow()
        self._are_few = self._named.num_rows <= _MOST_KEYS_NAMED
        if self._are_few:
            self._earliest = broadcast(
                rows.sparkSession.createDataFrame(self._named, self._earliest.schema)
            )
            self._is_named = _is_in(key, self._named[key].to_pylist())

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` for the affected keys, each with its key's `since`."""
        if not self._are_few:
            return join_lookup(table, self._earliest, [self._key])
        return table.filter(self._is_named).join(self._earliest, self._key)

    def rows_since(self, table: DataFrame, time: str) -> DataFrame:
        """Return the affected keys' rows whose `time` is at or after `since`. Older files are skipped."""
        if self._are_few:
            earliest_micros = pc.min(self._named["since"].cast("int64")).as_py()
        else:
            earliest_micros = self._earliest.agg(unix_micros(F.min("since"))).first()[0]
        recent_df = table.filter(
            col(time) >= timestamp_micros(lit(earliest_micros or 0))
        )
        return self.rows_of(recent_df).filter(col(time) >= col("since")).drop("since")
