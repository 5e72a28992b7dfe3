"""Deduplicate redelivered records of any age without storing a state row per record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, shiftright, zeroifnull

from streamlens.operators.skew import join_lookup
from streamlens.schemas import LOG_POSITION
from streamlens.session import cached, run_concurrently
from streamlens.sources.batch_table import BatchTable, CompactedTable
from streamlens.streaming.runner import Schedule, run_batches


class SeenRecords:
    """Tracks the records seen by the job in `folder`, using one bitmask per 64 consecutive offsets.

    The last column of `key` is an integer sequence number, such as an offset; the others identify its partition.
    """

    def __init__(
        self, records: DataFrame, folder: str, key: Sequence[str] = LOG_POSITION
    ):
        *self._scope, self._offset = key
        self._place = [*self._scope, "word"]
        schema = self._masks(records).schema.toNullable().toDDL()
        self._table = CompactedTable(
            records.sparkSession, f"{folder}/seen", schema, sort_by=self._place
        )

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Mark a batch's records as seen."""
        self._table.write(self._masks(records), batch_id)

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return records not seen in an earlier batch. They are only shuffled if very many are duplicates."""
        previous_masks_df = self._table.read_batches().filter(
            col("batch_id") < batch_id
        )
        if not previous_masks_df.inputFiles():
            return records
        # Push down one range predicate per log partition so the scan skips all other bitmasks.
        word_ranges = (
            records.groupBy(*self._scope)
            .agg(F.min(self._word()), F.max(self._word()))
            .dropna()
            .collect()
        )
        predicate_template = (
            "".join(f"{name} = {{}} AND " for name in self._scope)
            + "word >= {} AND word <= {}"
        )
        candidate_masks_df = previous_masks_df.filter(
            " OR ".join(predicate_template.format(*bounds) for bounds in word_ranges)
            or "false"
        )
        merged_masks_df = candidate_masks_df.groupBy(*self._place).agg(
            bit_or("mask").alias("mask")
        )
        joined_df = join_lookup(
            records.withColumn("word", self._word()),
            merged_masks_df,
            self._place,
            "left",
        )
        return joined_df.filter(
            zeroifnull(col("mask").bitwiseAND(self._bit())) == 0
        ).select(*records.columns)

    def _masks(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self._scope, self._word().alias("word")).agg(
            bit_or(self._bit()).alias("mask")
        )

    def _word(self) -> Column:
        return shiftright(self._offset, 6)

    def _bit(self) -> Column:
        return expr(f"shiftleft(1L, CAST({self._offset} & 63 AS INT))")


def run_on_new_records(
    stream: DataFrame,
    folder: str,
    schedule: Schedule,
    process_batch: Callable[[DataFrame, int], object],
    key: Sequence[str] = LOG_POSITION,
) -> None:
    """Like `run_batches`, but skip records seen in earlier batches. `process_batch` must deduplicate within a batch."""
    seen_records = SeenRecords(stream, folder, key)

    def process_new_records(records: DataFrame, batch_id: int) -> None:
        with cached(records):
            unseen_df = seen_records.unseen(records, batch_id)
            run_concurrently(
                records.sparkSession,
                [
                    lambda: process_batch(unseen_df, batch_id),
                    lambda: seen_records.add(records, batch_id),
                ],
            )

    run_batches(stream, folder, schedule, process_new_records)


def convert_new_records(
    log: DataFrame,
    folder: str,
    table_name: str,
    schedule: Schedule,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate by log position, append `transform(records)` to `folder`/`table_name`, and return that table."""
    table = BatchTable(
        log.sparkSession,
        f"{folder}/{table_name}",
        transform(log).schema.toNullable().toDDL(),
    )

    def append_batch(records: DataFrame, batch_id: int) -> None:
        table.write(transform(records.dropDuplicates(list(LOG_POSITION))), batch_id)

    run_on_new_records(log, folder, schedule, append_batch)
    return table.read()
