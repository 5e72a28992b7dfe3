"""Idempotent Parquet sinks for streaming jobs: replaying a micro-batch does not create duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from streamlens.operators.ordered import last_per_key
from streamlens.sources import files
from streamlens.sources.tables import read_or_empty

# Batch id for rows imported into a table before its job first ran.
IMPORTED_BATCH_ID = -1

# Batches per compacted range. At one batch every five seconds, the tiers span 37 hours, 75 minutes and 150 seconds.
COMPACTION_TIER_SIZES = (27_000, 900, 30)


@dataclass(frozen=True)
class BatchTable:
    """A single-writer Parquet table with one `batch_id` partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write a micro-batch. Return False without evaluating `df` if the batch was already written."""
        columns = StructType.fromDDL(self.schema).names
        return files.write_once(
            df.select(*columns), self._batch_path(batch_id), self.partition_by
        )

    def batch_ids(self) -> list[int]:
        """Return the stored batch ids in ascending order."""
        names = files.children(self.spark, self.path)
        return sorted(
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )

    def read_batches(self) -> DataFrame:
        """Read all rows, including the `batch_id` column."""
        return read_or_empty(self.spark, self.path, f"{self.schema}, batch_id bigint")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single micro-batch."""
        return read_or_empty(self.spark, self._batch_path(batch_id), self.schema)

    def read(self) -> DataFrame:
        """Read all rows, without the `batch_id` column."""
        return self.read_batches().drop("batch_id")

    def read_latest(self, *key_columns: str) -> DataFrame:
        """Read the latest row for each key, for tables whose batches are updates to an aggregate."""
        return last_per_key(self.read_batches(), key_columns, ["batch_id"]).drop(
            "batch_id"
        )

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass(frozen=True)
class CompactedTable(BatchTable):
    """A `BatchTable` that uses tiered compaction to keep reads cheap as batches accumulate.

    Complete batch ranges are compacted into large files under `_merged`, sorted by `sort_by`, and reads use the
    largest ranges. Nothing is deleted, so concurrent reads are safe; a lifecycle policy may expire superseded files.
    """

    sort_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Compact any complete ranges before this micro-batch, then write it."""
        for tier_size in (size for size in COMPACTION_TIER_SIZES if size <= batch_id):
            while (start := self._merged_runs(tier_size)[1]) + tier_size <= batch_id:
                range_df = self.read_batches().filter(
                    col("batch_id").between(start, start + tier_size - 1)
                )
                sorted_df = range_df.orderBy(
                    *self.partition_by, *self.sort_by, "batch_id"
                )
                files.write_once(
                    sorted_df, self._run_path(start, tier_size), self.partition_by
                )
        rebalanced_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        sort_columns = (*self.partition_by, *self.sort_by)
        return super().write(
            rebalanced_df.sortWithinPartitions(*sort_columns) if sort_columns else df,
            batch_id,
        )

    def read_batches(self) -> DataFrame:
        """Read all rows with their `batch_id` from the compacted ranges and the remaining uncompacted batches."""
        range_paths, end = self._merged_runs()
        if not range_paths:
            return super().read_batches()
        candidate_paths = map(
            self._batch_path,
            (IMPORTED_BATCH_ID, *range(end, end + COMPACTION_TIER_SIZES[-1])),
        )
        batch_paths = [
            path for path in candidate_paths if files.exists(self.spark, path)
        ]
        compacted_df = self._read_folders(f"{self.path}/_merged", range_paths)
        return (
            compacted_df.union(self._read_folders(self.path, batch_paths))
            if batch_paths
            else compacted_df
        )

    def _merged_runs(self, min_tier_size: int = 0) -> tuple[list[str], int]:
        """Return the paths of the largest contiguous compacted ranges from batch 0, and the next batch id."""
        range_paths, end = [], 0
        for tier_size in COMPACTION_TIER_SIZES:
            while tier_size >= min_tier_size and files.exists(
                self.spark, self._run_path(end, tier_size)
            ):
                range_paths.append(self._run_path(end, tier_size))
                end += tier_size
        return range_paths, end

    def _run_path(self, start: int, tier_size: int) -> str:
        return f"{self.path}/_merged/run={start}_to_{start + tier_size - 1}"

    def _read_folders(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, batch_id bigint")
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )


class ChangelogTable:
    """A changelog of results that late data may correct. `change` is 1 for an insert and -1 for a retraction."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.log = CompactedTable(
            spark, path, f"change int, {schema}", partition_by, sort_by
        )
        self._columns = StructType.fromDDL(schema).names

    def revise(
        self, revision_number: int, new_df: DataFrame, old_df: DataFrame | None = None
    ) -> None:
        """Replace `old_df` with `new_df`, once per revision. Unchanged rows are not rewritten."""
        self.log.write(self.changes(new_df, old_df), revision_number)

    def changes(self, new_df: DataFrame, old_df: DataFrame | None = None) -> DataFrame:
        """Return the changelog rows that replace `old_df` with `new_df`."""
        inserts_df = new_df.select(*self._columns, lit(1).alias("change"))
        return (
            inserts_df
            if old_df is None
            else self._netted(inserts_df.union(old_df.select(*self._columns, lit(-1))))
        )

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally applying `filter_fn` to the changelog first."""
        if filter_fn is None and self.log.batch_ids() in ([0], [1]):
            # The first revision has no retractions.
            return self.log.read().select(*self._columns)
        return self._netted(
            filter_fn(self.log.read()) if filter_fn else self.log.read()
        ).drop("change")

    def _netted(self, changes_df: DataFrame) -> DataFrame:
        net_df = changes_df.groupBy(*self._columns).agg(
            F.sum("change").cast("int").alias("change")
        )
        return net_df.filter(col("change") != 0)
