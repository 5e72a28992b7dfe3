"""Upserts into a partitioned Parquet table that overwrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from streamlens.session import temporary_settings
from streamlens.sources import files
from streamlens.sources.tables import read_or_empty

# A task copying staged files writes to few partitions, so it can skip the sort. Past this limit, Spark sorts the rest.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def rebalance_by_partition(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows so that a small partition is written as one file and a large one is split across several."""
    return df.hint("rebalance", partition_column)


def replace_partitions(
    df: DataFrame, path: str, partition_column: str, *sort_by: str
) -> None:
    """Overwrite the partitions present in `df`. Callers should apply `rebalance_by_partition` first."""
    _require_partitioned(df.sparkSession, path, partition_column)
    sorted_df = df.sortWithinPartitions(partition_column, *sort_by) if sort_by else df
    sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", [partition_column]
    )


def _require_partitioned(spark: SparkSession, path: str, partition_column: str) -> None:
    if files.has_glob_match(spark, f"{path}/*.parquet"):
        raise ValueError(
            f"{path} is not partitioned by {partition_column}; new partitions would hide its rows."
        )


@dataclass(frozen=True)
class UpsertTable:
    """A plain, single-writer Parquet table partitioned by a low-cardinality column such as a date."""

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        return read_or_empty(self.spark, self.path, self.schema)

    def upsert(
        self,
        change_id: str,
        affected_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in `affected_df` with `merge_fn(existing rows)`, once per `change_id`.

        Partition overwrites are not atomic, so the new data is staged first. If a run is interrupted,
        the next one completes the staged change before reading anything.
        """
        self.recover()
        change_name = f"change-{quote(change_id, safe='')}"
        if files.exists(self.spark, self._receipt(change_name)):
            return
        partition_values = affected_df.agg(collect_set(self.partition)).first()[0]
        staging_folder = files.WorkFolder(
            self.spark, f"{self.path}/_staged/{change_name}"
        )
        existing_df = self.read().filter(col(self.partition).isin(partition_values))
        merged_df = rebalance_by_partition(
            merge_fn(existing_df).select(*existing_df.columns), self.partition
        )
        files.write_once(merged_df, self._staged_rows(change_name), [self.partition])
        self._publish(change_name)
        staging_folder.discard()

    def recover(self) -> None:
        """Complete any change that an interrupted run staged but did not fully publish."""
        for name in files.children(self.spark, f"{self.path}/_staged"):
            if files.exists(self.spark, self._staged_rows(name)) and not files.exists(
                self.spark, self._receipt(name)
            ):
                self._publish(name)

    def _publish(self, change_name: str) -> None:
        """Move new partitions from staging into the table, and overwrite existing ones with their staged data."""
        _require_partitioned(self.spark, self.path, self.partition)
        files.move_missing(
            self.spark, self._staged_rows(change_name), self.path, f"{self.partition}="
        )
        staged_df = self.spark.read.schema(self.schema).parquet(
            self._staged_rows(change_name)
        )
        with temporary_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            replace_partitions(staged_df, self.path, self.partition)
        files.write_text(self.spark, self._receipt(change_name))

    def _staged_rows(self, change_name: str) -> str:
        return f"{self.path}/_staged/{change_name}/rows"

    def _receipt(self, change_name: str) -> str:
        return f"{self.path}/_applied/{change_name}"
