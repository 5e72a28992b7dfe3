"""Streaming query execution: scheduling, checkpointing and state store settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.clock import format_interval
from streamlens.session import is_single_process, temporary_settings
from streamlens.sources import files
from streamlens.sources.batch_table import BatchTable

# Defaults for settings the session leaves unset. State is stored on disk, and no job emits rows just because a
# watermark advanced, so state eviction can wait for the next batch with data.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per file,
# and Hadoop already writes its own checksums.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
# A micro-batch is small relative to its parsing and file-open cost, so AQE should not coalesce it into one task.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


class Mode(Enum):
    """How long a job runs, and whether more input can follow."""

    BACKLOG = "backlog"  # The input is complete: process it, emit everything, and stop.
    CATCH_UP = "catch-up"  # Process the available input and stop; a later run resumes from the checkpoint.
    LIVE = "live"  # Keep running until the query is stopped.


@dataclass(frozen=True)
class Schedule:
    """Micro-batch scheduling options for a job.

    `trigger` is the interval between live micro-batches. `lateness` is how long a periodic report waits for late data
    before it is emitted. It does not affect final results: a frame that arrives later still corrects its report.
    """

    mode: Mode = Mode.BACKLOG
    trigger: timedelta = timedelta(seconds=5)
    lateness: timedelta = timedelta(seconds=10)


def checkpoint_path(folder: str) -> str:
    """Return a job's checkpoint location. Keep or delete the checkpoint and the job's output together."""
    return f"{folder}/checkpoint"


def _default_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    defaults = {
        **_STATE_SETTINGS,
        **(_LOCAL_DISK_SETTINGS if files.is_local(spark, folder) else {}),
    }
    if is_single_process(spark):
        # State partitions are not coalesced, and the default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def run_batches(
    stream: DataFrame,
    folder: str,
    schedule: Schedule,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch(batch_df, batch_id)` for every micro-batch, blocking until the query terminates.

    A batch is committed only after `process_batch` returns. After a failure the last batch is replayed
    with the same ID, so `process_batch` must be idempotent.
    """
    spark = stream.sparkSession
    is_live = schedule.mode is Mode.LIVE
    trigger = (
        {"processingTime": format_interval(schedule.trigger)}
        if is_live
        else {"availableNow": True}
    )

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful queries, but the work in foreachBatch needs it.
        with temporary_settings(
            batch_df.sparkSession,
            {
                _AQE_ENABLED_SETTING: spark.conf.get(_AQE_ENABLED_SETTING),
                **_SMALL_PARTITION_SETTINGS,
            },
        ):
            process_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch_with_aqe)
    )
    with temporary_settings(spark, _default_settings(spark, folder)):
        query = writer.start(checkpointLocation=checkpoint_path(folder))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_updates(
    aggregated_df: DataFrame,
    folder: str,
    table_name: str,
    schedule: Schedule,
    on_batch_written: Callable[[DataFrame], None] | None = None,
) -> BatchTable:
    """Write each micro-batch's updated rows to `folder`/`table_name` and return the table when the query terminates.

    `on_batch_written` is called with each batch's rows after they are stored.
    """
    table = BatchTable(
        aggregated_df.sparkSession,
        f"{folder}/{table_name}",
        aggregated_df.schema.toDDL(),
    )

    def write_batch(updated_df: DataFrame, batch_id: int) -> None:
        if not table.write(updated_df, batch_id):
            # Stateful operators commit their state only if the batch is evaluated.
            updated_df.write.format("noop").mode("append").save()
        if on_batch_written:
            on_batch_written(table.read_batch(batch_id))

    run_batches(aggregated_df, folder, schedule, write_batch, "update")
    return table
