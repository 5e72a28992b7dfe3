"""A basic consumer that copies a topic's new records and tracks consumed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import logs
from streamlens.schemas import LOG_SCHEMA
from streamlens.sources.batch_table import BatchTable
from streamlens.sources.topics import StartingOffsets, Topic
from streamlens.streaming.redeliveries import run_on_new_records
from streamlens.streaming.runner import Schedule


def _open_progress_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(
        spark, f"{folder}/progress", "kafka_partition int, recorded_offset bigint"
    )


def consume_topic(
    topic: Topic,
    folder: str,
    starting_offsets: StartingOffsets = "earliest",
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Copy deduplicated raw records from `starting_offsets` onward to `folder`/records and return them."""
    records_table = BatchTable(topic.spark, f"{folder}/records", LOG_SCHEMA)

    def copy_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.write(logs.deduplicate_records(batch_df), batch_id)
        max_offsets_df = logs.get_max_offsets(records_table.read_batch(batch_id))
        _open_progress_table(topic.spark, folder).write(max_offsets_df, batch_id)

    run_on_new_records(
        topic.subscribe(starting_offsets, folder), folder, schedule, copy_batch
    )
    return records_table.read()


def get_consumed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-partition offsets reached by the consumer in `folder`. Another consumer can resume from them."""
    progress_df = _open_progress_table(spark, folder).read()
    return logs.get_max_offsets(
        progress_df.withColumnRenamed("recorded_offset", "kafka_offset")
    )
