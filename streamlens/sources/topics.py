"""Topics backed by Kafka or Parquet files. Both return records matching `schemas.LOG_SCHEMA`.

Messages to publish have `record_key`, `record_value` and `arrived_at` (the record timestamp). Messages with the
same key go to the same partition, ordered by timestamp and then by the optional `tie_breaker` column.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from streamlens.operators import logs
from streamlens.operators.ordered import order_by_time, running, total
from streamlens.schemas import LOG_SCHEMA
from streamlens.sources import files
from streamlens.sources.batch_table import BatchTable
from streamlens.sources.tables import stream_parquet

# Where a new subscription starts. A DataFrame holds the offsets to resume after, from `logs.get_max_offsets`.
StartingOffsets = Literal["earliest", "latest"] | DataFrame

DEFAULT_PARTITIONS = 6

# The Kafka connector's sentinel for a partition's earliest offset.
_EARLIEST_OFFSET = -2


def _publish_order_columns(messages_df: DataFrame) -> tuple[str, str]:
    return "arrived_at", (
        "tie_breaker" if "tie_breaker" in messages_df.columns else "record_value"
    )


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic: either an export of a Kafka topic or the output of a single publishing job."""

    spark: SparkSession
    path: str
    name: str = ""
    partitions: int = DEFAULT_PARTITIONS

    def replay(self) -> DataFrame:
        """Read all records as a batch."""
        return (
            self.spark.read.schema(LOG_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def subscribe(
        self, start: StartingOffsets = "earliest", job_folder: str | None = None
    ) -> DataFrame:
        """Stream records from `start`.

        'latest' requires `job_folder`, where the offsets resolved on the job's first run are persisted.
        """
        log_df = stream_parquet(self.spark, self.path, LOG_SCHEMA)
        if isinstance(start, DataFrame):
            return logs.filter_after_offsets(log_df, start)
        if start == "earliest":
            return log_df
        if start != "latest" or not job_folder:
            raise ValueError(
                "Start at 'earliest', at given offsets, or at 'latest' with a job folder."
            )
        offsets_path = f"{job_folder}/start_offsets"
        files.write_once(logs.get_max_offsets(self.replay()), offsets_path)
        return logs.filter_after_offsets(log_df, self.spark.read.parquet(offsets_path))

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append a batch of messages exactly once. Batch ids must be increasing.

        Messages are hash-partitioned by key and assigned contiguous offsets. Offsets are computed in time slices, so
        a hot partition is written by many tasks. Messages that already have a unique `kafka_offset` keep it and are
        partitioned by it instead.
        """
        published_ids = self._table.batch_ids()
        if batch_id in published_ids:
            return
        if published_ids and batch_id < published_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {published_ids[-1]}."
            )
        has_offsets = "kafka_offset" in messages_df.columns
        partition = pmod(
            F.hash("kafka_offset" if has_offsets else "record_key"),
            lit(self.partitions),
        )
        records_df = messages_df.withColumns(
            {"kafka_partition": partition, "topic": lit(self.name)}
        )
        if not has_offsets:
            numbered_df = running(
                records_df,
                order_by_time(
                    ["kafka_partition"], *_publish_order_columns(messages_df)
                ),
                place=total(lit(1)),
            )
            base_offset = lit(self._lengths_after(published_ids))[
                col("kafka_partition")
            ]
            records_df = numbered_df.withColumn(
                "kafka_offset", base_offset + col("place") - 1
            )
        self._table.write(records_df, batch_id)

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self.path, LOG_SCHEMA)

    def _lengths_after(self, batch_ids: Sequence[int]) -> list[int]:
        """Return per-partition record counts for these batches, cached in a file so each batch is counted once."""
        cache_path = f"{self.path}/_lengths/{len(batch_ids)}"
        if not files.exists(self.spark, cache_path):
            record_counts = (
                self._lengths_after(batch_ids[:-1])
                if batch_ids
                else [0] * self.partitions
            )
            for batch_id in batch_ids[-1:]:
                for partition, count in (
                    self._table.read_batch(batch_id)
                    .groupBy("kafka_partition")
                    .count()
                    .collect()
                ):
                    record_counts[partition] += count
            files.write_text(self.spark, cache_path, json.dumps(record_counts))
        record_counts = json.loads(files.read_text(self.spark, cache_path))
        if len(record_counts) != self.partitions:
            raise ValueError(
                f"The topic has {len(record_counts)} partitions; another number would move its keys."
            )
        return record_counts


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to that connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> KafkaTopic:
        """Open the topic at `kafka://host:port[,host:port]/name[?option=value&...]`."""
        parts = urlsplit(uri)
        if parts.scheme != "kafka" or not parts.netloc or len(parts.path) < 2:
            raise ValueError("A Kafka address looks like kafka://host:port/topic.")
        return cls(spark, parts.netloc, parts.path[1:], dict(parse_qsl(parts.query)))

    def replay(self) -> DataFrame:
        """Read all retained records as a batch."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.read_options("earliest"))
            .load()
        )

    def subscribe(
        self, start: StartingOffsets = "earliest", job_folder: str | None = None
    ) -> DataFrame:
        """Stream records from `start`. The job's checkpoint stores the offsets that 'latest' resolved to."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Send a batch of messages. Kafka's sink is at-least-once: a replayed batch is sent again.

        Kafka only preserves order per producer, so each key is sent by one task. Unkeyed messages are
        distributed across tasks by value.
        """
        partitioned_df = messages_df.repartition(coalesce("record_key", "record_value"))
        sorted_df = partitioned_df.sortWithinPartitions(
            *_publish_order_columns(messages_df)
        )
        records_df = sorted_df.select(
            col("record_key").alias("key"), col("record_value").alias("value")
        )
        records_df.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return the connector options for reading from `start` without failing on data loss."""
        if isinstance(start, DataFrame):
            # The connector requires an offset for every partition, but the recorded offsets may omit some.
            next_offsets = {
                partition: offset + 1 for partition, offset in start.collect()
            }
            start = json.dumps(
                {
                    self.name: {
                        n: next_offsets.get(n, _EARLIEST_OFFSET)
                        for n in range(self.partition_count())
                    }
                }
            )
        return {
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            **self._connection(),
        }

    def partition_count(self) -> int:
        """Fetch the topic's partition count from the brokers."""
        jvm = self.spark._jvm
        settings = {
            key.removeprefix("kafka."): value
            for key, value in self._connection().items()
            if "kafka." in key
        }
        deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            jvm.org.apache.kafka.clients.consumer.KafkaConsumer(
                settings, deserializer, deserializer
            )
        ) as consumer:
            return consumer.partitionsFor(self.name).size()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FileTopic | KafkaTopic


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match `schemas.LOG_SCHEMA`."""
    return records_df.select(
        col("offset").alias("kafka_offset"),
        col("partition").alias("kafka_partition"),
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("arrived_at"),
    )


def open_topic(
    spark: SparkSession, uri: str, num_partitions: int = DEFAULT_PARTITIONS
) -> Topic:
    """Open the topic at a `kafka://` URI or a Parquet path. `num_partitions` applies only to Parquet topics."""
    if uri.startswith("kafka://"):
        return KafkaTopic.at(spark, uri)
    return FileTopic(spark, uri, partitions=num_partitions)
