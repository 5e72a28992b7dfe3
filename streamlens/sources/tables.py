"""Batch reads, streaming reads and appends for the service's Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from streamlens.schemas import LOG_POSITION, TABLES
from streamlens.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `schemas.TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and new files of a table defined in `schemas.TABLES`."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a topic's table with at least one partition per core, since decoding costs far more than reading."""
    log_df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        log_df.repartition(parallelism, *LOG_POSITION)
        if log_df.rdd.getNumPartitions() < parallelism
        else log_df
    )


def stream_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table like `read_log`. Only single files are repartitioned, since a directory may grow to any size."""
    log_df = stream_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    is_single_file = files.is_file(spark, table_path(data_dir, name))
    needs_repartition = (
        is_single_file
        and read_table(spark, data_dir, name).rdd.getNumPartitions() < parallelism
    )
    return (
        log_df.repartition(parallelism, *LOG_POSITION) if needs_repartition else log_df
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file stream source rejects a plain file path but accepts a glob that matches only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with its columns in `schema` order, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def append_missing(df: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Append rows whose key is not already in the Parquet table, creating the table if needed.

    This is idempotent: a rerun does not duplicate keys, even after a partial failure.
    """
    if files.has_glob_match(df.sparkSession, f"{path}/*=*"):
        raise ValueError(
            f"{path} is partitioned, so readers would not see rows appended beside its partitions."
        )
    existing_keys_df = read_or_empty(
        df.sparkSession, path, df.select(*key_columns).schema.toDDL()
    )
    missing_df = df.join(existing_keys_df.distinct(), list(key_columns), "left_anti")
    missing_df.select(*df.columns).write.mode("append").parquet(path)
