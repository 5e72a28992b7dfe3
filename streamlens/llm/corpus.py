"""Helpers for reading corpus tables and normalizing documents for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, min_by, struct

from streamlens.operators.skew import salted_join
from streamlens.sources.staging import keep
from streamlens.sources.tables import table_path

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and UTF-8 encoded `text`, dropping rows with a null id."""
    valid_docs = documents.filter(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized table of fixed-width rows, broadcasting it if its count is small and salting otherwise."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, salt_cols, how)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose id is null or in `rejected`. No text is shuffled if the rejected ids can be broadcast."""
    ids = _broadcast_ids_if_small(rejected)
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "anti").filter(
        col("doc_id").isNotNull()
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts first. Only rows with duplicate ids are shuffled."""
    duplicate_ids = _broadcast_ids_if_small(
        documents.groupBy("doc_id").count().filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicates = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "semi"
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(min_by(struct("*"), null_to_empty("text")).alias("row"))
        .select("row.*")
    )
    return exclude_documents(documents, duplicate_ids).union(deduplicated)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`."""
    return (
        unique_column_name(rows, f"{name}_")
        if name.lower() in map(str.lower, rows.columns)
        else name
    )


def _broadcast_ids_if_small(rows: DataFrame) -> DataFrame:
    ids = keep(rows.select("doc_id"))
    return broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
