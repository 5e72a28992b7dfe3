"""Staging tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamlens.session import scratch_folder, temporary_settings
from streamlens.sources.files import WorkFolder

Stage = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _written(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.option("parquet.block.size", 32 * 1024 * 1024).parquet(
            path, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a persistent table. Unlike a checkpoint, it gives the optimizer accurate size statistics."""
    return _written(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a staging function like `keep` whose tables are deleted when the context exits."""
    path = scratch_folder(spark, purpose)
    folder = WorkFolder(spark, path)
    try:
        yield lambda rows: _written(rows, f"{path}/{uuid.uuid4().hex}")
    finally:
        folder.discard()
