"""Readers for directory trees of captured image files, laid out as `<root>/.../<stream id>/<name>`."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# With the default `maxFileAge`, a stream skips files more than a week older than the newest one it has seen.
_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_frame_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root` with the `frame_files` schema. Spark skips empty files."""
    return _load(spark.read, root)


def stream_frame_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream existing and new files under `root` with the `frame_files` schema."""
    return _load(spark.readStream, root)


def _load(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_OPTIONS)
        .load(root)
    )
    return files_df.toDF("file_path", "modified_at", "file_bytes", "file_content")
