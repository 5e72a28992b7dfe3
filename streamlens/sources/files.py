"""Hadoop FileSystem helpers. Like Spark's own checkpoints, they rely on atomic renames."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on a locally mounted file system."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def local_path(spark: SparkSession, path: str) -> str:
    """Convert a local path or `file:` URI to an OS path."""
    return _resolve_hadoop_path(spark, path)[1].toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Fetch the paths as a single string, since thousands of individual Py4J calls take seconds.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = _make_temp_path(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))
    _commit_temp_path(spark, temp_path, path)


def write_once(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> bool:
    """Atomically create a Parquet directory. Return False if it already exists."""
    if exists(df.sparkSession, folder):
        return False
    temp_path = _make_temp_path(folder)
    df.write.partitionBy(*partition_by).parquet(temp_path)
    _commit_temp_path(df.sparkSession, temp_path, folder)
    return True


def move_missing(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move entries whose names start with `prefix` from `source` to `target`, skipping any that already exist."""
    for name in sorted(set(children(spark, source)) - set(children(spark, target))):
        if name.startswith(prefix):
            _commit_temp_path(spark, f"{source}/{name}", f"{target}/{name}")


def _make_temp_path(path: str) -> str:
    """Return a unique hidden sibling of `path` that Spark's readers ignore."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.{uuid.uuid4().hex}"


def _commit_temp_path(spark: SparkSession, temp_path: str, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not rename {temp_path} to {path}.")


class WorkFolder:
    """A directory for a job's intermediate files, deleted only by the run that created it."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        self._is_own = not self._file_system.exists(
            self._location
        ) and self._file_system.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the directory if this instance created it."""
        if self._is_own:
            self._file_system.delete(self._location, True)
