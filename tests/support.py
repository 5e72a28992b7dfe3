"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
import pickle
import uuid
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens.operators import skew
from streamlens.schemas import TABLES

MIDNIGHT = datetime(2025, 6, 15, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after a fixed UTC midnight."""
    return MIDNIGHT + timedelta(seconds=seconds)


def create_skew_test_session(spark: SparkSession) -> SparkSession:
    """Create a session where even small tables have hot keys and lookup broadcasting is disabled."""
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_ROWS_SETTING, 40)
    session.conf.set(skew.BROADCAST_BYTES_SETTING, 0)
    return session


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys become null). `schema` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Atomically append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(create_arrow_table(table_name, rows), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table as multiple files so that it is read by multiple tasks."""
    for table_name, rows in tables.items():
        for part in range(3):
            append_table_file(data_dir, table_name, rows[part::3])
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples of Python values, preserving row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row.values()))
        for row in table.select(columns or table.column_names).to_pylist()
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            and abs(left - right) < 1e-7
        )
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles use a tolerance as summation order can vary."""
    actual_rows, expected_rows = (
        sorted(
            (
                (tuple(map(_normalize_value, row)) for row in rows)
                if isinstance(rows, list)
                else rows_of(rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"\n   got {str(actual_row)[:600]}\nwanted {str(expected_row)[:600]}"
    assert len(actual_rows) == len(expected_rows)


def make_kafka_record(
    offset: int,
    value: bytes | str | dict | None,
    arrival_seconds: float = 0,
    partition: int = 0,
) -> dict:
    """Build a Kafka log row, serializing a dict value as JSON."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "kafka_partition": partition,
        "kafka_offset": offset,
        "topic": "made-up",
        "record_value": value.encode() if isinstance(value, str) else value,
        "arrived_at": at(arrival_seconds),
    }


def make_report(seconds: float = 0, **overrides) -> dict:
    """Build a valid metrics report message."""
    return {
        "stream_id": "a",
        "timestamp": at(seconds).timestamp(),
        "interval_sec": 5.0,
        "frame_count": 100,
        "processing_fps": 20.0,
        "average_latency_ms": 40.0,
        "average_processing_time_ms": 1.5,
        "average_frame_kbytes": 64.0,
        "viewer_count": 3,
        "latency_stddev_ms": 2.5,
        "kafka_last_offset": 9,
        "kafka_partition": 1,
        **overrides,
    }


def make_chat_message(seconds: float = 0, **overrides) -> dict:
    """Build a valid synthetic chat message."""
    return {
        "stream_id": "a",
        "sender": "User_abc",
        "text": "hi",
        "timestamp": at(seconds).timestamp(),
        **overrides,
    }


def omit_fields(fields: dict, *names: str) -> dict:
    return {name: value for name, value in fields.items() if name not in names}


def encode_frame_chunk(*items) -> bytes:
    """Pickle and compress items into a record value for the frame topic."""
    return zlib.compress(pickle.dumps(list(items)))
