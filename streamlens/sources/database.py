"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import StructField, StructType

from streamlens.functions.clock import parse_utc_timestamp, format_utc_timestamp
from streamlens.session import is_single_process
from streamlens.sources import files

logger = logging.getLogger(__name__)

# Prefix of the session's database settings: `url`, `table` and any connection properties such as `user`.
SETTINGS_PREFIX = "spark.streamlens.database."

# JDBC converts timestamps through the local time zone, where the repeated hour at the end of DST is ambiguous. New
# tables therefore store epoch microseconds, and datetime columns in existing tables are exchanged as UTC strings.
_COLUMN_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp": "BIGINT",
}
_TEXT_KEY_TYPE = "VARCHAR(64)"
_TEXT_TYPES = {
    "derby": "CLOB",
    "mysql": "MEDIUMTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
}

_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with primary key `id`, accessed through at most `connections` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def kind(self) -> str:
        """The database dialect, taken from the JDBC URL."""
        return self.url.split(":")[1]

    def append_missing(self, df: DataFrame, probably_new: bool = False) -> None:
        """Insert rows whose id is not already in the table, creating the table if needed.

        If an executor is lost just after committing, the retried task fails with a primary key violation. The load
        is then retried with the ids that are still missing. `probably_new` relies on the same retry to skip
        the scan of existing ids on the first attempt.
        """
        self.create_if_absent(self.column_types(df.schema))
        datetime_columns = self._date_time_columns()
        timestamp_columns = (name for name, dtype in df.dtypes if dtype == "timestamp")
        conversions = {
            name: (
                format_utc_timestamp(name)
                if name in datetime_columns
                else unix_micros(name)
            )
            for name in timestamp_columns
        }
        encoded_df = df.withColumns(conversions)
        for attempt in range(1, _LOAD_ATTEMPTS + 1):
            skip_id_check = probably_new and attempt == 1
            missing_df = (
                encoded_df
                if skip_id_check
                else encoded_df.join(self._scan().select("id"), "id", "left_anti")
            )
            writer = (
                missing_df.repartition(self.connections, "id")
                .sortWithinPartitions("id")
                .write
            )
            try:
                writer.jdbc(self.url, self.name, "append", dict(self.properties))
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _LOAD_ATTEMPTS:
                    raise
                logger.warning(
                    "Loading %s failed; starting over with the rows still missing.",
                    self.name,
                )

    def scan(self, schema: str, tz_aware_columns: Sequence[str] = ()) -> DataFrame:
        """Read all rows as `schema`. Datetimes are treated as UTC, except `tz_aware_columns`, which have a zone."""
        fields = StructType.fromDDL(schema)
        datetime_columns = self._date_time_columns()
        string_columns = [
            name
            for name in fields.names
            if name in datetime_columns and name not in tz_aware_columns
        ]

        def decode_column(column: StructField) -> Column:
            if column.name in string_columns:
                return parse_utc_timestamp(column.name)
            is_epoch_micros = (
                column.dataType.typeName() == "timestamp"
                and column.name not in datetime_columns
            )
            return (
                timestamp_micros(column.name)
                if is_epoch_micros
                else col(column.name).cast(column.dataType)
            )

        return self._scan(string_columns).select(
            *(decode_column(column).alias(column.name) for column in fields)
        )

    def exists(self) -> bool:
        """Return whether the table exists."""
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {self.name} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
        return True

    def create_if_absent(self, columns: Mapping[str, str]) -> None:
        """Create the table, if it does not exist, from a mapping of column names to SQL definitions."""
        if not self.exists():
            definitions = ", ".join(
                f'"{name}" {definition}' for name, definition in columns.items()
            )
            self.execute(f"CREATE TABLE {self.name} ({definitions})")

    def column_types(self, schema: StructType) -> dict[str, str]:
        """Map a Spark schema to SQL column definitions for a new table."""
        spark_types = {column.name: column.dataType.simpleString() for column in schema}
        sql_types = {
            name: _COLUMN_TYPES[dtype]
            for name, dtype in spark_types.items()
            if dtype != "string"
        }
        sql_types["id"] = f"{sql_types.get('id', _TEXT_KEY_TYPE)} NOT NULL PRIMARY KEY"
        return {
            name: sql_types.get(name, _TEXT_TYPES.get(self.kind, "TEXT"))
            for name in spark_types
        }

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction. Column names must be double-quoted."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(
                        _convert_identifier_quotes(connection, statement)
                    )
                connection.commit()
            finally:
                connection.rollback()

    def largest_id(self) -> int | str | None:
        """Return the maximum id, or None if the table is empty."""
        return self._value(f'SELECT MAX("id") FROM {self.name}')

    def _scan(self, string_columns: Sequence[str] = ()) -> DataFrame:
        """Read the raw table, partitioned by id range."""
        reader = self._reader().options(
            fetchsize=10_000,
            customSchema=", ".join(f"`{n}` string" for n in string_columns),
        )
        min_id = self._value(f'SELECT MIN("id") FROM {self.name}')
        max_id = self.largest_id()
        if isinstance(min_id, str):
            return reader.jdbc(self.url, self.name, predicates=self._text_id_ranges())
        if min_id is not None:
            reader.options(
                partitionColumn="id",
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=self.connections,
            )
        return reader.load()

    def _text_id_ranges(self) -> list[str]:
        """Build predicates for equal-sized partitions, looking up the boundary ids in the primary key index."""
        row_count = self._value(f"SELECT COUNT(*) FROM {self.name}")
        offset_clause = (
            "LIMIT 1 OFFSET {}"
            if self.kind == "mysql"
            else "OFFSET {} ROWS FETCH FIRST 1 ROW ONLY"
        )
        offsets = sorted(
            {row_count * i // self.connections for i in range(1, self.connections)}
        )
        bounds = [
            self._value(
                f'SELECT "id" FROM {self.name} ORDER BY "id" {offset_clause.format(offset)}'
            )
            for offset in offsets
        ]
        with closing(self._connect()) as connection:
            id_column = _convert_identifier_quotes(connection, '"id"')
        predicates = [
            "1 = 0",
            *(f"{id_column} < '" + bound.replace("'", "''") + "'" for bound in bounds),
            "1 = 1",
        ]
        return [
            f"{upper} AND NOT ({lower})"
            for lower, upper in zip(predicates, predicates[1:])
        ]

    def _date_time_columns(self) -> set[str]:
        return {
            name.lower()
            for name, dtype in self._reader().load().dtypes
            if dtype.startswith("timestamp")
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=self.name, **self.properties
        )

    def _value(self, query: str) -> int | str | None:
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(
                _convert_identifier_quotes(connection, query)
            )
            result.next()
            return result.getObject(1)

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)


def _convert_identifier_quotes(connection: JavaObject, statement: str) -> str:
    return statement.replace('"', connection.getMetaData().getIdentifierQuoteString())


def get_configured_table(
    spark: SparkSession, default_name: str
) -> DatabaseTable | None:
    """Return the table configured in the session, with its credentials, or None if no database URL is set."""
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    return DatabaseTable(
        spark, settings.pop("url"), settings.pop("table", default_name), settings
    )


def get_embedded_table(spark: SparkSession, folder: str, name: str) -> DatabaseTable:
    """Return a table in an embedded Derby database, for experimenting in a local session."""
    if not (is_single_process(spark) and files.is_local(spark, folder)):
        raise RuntimeError(
            f"An embedded database needs a local session and disk; set {SETTINGS_PREFIX}url."
        )
    db_path = files.local_path(spark, folder)
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{db_path}.log")
    return DatabaseTable(spark, f"jdbc:derby:{db_path};create=true", name)


def get_configured_or_embedded_table(
    spark: SparkSession, folder: str, name: str
) -> DatabaseTable:
    """Return the table `name` in the configured database, falling back to an embedded database in `folder`."""
    table = get_configured_table(spark, name)
    return (
        replace(table, name=name) if table else get_embedded_table(spark, folder, name)
    )
