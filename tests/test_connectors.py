"""Tests for the JDBC connector (using an embedded database) and the Kafka connector (without a broker)."""

import json
from datetime import datetime, timezone

import pytest
from streamlens.plans import sql
from streamlens.sources import database
from streamlens.sources.tables import read_table
from streamlens.sources.topics import FileTopic, KafkaTopic, from_kafka, open_topic
from tests.support import assert_rows_equal, at, rows_of, create_df

SCHEMA = "id bigint, stream_id string, time timestamp, fps double, viewers int"
ROWS = [
    (-(2**62), "", None, None, None),
    (
        0,
        "Trailing ",
        datetime(2025, 10, 26, 0, 30, 0, 1, timezone.utc),
        0.1 + 0.2,
        -(2**31),
    ),
    (1, "trailing", datetime(2025, 10, 26, 1, 30, 0, 1, timezone.utc), 5e-324, 0),
    (2**62, "\N{CLAPPER BOARD}" * 300, at(0), 1.7e308, 7),
]


@pytest.fixture
def embedded(spark, tmp_path):
    return database.get_embedded_table(
        spark, str(tmp_path / "database"), "measurements"
    )


def test_append_missing_preserves_values_and_skips_existing_ids(spark, embedded):
    embedded.append_missing(create_df(spark, SCHEMA, ROWS[1:3]))
    embedded.append_missing(create_df(spark, SCHEMA, ROWS))
    assert sorted(rows_of(embedded.scan(SCHEMA))) == ROWS


def test_append_missing_retries_when_some_rows_are_already_committed(
    spark, embedded, caplog
):
    embedded.append_missing(create_df(spark, SCHEMA, ROWS[:1]))
    embedded.append_missing(create_df(spark, SCHEMA, ROWS), probably_new=True)
    assert "starting over" in caplog.text
    assert sorted(rows_of(embedded.scan(SCHEMA))) == ROWS


def test_configured_table_reads_session_conf_and_hides_password(spark):
    session = spark.newSession()
    assert database.get_configured_table(session, "reports") is None
    # The URL and password are dummy values.
    for key, value in {
        "url": "jdbc:mysql://db.invalid/video",
        "user": "etl",
        "password": "made-up",
    }.items():
        session.conf.set(database.SETTINGS_PREFIX + key, value)
    table = database.get_configured_table(session, "reports")
    assert (table.url, table.name) == ("jdbc:mysql://db.invalid/video", "reports")
    assert table.properties == {"user": "etl", "password": "made-up"}
    assert "made-up" not in repr(table)


def test_parses_topic_addresses(spark):
    assert open_topic(spark, "/data/chat") == FileTopic(spark, "/data/chat")
    assert open_topic(
        spark, "kafka://a:9092,b:9092/chat?maxOffsetsPerTrigger=500"
    ).read_options("latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "chat",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError):
        KafkaTopic.at(spark, "kafka://a:9092")


def test_from_kafka_maps_records_to_log_schema(spark):
    connector_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    log_df = from_kafka(
        create_df(spark, connector_schema, [(b"k", b"v", "chat", 2, 2**40, at(1))])
    )
    expected_df = create_df(spark, "chat_log", [(2**40, 2, "chat", b"k", b"v", at(1))])
    assert log_df.dtypes == expected_df.dtypes
    assert_rows_equal(log_df, expected_df)


def test_file_topic_publish_is_idempotent_and_assigns_unique_offsets(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    messages_df = create_df(
        spark,
        "record_key binary, record_value binary, arrived_at timestamp",
        [(None, b"v", at(0))] * 9,
    )
    for batch_id in (0, 1, 1):
        topic.publish(messages_df.repartition(3), batch_id)
    positions = rows_of(topic.replay(), "kafka_partition", "kafka_offset")
    assert len(positions) == len(set(positions)) == 18


def test_kafka_reader_resumes_after_recorded_offsets(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "partition_count", lambda topic: 3)
    options = KafkaTopic(spark, "a:9092", "chat").read_options(
        spark.sql("SELECT 1, 41L")
    )
    assert json.loads(options["startingOffsets"]) == {
        "chat": {"0": -2, "1": 42, "2": -2}
    }


def test_file_topic_rejects_older_batch_id_and_changed_partition_count(spark, tmp_path):
    messages_df = create_df(
        spark,
        "record_key binary, record_value binary, arrived_at timestamp",
        [(b"k", b"v", at(0))],
    )
    FileTopic(spark, str(tmp_path)).publish(messages_df, 5)
    for partitions, batch_id in [(6, 4), (3, 6)]:
        with pytest.raises(ValueError):
            FileTopic(spark, str(tmp_path), partitions=partitions).publish(
                messages_df, batch_id
            )


def test_scan_partitions_table_with_string_ids_evenly(spark, embedded):
    source_df = create_df(
        spark, "id string, n int", [(f"it's-{n}", n) for n in range(80)]
    )
    embedded.append_missing(source_df)
    scanned_df = embedded.scan("id string, n int")
    assert_rows_equal(scanned_df, source_df)
    assert_rows_equal(
        scanned_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        [(n, 10) for n in range(8)],
    )


def test_append_missing_respects_existing_timestamp_column_type(spark, embedded):
    source_df = create_df(
        spark, "id bigint, time timestamp", [(row[0], row[2]) for row in ROWS[1:]]
    )
    embedded.create_if_absent({"id": "BIGINT PRIMARY KEY", "time": "TIMESTAMP"})
    embedded.append_missing(source_df)
    assert_rows_equal(embedded.scan("id bigint, time timestamp"), source_df)
