"""Tests for batch job output, idempotency and recovery from partial runs."""

import logging
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from streamlens.jobs import chat_store
from streamlens.plans import metrics, sql
from streamlens.sources import files
from streamlens.sources.tables import read_table
from tests.support import assert_rows_equal, rows_of, run_sql


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stream_metrics")


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_report_fails_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException):
        metrics.metrics_batch_report(spark, str(tmp_path))


def test_work_folder_is_deleted_only_by_its_owner(spark, tmp_path):
    owner, non_owner = (
        files.WorkFolder(spark, str(tmp_path / "work")) for _ in range(2)
    )
    non_owner.discard()
    assert (tmp_path / "work").exists()
    owner.discard()
    assert not (tmp_path / "work").exists()


def test_chat_merge_is_idempotent_after_partial_run(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    read_table(spark, awkward_dir, "chat_messages").write.parquet(table_path)
    chat_log = read_table(spark, awkward_dir, "chat_log")
    for batch in (chat_log.filter("kafka_offset % 2 = 0"), chat_log, chat_log):
        merged = chat_store.catch_up(batch, table_path, quarantine_path)
    expected = run_sql(
        awkward_dir, sql.load_statement("chat_catch_up_merge")
    ).drop_columns("added")
    assert_rows_equal(
        merged.withColumnRenamed("id", "stored_id").select(expected.column_names),
        expected,
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        run_sql(awkward_dir, sql.load_statement("chat_rejects")),
    )


def test_chat_migration_is_idempotent(spark, awkward_dir, tmp_path):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("chat_messages_old", "chat_messages")
    ]
    migrated = chat_store.migrate_chat_tables(str(tmp_path / "first"), *tables)
    expected = rows_of(migrated)
    assert_rows_equal(
        chat_store.migrate_chat_tables(str(tmp_path / "first"), *tables), expected
    )
    assert_rows_equal(
        chat_store.migrate_chat_tables(str(tmp_path / "second"), migrated), expected
    )


def test_read_history_matches_stream_id_exactly(spark, awkward_dir, tmp_path):
    store_path = str(tmp_path / "store")
    chat_store.write_history_store(
        read_table(spark, awkward_dir, "chat_messages"), store_path
    )
    for stream_id in ("Main_Stage", "a b/c=%d", " ", "007"):
        history = chat_store.read_history(spark, store_path, stream_id, limit=3)
        assert rows_of(history, "stream_id", "history_position") == [
            (stream_id, n) for n in (1, 2, 3)
        ]
    assert chat_store.read_history(spark, store_path, "7").isEmpty()
    with pytest.raises(ValueError):
        chat_store.read_history(spark, store_path, "")
