"""Tests for streaming jobs across micro-batches: late data, early output, side outputs and live mode."""

import json
import logging
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from streamlens.operators import reports as report_operators
from streamlens.schemas import TABLES
from streamlens.sources import batch_table
from streamlens.sources.tables import stream_table, table_path
from streamlens.sources.topics import FileTopic
from streamlens.streaming import (
    audience,
    chat,
    monitoring,
    revisions,
    subscription,
    video,
)
from streamlens.streaming.runner import Mode, Schedule
from tests.support import (
    append_table_file,
    assert_rows_equal,
    at,
    encode_frame_chunk,
    make_chat_message,
    make_kafka_record,
    make_report,
    rows_of,
    create_df,
)

CATCH_UP = Schedule(Mode.CATCH_UP)
MONTH_SECONDS = 30 * 86_400


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def send(spark, tmp_path):
    """Provide a function that appends rows to a table and returns the table as a streaming DataFrame."""

    def append_rows(table_name, *rows):
        append_table_file(tmp_path, table_name, rows)
        return stream_table(spark, str(tmp_path), table_name)

    return append_rows


def make_frame_arrival(offset, stream_id, seconds):
    return offset, 0, stream_id, None, at(seconds), 100, 1024


def test_monitor_prints_updated_windows_and_drops_late_data(send, folder, capsys):
    long_id = "s" * 240
    for event_times in ([100], [200], [201], [100, 175]):
        capsys.readouterr()
        log_df = send(
            "metrics_log",
            *(
                make_kafka_record(ts, make_report(ts, stream_id=long_id))
                for ts in event_times
            ),
        )
        windows_df = monitoring.monitor_health(log_df, folder, CATCH_UP)
    assert capsys.readouterr().out.count(long_id) == 1
    reports_per_window = {80: 1, 90: 1, 100: 1, 170: 1, 180: 2, 190: 2, 200: 2}
    expected = [(at(start), 100 * count) for start, count in reports_per_window.items()]
    assert_rows_equal(windows_df.select("window_start", "frames_in_window"), expected)


def test_stall_alert_is_emitted_once_before_stream_resumes(spark, send, folder):
    def collect_alerts(*frames):
        return rows_of(
            video.alert_stalls(send("frame_arrivals", *frames), folder, CATCH_UP),
            "stream_id",
            "alert_at",
        )

    assert (
        collect_alerts(make_frame_arrival(1, "a", 0), make_frame_arrival(2, None, 5))
        == []
    )
    assert collect_alerts(make_frame_arrival(3, None, 16)) == [("a", at(5))]
    assert collect_alerts(
        make_frame_arrival(4, "a", 0), make_frame_arrival(5, "a", 17)
    ) == [("a", at(5))]
    assert spark.read.parquet(f"{folder}/alerts").count() == 1
    assert collect_alerts(make_frame_arrival(6, "a", 4)) == [("a", at(9))]


def test_late_frame_revises_only_affected_report(spark, send, folder):
    viewers_df = send("viewer_events")
    frames_df = send(
        "frame_arrivals", make_frame_arrival(1, "a", 1), make_frame_arrival(2, "a", 16)
    )
    early_df = video.track_interval_reports(frames_df, viewers_df, folder, CATCH_UP)
    assert rows_of(early_df, "report_time") == [(at(5),)]
    final_df = video.track_interval_reports(
        send("frame_arrivals", make_frame_arrival(3, "a", 2)), viewers_df, folder
    )
    assert_rows_equal(
        final_df.select("report_time", "frame_count"), [(at(5), 2), (at(20), 1)]
    )
    changelog_df = spark.read.parquet(f"{folder}/reports").select(
        "change", "report_time", "frame_count"
    )
    assert_rows_equal(
        changelog_df, [(1, at(5), 1), (-1, at(5), 1), (1, at(5), 2), (1, at(20), 1)]
    )


@pytest.mark.parametrize(
    ("owner", "method"),
    [(batch_table.ChangelogTable, "revise"), (FileTopic, "publish")],
)
def test_retry_after_partial_failure_publishes_no_duplicates(
    spark, send, folder, monkeypatch, owner, method
):
    def raise_connection_error(*args):
        raise ConnectionError("made-up outage")

    def run_job(*seconds):
        log_df = send(
            "video_log",
            *(
                make_kafka_record(
                    n, encode_frame_chunk({"frame": b"x", "stream_id": "a"}), n
                )
                for n in seconds
            ),
        )
        video.publish_reports(log_df, send("viewer_events"), topic, folder)

    topic = FileTopic(spark, f"{folder}/topic")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, method, raise_connection_error)
        run_job(1, 16)
    run_job(41)
    published_df = report_operators.from_messages(topic.replay()).select(
        "metrics_timestamp", "frame_count"
    )
    assert_rows_equal(published_df, [(at(5), 1), (at(20), 1), (at(45), 1)])


def test_newer_viewer_events_do_not_make_rate_limited_backlog_late(
    spark, send, folder, tmp_path
):
    for offset in (1, 2):
        send("frame_arrivals", make_frame_arrival(offset, "a", offset))
    reader = spark.readStream.schema(TABLES["frame_arrivals"]).option(
        "maxFilesPerTrigger", 1
    )
    frames_df = reader.parquet(table_path(str(tmp_path), "frame_arrivals"))
    reports_df = video.track_interval_reports(
        frames_df, send("viewer_events", (1, "x", "join", "a", at(900))), folder
    )
    assert rows_of(reports_df, "report_time", "frame_count") == [(at(5), 2)]


def test_idle_stream_retains_interval_start_and_latency_samples(send, folder):
    viewers_df = send("viewer_events")
    for frames in (
        [("a", 1), ("b", MONTH_SECONDS)],
        [("b", MONTH_SECONDS + 1)],
        [("a", MONTH_SECONDS + 1)],
    ):
        arrivals_df = send(
            "frame_arrivals",
            *(make_frame_arrival(n, *frame) for n, frame in enumerate(frames)),
        )
        reports_df = video.track_interval_reports(
            arrivals_df, viewers_df, folder
        ).filter("stream_id = 'a'")
    assert_rows_equal(
        reports_df.select("interval_sec", "latency_stddev_ms"),
        [(4.0, None), (float(MONTH_SECONDS), 0.0)],
    )


def test_browser_clock_skew_does_not_evict_chat_lists_of_other_pages(
    spark, send, folder
):
    for batch in ([(1, 0), (2, MONTH_SECONDS)], [(3, 1)], [(3, 2)]):
        chat_receipts = (
            (
                page_id + second,
                page_id,
                "a",
                at(second),
                "new_chat_message",
                {"stream_id": "a", "message_id": str(second)},
            )
            for page_id, second in batch
        )
        chat_lists_df = chat.track_chat_lists(
            send("page_receipts", *chat_receipts), folder, CATCH_UP
        )
    assert_rows_equal(
        chat_lists_df.select("page_id", "message_id"),
        [(1, "0"), (2, str(MONTH_SECONDS)), (3, "1"), (3, "2")],
    )
    assert spark.read.parquet(f"{folder}/lists").filter("page_id = 1").count() == 1


def test_late_disconnect_revises_counts_when_key_filter_limit_is_exceeded(
    send, folder, monkeypatch
):
    monkeypatch.setattr(revisions, "_MOST_KEYS_NAMED", 0)
    events = [
        (1, "x", "join", "a"),
        (3, "y", "join", "a"),
        (4, "x", "disconnect", None),
        (2, "x", "disconnect", None),
    ]
    for batch in (events[:3], events[3:]):
        counts_df = audience.track_viewer_counts(
            send("viewer_events", *((*event, at(event[0])) for event in batch)), folder
        )
    assert_rows_equal(counts_df.select("seq", "viewer_count"), [(1, 1), (2, 0), (3, 1)])


def test_publishes_keyed_reports_with_all_fields_and_quarantines_corrupt_chunks(
    spark, send, folder
):
    topic = FileTopic(spark, f"{folder}/topic")
    log_df = send(
        "video_log",
        make_kafka_record(1, encode_frame_chunk({"frame": b"x", "stream_id": "a"}), 1),
        make_kafka_record(2, b"made-up junk", 2),
    )
    video.publish_reports(log_df, send("viewer_events"), topic, folder)
    [(key, value)] = rows_of(topic.replay(), "record_key", "record_value")
    report = json.loads(value)
    assert (key, report.keys()) == (b"a", make_report().keys())
    assert (report["timestamp"], report["latency_stddev_ms"]) == (
        at(5).timestamp(),
        None,
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine")
    assert rows_of(quarantined_df, "reject_reason", "record_value") == [
        ("bad_zlib", b"made-up junk")
    ]


def test_duplicate_message_is_not_redelivered_to_page(spark, send, folder):
    for receipt_id, seconds in enumerate([0, 365 * 86_400]):
        receipt = (
            receipt_id,
            1,
            "a",
            at(seconds),
            "new_chat_message",
            {"stream_id": "a", "message_id": "m"},
        )
        chat.deliver_deduplicated(send("page_receipts", receipt), folder, CATCH_UP)
    assert rows_of(spark.read.parquet(f"{folder}/delivered"), "receipt_id") == [(0,)]


def test_latest_starting_offsets_persist_across_restarts(spark, send, folder, tmp_path):
    topic = FileTopic(spark, table_path(str(tmp_path), "chat_log"))
    send("chat_log", make_kafka_record(5, "old"))
    assert subscription.consume_topic(topic, folder, "latest", CATCH_UP).isEmpty()
    send(
        "chat_log",
        make_kafka_record(9, "after a gap"),
        make_kafka_record(0, "new partition", partition=1),
    )
    consumed_df = subscription.consume_topic(topic, folder, "latest", CATCH_UP)
    assert_rows_equal(
        consumed_df.select("kafka_partition", "kafka_offset"), [(0, 9), (1, 0)]
    )
    assert_rows_equal(
        subscription.get_consumed_offsets(spark, folder), [(0, 9), (1, 0)]
    )


def test_live_job_processes_new_files_until_stopped(spark, send, folder):
    log_df = send("chat_log", make_kafka_record(1, make_chat_message()))
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            chat.broadcast_messages,
            log_df,
            folder,
            Schedule(Mode.LIVE, timedelta(seconds=0.2)),
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.05)
        for query in spark.streams.active:
            query.processAllAvailable()
            send("chat_log", make_kafka_record(2, make_chat_message()))
            time.sleep(0.5)
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(job.result().select("id"), [("0-1",), ("0-2",)])
