"""Small hand-computed test cases, one per error-prone rule. All chat data is synthetic."""

from streamlens.operators import (
    arrivals,
    broadcasts,
    chat,
    chat_activity,
    health,
    intervals,
    pages,
    presence,
    reports,
    rollups,
)
from tests.support import (
    assert_rows_equal,
    at,
    make_chat_message,
    make_kafka_record,
    make_report,
    rows_of,
    create_df,
)


def create_frame_arrivals_df(spark, *frames):
    """Create frame arrivals for one stream from (arrival second, latency in milliseconds) tuples."""
    rows = [
        (n, 0, "a", at(second - latency_ms / 1000), at(second), 500, 2048)
        for n, (second, latency_ms) in enumerate(frames)
    ]
    return create_df(spark, "frame_arrivals", rows)


def create_viewer_events_df(spark, *events):
    """Create viewer events from (second, sid, stream_id) tuples: a join, or a disconnect if stream_id is None."""
    rows = [
        (n, sid, "join" if stream_id else "disconnect", stream_id, at(second))
        for n, (second, sid, stream_id) in enumerate(events)
    ]
    return create_df(spark, "viewer_events", rows)


def test_idle_time_extends_interval_and_jitter_spans_reports(spark):
    reports_df = intervals.build_interval_reports(
        create_frame_arrivals_df(spark, (1, 10), (2, 30), (16, 50)),
        create_viewer_events_df(spark),
    )
    expected = [
        ("a", at(5), 4.0, 2, 0.5, 20.0, 0.5, 2.0, 0, 14.14, 1, 0),
        ("a", at(20), 15.0, 1, 0.07, 50.0, 0.5, 2.0, 0, 20.0, 2, 0),
    ]
    assert_rows_equal(reports_df, expected)


def test_new_stream_defers_first_report_unless_viewer_joined_earlier(spark):
    frames_df = create_frame_arrivals_df(spark, (4.9, 10))
    columns = ("report_time", "interval_sec", "viewer_count", "latency_stddev_ms")
    assert rows_of(
        intervals.build_interval_reports(frames_df, create_viewer_events_df(spark)),
        *columns,
    ) == [(at(10), 5.1, 0, None)]
    viewers_df = create_viewer_events_df(spark, (-7, "x", "a"), (5, "y", "a"))
    assert rows_of(
        intervals.build_interval_reports(frames_df, viewers_df), *columns
    ) == [(at(5), 12.0, 1, None)]


def test_trailing_fps_includes_window_bounds_and_excludes_later_ties(spark):
    fps_df = arrivals.trailing_fps(
        create_frame_arrivals_df(spark, (59, 0), (59, 0), (60, 0), (60.5, 0))
    )
    assert rows_of(fps_df.orderBy("kafka_offset"), "trailing_fps") == [
        (1,),
        (2,),
        (3,),
        (2,),
    ]


def test_gap_equal_to_threshold_is_not_a_stall(spark):
    assert_rows_equal(
        arrivals.stalls(create_frame_arrivals_df(spark, (0, 0), (5, 0), (10.001, 0))),
        [("a", at(5), at(10.001), 5.001)],
    )


def test_duplicate_join_counts_once_and_disconnect_leaves_all_rooms(spark):
    join_events = (0, "x", "a"), (1, "x", "a"), (2, "y", "a"), (3, "x", "b")
    events_df = create_viewer_events_df(
        spark, *join_events, (4, "x", None), (5, "z", None)
    )
    counts_df = presence.viewer_counts(
        presence.sessions_to_viewer_changes(presence.viewer_sessions(events_df))
    )
    expected = [("a", 1), ("a", 2), ("a", 1), ("b", 1), ("b", 0)]
    assert (
        rows_of(counts_df.orderBy("stream_id", "seq"), "stream_id", "viewer_count")
        == expected
    )


def test_failure_emits_two_statuses_and_stop_while_idle_emits_none(spark):
    commands = [("start", "a"), ("start", "b"), ("fail", None), ("stop", None)]
    events = [
        (n, "p", action, stream_id, "default", "no camera", at(n))
        for n, (action, stream_id) in enumerate(commands)
    ]
    changelog_df = broadcasts.status_changelog(
        create_df(spark, "control_events", events)
    ).orderBy("seq", "emit_index")
    assert rows_of(changelog_df, "active", "error", "stream_id") == [
        (True, None, "a"),
        (True, broadcasts.ALREADY_ACTIVE, "a"),
        (False, "no camera", "a"),
        (False, broadcasts.ENDED_UNEXPECTEDLY, "a"),
    ]


def test_default_stream_id_is_deterministic_per_producer(spark):
    events = [
        (n, "p", action, None, None, None, at(n))
        for n, action in enumerate(["start", "stop", "start"])
    ]
    sessions_df = broadcasts.broadcast_sessions(
        create_df(spark, "control_events", events)
    )
    assert rows_of(sessions_df, "stream_id") == [("stream_83878c91",)] * 2


def test_averages_are_not_weighted_by_frame_count(spark):
    rows = [
        make_report(frame_count=1, average_latency_ms=10.0),
        make_report(frame_count=99, average_latency_ms=30.0),
    ]
    assert rows_of(
        rollups.summarize_streams(create_df(spark, "stream_metrics", rows)),
        "overall_avg_latency",
    ) == [(20.0,)]


def test_late_report_is_dropped_only_from_closed_windows(spark):
    timings = [(201, 0), (175, 5), (100, 5), (195, 5)]
    log_df = create_df(
        spark,
        "metrics_log",
        [
            make_kafka_record(n, make_report(event_time), arrival_time)
            for n, (event_time, arrival_time) in enumerate(timings)
        ],
    )
    late_df = health.find_late_reports(reports.parse(log_df)).select(
        "event_timestamp", "cutoff", "windows_lost"
    )
    assert_rows_equal(late_df, [(at(175), at(191), 2), (at(100), at(191), 3)])


def create_chat_messages_df(spark, offsets):
    return create_df(
        spark,
        "chat_messages",
        [
            (n, "a", "User_abc", "hi", at(offset), offset, 0)
            for n, offset in enumerate(offsets)
        ],
    )


def test_merged_feed_is_truncated_only_by_new_live_message(spark):
    def get_feed_offsets(*live_offsets):
        log_df = create_df(
            spark,
            "chat_log",
            [make_kafka_record(offset, make_chat_message()) for offset in live_offsets],
        )
        feed_df = chat.build_merged_feed(
            create_chat_messages_df(spark, range(1, 106)), log_df
        ).orderBy("feed_position")
        return [
            int(message_id.removeprefix("0-"))
            for (message_id,) in rows_of(feed_df, "message_id")
        ]

    assert get_feed_offsets(105) == list(range(6, 106))
    assert get_feed_offsets(105, 106) == list(range(87, 107))
    assert get_feed_offsets(*range(1, 106)) == [*range(91, 106), *range(1, 6)]


def test_reconciliation_classifies_each_discrepancy_type(spark):
    values = [
        make_chat_message(0),
        make_chat_message(1),
        make_chat_message(2),
        make_chat_message(3, text="other"),
        "{",
        "{",
        make_chat_message(6),
        make_chat_message(7),
    ]
    log_df = create_df(
        spark,
        "chat_log",
        [make_kafka_record(offset, value) for offset, value in enumerate(values)],
    )
    expected = [
        (0, 1, "lost", 0),
        (0, 2, "duplicated", 2),
        (0, 3, "differs", 2),
        (0, 4, "unexpected", 1),
    ]
    assert_rows_equal(
        chat.reconcile(log_df, create_chat_messages_df(spark, [0, 2, 2, 3, 3, 4, 6])),
        expected,
    )


def test_stall_notice_appears_after_six_seconds_unless_page_connects_first(spark):
    events = [
        (0, "connect"),
        (10, "video_frame"),
        (16, "video_frame"),
        (22.001, "video_frame"),
        (30, "connect"),
    ]
    events += [(50, "video_frame"), (57, "viewer_count_update")]
    rows = [
        (n, 1, None, at(second), name, {"image": "x"})
        for n, (second, name) in enumerate(events)
    ]
    expected = [
        (2, 1, None, at(16), at(22), at(22.001), "video_frame"),
        (3, 1, None, at(22.001), at(28.001), at(30), "connect"),
        (5, 1, None, at(50), at(56), None, None),
    ]
    assert_rows_equal(
        pages.compute_stall_notices(create_df(spark, "page_receipts", rows)), expected
    )


def test_delivery_latency_uses_first_receipt_per_page_and_message(spark):
    def make_payload(message_id, sent_sec):
        return {
            "stream_id": "a",
            "message_id": message_id,
            "epoch_sec": sent_sec and at(sent_sec).timestamp(),
        }

    deliveries = [
        (1, "m", 1, 0.5),
        (2, "m", 3, 0.5),
        (1, "m", 9, 0.5),
        (1, "n", 4, 0),
        (1, "n", 5, 4),
        (1, "o", 6, 7),
    ]
    rows = [
        (
            n,
            page_id,
            "a",
            at(received_sec),
            "new_chat_message",
            make_payload(message_id, sent_sec),
        )
        for n, (page_id, message_id, received_sec, sent_sec) in enumerate(deliveries)
    ]
    latency_df = chat_activity.compute_delivery_latency(
        create_df(spark, "page_receipts", rows)
    )
    assert_rows_equal(latency_df, [("a", at(0), 4, 3, 2000 / 3, 500.0, 2500.0, 2500.0)])


def test_burst_spans_consecutive_buckets_with_twice_the_baseline_senders(spark):
    senders_by_bucket = {
        -400: range(50),
        0: [0, 0, 0],
        20: range(2),
        30: [*range(5), 0],
        40: range(3, 10),
        50: range(7),
    }
    rows = [
        (0, "a", f"s{sender}", "hi", at(second))
        for second, senders in senders_by_bucket.items()
        for sender in senders
    ]
    assert_rows_equal(
        chat_activity.detect_bursts(create_df(spark, "chat_messages", rows)),
        [("a", at(30), at(50), 13, 10, 7, 1.5)],
    )


def test_backlog_counts_frames_produced_but_not_yet_received(spark):
    backlog_df = arrivals.consumer_backlog(
        create_frame_arrivals_df(spark, (2, 1000), (3, 1000), (3, 2500), (4, -500))
    )
    assert_rows_equal(backlog_df, [(0, at(0), 4, 0.5, 2, 4096, at(2))])


def test_clock_skew_lower_bound_is_derived_from_minimum_latency(spark):
    assert_rows_equal(
        arrivals.detect_clock_skew(
            create_frame_arrivals_df(spark, (1, 10), (2, -30), (3, -5))
        ),
        [("a", at(0), 3, 2, 30.0)],
    )


def test_redelivery_overhead_excludes_first_delivery(spark):
    deliveries = [(7, 1, 100), (7, 4, 200), (7, 3601, 300), (8, 2, 900)]
    rows = [
        (offset, 0, "a", None, at(second), processing_time, 1)
        for offset, second, processing_time in deliveries
    ]
    assert_rows_equal(
        arrivals.redeliveries(create_df(spark, "frame_arrivals", rows)),
        [(0, at(0), 2, 1, 2, 500, 3600.0)],
    )


def test_detects_duplicate_submissions_from_same_connection_within_two_seconds(spark):
    submissions = [
        ("x", "hi", 0),
        ("x", " hi ", 2),
        ("y", "hi", 2.5),
        ("x", "hi", 4.001),
    ]
    rows = [
        (seq, sid, "a", text, at(second))
        for seq, (sid, text, second) in enumerate(submissions)
    ]
    assert_rows_equal(
        chat.find_duplicate_submissions(create_df(spark, "chat_inputs", rows)),
        [(1, 0, 2000.0, "x", "a", "hi")],
    )


def test_retention_excludes_sessions_with_insufficient_observation_time(spark):
    events_df = create_viewer_events_df(
        spark,
        (0, "x", "a"),
        (0, "y", "a"),
        (5, "x", None),
        (20, "z", "a"),
        (35, "y", None),
    )
    assert_rows_equal(
        presence.compute_retention(events_df),
        [("a", 10, 3, 2, 2 / 3), ("a", 30, 2, 1, 0.5)],
    )


def test_producers_conflict_only_while_their_broadcasts_overlap(spark):
    sessions = [
        ("a", at(0), at(10)),
        ("a", at(10), at(30)),
        ("a", at(20), None),
        ("a", at(25), None),
        ("b", at(0), None),
    ]
    conflicts_df = broadcasts.find_producer_conflicts(
        create_df(
            spark,
            "stream_id string, started_at timestamp, ended_at timestamp",
            sessions,
        )
    )
    assert_rows_equal(
        conflicts_df,
        [("a", at(20), at(25), 2), ("a", at(25), at(30), 3), ("a", at(30), None, 2)],
    )


def test_row_is_overdue_when_storage_lag_exceeds_one_minute(spark):
    rows = [(at(0), at(60)), (at(3599), at(3719)), (at(5), None)]
    lag_df = rollups.compute_storage_lag(
        create_df(spark, "sent_at timestamp, created_at timestamp", rows), "sent_at"
    )
    assert_rows_equal(lag_df, [(at(0), 3, 90.0, 120.0, 1)])
