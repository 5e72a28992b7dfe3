"""Tests for consumer backlog: time slice boundaries, edge cases and shuffle volume."""

import random

from streamlens import session
from streamlens.operators import arrivals
from streamlens.plans import sql, telemetry
from tests.support import assert_rows_equal, at, run_sql, create_df, write_tables


def frame(offset, produced_sec, received_sec, size=10, partition=0):
    """Build a `frame_arrivals` row from times given in seconds."""
    produced_at, received_at = (
        None if second is None else at(second)
        for second in (produced_sec, received_sec)
    )
    return offset, partition, "a", produced_at, received_at, 500, size


def compute_backlog(spark, frames):
    return arrivals.consumer_backlog(create_df(spark, "frame_arrivals", frames))


def count_shuffled_rows(node) -> int:
    """Count the shuffle records written by all Exchange nodes in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def count_backlog_shuffled_rows(spark, frames, monkeypatch) -> int:
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return session.materialize(df)

    monkeypatch.setattr(arrivals, "materialize", materialize_spy)
    materialize_spy(compute_backlog(spark, frames))
    return sum(
        count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        for df in materialized_dfs
    )


def test_frames_with_short_waits_are_shuffled_twice(spark, monkeypatch):
    frames = [frame(n, n / 50 - 0.055, n / 50) for n in range(3000)]
    assert (
        0 < count_backlog_shuffled_rows(spark, frames, monkeypatch) < 2.1 * len(frames)
    )


def test_frames_with_identical_timestamps_do_not_cause_skew(spark, monkeypatch):
    frames = [frame(n, -3600, 5) for n in range(3000)]
    assert (
        0 < count_backlog_shuffled_rows(spark, frames, monkeypatch) < 1.1 * len(frames)
    )


def test_backlog_matches_sql_within_and_across_slices_minutes_and_hours(
    spark, tmp_path
):
    rng, frames = random.Random(5), []
    for offset in range(1500):
        received_sec = rng.choice((-3600, 0, 7200)) + rng.randrange(-30, 30) * 2.5
        produced_sec = rng.choice(
            [
                None,
                *(
                    received_sec - wait
                    for wait in (-20, 0, 1e-6, 2.5, 5, 10, 12.5, 60, 4000)
                ),
            ]
        )
        for delay in (0, 35)[: rng.choice((1, 1, 2))]:
            frames.append(
                frame(
                    offset // 3,
                    produced_sec,
                    received_sec + delay,
                    rng.randrange(1000),
                    offset % 3,
                )
            )
    data_dir = write_tables(tmp_path, {"frame_arrivals": frames + frames[:50]})
    assert_rows_equal(
        telemetry.consumer_backlog(spark, data_dir),
        run_sql(data_dir, sql.load_statement("consumer_backlog")),
    )


def test_backlog_bytes_are_null_until_first_non_null_frame_size(spark):
    frames = [
        frame(0, 1, 2, None),
        frame(1, 61, 62, None),
        frame(2, 63, 185, 7),
        frame(3, 121, 122, None),
    ]
    expected = [
        (0, at(0), 1, 0.0, 0, None, at(2)),
        (0, at(60), 1, 0.0, 0, None, at(62)),
        (0, at(120), 1, 1.0, 1, 7, at(122)),
        (0, at(180), 1, 0.0, 0, 0, at(185)),
    ]
    assert_rows_equal(compute_backlog(spark, frames), expected)


def test_null_partitions_offsets_and_arrival_times_are_grouped_separately(spark):
    null_partition_frames = [
        frame(None, 1, 25, 3, None),
        frame(None, 1, 26, 4, None),
        frame(0, 12, 13, 5, None),
    ]
    expected = [
        (None, at(0), 2, 0.5, 1, 3, at(13)),
        (0, None, 1, 0.0, 0, 0, None),
        (0, at(0), 1, 0.0, 0, 0, at(2)),
    ]
    assert_rows_equal(
        compute_backlog(
            spark, [*null_partition_frames, frame(0, 1, None), frame(1, 1, 2)]
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(compute_backlog(spark, []), [])
