"""Tests for physical plan properties that matter at scale but are not visible in results on small tables."""

import re

import pytest

from streamlens import session
from streamlens.operators import chat as chat_operators
from streamlens.operators import logs, reports
from streamlens.plans import chat, metrics, pages, telemetry, video
from streamlens.sources.tables import read_table
from streamlens.streaming.video import build_room_deliveries


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (telemetry.stream_stalls, "frame_bytes"),
        (pages.page_chat_tail, "image"),
        (video.video_log_decode, "frame:"),
        (metrics.report_intervals, "processing_fps"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, plan_of, query, unneeded):
    scans = re.findall("ReadSchema: .*", plan_of(query(spark, awkward_dir)))
    assert scans and not any(unneeded in scan for scan in scans)


@pytest.mark.parametrize(
    "query",
    [
        chat.chat_history,
        pages.page_chat_tail,
        metrics.stream_daily_leaderboard,
        telemetry.interval_metrics,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_dir, plan_of, query
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, awkward_dir))
    )


def test_history_lookup_prunes_partitions_and_pushes_down_stream_id(
    spark, awkward_dir, plan_of
):
    plan = plan_of(chat.chat_history_lookup(spark, awkward_dir))
    assert re.search(r"PartitionFilters: .*stream_bucket#\d+ = \d+", plan)
    assert "EqualTo(stream_id,main_stage)" in plan


def test_filtering_on_validation_result_does_not_reparse_records(
    spark, awkward_dir, plan_of
):
    log_df = read_table(spark, awkward_dir, "metrics_log")
    filtered_dfs = [
        reports.accepted(reports.validate(log_df)),
        reports.parse(log_df).filter("event_timestamp IS NOT NULL"),
        chat_operators.get_rejected_records(chat_operators.validate(log_df)),
    ]
    # The metrics writer uses a typed parser for regular records and a fallback parser for the rest.
    assert [plan_of(df).count('{"objects":[') for df in filtered_dfs] == [2, 1, 1]


@pytest.mark.parametrize(
    ("query", "operator"),
    [
        (video.frame_observations, "MapInArrow"),
        (video.frame_explode, "MapInArrow"),
        (video.frame_decode_audit, "ArrowEvalPython"),
    ],
)
def test_image_queries_use_single_batched_python_operator(
    spark, awkward_dir, plan_of, query, operator
):
    assert re.findall(
        r"\) (\w+EvalPython|MapIn\w+)", plan_of(query(spark, awkward_dir))
    ) == [operator]


def test_delivered_images_are_shuffled_once_before_decompression(
    spark, awkward_dir, plan_of
):
    log_df = read_table(spark, awkward_dir, "video_log")
    viewer_counts_df = log_df.selectExpr(
        "kafka_partition", "kafka_offset", "1 AS viewer_count"
    ).distinct()
    plan = plan_of(build_room_deliveries(log_df, viewer_counts_df))
    assert re.findall(r"\) (Exchange|MapInArrow)\n", plan) == ["Exchange", "MapInArrow"]


def test_offset_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    unconsumed_df = logs.filter_after_offsets(
        read_table(spark, awkward_dir, "chat_log"), spark.sql("SELECT 2, 41L")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(kafka_offset,41\)", plan_of(unconsumed_df)
    )


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (session.scratch_folder(spark, "trial") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        session.shared_folder(spark)
    )
