"""End-to-end tests that each CLI command parses its arguments and produces the expected output."""

import pytest
from pyspark.sql import SparkSession

from streamlens import cli
from streamlens.session import temporary_settings
from streamlens.sources import database
from streamlens.sources.tables import table_path
from tests.support import assert_rows_equal, rows_of

# Each case lists commands to run in order and an output path, relative to tmp_path, that must contain rows
# afterwards. `@name` expands to an input table path and `~name` to a path under tmp_path.
CASES = [
    (["query --name chat_history --data @ --output ~out"], "out"),
    (["report --source @stream_metrics --output ~out"], "out/hourly"),
    (["update-hourly --source @stream_metrics --load-id a/1 --table ~out"], "out"),
    (
        [
            "merge-metrics --source @stream_metrics --topic @metrics_log --table ~out --quarantine ~bad"
        ],
        "bad",
    ),
    (
        ["archive-metrics --source @stream_metrics --table ~out --day 2025-06-15"],
        "out/report_date=2025-06-15",
    ),
    (["train-clusters --source @stream_metrics --output ~out"], "out/streams"),
    (
        ["train-risk --source @stream_metrics --train-before 2025-06-15 --output ~out"],
        "out/reports",
    ),
    (["merge-chat --topic @chat_log --table ~out --quarantine ~bad"], "out"),
    (["upgrade-chat --source @chat_messages_old --table ~out"], "out"),
    (["replay-topic --topic @chat_log --output ~out"], "out"),
    (["convert-frames --topic @video_log --table ~out"], "out/outcome=quarantined"),
    (["save-snapshots --topic @video_log --output ~out"], "out"),
    (
        [
            "publish-metrics --source @stream_metrics --topic ~out --load-number 3 --partitions 2"
        ],
        "out",
    ),
    (
        [
            "record-streams --topic @video_log --table ~all",
            "replay-stream --table ~all --stream-id main_stage --since 2025-06-14 --until 2025-06-16 --output ~out",
        ],
        "out",
    ),
    (["store-metrics --topic @metrics_log --folder ~job"], "job/table"),
    (
        ["store-chat --topic @chat_log --folder ~job --start @chat_messages"],
        "job/table",
    ),
    (
        [
            "count-outcomes --chat-topic @chat_log --metrics-topic @metrics_log --folder ~job"
        ],
        "job/counts",
    ),
    (["track-latest --topic @metrics_log --folder ~job"], "job/latest"),
    (
        [
            "track-chat-health --chat-topic @chat_log --metrics-topic @metrics_log --folder ~job"
        ],
        "job/totals",
    ),
    (["follow-topic --topic @chat_log --folder ~job"], "job/progress"),
    (["publish-frames --source @frame_files --folder ~job --fps 5"], "job/topic"),
    (
        [
            "track-broadcasts --source @control_events --folder ~job --mode catch-up --lateness 1"
        ],
        "job/changelog",
    ),
    (
        [
            "track-viewers --source @viewer_events --folder ~viewers",
            "deliver-frames --topic @video_log --viewer-counts ~viewers --folder ~job",
        ],
        "job/deliveries",
    ),
    (["relay-frames --topic @video_log --folder ~job"], "job/deliveries"),
    (
        [
            "report-intervals --source @frame_arrivals --viewer-events @viewer_events --folder ~job"
        ],
        "job/reports",
    ),
    (
        ["alert-stalls --source @frame_arrivals --folder ~job --threshold 2.5"],
        "job/alerts",
    ),
    (["track-throughput --source @frame_arrivals --folder ~job"], "job/throughput"),
    (
        [
            "publish-chat --source @chat_inputs --folder ~intake",
            "broadcast-chat --topic ~intake/topic --folder ~job",
        ],
        "job/feed",
    ),
    (["deliver-page-chat --source @page_receipts --folder ~job"], "job/delivered"),
    (
        [
            "keep-chat-lists --source @page_receipts --folder ~job --limit 3 --output ~out"
        ],
        "out",
    ),
    (
        [
            "telemetry-chain --source @frame_arrivals --viewer-events @viewer_events --folder ~job --output ~out"
        ],
        "out",
    ),
    (
        ["chat-chain --source @chat_inputs --folder ~job --output ~out"],
        "job/writer/quarantine",
    ),
    (["metrics-chain --topic @metrics_log --folder ~job"], "job/summaries/*/hourly"),
]


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    # Pin the active session, since any session created by another test becomes the active one.
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: spark)

    def expand_placeholder(arg: str) -> str:
        if arg.startswith("@"):
            return table_path(awkward_dir, arg[1:]) if arg[1:] else awkward_dir
        return str(tmp_path / arg[1:]) if arg.startswith("~") else arg

    return lambda command: cli.main(
        [expand_placeholder(arg) for arg in command.split()]
    )


@pytest.mark.parametrize(
    ("lines", "written"), CASES, ids=[lines[-1].split()[0] for lines, _ in CASES]
)
def test_command_writes_its_output(spark, run, tmp_path, lines, written):
    for command in lines:
        run(command)
    assert not spark.read.parquet(str(tmp_path / written)).isEmpty()


def test_monitor_health_applies_window_options(spark, run, tmp_path):
    run(
        "monitor-health --topic @metrics_log --folder ~job --window 90 --slide 45 --rows 0"
    )
    windows = rows_of(
        spark.read.parquet(str(tmp_path / "job/updates")), "window_start", "window_end"
    )
    assert {
        (start.timestamp() % 45, (end - start).total_seconds())
        for start, end in windows
    } == {(0, 90)}


def test_publish_reports_applies_period_and_jitter_options(spark, run, tmp_path):
    run(
        "publish-reports --topic @video_log --viewer-events @viewer_events --folder ~j --period 60 --jitter-samples 1"
    )
    reports = rows_of(
        spark.read.parquet(str(tmp_path / "j/reports")),
        "report_time",
        "latency_stddev_ms",
    )
    assert {(report_time.second, jitter) for report_time, jitter in reports} == {
        (0, None)
    }


def test_history_is_printed_for_one_stream(run, capsys):
    run("build-history --source @chat_messages --table ~store")
    run("history --table ~store --stream-id Main_Stage --limit 4")
    assert capsys.readouterr().out.count("Main_Stage") == 4


def test_live_history_reads_chat_writer_table(run, capsys):
    run("store-chat --topic @chat_log --folder ~job --source @chat_messages")
    run("live-history --folder ~job --stream-id Main_Stage --limit 4")
    assert capsys.readouterr().out.count("Main_Stage") == 4


def test_audit_frames_flags_invalid_jpeg(run, tmp_path, capsys):
    (tmp_path / "captures" / "a").mkdir(parents=True)
    (tmp_path / "captures" / "a" / "1.jpg").write_bytes(b"made-up junk")
    run("audit-frames --captures ~captures")
    assert "a/1.jpg|false" in capsys.readouterr().out


def test_report_reads_from_database_when_source_is_omitted(spark, run, tmp_path):
    with pytest.raises(SystemExit):
        run("report --output ~none")
    url = database.get_embedded_table(spark, str(tmp_path / "database"), "unused").url
    with temporary_settings(spark, {f"{database.SETTINGS_PREFIX}url": url}):
        run("load-database --source @stream_metrics")
        run("report --output ~scanned")
    run("report --source @stream_metrics --output ~direct")
    assert_rows_equal(
        *(
            spark.read.parquet(str(tmp_path / name / "hourly"))
            for name in ("scanned", "direct")
        )
    )


def test_lists_queries_and_rejects_unknown_query(run, capsys):
    run("list-queries")
    assert "viewer_sessions" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("query --name nothing --data @")
