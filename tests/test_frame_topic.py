"""The queries on the frame topic against plain Python that reads one record at a time."""

import base64
import hashlib
import io
import math
import os
import pickle
import statistics
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from operator import itemgetter

import pytest

from streamlens.jobs import video_archive
from streamlens.operators import frames
from streamlens.plans import video
from tests.support import (
    append_table_file,
    assert_rows_equal,
    at,
    encode_frame_chunk,
    read_rows,
    make_kafka_record,
    rows_of,
    create_df,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
position = itemgetter("kafka_partition", "kafka_offset")


class RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        raise pickle.UnpicklingError


def is_well_formed(item) -> bool:
    rules = {
        "frame": lambda value: type(value) is bytes,
        "timestamp": lambda value: type(value) in (int, float)
        and 0 <= value < 253_402_300_800,
        "stream_id": lambda value: type(value) is str,
        "frame_bytes": lambda value: type(value) is int
        and value in range(-(2**63), 2**63),
    }
    return (
        type(item) is dict
        and "frame" in item
        and all(rules[key](item[key]) for key in rules.keys() & item.keys())
    )


def open_record(row: dict) -> dict:
    """The row with its `reason` for rejection and its `items`, where ill-formed ones are None."""
    try:
        content = zlib.decompress(row["record_value"] or b"")
    except zlib.error:
        return {**row, "reason": "bad_zlib", "items": None}
    try:
        items = RestrictedUnpickler(io.BytesIO(content)).load()
    except (pickle.UnpicklingError, EOFError):
        return {**row, "reason": "bad_pickle", "items": None}
    if not isinstance(items, list):
        return {**row, "reason": "not_a_list", "items": None}
    items = [item if is_well_formed(item) else None for item in items]
    reason = (
        "empty_chunk"
        if not items
        else None if (items[0] or {}).get("stream_id") else "bad_frame"
    )
    return {**row, "reason": reason, "items": items}


def produced_at(item: dict, default=None):
    return (
        datetime.fromtimestamp(item["timestamp"], timezone.utc)
        if "timestamp" in item
        else default
    )


def latency_us(row: dict) -> int:
    return (
        row["arrived_at"] - produced_at(row["items"][0], row["arrived_at"])
    ) // MICROSECOND


def declared_bytes(row: dict) -> int:
    return row["items"][0].get("frame_bytes", len(row["items"][0]["frame"]))


def build_data_url(row: dict) -> str:
    return (
        "data:image/jpeg;base64," + base64.b64encode(row["items"][0]["frame"]).decode()
    )


def round_half_up(value, places: int) -> float:
    return math.floor(Fraction(value) * 10**places + Fraction(1, 2)) / 10**places


class RoomSizeHistory:
    """Every room's size after every event, from replaying the events on sets."""

    def __init__(self, events: list[dict]):
        members = defaultdict(set)
        self.sizes = defaultdict(list)
        for event in sorted(events, key=itemgetter("ts", "seq")):
            if event["action"] == "join" and event["stream_id"]:
                members[event["stream_id"]].add(event["sid"])
            for stream_id, room in members.items():
                if event["action"] == "disconnect":
                    room.discard(event["sid"])
                self.sizes[stream_id].append((event["ts"], len(room)))

    def before(self, stream_id: str, time: datetime) -> int:
        return next(
            (size for ts, size in reversed(self.sizes[stream_id]) if ts < time), 0
        )


@pytest.fixture
def deliveries(data_dir) -> list[dict]:
    """Every row of the topic in order of arrival, repeats included."""
    rows = map(open_record, read_rows(data_dir, "video_log"))
    return sorted(rows, key=lambda row: (row["arrived_at"], position(row)))


@pytest.fixture
def records(deliveries) -> list[dict]:
    return list({position(row): row for row in deliveries}.values())


@pytest.fixture
def rooms(data_dir) -> RoomSizeHistory:
    return RoomSizeHistory(read_rows(data_dir, "viewer_events"))


def test_decoding(spark, data_dir, records):
    def summary(row):
        images = [item["frame"] for item in row["items"] or [] if item]
        counts = (
            (None,) * 3
            if row["items"] is None
            else (len(row["items"]), len(images), sum(map(len, images)))
        )
        return (
            *position(row),
            row["reason"],
            *counts,
            None if row["reason"] else row["items"][0]["stream_id"],
        )

    assert len({row["reason"] for row in records}) == 6
    assert_rows_equal(
        video.video_log_decode(spark, data_dir), [summary(row) for row in records]
    )


def test_observations(spark, data_dir, records):
    def observation(row):
        item, arrived = row["items"][0], row["arrived_at"]
        times = produced_at(item, arrived), arrived, latency_us(row) / 1e3
        return *position(row), item["stream_id"], *times, declared_bytes(row)

    assert_rows_equal(
        video.frame_observations(spark, data_dir),
        [observation(row) for row in records if not row["reason"]],
    )


def test_every_frame_and_each_streams_first(spark, data_dir, records):
    listed, firsts = [], {}
    for row in records:
        for index, item in enumerate(row["items"] or []):
            if item:
                stream_id = item.get("stream_id")
                time = produced_at(item)
                latency = time and (row["arrived_at"] - time) / timedelta(
                    milliseconds=1
                )
                listed.append(
                    (*position(row), index, stream_id, time, latency, item["frame"])
                )
                firsts.setdefault(
                    stream_id,
                    (
                        stream_id,
                        *position(row),
                        index,
                        row["arrived_at"],
                        item["frame"],
                    ),
                )
    assert_rows_equal(video.frame_explode(spark, data_dir), listed)
    assert_rows_equal(
        video.first_frame_snapshot(spark, data_dir),
        [first for first in firsts.values() if first[0]],
    )


def test_recording(spark, data_dir, records):
    segments = defaultdict(list)
    for row in records:
        for index, item in enumerate(row["items"] or []):
            if item and item.get("stream_id"):
                time = produced_at(item, row["arrived_at"])
                start = time - (time - EPOCH) % timedelta(seconds=10)
                segments[item["stream_id"], start].append(
                    (time, *position(row), index, item["frame"])
                )
    expected = []
    for segment, own in segments.items():
        content = b"".join(frame[-1] for frame in sorted(own))
        digest = hashlib.sha256(content).hexdigest()
        expected.append(
            (*segment, len(own), min(own)[0], max(own)[0], len(content), digest)
        )
    assert_rows_equal(video.stream_recording_archive(spark, data_dir), expected)


def test_recording_again_adds_only_new_frames_and_a_range_can_be_replayed(
    spark, tmp_path
):
    def frame(second, stream_id="a/b"):
        return {
            "frame": bytes([second]),
            "stream_id": stream_id,
            "timestamp": at(second).timestamp(),
        }

    old = make_kafka_record(1, encode_frame_chunk(frame(5), frame(9), frame(6, "c")))
    late = make_kafka_record(2, encode_frame_chunk(frame(3)))
    path = str(tmp_path / "recording")
    for log in ([old], [old, late, late]):
        assert video_archive.record_streams(
            create_df(spark, "video_log", log), path
        ).count() == 3 + (late in log)
    assert rows_of(video_archive.replay(spark, path, "a/b", at(3), at(9)), "frame") == [
        (b"\x03",),
        (b"\x05",),
    ]


def test_running_totals(spark, data_dir, records):
    chunks, items, expected = Counter(), Counter(), []
    for row in sorted(records, key=position):
        if row["items"] is not None:
            partition = row["kafka_partition"]
            chunks[partition] += 1
            items[partition] += len(row["items"])
            expected.append(
                (*position(row), len(row["items"]), chunks[partition], items[partition])
            )
    assert_rows_equal(video.chunk_running_totals(spark, data_dir), expected)


def test_roomless_relay(spark, data_dir, records):
    relayed = [row for row in records if row["items"] and row["items"][0]]
    expected = [
        (*position(row), row["arrived_at"], build_data_url(row), latency_us(row) / 1e3)
        for row in relayed
    ]
    assert_rows_equal(video.roomless_frame_relay(spark, data_dir), expected)


def test_room_delivery(spark, data_dir, records, rooms):
    expected = []
    for row in (row for row in records if not row["reason"]):
        stream_id = row["items"][0]["stream_id"]
        arrived = row["arrived_at"]
        if viewers := rooms.before(stream_id, arrived):
            expected.append(
                (
                    *position(row),
                    stream_id,
                    arrived,
                    build_data_url(row),
                    latency_us(row) / 1e3,
                    viewers,
                )
            )
    assert_rows_equal(video.frame_room_delivery(spark, data_dir), expected)


def compute_stream_reports(stream_id: str, rows: list[dict], rooms: RoomSizeHistory):
    period = timedelta(seconds=5)
    since = min([rows[0]["arrived_at"], *(ts for ts, _ in rooms.sizes[stream_id][:1])])
    by_report, latencies = defaultdict(list), []
    for row in rows:
        after = max(row["arrived_at"], since + timedelta(seconds=0.1))
        by_report[EPOCH + ((after - EPOCH) // period + 1) * period].append(row)
    for time, handled in by_report.items():
        count = len(handled)
        elapsed = Fraction((time - since) // MICROSECOND, 10**6)
        latencies += map(latency_us, handled)
        yield (
            stream_id,
            time,
            round_half_up(elapsed, 3),
            count,
            round_half_up(count / elapsed, 2),
            round_half_up(Fraction(sum(latencies[-count:]), 1000 * count), 2),
            round_half_up(Fraction(sum(map(declared_bytes, handled)), 1024 * count), 2),
            rooms.before(stream_id, time),
            (
                round_half_up(Fraction(statistics.stdev(latencies[-30:])) / 1000, 2)
                if len(latencies) > 1
                else None
            ),
            *reversed(position(handled[-1])),
        )
        since = time


def test_published_reports(spark, data_dir, deliveries, rooms):
    streams = defaultdict(list)
    for row in (row for row in deliveries if not row["reason"]):
        streams[row["items"][0]["stream_id"]].append(row)
    expected = [
        report
        for stream_id, rows in streams.items()
        for report in compute_stream_reports(stream_id, rows, rooms)
    ]
    published = video.video_metrics_publish(spark, data_dir)
    assert_rows_equal(published.drop("average_processing_time_ms"), expected)
    assert min(rows_of(published, "average_processing_time_ms")) > (0,)


def test_hostile_records_are_set_aside_and_run_nothing(spark, tmp_path):
    # Made-up attacks on the decoder; the first would create a folder if it were run.
    class MakesFolder:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "ran"),)

    good = {"frame": b"x", "stream_id": "a"}
    cases = [
        (encode_frame_chunk(MakesFolder()), "bad_pickle"),
        (zlib.compress(b"]r\xff\xff\xff\xff."), "bad_pickle"),
        (zlib.compress(b"\x80\x05\x96\x00\x00\x00\x00\x08\x00\x00\x00."), "bad_pickle"),
        (zlib.compress(b""), "bad_pickle"),
        (encode_frame_chunk({**good, "stream_id": chr(0xD800)}), "bad_frame"),
        (encode_frame_chunk({**good, "timestamp": math.nan}), "bad_frame"),
        (encode_frame_chunk({**good, "timestamp": 10**400}), "bad_frame"),
        (encode_frame_chunk({**good, "timestamp": 5, "extra": [1]}), None),
    ]
    log = create_df(
        spark,
        "video_log",
        [make_kafka_record(offset, value) for offset, (value, _) in enumerate(cases)],
    )
    reasons = frames.decode(log).select("kafka_offset", "reject_reason")
    assert_rows_equal(
        reasons, [(offset, reason) for offset, (_, reason) in enumerate(cases)]
    )
    assert not (tmp_path / "ran").exists()


def test_a_chunk_decodes_however_far_it_inflates(spark):
    size = 257 * 2**20
    values = [
        encode_frame_chunk({"frame": bytes(size), "stream_id": "a"}),
        zlib.compress(bytes(size)),
    ]
    log = create_df(
        spark,
        "video_log",
        [
            make_kafka_record(offset, value)
            for offset, value in enumerate([*values, values[0][:-9]])
        ],
    )
    decoded = frames.decode(log, with_images=False).select(
        "reject_reason", "image_bytes"
    )
    assert rows_of(decoded) == [(None, size), ("bad_pickle", None), ("bad_zlib", None)]


def test_a_tiny_record_with_gigabytes_of_images_fails_no_job(spark, tmp_path):
    # Made up: a pickle names one image 2,100 times in about a thousand bytes.
    append_table_file(
        tmp_path,
        "video_log",
        [
            make_kafka_record(
                1,
                encode_frame_chunk(*[{"frame": bytes(2**20), "stream_id": "a"}] * 2100),
                1,
            )
        ],
    )
    append_table_file(tmp_path, "viewer_events", [(1, "x", "join", "a", at(0))])
    data_dir = str(tmp_path)
    url_length = len(build_data_url({"items": [{"frame": bytes(2**20)}]}))
    assert rows_of(video.video_log_decode(spark, data_dir)) == [
        (0, 1, None, 2100, 2100, 2100 * 2**20, "a")
    ]
    listed = video.frame_explode(spark, data_dir).selectExpr(
        "item_index", "length(frame)"
    )
    assert_rows_equal(listed, [(index, 2**20) for index in range(2100)])
    assert rows_of(
        video.first_frame_snapshot(spark, data_dir), "stream_id", "item_index"
    ) == [("a", 0)]
    for query in (video.roomless_frame_relay, video.frame_room_delivery):
        assert rows_of(query(spark, data_dir).selectExpr("length(image)")) == [
            (url_length,)
        ]


def test_converting_again_adds_only_new_records_and_quarantine_keeps_the_bytes(
    spark, tmp_path
):
    old = make_kafka_record(1, encode_frame_chunk({"frame": b"x", "stream_id": "a"}))
    new = make_kafka_record(2, b"made-up junk")
    video_archive.convert_log(
        create_df(spark, "video_log", [old]), str(tmp_path / "chunks")
    )
    converted = video_archive.convert_log(
        create_df(spark, "video_log", [old, new, new]), str(tmp_path / "chunks")
    )
    expected = [(1, "decoded", [b"x"], None), (2, "quarantined", None, b"made-up junk")]
    assert_rows_equal(
        converted.select("kafka_offset", "outcome", "items.frame", "record_value"),
        expected,
    )
