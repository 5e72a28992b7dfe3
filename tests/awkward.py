"""Generate small random tables of edge cases: tied timestamps, exact thresholds, nulls and duplicates.

All data, including the chat messages and the corrupted records, is synthetic. Timestamps lie on a coarse
grid around midnight, so that events coincide with each other and with minute, hour and day boundaries.
"""

from __future__ import annotations

import json
import pickle
import zlib
from collections import OrderedDict
from random import Random

from tests.support import (
    at,
    encode_frame_chunk,
    make_chat_message,
    make_kafka_record,
    make_report,
    omit_fields,
)

STREAM_IDS = ["main_stage"] * 4 + [
    "Main_Stage",
    "a b/c=%d",
    " ",
    "007",
    "\N{CLAPPER BOARD}",
    "\N{FULLWIDTH TILDE}",
]
NULLABLE_STREAM_IDS = STREAM_IDS + [None, ""]


def _random_seconds(rng: Random, spread: int = 150) -> float:
    return rng.randrange(-spread, spread, 5) + rng.choice(
        [0, 0, 0, 0.000001, 0.05, 1, 2.5, 4.9, 4.95]
    )


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows + rows[::7] + rows[:1] * 5, len(rows) + len(rows[::7]) + 5)


def _random_unique_ids(rng: Random, count: int) -> list[int]:
    """Return unique IDs that are uncorrelated with event time."""
    return rng.sample(range(10 * count), count)


def _generate_kafka_log(rng: Random, count: int, generate_payload) -> list[dict]:
    rows = []
    for index in range(count):
        seconds = _random_seconds(rng)
        offset = 65_500 + index * 2 // 3 * (1 if index % 5 else 1_000)
        delay = rng.choice([0, 0, 0, -1, 0.25, 10, 25, 40, 90])
        rows.append(
            make_kafka_record(
                offset, generate_payload(rng, seconds), seconds + delay, index % 3
            )
        )
    return _shuffle_with_duplicates(
        rng,
        list(
            {
                (row["kafka_partition"], row["kafka_offset"]): row for row in rows
            }.values()
        ),
    )


def _corrupt_payload(rng: Random, fields: dict) -> bytes | str | dict | None:
    encoded = json.dumps(fields).encode()
    invalid_utf8 = encoded.replace(b': "', b': "?\xff', 1)
    return rng.choice(
        [
            None,
            b"",
            encoded[:25],
            invalid_utf8,
            "[1]",
            "null",
            "7",
            omit_fields(fields, rng.choice(list(fields))),
        ]
    )


def _generate_report_payload(rng: Random, seconds: float):
    fields = make_report(
        seconds,
        stream_id=rng.choice(NULLABLE_STREAM_IDS + [42, "x" * 256]),
        frame_count=rng.choice([1, 30, 150, 150, 2.7, "8", "2.7", 2**31]),
        processing_fps=rng.choice([0, 12.5, 29.97, "1.5", True]),
        average_latency_ms=rng.randrange(-400, 4000) / 4,
        viewer_count=rng.choice([0, 1, 2, 5, True]),
        latency_stddev_ms=rng.choice([None, 0.5, 3, 3, 3, "n/a"]),
    )
    fields["timestamp"] = rng.choice(
        [fields["timestamp"]] * 12 + [str(fields["timestamp"]), 1.7e12, -1, None]
    )
    return _corrupt_payload(rng, fields) if rng.random() < 0.12 else fields


def _generate_chat_payload(rng: Random, seconds: float):
    fields = make_chat_message(
        seconds,
        stream_id=rng.choice(
            NULLABLE_STREAM_IDS * 2
            + ["\tmain_stage\x1f", 0, "0", 7, False, [], "x" * 256]
        ),
        sender=rng.choice(["ann", "bo", "", None, 12, "\N{GRINNING FACE}" * 41]),
        text=rng.choice(["hi", "hi", " two\nlines ", "", None, 5]),
    )
    fields["timestamp"] = rng.choice(
        [fields["timestamp"]] * 12 + [str(fields["timestamp"]), "soon", True, None]
    )
    return _corrupt_payload(rng, fields) if rng.random() < 0.12 else fields


def _generate_chunk_payload(rng: Random, seconds: float) -> bytes | None:
    def generate_frame():
        image = rng.randbytes(rng.choice([0, 1, 2, 90]))
        fields = {
            "frame": image,
            "timestamp": at(seconds).timestamp(),
            "stream_id": rng.choice(NULLABLE_STREAM_IDS),
        }
        with_size = {
            **fields,
            "frame_bytes": rng.choice([len(image), 1536, -1, True, 2**63]),
        }
        incomplete = omit_fields(fields, rng.choice(list(fields)))
        return rng.choice(
            [fields] * 5
            + [with_size, with_size, incomplete, {**fields, "timestamp": "now"}, None]
        )

    payload = encode_frame_chunk(
        *(generate_frame() for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 4])))
    )
    corrupt_payloads = [
        None,
        b"",
        payload[:-3],
        zlib.compress(b"junk"),
        encode_frame_chunk(OrderedDict()),
        zlib.compress(pickle.dumps({})),
    ]
    return rng.choice(corrupt_payloads) if rng.random() < 0.12 else payload


def _generate_frame_arrivals(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(900):
        seconds, position = _random_seconds(rng), (
            rng.randrange(3),
            2**31 + rng.randrange(400),
        )
        rows[position, seconds] = {
            "kafka_partition": position[0],
            "kafka_offset": position[1],
            "stream_id": rng.choice(
                NULLABLE_STREAM_IDS + [f"brief-{rng.randrange(30)}"]
            ),
            "produced_at": rng.choice(
                [
                    None,
                    *(at(seconds - lag) for lag in (0, 0.01, 0.012345, -0.000005, 2)),
                ]
            ),
            "received_at": at(seconds),
            "processing_us": rng.randrange(1, 900),
            "frame_bytes": 128 * rng.randrange(900),
        }
    singleton_partition_row = {**next(iter(rows.values())), "kafka_partition": 9}
    return [*rows.values(), singleton_partition_row]


def _viewer_events(rng: Random) -> list[dict]:
    rows = [
        {
            "seq": seq,
            "sid": rng.choice(
                ["crawler", "", f"v{rng.randrange(12)}", f"w{rng.randrange(90)}"]
            ),
            "action": rng.choice(["join"] * 5 + ["disconnect"] * 4 + ["JOIN"]),
            "stream_id": rng.choice(
                NULLABLE_STREAM_IDS + [f"brief-{rng.randrange(30)}"] * 4
            ),
            "ts": at(_random_seconds(rng)),
        }
        for seq in _random_unique_ids(rng, 420)
    ]
    sids = sorted({row["sid"] for row in rows})
    restarts = [(sid, at(seconds)) for seconds in (-60, 5, 62.5) for sid in sids]
    rows += [
        {"seq": 10_000 + n, "sid": sid, "action": "disconnect", "ts": ts}
        for n, (sid, ts) in enumerate(restarts)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_control_events(rng: Random) -> list[dict]:
    rows = [
        {
            "seq": seq,
            "producer_id": rng.choice(
                ["looping", f"p{rng.randrange(4)}", f"q{rng.randrange(40)}"]
            ),
            "action": rng.choice(
                ["start"] * 4
                + ["connect", "stop", "fail", "fail", "source_end", "Stop"]
            ),
            "stream_id": rng.choice(NULLABLE_STREAM_IDS),
            "default_stream_id": rng.choice(STREAM_IDS),
            "error": rng.choice([None, "", "no camera", "No camera", "two\nlines"]),
            "ts": at(_random_seconds(rng)),
        }
        for seq in _random_unique_ids(rng, 300)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_page_receipts(rng: Random) -> list[dict]:
    def generate_payload(seconds: float) -> dict:
        return {
            "stream_id": rng.choice(["main_stage"] * 8 + ["Main_Stage", "", None]),
            "image": rng.choice(["data:"] * 6 + ["", None]),
            "latency": rng.choice([None, None, -3.5, 41.25]),
            "epoch_sec": rng.choice(
                [None, None, 0.0, -5.0, at(seconds - 0.123456).timestamp()]
            ),
            "viewer_count": rng.choice([None, 0, 4, 9]),
            "message_id": rng.choice([f"m{rng.randrange(45)}"] * 8 + ["", None]),
            "sender": rng.choice(["ann", "", None]),
            "message_text": rng.choice(["hi", "", None]),
        }

    rows = []
    for receipt_id in _random_unique_ids(rng, 2400):
        page_id = rng.choice([1, 1, 2, rng.randrange(3, 60)])
        seconds = (
            rng.randrange(-500, 500) / 4
            if page_id < 3
            else round(_random_seconds(rng), 3)
        )
        event_names = (
            ["video_frame"] * 30
            + ["new_chat_message"] * 15
            + ["viewer_count_update"] * 6
        )
        rows.append(
            {
                "receipt_id": receipt_id,
                "page_id": page_id,
                "page_stream_id": {3: None, 4: ""}.get(page_id, "main_stage"),
                "received_at": at(seconds),
                "event_name": rng.choice(
                    event_names + ["connect"] * (page_id != 1) * 2
                ),
                "payload": generate_payload(seconds) if rng.random() < 0.97 else None,
            }
        )
    return rows


def _generate_stream_metrics(rng: Random) -> list[dict]:
    rows = []
    for row_id in _random_unique_ids(rng, 700):
        seconds = _random_seconds(rng, spread=700)
        metrics = make_report(
            processing_fps=rng.randrange(120) / 4,
            average_latency_ms=rng.choice(
                [-2.0, 40.0, 500.0, 500.25, 501.0, 502.5, 505.0, 9000.0]
            ),
            interval_sec=rng.choice([2.5, 5.0, 7.5]),
            viewer_count=rng.randrange(4),
            created_at=at(seconds + rng.choice([1, 1, 90_000])),
        )
        stream_id = rng.choice(STREAM_IDS + ["", f"brief-{rng.randrange(30)}"])
        populated_fields = {
            name: value for name, value in metrics.items() if rng.random() < 0.9
        }
        rows.append(
            {
                **populated_fields,
                "id": row_id,
                "stream_id": stream_id,
                "metrics_timestamp": at(seconds),
            }
        )
    return rows


def _generate_chat_surges() -> list[dict]:
    """Generate chat bursts at the boundaries of time slots, the baseline window and both thresholds."""
    sender_counts = {
        -610: 2,
        -310: 5,
        -300: 7,
        -290.000001: 3,
        -280: 11,
        20: 22,
        330: 9,
        340: 4,
    }
    messages = [
        (second, sender)
        for second, count in sender_counts.items()
        for sender in range(count)
    ]
    return [
        {
            "id": 10**9 + n,
            "stream_id": "surging",
            "sender_sid": f"s{sender}",
            "message_text": "",
            "sent_at": at(second),
        }
        for n, (second, sender) in enumerate(messages)
    ]


def _generate_chat_messages(
    rng: Random, chat_log: list[dict], count: int
) -> list[dict]:
    rows = []
    for row_id in _random_unique_ids(rng, count):
        kafka_record = rng.choice(chat_log)
        position = (
            kafka_record
            if rng.random() < 0.5 and kafka_record["kafka_offset"] < 200_000
            else {}
        )
        rows.append(
            {
                "id": row_id,
                "stream_id": rng.choice(STREAM_IDS + ["", "history only"]),
                "sender_sid": rng.choice(["ann", "Ann", "", f"s{rng.randrange(60)}"]),
                "message_text": rng.choice(["hi", "", " two\nlines "]),
                "sent_at": at(_random_seconds(rng)),
                "kafka_partition": position.get("kafka_partition") or None,
                "kafka_offset": position.get("kafka_offset"),
            }
        )
    return rows


def _generate_chat_inputs(rng: Random) -> list[dict]:
    texts = [
        "hi",
        "Hi",
        " a  b\n",
        "\x1c\xa0",
        "\N{ZERO WIDTH SPACE}",
        'say "\\n"',
        "\x00",
        "",
        None,
    ]
    rows = [
        {
            "seq": seq,
            "sid": rng.choice(["", "abc", "abcdefgh", "\N{GRINNING FACE}" * 7]),
            "stream_id": rng.choice(
                NULLABLE_STREAM_IDS + [" main_stage\t"] * 4 + ["x" * 256]
            ),
            "message": rng.choice(texts * 6 + ["\xe9" * 32_768]),
            "ts": at(_random_seconds(rng)),
        }
        for seq in _random_unique_ids(rng, 450)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_frame_files(rng: Random) -> list[dict]:
    folders = [
        "captures/main_stage/",
        "captures/a b=%/",
        "deep/er/007/",
        "captures//",
        "",
    ]
    return [
        {
            "file_path": f"{rng.choice(folders)}{index}{rng.choice(['.jpg', '.JPG', '.jpeg', '.txt'])}",
            "modified_at": at(
                rng.choice([0, 0.033333, 0.033334, 0.1, rng.randrange(200) / 100])
            ),
            "file_bytes": 5,
            "file_content": rng.randbytes(rng.choice([0, 5, 5, 5])),
        }
        for index in range(200)
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for each of the service's tables, keyed by table name."""
    rng = Random(seed)
    chat_log = _generate_kafka_log(rng, 400, _generate_chat_payload)
    return {
        "video_log": _generate_kafka_log(rng, 400, _generate_chunk_payload),
        "metrics_log": _generate_kafka_log(rng, 600, _generate_report_payload),
        "chat_log": chat_log,
        "stream_metrics": _generate_stream_metrics(rng),
        "chat_messages": _generate_chat_messages(rng, chat_log, 500)
        + _generate_chat_surges(),
        "chat_messages_old": _generate_chat_messages(rng, chat_log, 60),
        "chat_inputs": _generate_chat_inputs(rng),
        "viewer_events": _viewer_events(rng),
        "frame_files": _generate_frame_files(rng),
        "frame_arrivals": _generate_frame_arrivals(rng),
        "control_events": _generate_control_events(rng),
        "page_receipts": _generate_page_receipts(rng),
    }
