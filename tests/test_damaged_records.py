"""Fuzz tests checking that corrupted records validate as in a pure Python reference and cause no task failures.

All records and corruptions are synthetic.
"""

import json
import math
import pickle
import re
import zlib
from datetime import datetime, timezone
from random import Random

from streamlens.operators import chat, frames, reports
from streamlens.schemas import REPORT_MEASURES
from tests.support import (
    assert_rows_equal,
    make_chat_message,
    make_kafka_record,
    make_report,
    rows_of,
    create_df,
)

CORRUPTION_FRAGMENTS = [
    *(bytes([byte]) for byte in b'{}[]",:.-e09 \n\\\x00\xc3\xff'),
    b"null",
    b"true",
    b'"7"',
    b"e99",
    b"",
]


def generate_corrupted_variants(
    original: bytes, fragments: list[bytes], count: int = 6000
) -> list[bytes]:
    rng, variants = Random(5), []
    for _ in range(count):
        content = original
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(content) + 1)
            content = (
                content[:start]
                + rng.choice(fragments)
                + content[start + rng.choice([0, 1, 1, 3, 4, 12]) :]
            )
        variants.append(content)
    return variants


def create_log_df(spark, values):
    return create_df(
        spark,
        "chat_log",
        [make_kafka_record(offset, value) for offset, value in enumerate(values)],
    )


def parse_number(value, sql_type: str = "double"):
    is_integral = sql_type != "double"
    if isinstance(value, str):
        numeric_match = re.fullmatch(
            (
                r"\s*[+-]?\d+\s*"
                if is_integral
                else r"\s*[+-]?(\d+\.?\d*|\.\d+)(e-?\d+)?\s*"
            ),
            value,
        )
        value = (int if is_integral else float)(value) if numeric_match else None
    if not isinstance(value, int | float) or not math.isfinite(value):
        return None
    limit = 2**31 if sql_type == "int" else 2**63
    return (
        (int(value) if -limit <= int(value) < limit else None)
        if is_integral
        else float(value)
    )


def parse_timestamp(value):
    seconds = parse_number(value)
    is_in_range = seconds is not None and 0 <= seconds < 253_402_300_800
    return datetime.fromtimestamp(seconds, timezone.utc) if is_in_range else None


def as_text(value) -> str:
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def expected_report_result(value: bytes):
    """Return the reject reason for an invalid report, or the values to store for a valid one."""
    try:
        fields = json.loads(value.decode(errors="ignore"))
    except ValueError:
        return "bad_json"
    if not isinstance(fields, dict):
        return "not_an_object"
    if any(
        fields.get(name) is None
        for name in make_report()
        if name != reports.OPTIONAL_FIELD
    ):
        return "missing_field"
    measures = {
        name: parse_number(fields.get(name), sql_type)
        for name, sql_type in REPORT_MEASURES.items()
    }
    timestamp = parse_timestamp(fields["timestamp"])
    if timestamp is None or any(
        measures[name] is None and fields.get(name) is not None for name in measures
    ):
        return "bad_value"
    return as_text(fields["stream_id"]), timestamp, *measures.values()


def expected_chat_result(value: bytes):
    """Return the reject reason for an invalid chat message, or the values to store for a valid one."""
    try:
        fields = json.loads(value.decode())
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    if not isinstance(fields, dict) or not fields.get("stream_id"):
        return "no_stream_id"
    if not fields.keys() >= make_chat_message().keys():
        return "missing_field"
    stream_id, sender, text, timestamp = (fields[name] for name in chat.MESSAGE_FIELDS)
    if not as_text(stream_id).strip():
        return "blank_stream_id"
    if isinstance(timestamp, bool) or parse_timestamp(timestamp) is None:
        return "bad_timestamp"
    sender = "Unknown" if sender is None else as_text(sender)
    text = "" if text is None else as_text(text)
    return as_text(stream_id).strip(), sender, text, parse_timestamp(timestamp)


def assert_validation_results(accepted_df, rejected_df, expected_results):
    assert_rows_equal(
        accepted_df,
        [
            (f"0-{n}", *result)
            for n, result in enumerate(expected_results)
            if isinstance(result, tuple)
        ],
    )
    reasons = [
        (n, result)
        for n, result in enumerate(expected_results)
        if isinstance(result, str)
    ]
    assert_rows_equal(rejected_df.select("kafka_offset", "reject_reason"), reasons)


def test_corrupted_report_validation_matches_reference(spark):
    values = generate_corrupted_variants(
        json.dumps(make_report(0.123456)).encode(), CORRUPTION_FRAGMENTS
    )
    validated_df = reports.validate(create_log_df(spark, values))
    accepted_df = reports.accepted(validated_df).select(
        "id", *reports.REPORT_KEY, *REPORT_MEASURES
    )
    assert_validation_results(
        accepted_df,
        reports.rejected(validated_df),
        [expected_report_result(value) for value in values],
    )


def test_lenient_parser_returns_nulls_for_malformed_reports(spark):
    def parse_expected_fields(value: bytes) -> tuple:
        try:
            fields = json.loads(value.decode(errors="replace"))
        except ValueError:
            fields = None
        stream_id, frame_count = map(
            (fields if type(fields) is dict else {}).get, ("stream_id", "frame_count")
        )
        return None if stream_id is None else as_text(stream_id), (
            frame_count if type(frame_count) is int else None
        )

    values = generate_corrupted_variants(
        json.dumps(make_report(0.123456)).encode(), CORRUPTION_FRAGMENTS
    )
    parsed_df = reports.parse(create_log_df(spark, values)).select(
        "log_offset", "stream_id", "frame_count"
    )
    assert_rows_equal(
        parsed_df,
        [
            (offset, *parse_expected_fields(value))
            for offset, value in enumerate(values)
        ],
    )


def test_corrupted_chat_validation_matches_reference(spark):
    values = generate_corrupted_variants(
        json.dumps(make_chat_message(0.123456)).encode(), CORRUPTION_FRAGMENTS
    )
    validated_df = chat.validate(create_log_df(spark, values))
    accepted_df = chat.accepted(validated_df).select("id", *chat.STORED_MESSAGE_COLUMNS)
    assert_validation_results(
        accepted_df,
        chat.get_rejected_records(validated_df),
        [expected_chat_result(value) for value in values],
    )


def test_corrupted_pickles_do_not_crash_decoder(spark):
    item = {"frame": b"xyz", "timestamp": 12.5, "stream_id": "a", "frame_bytes": 3}
    all_bytes = [bytes([byte]) for byte in range(256)]
    values = [
        zlib.compress(content)
        for content in generate_corrupted_variants(
            pickle.dumps([item, item], protocol=3), all_bytes
        )
    ]
    reasons = rows_of(
        frames.summarize_chunks(frames.decode(create_log_df(spark, values))),
        "reject_reason",
    )
    assert len(reasons) == len(values) and {
        (None,),
        ("bad_pickle",),
        ("bad_frame",),
    } <= set(reasons)
