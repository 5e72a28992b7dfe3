"""Tests for parsing, validating and storing JSON records. All records, including corrupt ones, are synthetic."""

import json

import pytest

from streamlens.operators import chat, reports
from streamlens.plans import chat as chat_plans
from streamlens.plans import metrics as metrics_plans
from streamlens.plans import sql
from tests.support import (
    assert_rows_equal,
    at,
    make_chat_message,
    make_kafka_record,
    make_report,
    rows_of,
    run_sql,
    create_df,
    omit_fields,
)


def create_log_df(spark, values):
    return create_df(
        spark,
        "chat_log",
        [make_kafka_record(offset, value) for offset, value in enumerate(values)],
    )


def to_json_with_literal(fields: dict, field_name: str, literal: str) -> str:
    """Serialize `fields` to JSON, inserting `literal` verbatim as the value of `field_name`."""
    return json.dumps({**fields, field_name: "@"}).replace('"@"', literal)


# Suffixes that try to close the JSON envelope the parser wraps around each record.
ENVELOPE_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"read_to_end":true} junk',
    '],"objects":[{}',
    ',0],"x":[1',
]

CHAT_CASES = [
    (make_chat_message(), None),
    (make_chat_message(text=None, sender=None), None),
    (make_chat_message(stream_id="0", timestamp=" 12.5 "), None),
    (make_chat_message(stream_id=True, timestamp=0), None),
    (
        make_chat_message(stream_id=" " + "\N{GRINNING FACE}" * 255, text="x" * 65_535),
        None,
    ),
    (f" {json.dumps(make_chat_message())}\n", None),
    ('{"stream_id": "", ' + json.dumps(make_chat_message())[1:], None),
    (None, "empty"),
    (b"", "empty"),
    (b"\xffA", "bad_utf8"),
    (b'"\xed\xa0\x80"', "bad_utf8"),
    (" ", "bad_json"),
    ("{bad", "bad_json"),
    (str(make_chat_message()), "bad_json"),
    (json.dumps(make_chat_message()) + " x", "bad_json"),
    (json.dumps(make_chat_message()) * 2, "bad_json"),
    (json.dumps(make_chat_message()) + "}", "bad_json"),
    (json.dumps(make_chat_message()) + ', "more": 1', "bad_json"),
    (json.dumps(make_chat_message())[:-1], "bad_json"),
    *(
        (json.dumps(make_chat_message()) + suffix, "bad_json")
        for suffix in ENVELOPE_INJECTION_SUFFIXES
    ),
    (
        to_json_with_literal(make_chat_message(), "text", '{"k": 1, "k": 2}') + " x",
        "bad_json",
    ),
    (
        to_json_with_literal(make_chat_message(), "text", '{"k": 1, "k": 2, \'j\': 3}'),
        "bad_json",
    ),
    (
        to_json_with_literal(
            make_chat_message(stream_id=0), "text", '{"k": 1, "k": 2}'
        ),
        "no_stream_id",
    ),
    ("[1, 2", "bad_json"),
    ("1, 2", "bad_json"),
    (
        f"{json.dumps(make_chat_message())}, {json.dumps(make_chat_message())}",
        "bad_json",
    ),
    (json.dumps([make_chat_message()]), "no_stream_id"),
    ("null", "no_stream_id"),
    ('""', "no_stream_id"),
    (omit_fields(make_chat_message(), "stream_id", "text"), "no_stream_id"),
    *(
        (make_chat_message(stream_id=falsy), "no_stream_id")
        for falsy in (None, "", 0, 0.0, False, [], {})
    ),
    (omit_fields(make_chat_message(stream_id=" "), "sender"), "missing_field"),
    (make_chat_message(stream_id="\t\x1c", timestamp="soon"), "blank_stream_id"),
    *(
        (make_chat_message(timestamp=invalid), "bad_timestamp")
        for invalid in (None, True, "", "1d", "NaN", -1, 1.7e12, [1])
    ),
    (to_json_with_literal(make_chat_message(), "timestamp", "1e999"), "bad_timestamp"),
    (make_chat_message(stream_id="x" * 256), "too_long"),
    (make_chat_message(text="\xe9" * 32_768), "too_long"),
]


def test_chat_reject_reason_is_first_failed_check(spark):
    validated_df = chat.validate(
        create_log_df(spark, [value for value, _ in CHAT_CASES])
    )
    expected = [(offset, reason) for offset, (_, reason) in enumerate(CHAT_CASES)]
    assert_rows_equal(validated_df.select("kafka_offset", "reject_reason"), expected)


def test_rejects_reports_with_envelope_injection_or_malformed_string(spark):
    valid_json = json.dumps(make_report(stream_id="a]"))
    log_df = create_log_df(
        spark,
        [
            valid_json,
            valid_json.replace('a]"', "a\x01"),
            *(valid_json + suffix for suffix in ENVELOPE_INJECTION_SUFFIXES),
        ],
    )
    assert (
        rows_of(reports.validate(log_df), "reject_reason")
        == [(None,)] + [("bad_json",)] * 5
    )
    assert (
        rows_of(reports.parse(log_df), "stream_id", "frame_count")
        == [("a]", 100)] + [(None, None)] * 5
    )


def test_accepts_duplicate_nested_keys(spark):
    texts = ['{"k":1,"k":2}', '[{"a":{"k":1,"k":2},"sender":"inner"}]']
    log_df = create_log_df(
        spark,
        [
            to_json_with_literal(
                make_chat_message(stream_id="0", sender='s":"\\'), "text", text
            )
            for text in texts
        ],
    )
    accepted_df = chat.accepted(chat.validate(log_df)).select(
        *chat.STORED_MESSAGE_COLUMNS
    )
    assert rows_of(accepted_df) == [("0", 's":"\\', text, at(0)) for text in texts]


def test_normalizes_chat_messages_for_storage(spark):
    values = [
        make_chat_message(
            0.000001,
            stream_id="\xa0a b\n",
            sender="\N{GRINNING FACE}" * 41,
            text=" hi ",
        ),
        make_chat_message(stream_id=7, sender=None, text=None),
        make_chat_message(stream_id=1.0, sender=False, text={"z": 1, "a": [None]}),
    ]
    accepted_df = chat.accepted(chat.validate(create_log_df(spark, values))).select(
        "id", *chat.STORED_MESSAGE_COLUMNS
    )
    expected = [
        ("0-0", "a b", "\N{GRINNING FACE}" * 40, " hi ", at(0.000001)),
        ("0-1", "7", "Unknown", "", at(0)),
        ("0-2", "1.0", "false", '{"z":1,"a":[null]}', at(0)),
    ]
    assert_rows_equal(accepted_df, expected)


REPORT_CASES = [
    (make_report(), None, []),
    (
        omit_fields(make_report(stream_id="", viewer_count=0), "latency_stddev_ms"),
        None,
        [],
    ),
    (b"\xfe" + json.dumps(make_report()).encode(), None, []),
    (None, "bad_json", []),
    (b"\xff", "bad_json", []),
    (json.dumps(make_report()) + "]", "bad_json", []),
    ("null", "not_an_object", []),
    (json.dumps([make_report()]), "not_an_object", []),
    (
        omit_fields(make_report(viewer_count=None, frame_count="x"), "timestamp"),
        "missing_field",
        ["timestamp", "viewer_count"],
    ),
    (make_report(latency_stddev_ms="x"), "bad_value", []),
    (make_report(stream_id="x" * 256), "bad_value", []),
    (make_report(timestamp=253_402_300_800), "bad_value", []),
    (make_report(kafka_last_offset=2**63), "bad_value", []),
    *(
        (make_report(frame_count=invalid), "bad_value", [])
        for invalid in ("2.7", "true", "", 2**31, 3e9, [1], {})
    ),
    *(
        (make_report(processing_fps=invalid), "bad_value", [])
        for invalid in ("NaN", "Infinity", "1e999", "0x1p3", "1f", [])
    ),
    (to_json_with_literal(make_report(), "processing_fps", "1e999"), "bad_value", []),
]


def test_report_validation_returns_reject_reason_and_missing_fields(spark):
    validated_df = reports.validate(
        create_log_df(spark, [case[0] for case in REPORT_CASES])
    )
    expected = [(offset, *case[1:]) for offset, case in enumerate(REPORT_CASES)]
    assert_rows_equal(
        validated_df.select("kafka_offset", "reject_reason", "missing_fields"), expected
    )


# Each case is (field name, JSON literal, value stored by the writer, value parsed by the monitor).
FIELD_CASES = [
    ("frame_count", "2.7", 2, None),
    ("frame_count", "-2.7", -2, None),
    ("frame_count", "5.0", 5, None),
    ("frame_count", "1e2", 100, None),
    ("frame_count", "2147483647.5", 2**31 - 1, None),
    ("frame_count", '"-8"', -8, None),
    ("frame_count", "true", 1, None),
    ("kafka_last_offset", str(2**63 - 1), 2**63 - 1, 2**63 - 1),
    ("processing_fps", "3", 3.0, 3.0),
    ("processing_fps", '"1.5"', 1.5, None),
    ("processing_fps", "false", 0.0, None),
    ("stream_id", "12", "12", "12"),
    ("stream_id", '{"b": 1.0, "a": 2}', '{"b":1.0,"a":2}', '{"b":1.0,"a":2}'),
    ("stream_id", '" a "', " a ", " a "),
]


def test_writer_coerces_values_that_monitor_parses_as_null(spark):
    log_df = create_log_df(
        spark,
        [
            to_json_with_literal(make_report(), field, literal)
            for field, literal, _, _ in FIELD_CASES
        ],
    )
    stored_rows = (
        reports.accepted(reports.validate(log_df)).orderBy("log_offset").collect()
    )
    parsed_rows = reports.parse(log_df).orderBy("log_offset").collect()
    for (field, literal, *expected), stored_row, parsed_row in zip(
        FIELD_CASES, stored_rows, parsed_rows, strict=True
    ):
        assert [stored_row[field], parsed_row[field]] == expected, literal
        assert parsed_row.kafka_partition == 1


def test_monitor_nulls_mistyped_field_but_all_fields_of_malformed_record(spark):
    mistyped = [
        make_report(frame_count={"viewer_count": 9}),
        make_report(processing_fps="NaN"),
        make_report(frame_count=2**31),
    ]
    malformed = [
        json.dumps(make_report())[:-1],
        json.dumps([make_report()]),
        {"VIEWER_COUNT": 3},
    ]
    parsed_df = reports.parse(create_log_df(spark, mistyped + malformed)).orderBy(
        "log_offset"
    )
    expected = [(None, 20.0, 3), (100, None, 3), (None, 20.0, 3)] + [
        (None, None, None)
    ] * 3
    assert (
        rows_of(parsed_df, "frame_count", "processing_fps", "viewer_count") == expected
    )


@pytest.mark.parametrize(
    ("query", "statement", "position"),
    [
        (
            chat_plans.chat_store_ingest,
            "storable_chat",
            "kafka_partition || '-' || kafka_offset",
        ),
        (
            metrics_plans.metrics_store_ingest,
            "storable_reports",
            "log_partition || '-' || log_offset",
        ),
    ],
    ids=["chat", "metrics"],
)
def test_writers_store_exactly_the_valid_records(
    spark, data_dir, query, statement, position
):
    stored_df = query(spark, data_dir)
    assert stored_df.filter("created_at IS NULL").isEmpty()
    expected = run_sql(
        data_dir, f"SELECT {position} AS id, * FROM ({sql.load_statement(statement)})"
    )
    actual_df = stored_df.drop("created_at")
    assert_rows_equal(actual_df, expected.select(actual_df.columns))
