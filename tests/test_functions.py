"""Tests comparing column expressions with Python's built-in string, bytes and datetime handling."""

import base64
import math
import sys
from datetime import datetime, timezone
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, from_json, lit

from streamlens.functions import clock, numbers, text
from tests.support import rows_of, create_df

few_large_examples = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
VALUE_COLUMN = "value"


def large_lists(element_strategy):
    return st.lists(element_strategy, min_size=100, max_size=150)


def evaluate_expressions(spark, sql_type, values, *expressions):
    df = create_df(spark, f"{VALUE_COLUMN} {sql_type}", [(value,) for value in values])
    return rows_of(
        df.select(
            *(expression.alias(f"c{n}") for n, expression in enumerate(expressions))
        )
    )


def test_strip_matches_python_whitespace_handling(spark):
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    values = [
        f"{text.WHITE_SPACE}a \n b{text.WHITE_SPACE}",
        text.WHITE_SPACE,
        "\N{ZERO WIDTH SPACE} ",
        "",
    ]
    assert evaluate_expressions(spark, "string", values, text.strip(VALUE_COLUMN)) == [
        (value.strip(),) for value in values
    ]


# Fragments of valid, truncated, overlong and surrogate UTF-8 sequences.
BYTE_FRAGMENTS = [
    b"a",
    b"\xc3",
    b"\xa9",
    b"\xe2\x82",
    b"\xf0\x9f",
    b"\x98\x80",
    b"\xed\xa0",
    b"\xc0",
    b"\xe0",
    b"\xff",
]


@few_large_examples
@given(
    large_lists(
        st.lists(st.sampled_from([*BYTE_FRAGMENTS, b"\xef\xbf\xbd"]), max_size=6).map(
            b"".join
        )
    )
)
def test_utf8_decoding_matches_python_replace_and_ignore_modes(spark, values):
    json_array_col = concat(lit(b'["'), col(VALUE_COLUMN), lit(b'"]'))
    ignore_mode_col = from_json(
        text.decode_json_utf8_ignore(json_array_col), "array<string>"
    )[0]
    expected = [
        (value.decode(errors="replace"), value.decode(errors="ignore"))
        for value in values
    ]
    assert (
        evaluate_expressions(
            spark,
            "binary",
            values,
            text.decode_utf8_replace(col(VALUE_COLUMN)),
            ignore_mode_col,
        )
        == expected
    )


def test_data_urls_have_no_line_breaks(spark):
    images = [bytes(range(length)) for length in (0, 1, 57, 58, 255)]
    expected = [
        (text.JPEG_URL_PREFIX + base64.b64encode(image).decode(),) for image in images
    ]
    assert (
        evaluate_expressions(spark, "binary", images, text.jpeg_data_url(VALUE_COLUMN))
        == expected
    )


@few_large_examples
@given(large_lists(st.floats(0, 253_402_300_799) | st.floats()))
@example(
    [
        0.0,
        -1e-9,
        1749758488.9999996,
        1749758488.1234565,
        253_402_300_800.0,
        math.nan,
        math.inf,
    ]
)
def test_from_epoch_seconds_rounds_to_nearest_microsecond(spark, values):
    def to_datetime(seconds):
        return (
            datetime.fromtimestamp(seconds, timezone.utc)
            if 0 <= seconds < 253_402_300_800
            else None
        )

    assert evaluate_expressions(
        spark, "double", values, clock.from_epoch_seconds(col(VALUE_COLUMN))
    ) == [(to_datetime(v),) for v in values]


@few_large_examples
@given(large_lists(st.datetimes(datetime(1900, 1, 1), timezones=st.just(timezone.utc))))
@example(
    [
        datetime(2025, *day, hour, 15, tzinfo=timezone.utc)
        for day in ((3, 9), (11, 2))
        for hour in range(7)
    ]
)
def test_dates_and_labels_use_utc_regardless_of_session_timezone(spark, values):
    label_cols = (
        clock.utc_date(VALUE_COLUMN),
        clock.utc_hour_label(VALUE_COLUMN),
        clock.utc_minute_label(VALUE_COLUMN),
    )
    expected = [
        (time.date(), f"{time:%Y-%m-%d %H}", f"{time:%H:%M}") for time in values
    ]
    assert evaluate_expressions(spark, "timestamp", values, *label_cols) == expected


def test_rounded_ratio_rounds_ties_toward_positive_infinity(spark):
    thousandths = [*range(-3000, 3000, 5), 2_675, 10**12 + 5]
    expected = [
        (math.floor(Fraction(value, 10) + Fraction(1, 2)) / 100,)
        for value in thousandths
    ]
    assert (
        evaluate_expressions(
            spark,
            "bigint",
            thousandths,
            numbers.rounded_ratio(col(VALUE_COLUMN), 1e3, 2),
        )
        == expected
    )
