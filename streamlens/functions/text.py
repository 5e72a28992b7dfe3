"""String and binary column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    btrim,
    col,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    try_validate_utf8,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Data URL prefix for Base64-encoded images sent to a browser.
JPEG_URL_PREFIX = "data:image/jpeg;base64,"

_REPLACEMENT_CHARACTER = "\ufffd"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def default_if_empty(column: str, default: Column) -> Column:
    """Replace nulls and empty strings in `column` with `default`."""
    return when(is_non_empty(column), col(column)).otherwise(default)


def decode_utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any sequence is invalid."""
    return try_validate_utf8(data.cast("string"))


def decode_utf8_replace(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def decode_json_utf8_ignore(data: Column) -> Column:
    """Decode a JSON document as UTF-8, dropping invalid sequences.

    Any U+FFFD already in the input is JSON-escaped first so that it is preserved.
    """
    text = data.cast("string")
    replacement_char = lit(_REPLACEMENT_CHARACTER)
    sanitized = replace(
        make_valid_utf8(replace(text, replacement_char, lit(r"\ufffd"))),
        replacement_char,
    )
    return when(is_valid_utf8(text), text).otherwise(sanitized)


def jpeg_data_url(image: Column | str) -> Column:
    """Encode JPEG bytes as a data URL, removing the line breaks Spark inserts into Base64."""
    return concat(lit(JPEG_URL_PREFIX), replace(base64(image), lit("\r\n")))


def log_position_id() -> Column:
    """Format a row's log position as '<partition>-<offset>', or null if either part is null."""
    return concat(
        col("kafka_partition").cast("string"),
        lit("-"),
        col("kafka_offset").cast("string"),
    )
