"""Strict JSON parsing and field conversion using only built-in Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    rlike,
    size,
    startswith,
    struct,
    to_json,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_PATTERN = r"^\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def _parse_document(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct of `objects`, `read_to_end` and `faulty_text`.

    Spark stops after the first value and would accept `{} junk`, so the input is wrapped in an envelope that
    forces a full parse. `read_to_end` is null if the input is truncated or has trailing garbage. `faulty_text`
    is the corrupt record column, set if any part failed to parse.
    """
    envelope = concat(lit('{"objects":['), text, lit('],"read_to_end":true}'))
    schema = (
        f"objects array<struct<{fields_ddl}>>, read_to_end boolean, faulty_text string"
    )
    return from_json(
        envelope,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "faulty_text"},
    )


def _is_single_value(text: Column) -> Column:
    """Check that `text` is exactly one JSON value. An extra element detects input that closes the wrapper array."""
    length, padded_length = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return length.eqNullSafe(1) & padded_length.eqNullSafe(2)


def _extract_single_object(document: Column, text: Column) -> Column:
    """Return the parsed object if it spans all of `text`, otherwise null.

    Input is only reparsed if it was flagged as corrupt or could close the envelope early.
    """
    is_well_formed = (
        isnull(document["faulty_text"]) & ~text.contains("]")
    ) | _is_single_value(text)
    has_single_object = document["read_to_end"] & (size(document["objects"]) == 1)
    return when(has_single_object & is_well_formed, get(document["objects"], 0))


def _mask_nested_containers(text: Column) -> Column:
    """Replace non-empty containers in a valid JSON object with a placeholder, since variants reject duplicate keys."""
    fields = from_json(text, "map<string, string>")
    # 7 and "7" parse to the same string, so prefix every JSON string with a type tag to tell them apart.
    tagged_fields = from_json(
        regexp_replace(text, _JSON_STRING_PATTERN, '"s$1'), "map<string, string>"
    )

    def quote_string(string: Column) -> Column:
        return btrim(to_json(array(string)), lit("[]"))

    def serialize_entry(entry: Column, tagged: Column) -> Column:
        non_string = when(tagged.rlike(r"^[\[{]\s*[^\s\]}]"), "[0]").otherwise(
            coalesce(tagged, lit("null"))
        )
        value = when(tagged.startswith("s"), quote_string(entry["value"])).otherwise(
            non_string
        )
        return concat(quote_string(entry["key"]), lit(":"), value)

    members = zip_with(map_entries(fields), map_values(tagged_fields), serialize_entry)
    return concat(lit("{"), array_join(members, ","), lit("}"))


def with_typed_object(
    rows: DataFrame, name: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add the struct column `name` by parsing `text` as a JSON object with the schema `fields_ddl`.

    Fields with the wrong JSON type are null. The whole struct is null if `text` is not a JSON object.
    """
    parsed_df = rows.withColumn(name, _parse_document(text, fields_ddl))
    return _with_optimization_barrier(
        parsed_df.withColumn(name, _extract_single_object(col(name), text)), [name]
    )


def _with_optimization_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass expensive columns through a generator so that filter pushdown cannot reparse them for each predicate."""
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        inline(array(struct(*columns))),
    )


def to_json_bytes(*fields: Column | str) -> Column:
    """Serialize `fields` as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


class JsonField:
    """A field of `JsonRecords` that preserves its original JSON type."""

    def __init__(self, name: str):
        self._name = name
        self._value = col(f"_object.{name}")
        self._token = col(f"_token_{name}")
        self._string = self._value.try_cast("string")

    @property
    def is_absent(self) -> Column:
        """Whether the key is missing. An explicit null counts as present."""
        return isnull(self._token)

    @cached_property
    def is_null(self) -> Column:
        """Whether the key is missing or its value is null."""
        return self.is_absent | (self._token == "null")

    @property
    def is_falsy(self) -> Column:
        """Whether the value is missing, null, false, zero, or an empty string or container."""
        return self.is_null | self._token.isin(
            "false", "0", "0.0", "-0.0", '""', "[]", "{}"
        )

    @cached_property
    def is_string(self) -> Column:
        """Whether the value is a JSON string."""
        return startswith(self._token, lit('"'))

    def text(self) -> Column:
        """Return strings and nulls unchanged, and any other value as compact JSON."""
        # A variant would render 1.0 as 1 and reorder keys, so the rare non-string value is reparsed from the source.
        raw_value = from_json("_json_text", f"`{self._name}` string")[self._name]
        return when(self.is_string, self._string).when(~self.is_null, raw_value)

    def number(self) -> Column:
        """Return a JSON number as a double, or null for any other type."""
        return when(~self.is_null, self._token.try_cast("double"))

    def decimal(self) -> Column:
        """Return a number or numeric string as a double, otherwise null."""
        return self._if_spelled(_DECIMAL_PATTERN, "double").otherwise(self.number())

    def coerced(self, sql_type: str) -> Column:
        """Cast a number, numeric string or boolean to 'double', 'int' or 'bigint'; null if invalid or out of range.

        For integer types, the number 2.7 is truncated to 2 but the string "2.7" becomes null.
        """
        # The variant cast handles booleans and fractions, but it is slow, so it is only a fallback.
        fallback = self._value.try_cast(sql_type)
        if sql_type != "double":
            return self._if_spelled(_INTEGER_PATTERN, sql_type).otherwise(
                coalesce(self._token.try_cast(sql_type), fallback)
            )
        value = self._if_spelled(_DECIMAL_PATTERN, sql_type).otherwise(
            coalesce(self.number(), fallback)
        )
        return when(F.abs(value) < math.inf, value)

    def _if_spelled(self, pattern: str, sql_type: str) -> Column:
        return when(
            self.is_string,
            when(rlike(self._string, lit(pattern)), self._string.try_cast(sql_type)),
        )


class JsonRecords:
    """Rows of untrusted JSON, parsed once and reused across validations and conversions.

    `records["name"]` returns a field, and `records.select(...)` evaluates expressions built from fields.
    """

    def __init__(self, rows: DataFrame, text: Column, field_names: Sequence[str]):
        variant_ddl = ", ".join(f"`{name}` variant" for name in field_names)
        source = col("_json_text")
        document = col("_document")
        is_valid = isnotnull(document["read_to_end"]) & _is_single_value(source)
        parsed = when(
            isnull(document["faulty_text"]), _extract_single_object(document, source)
        )
        # Duplicate keys in a nested object break variant parsing, so validate such input without extracting fields.
        syntax_check = from_json(
            source,
            "fault string",
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
        )
        is_object = (
            source.rlike(r"^\s*\{")
            & isnull(syntax_check["fault"])
            & _is_single_value(source)
        )
        self._fields = {name: JsonField(name) for name in field_names}
        self._rows = (
            rows.withColumn("_json_text", text)
            .withColumn("_document", _parse_document(source, variant_ddl))
            .withColumn(
                "_object",
                parsed.when(
                    is_object, from_json(_mask_nested_containers(source), variant_ddl)
                ),
            )
            .withColumns(
                {f"_token_{name}": to_json(f"_object.{name}") for name in field_names}
            )
        )
        self.is_text = isnotnull(source)
        self.is_object = isnotnull("_object")
        self.is_json = self.is_object | is_valid

    def __getitem__(self, name: str) -> JsonField:
        return self._fields[name]

    def select(self, *columns: Column | str) -> DataFrame:
        """Select `columns`, which may reference JSON fields or columns of the input DataFrame."""
        selected_df = self._rows.select(*columns)
        return _with_optimization_barrier(selected_df, selected_df.columns)
