"""Strict parsing of lines that should each contain exactly one JSON object.

Spark's JSON reader stops after the first value of a line and unpacks arrays, so it accepts
``{...} junk`` and ``[{...}]``. This module parses each line as the first element of a two-element array.
The second element is a sentinel that is only reached if the line is one complete value and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    substring,
    transform,
    transform_values,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_sentinel(line: Column) -> Column:
    # The sentinel value is the line's own hash, which the line cannot contain by accident.
    return concat(
        lit("["), line, lit(',{"_end":'), xxhash64(line).cast("string"), lit("}]")
    )


def _has_valid_sentinel(values: Column, line: Column) -> Column:
    return get(values, 0).isNotNull() & get(values, 1)["_end"].eqNullSafe(
        xxhash64(line).cast("string")
    )


def is_json_object(line: Column) -> Column:
    """Return whether the line is exactly one well-formed JSON object, regardless of its fields. Never null."""
    values = from_json(
        _with_sentinel(line), "array<struct<_end:string>>", STRICT_JSON_OPTIONS
    )
    return exists(array(values), lambda parsed: _has_valid_sentinel(parsed, line))


def parse_json_object(line: Column, schema: str) -> Column:
    """Parse the line into a struct matching ``schema``, or null if it is not exactly one JSON object."""

    def extract_record(parsed: Column) -> Column:
        # Most lines need only one parse. The fallback distinguishes malformed JSON from field type mismatches.
        is_valid = parsed["error"].isNull() & _has_valid_sentinel(
            parsed["_marked"], line
        )
        fallback = when(
            is_json_object(line), from_json(line, schema, STRICT_JSON_OPTIONS)
        )
        return when(is_valid, parsed["_marked"][0].dropFields("_end")).otherwise(
            fallback
        )

    # Spark recovers from some field-level errors, and only reports them when the top-level value is an object.
    wrapped = concat(lit('{"_marked":'), _with_sentinel(line), lit("}"))
    wrapper_schema = f"_marked array<struct<{schema}, _end string>>, error string"
    parsed = from_json(
        wrapped,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    return transform(array(parsed), extract_record)[0]


def json_field_types(line: Column) -> Column:
    """Map each top-level key of the line's JSON object to the JSON type of its value."""
    # The string "1" and the number 1 are indistinguishable when read as text. Replace all non-key strings
    # with empty strings first, so that the first character of a value identifies its type.
    string_pattern = r'(?:[^"\\]++|\\.)*+'
    masked = regexp_replace(
        line, rf'"({string_pattern})"(?=\s*+:)|"{string_pattern}"', '"$1"'
    )

    def infer_json_type(_: Column, text: Column) -> Column:
        first_char = substring(text, 1, 1)
        return (
            when(text.isNull(), "null")
            .when(first_char == "", "string")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    return transform_values(
        from_json(masked, "map<string,string>", STRICT_JSON_OPTIONS), infer_json_type
    )
