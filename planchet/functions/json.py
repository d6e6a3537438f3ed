"""Strict JSON parsing and accessors for variant values.

Spark's parsers stop after the first value and ignore trailing content. To reject input such as ``{"id": 1} oops``, the
text is parsed inside a wrapper that ends with a sentinel, which is reached only if the text is exactly one value.

These parsers also fail at a nesting depth of about 1,000, so such values are treated as invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    decode,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from planchet.functions.sharing import bind_once

_END_MARKER = "planchet_end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}

# Falsy JSON values, as serialized by ``to_json``.
_FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_variant(text: Column) -> Column:
    """Parse the text as a variant. Return null unless it is exactly one valid JSON value."""
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))

    def unwrap_if_valid(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == _END_MARKER,
            variant_at(pair, "$[0]"),
        )

    return bind_once(wrapped, unwrap_if_valid)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse the text as a struct with schema ``fields_ddl``. Return null unless it is exactly one valid JSON object.

    A field that does not match its declared type is null. Spark reports schema mismatches and syntax errors the same
    way, so the few affected records are parsed a second time to distinguish them.
    """
    wrapped = concat(
        lit(f'{{"{_END_MARKER}":['), text, lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_END_MARKER} array<struct<{fields_ddl}, {_END_MARKER} boolean>>, unread string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        pair = result[_END_MARKER]
        is_single_value = (array_size(pair) == 2) & get(pair, 1)[_END_MARKER]
        is_valid = result["unread"].isNull() | parse_variant(text).isNotNull()
        return when(is_single_value & is_valid, get(pair, 0).dropFields(_END_MARKER))

    return bind_once(parsed, unwrap_if_valid)


def quote_non_integer_numbers(text: Column, *keys: str) -> Column:
    """Quote the numbers under the given JSON keys that have a fraction or an exponent.

    Spark parses such numbers as doubles even when the target field is a string, which would lose precision.
    """
    number_pattern = (
        r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
    )
    return regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*+:\s*+)({number_pattern})', '$1"$2"'
    )


def unescape_unicode(text: Column) -> Column:
    """Decode escaped non-ASCII characters in JSON text, leaving everything else unchanged."""
    escape_pattern = (
        r"\\u(?:[dD][89abAB]..\\u[dD][c-fC-F]..|(?!00[0-7]|[dD][89a-fA-F])....)"
    )

    def decode_escape(part: Column) -> Column:
        character = decode(unhex(replace(part, lit("\\u"))), "UTF-16BE")
        return when(part.rlike(f"^{escape_pattern}"), character).otherwise(part)

    parts = regexp_extract_all(text, lit(rf"{escape_pattern}|\\.|[^\\]++"), 0)
    return when(
        text.contains("\\u"), array_join(transform(parts, decode_escape), "")
    ).otherwise(text)


def variant_at(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``, or null if the path does not exist."""
    return try_variant_get(value, path, "variant")


def array_at(value: Column | str, path: str) -> Column:
    """Return the array of variants at ``path``, or null if the value is missing or not an array."""
    return try_variant_get(value, path, "array<variant>")


def string_at(value: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null if the value is missing or of another type, such as a number."""
    return bind_once(
        variant_at(value, path),
        lambda field: when(schema_of_variant(field) == "STRING", field.cast("string")),
    )


def to_json_if_truthy(value: Column) -> Column:
    """Return a variant as JSON, or null if it is missing, null, false, zero or empty. The string ``"false"`` is kept."""
    return bind_once(
        to_json(value), lambda text: when(~text.isin(*_FALSY_JSON_VALUES), text)
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
