"""Strict JSON parsing and typed access to the parsed values.

Spark's parser stops after the first value, so it accepts `{"a": 1} garbage`. The input is therefore
wrapped in an array, followed by a random *sentinel*. The sentinel is the second element only if the
input was exactly one value, which validates the whole input without a second parse.

With a string schema, the parser also loses type information and rounds numbers to doubles. Each
string and number is therefore first encoded as a string prefixed with a random *tag*: `"a"` becomes
`"TAG:a"`, and `1.50` becomes `"TAG1.50:"`. Below, *value* refers to the parser's output for this
tagged input; JSON null becomes SQL null.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_SEAL = secrets.token_hex(8)
_TAG = secrets.token_hex(6)
_CORRUPT_RECORD_COLUMN = f"{_SEAL}_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches the next string or number that is not an object key. Groups: preceding text, string content, number.
_NEXT_SCALAR = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"(?=\s*+:))*+)(?:"({_STRING_CONTENT})"|({_NUMBER})(?!\s*+:))'


def tag_scalars(text: Column) -> Column:
    """Tag the strings and numbers in JSON text. The result is valid JSON if and only if the input is."""
    return F.regexp_replace(text, _NEXT_SCALAR, f'$1"{_TAG}$3:$2"')


def parse_wrapped_document(text: Column) -> Column:
    """Parse any JSON text for `unwrap_document`. Assign the result to a column first to avoid reparsing."""
    return _parse_wrapped(text, f'"{_SEAL}"', StringType())


def unwrap_document(wrapped: Column) -> Column:
    """Return the value parsed by `parse_wrapped_document`, or null unless the input was exactly one JSON value."""
    is_valid = wrapped[_CORRUPT_RECORD_COLUMN].isNull() & (
        F.get(wrapped[_SEAL], 1) == _SEAL
    )
    return F.when(is_valid, F.coalesce(F.get(wrapped[_SEAL], 0), F.lit("null")))


def parse_wrapped_object(text: Column, field_names: Sequence[str] | None) -> Column:
    """Parse the given fields of a JSON object (all fields if None) for `unwrap_object`.

    Assign the result to a column first to avoid reparsing.
    """
    object_type = (
        MapType(StringType(), StringType())
        if field_names is None
        else _build_string_schema([*field_names, _SEAL])
    )
    # Failed parses are far slower than successful ones, so reject plain text and truncated input first.
    return _parse_wrapped(
        F.when(text.contains("}"), text), f'{{"{_SEAL}":""}}', object_type
    )


def unwrap_object(wrapped: Column) -> Column:
    """Return the struct or map from `parse_wrapped_object`, or null unless the input was exactly one JSON object.

    A struct includes a trailing sentinel field, which is always null.
    """
    is_valid = (
        wrapped[_CORRUPT_RECORD_COLUMN].isNull()
        & F.get(wrapped[_SEAL], 1)[_SEAL].isNotNull()
    )
    return F.when(is_valid, F.get(wrapped[_SEAL], 0))


def as_text(value: Column) -> Column:
    """Return a string's content, or any other value as compact JSON with number literals preserved exactly."""
    without_string_tags = F.replace(value, F.lit(f'"{_TAG}:'), F.lit('"'))
    untagged_json = F.regexp_replace(without_string_tags, f'"{_TAG}([^:]++):"', "$1")
    return F.coalesce(as_string(value), _extract_number_text(value), untagged_json)


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return _strip_prefix(f"{_TAG}:", value)


def as_integer(value: Column) -> Column:
    """Return an unquoted 64-bit JSON integer as a bigint, or null for any other value, such as `"7"` or `7.0`."""
    return _extract_number_text(value).try_cast("bigint")


def as_number(value: Column) -> Column:
    """Return an unquoted JSON number as a double, or null for any other value."""
    return _extract_number_text(value).cast("double")


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return F.from_json(
        F.when(value.startswith("["), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def as_object(value: Column, field_names: Sequence[str]) -> Column:
    """Return the given fields of a JSON object as a struct, or null for any other value."""
    return F.from_json(
        F.when(is_object(value), value),
        _build_string_schema(field_names),
        _STRICT_JSON_OPTIONS,
    )


def is_object(value: Column) -> Column:
    """Return whether a value is a JSON object."""
    return value.startswith("{")


def to_json_text(value: Column, keep_nulls: bool = False) -> Column:
    """Serialize a struct or array to JSON, omitting null fields unless `keep_nulls` is set."""
    return F.to_json(
        value, {"ignoreNullFields": str(not keep_nulls).lower(), "timeZone": "UTC"}
    )


def _parse_wrapped(text: Column, sentinel: str, element_type: DataType) -> Column:
    schema = StructType(
        [
            StructField(_SEAL, ArrayType(element_type)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    return F.from_json(
        F.concat(F.lit(f'{{"{_SEAL}":['), text, F.lit(f",{sentinel}]}}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _build_string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _extract_number_text(value: Column) -> Column:
    return F.nullif(F.substring_index(_strip_prefix(_TAG, value), ":", 1), F.lit(""))


def _strip_prefix(prefix: str, value: Column) -> Column:
    return F.when(value.startswith(prefix), F.substr(value, F.lit(len(prefix) + 1)))
