"""Helpers for strings, binary values and column names."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used in spreadsheet and statistics exports.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier so dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace strings that exactly match one of `markers` with null."""
    return F.when(~text.isin(*markers), text)


def normalize_header(name: Column) -> Column:
    """Trim and lowercase a header name."""
    return F.lower(F.trim(name))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input rather than silently replacing characters."""
    return F.try_validate_utf8(payload.cast("string"))


def to_lower_hex(payload: Column) -> Column:
    """Encode bytes as lowercase hexadecimal."""
    return F.lower(F.hex(payload))


def fill_template(template: str) -> Column:
    """Replace each `{column}` in `template` with that column's value. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(quoted_col(name).cast("string"))
    return F.concat_ws("", *parts)
