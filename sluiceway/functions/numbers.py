"""Strict number parsing and overflow-safe integer arithmetic.

Spark's casts are too lenient for data files: they accept `12d` and `0x1p3` as doubles and treat tabs
as padding. Each parser therefore validates the format first.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def to_integer(text: Column, padded: bool = True) -> Column:
    """Parse optionally signed ASCII digits as a bigint, or return null. `padded` allows surrounding spaces."""
    pattern = rf"\A *{_INTEGER} *\z" if padded else rf"\A{_INTEGER}\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null. Allows an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A *{_DECIMAL} *\z") & (F.abs(number) <= sys.float_info.max),
        number,
    )


def parse_integer_parameter(value: int | str) -> int:
    """Parse a job parameter as a 64-bit integer, raising `ValueError` if it is invalid or out of range."""
    if (
        not re.fullmatch(_INTEGER, str(value).strip(" "))
        or not -(2**63) <= int(value) < 2**63
    ):
        raise ValueError(f"{value!r} is not a 64-bit integer")
    return int(value)


def wide(integer: Column) -> Column:
    """Widen a bigint to a decimal so intermediate sums and products can exceed 64 bits."""
    return integer.cast("decimal(28,0)")


def to_bigint_or_fail(number: Column, label: str) -> Column:
    """Cast a widened result to bigint, failing the job on overflow regardless of ANSI mode."""
    overflow_error = F.raise_error(
        F.concat(F.lit(f"{label} is beyond 64 bits: "), number.cast("string"))
    )
    return F.when(
        number.isNotNull(), F.coalesce(number.try_cast("bigint"), overflow_error)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("bigint")


def range_bucket(integer: Column, first: int, last: int, step: int = 1) -> Column:
    """Return the bucket index: the number of bounds `first`, `first + step`, ... up to `last` that are <= `integer`."""
    if step < 1 or last < first:
        raise ValueError("bounds must ascend in positive steps")
    bucket = (
        F.when(integer < first, 0)
        .when(integer >= last, (last - first) // step + 1)
        .otherwise(floor_div(integer - first, step) + 1)
    )
    return bucket.cast("int")
