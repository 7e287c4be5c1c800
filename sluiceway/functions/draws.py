"""Deterministic pseudorandom columns that are stable across task retries.

`rand()` and `uuid()` depend on row order within a task, which a retry can change. These functions
hash a seed and a row key instead, so each row gets the same value regardless of partitioning or
recomputation.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_seed(seed: int | None) -> int:
    """Return `seed`, or generate one if it is None, for runs that need not be reproducible."""
    return secrets.randbits(63) if seed is None else seed


def random_integer(key: Column, seed: int, low: int, high: int) -> Column:
    """Generate a uniformly distributed bigint from `low` to `high`, inclusive."""
    if high < low:
        raise ValueError(f"empty range {low} to {high}")
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(high - low + 1)) + low


def random_timestamp(key: Column, seed: int, start: datetime, end: datetime) -> Column:
    """Generate a uniformly distributed `timestamp_ntz` from `start` to `end`, inclusive, in one-second steps."""
    seconds = random_integer(key, seed, 0, int((end - start).total_seconds()))
    return F.lit(start.isoformat()).cast("timestamp_ntz") + F.make_dt_interval(
        secs=seconds
    )


def random_uuid(key: Column, seed: int) -> Column:
    """Generate a version 4 UUID in lowercase 8-4-4-4-12 format."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
