"""Sessionization: group each key's events into sessions that end when an inactivity gap is exceeded.

A partial session is a row with `day`, `first_at`, `last_at` and `event_count`. Events are pre-aggregated
into partial sessions, whose number per key and day is bounded regardless of event volume. Window
functions run only on partial sessions, never on raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, utc_day
from sluiceway.functions.numbers import floor_div


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events by key, UTC day and `gap_seconds`-wide time bucket. A bucket cannot span two sessions."""
    bucket = floor_div(F.unix_micros(time), gap_seconds * MICROS_PER_SECOND)
    return (
        events.groupBy(*keys, utc_day(F.col(time)).alias("day"), bucket.alias("_step"))
        .agg(
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
            F.count("*").alias("event_count"),
        )
        .drop("_step")
    )


def merge_sessions_within_days(
    partial_sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge partial sessions of the same key and day that overlap or are at most `gap_seconds` apart."""
    return _merge_spans(partial_sessions, [*keys, "day"], gap_seconds)


def merge_sessions_across_days(
    partial_sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge the output of `merge_sessions_within_days` into full sessions. Only rows near midnight are shuffled."""
    gap_micros = gap_seconds * MICROS_PER_SECOND
    midnight = F.unix_date("day") * F.lit(MICROS_PER_DAY)
    near_midnight = (F.unix_micros("first_at") - midnight <= gap_micros) | (
        midnight + MICROS_PER_DAY - F.unix_micros("last_at") <= gap_micros
    )
    merged = _merge_spans(partial_sessions.filter(near_midnight), keys, gap_seconds)
    return merged.unionByName(
        partial_sessions.filter(~near_midnight).select(merged.columns)
    )


def _merge_spans(
    partial_sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        F.unix_micros("first_at") - F.unix_micros(previous_end)
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        partial_sessions.withColumn("_follows_pause", exceeds_gap)
        .withColumn("_session", F.count_if("_follows_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )
