"""Per-key running totals for heavily skewed data.

A plain window sorts all rows of a key in one task. Instead, each key is split into blocks of adjacent
positions. A window runs within each block, and its result is merged with the same running total over
the per-block subtotals. Blocks depend only on positions, so they are deterministic across task retries.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col

# Cap window partitions at 2**16 rows, and split even a small range of positions into 2**10 blocks.
_WINDOW_BITS = 16
_SPREAD_BITS = 10


@dataclass(frozen=True)
class RunningTotal:
    """A running aggregate of `value`: its block subtotal, window function and cross-block merge function."""

    value: Column
    subtotal: Callable[[Column], Column]
    along: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningTotal:
    """Sum `value` over the preceding rows, defaulting to 0. Summing 1 gives a zero-based row index."""
    return RunningTotal(
        value,
        F.sum,
        lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        operator.add,
    )


def max_before(value: Column) -> RunningTotal:
    """Take the maximum `value` over the preceding rows, or null if there are none."""
    return RunningTotal(
        value,
        F.max,
        lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        F.greatest,
    )


def min_before(value: Column) -> RunningTotal:
    """Take the minimum `value` over the preceding rows, or null if there are none."""
    return RunningTotal(
        value,
        F.min,
        lambda col, window: F.min(col).over(_preceding_rows_frame(window)),
        F.least,
    )


def next_position(position: Column) -> RunningTotal:
    """Take the position of the next row, or null for the last row."""
    return RunningTotal(
        position, F.min, lambda col, window: F.lead(col).over(window), F.coalesce
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    hot_keys: DataFrame | None = None,
    **totals: RunningTotal,
) -> DataFrame:
    """Add running `totals`, partitioned by `keys` and ordered by the integer `position`.

    Positions must be unique within a key but may have gaps. Null is a valid key, and a null position
    sorts first. The input is scanned more than once, so it must not change between scans.

    When most keys have few rows, there are nearly as many subtotals as rows. In that case, pass the
    result of `find_hot_keys` as `hot_keys` so that all other keys use a plain window.
    """
    # Wrap the keys in a struct to make the joins null-safe.
    key = (F.struct(*map(quoted_col, keys)) if keys else F.lit(0)).alias("_key")
    values = [total.value.alias(name) for name, total in totals.items()]
    keyed = rows.select("*", key, position.cast("bigint").alias("_position"), *values)
    min_position, max_position = rows.agg(F.min(position), F.max(position)).first()
    range_bits = (
        0 if min_position is None else (max_position - min_position).bit_length()
    )
    if hot_keys is None:
        result = _with_block_running_totals(keyed, range_bits, totals)
    else:
        hot_rows, cold_rows = (
            keyed.join(hot_keys.select(key), "_key", how)
            for how in ("left_semi", "left_anti")
        )
        result = _with_block_running_totals(hot_rows, range_bits, totals).unionByName(
            _with_window_totals(cold_rows, "_key", totals)
        )
    return result.select(*map(quoted_col, rows.columns), *totals)


def _with_block_running_totals(
    rows: DataFrame, range_bits: int, totals: Mapping[str, RunningTotal]
) -> DataFrame:
    block_bits = min(_WINDOW_BITS, max(range_bits - _SPREAD_BITS, 0))
    block_position = F.shiftright("_position", block_bits).alias("_position")
    blocks = rows.groupBy("_key", block_position).agg(
        *[total.subtotal(F.col(name)).alias(name) for name, total in totals.items()]
    )
    if range_bits - block_bits > _WINDOW_BITS:
        blocks = _with_block_running_totals(blocks, range_bits - block_bits, totals)
    else:
        blocks = _with_window_totals(blocks, "_key", totals)
    cross_block_totals = blocks.select(
        F.struct("_key", "_position").alias("_block"),
        F.struct(*totals).alias("_others"),
    )
    local_totals = _with_window_totals(
        rows.withColumn("_block", F.struct("_key", block_position)), "_block", totals
    )
    # The window already sorted the rows by block, so a sort-merge join shuffles only the subtotals.
    return (
        local_totals.join(cross_block_totals.hint("merge"), "_block")
        .withColumns(
            {
                name: total.merge(F.col(name), F.col("_others")[name])
                for name, total in totals.items()
            }
        )
        .drop("_block", "_others")
    )


def _with_window_totals(
    rows: DataFrame, partition_key: str, totals: Mapping[str, RunningTotal]
) -> DataFrame:
    window = Window.partitionBy(partition_key).orderBy("_position")
    return rows.withColumns(
        {name: total.along(F.col(name), window) for name, total in totals.items()}
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
