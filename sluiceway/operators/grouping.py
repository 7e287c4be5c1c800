"""Skew-resistant ranking, deduplication and aggregation within groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.session import shuffle_partitions

SALT_COLUMN = "_share"


def top_k(df: DataFrame, metric: str, tie_breakers: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows ordered by `metric` descending (nulls last), then by `tie_breakers` ascending."""
    return df.orderBy(
        quoted_col(metric).desc_nulls_last(), *map(quoted_col, tie_breakers)
    ).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], metric: str, tie_breakers: Sequence[str], k: int
) -> DataFrame:
    """Return the `top_k` rows of each group, with their 1-based rank in `rank_no`.

    Spark limits each partition to `k` rows per group before the shuffle, as long as `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    window = Window.partitionBy(*map(quoted_col, keys)).orderBy(
        quoted_col(metric).desc_nulls_last(), *map(quoted_col, tie_breakers)
    )
    return df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= k
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the N most frequent keys, with a broadcast hint.

    N is the number of shuffle partitions, so no remaining key has more rows than an average partition.
    """
    key_counts = df.groupBy(*map(quoted_col, keys)).agg(F.count("*").alias("_rows"))
    return F.broadcast(
        top_k(key_counts, "_rows", keys, shuffle_partitions(df.sparkSession)).drop(
            "_rows"
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_by` for each key (nulls sort lowest), plus any `aggregates`.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    latest_row = F.max_by(
        F.struct(*map(quoted_col, _others(df, keys))),
        F.struct(*map(quoted_col, order_by)),
    )
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*map(quoted_col, keys)).agg(
        latest_row.alias("_winner"), *extra_aggs
    )
    columns = [
        quoted_col(name) if name in keys else F.col("_winner")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(*columns, *aggregates)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values into a struct of the most frequent non-null `value` and its `count`.

    Ties go to the lowest value. Unlike `mode`, this never holds a group's values in memory.
    """
    sort_key = F.when(value.isNotNull(), F.struct(-count, value))
    return F.min_by(F.struct(value.alias("value"), count.alias("count")), sort_key)


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add `SALT_COLUMN`, which hashes `salt_by` to split each group into one bucket per shuffle partition."""
    return df.withColumn(
        SALT_COLUMN,
        F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df.sparkSession))),
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates, given as (function, column) pairs, to each row. Rows with null keys are dropped.

    A plain window would send each group to a single task. Instead, partial aggregates are computed per
    salt bucket, merged, and joined back on the salted key. Each function must be able to merge its own
    partial results, as `sum`, `min` and `max` can.
    """
    salted = with_salt(df, salt_by)
    window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, SALT_COLUMN)
        .agg(
            *[agg_func(value).alias(name) for name, (agg_func, value) in totals.items()]
        )
        .withColumns(
            {
                name: agg_func(F.col(name)).over(window)
                for name, (agg_func, _) in totals.items()
            }
        )
    )
    return salted.join(group_totals.hint("merge"), [*keys, SALT_COLUMN]).select(
        *map(quoted_col, df.columns), *totals
    )


def _others(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]
