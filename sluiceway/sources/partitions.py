"""Helpers for creating partitioned catalog tables and reading them with partition pruning."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from sluiceway.functions.dates import utc_day
from sluiceway.functions.numbers import range_bucket
from sluiceway.functions.text import quoted_col, quote_identifier
from sluiceway.session import override_settings, shuffle_partitions
from sluiceway.sources import catalog, storage

log = logging.getLogger(__name__)

# Lower and upper bounds on the target shuffle partition size per write task.
_MIN_TASK_BYTES, _MAX_TASK_BYTES = 2**20, 2**27


def copy_partitioned_by_day(
    spark: SparkSession,
    source: str,
    target: str,
    time_column: str,
    day_column: str = "day",
) -> int:
    """Copy `source` to a new table partitioned by day and return the row count.

    Rows with a null `time_column` are dropped. Fails if `target` exists.
    """
    df = spark.table(source).filter(quoted_col(time_column).isNotNull())
    return _save_with_partition_column(
        df, day_column, _to_date_column(df, time_column), target
    )


def copy_partitioned_by_range(
    spark: SparkSession,
    source: str,
    target: str,
    column: str,
    first: int = 0,
    last: int = 21,
    step: int = 1,
) -> int:
    """Copy `source` to a new table partitioned by integer range and return the row count.

    A row's `bucket_no` is the number of boundaries (`first`, `first + step`, ... `last`) less than or
    equal to its value. Rows with a null `column` are dropped. Fails if `target` exists.
    """
    df = spark.table(source).filter(quoted_col(column).isNotNull())
    return _save_with_partition_column(
        df, "bucket_no", range_bucket(quoted_col(column), first, last, step), target
    )


def read_time_range(
    spark: SparkSession,
    table: str,
    time_column: str,
    day_column: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Read rows from `start` (inclusive) to `end` (exclusive). Naive datetimes are treated as UTC.

    Spark prunes only on the partition column, so the range filter is also applied to `day_column`.
    """
    df = spark.table(table)
    start, end = _to_utc(start), _to_utc(end)
    partition_filter = quoted_col(day_column).between(
        start.date(), (end - timedelta(microseconds=1)).date()
    )
    timestamp_type = (
        "timestamp"
        if isinstance(df.schema[time_column].dataType, TimestampType)
        else "timestamp_ntz"
    )
    start_ts, end_ts = (
        F.lit(bound.isoformat()).cast(timestamp_type) for bound in (start, end)
    )
    return df.filter(
        partition_filter
        & (quoted_col(time_column) >= start_ts)
        & (quoted_col(time_column) < end_ts)
    ).drop(day_column)


def save_partitioned(
    rows: DataFrame, table: str, column: str, mode: str = "errorifexists"
) -> int:
    """Create or append to a table partitioned by `column` and return the number of rows written."""
    with rebalance_for_write(rows, column) as rebalanced_df:
        return storage.write_and_count(
            rebalanced_df,
            lambda writer: writer.saveAsTable(table, "parquet", mode, column),
        )


@contextmanager
def rebalance_for_write(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield `rows` rebalanced by `column` to avoid small files. Large partitions are still split across tasks."""
    bytes_per_partition = storage.estimate_size_bytes(rows) // shuffle_partitions(
        rows.sparkSession
    )
    settings = {
        # Rebalancing requires adaptive query execution, which stateful streams disable for their micro-batches.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max(bytes_per_partition, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
        ),
        # Opening a file has a fixed cost, so writing many small partitions still needs all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    with override_settings(rows.sparkSession, settings):
        yield rows.hint("rebalance", quote_identifier(column))


def filter_to_affected_partitions(
    target_df: DataFrame, changes_df: DataFrame, column: str
) -> DataFrame:
    """Filter `target_df` to the partitions present in `changes_df`, pruning all others.

    Partition values must be non-null. One value per partition is collected to the driver, as in a catalog listing.
    """
    # Collect the values as strings because Python dates do not cover Spark's full date range.
    partition_values = (
        changes_df.select(quoted_col(column))
        .distinct()
        .select(quoted_col(column).cast("string"))
        .collect()
    )
    data_type = changes_df.schema[column].dataType.simpleString()
    values_sql = ", ".join(
        f"CAST({catalog.quote_string_literal(value)} AS {data_type})"
        for (value,) in partition_values
    )
    return target_df.filter(f"{quote_identifier(column)} IN ({values_sql or 'NULL'})")


def _save_with_partition_column(
    rows: DataFrame, column: str, partition_expr: Column, table: str
) -> int:
    if column.lower() in map(str.lower, rows.columns):
        raise ValueError(
            f"the partition column would replace the source's own column {column}"
        )
    row_count = save_partitioned(rows.withColumn(column, partition_expr), table, column)
    log.info("copied %d rows into %s, partitioned by %s", row_count, table, column)
    return row_count


def _to_date_column(rows: DataFrame, column: str) -> Column:
    data_type = rows.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return utc_day(quoted_col(column))
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return quoted_col(column).cast("date")
    raise TypeError(f"{column} is {data_type.simpleString()}, not a timestamp or date")


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )
