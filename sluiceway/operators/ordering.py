"""Global sorting and row numbering without shuffling a table into a single partition."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.operators.running import sum_before, with_running
from sluiceway.session import apply_default_settings
from sluiceway.sources.csv_files import FILE, ROW, SPLIT_COLUMNS
from sluiceway.sources.storage import materialize


def sort_with_salt(rows: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort globally, salting with the partition ID so that equal keys can span multiple range partitions."""
    return (
        rows.withColumn("_task", F.spark_partition_id())
        .orderBy(*sort_keys, "_task")
        .drop("_task")
    )


def with_row_number(
    rows: DataFrame, position: Column, name: str, first: int = 1
) -> DataFrame:
    """Prepend a bigint column `name` of consecutive numbers from `first`, ordered by the unique integer `position`."""
    with_counts = with_running(rows, [], position, _earlier=sum_before(F.lit(1)))
    return with_counts.select(
        (F.col("_earlier") + first).alias(name), *map(quoted_col, rows.columns)
    )


@contextmanager
def number_rows_in_file_order(
    rows: DataFrame, name: str, per_file: bool = False
) -> Iterator[DataFrame]:
    """Number rows like `with_row_number`, using their source file metadata to avoid sorting or copying them.

    Files are ordered by name, in natural sort order. `per_file` restarts the numbering at 1 for each
    file and keeps the `FILE` column. The result must be consumed inside the `with` block.
    """
    # `ROW` is consecutive within a split, but its starting value depends on the task that reads it. Every
    # scan must therefore assign splits to tasks identically, even if executors are added or removed.
    spark = rows.sparkSession
    with apply_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        yield _number_rows_by_split(rows, name, per_file)


def _number_rows_by_split(rows: DataFrame, name: str, per_file: bool) -> DataFrame:
    partition_keys = [FILE] if per_file else []
    natural_sort_key = F.regexp_replace(
        F.regexp_replace(FILE, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
    # This window has only one row per split, which is no more than Spark itself lists when planning the scan.
    window = Window.partitionBy(*partition_keys).orderBy(
        natural_sort_key, *SPLIT_COLUMNS
    )
    split_offsets = (
        rows.groupBy(*SPLIT_COLUMNS)
        .agg(F.count("*").alias("_size"), F.max(ROW).alias("_last"))
        .select(
            *SPLIT_COLUMNS,
            (F.sum("_size").over(window) - F.col("_last")).alias("_shift"),
        )
    )
    # Materialize the offsets so that Spark knows their size and broadcasts them only if they are small.
    with_offsets = rows.join(
        materialize(split_offsets, "shifts"), list(SPLIT_COLUMNS), "left"
    )
    output_columns = [
        column
        for column in rows.columns
        if column in partition_keys or column not in (*SPLIT_COLUMNS, ROW)
    ]
    return with_offsets.select(
        (F.col(ROW) + F.col("_shift")).alias(name), *map(quoted_col, output_columns)
    )
