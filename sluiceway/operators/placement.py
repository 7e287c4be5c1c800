"""Size-based broadcast and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.session import shuffle_partitions
from sluiceway.sources.storage import estimate_size_bytes

BROADCAST_BYTES = 32 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the data is at most `BROADCAST_BYTES` when serialized as JSON. Triggers a full scan."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if it is within the size limit.

    Larger lookups use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the unique `key` if the input is too small for its scan to use all cores.

    Use this before expensive per-row work, as a Parquet row group is always read by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimate_size_bytes(df) < cores * _ROW_GROUP_BYTES
        else df
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce so that the partition count is bounded by cluster size rather than data size.

    Use this when each task sends a large partial aggregate, such as a sketch, to a single reducer.
    """
    spark = df.sparkSession
    return df.coalesce(
        2 * max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
