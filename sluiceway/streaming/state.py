"""Stateful streaming operators. They use no watermark, because a watermark would drop late rows."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from sluiceway.functions.json_values import to_json_text
from sluiceway.operators.columns import with_column_no_pushdown
from sluiceway.session import apply_default_settings

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, so state can exceed the heap size."""
    return apply_default_settings(spark, _ROCKSDB_SETTINGS)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how far apart duplicates arrive.

    Streaming deduplication has no partial aggregation, so all duplicates of a row would go to one task.
    Duplicates within an Arrow batch are therefore dropped before the shuffle.
    """
    return df.filter(_is_first_in_arrow_batch(keys)).dropDuplicates(list(keys))


def deduplicate_by_content_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply `deduplicate_by_key` to the SHA-256 digest of `columns`, keeping wide values out of the state store."""
    # JSON distinguishes nulls, empty strings and field boundaries, but truncates timestamps to milliseconds.
    lossless_columns = [
        (
            F.unix_micros(name).alias(name)
            if isinstance(df.schema[name].dataType, TimestampType)
            else F.col(name)
        )
        for name in columns
    ]
    digest = F.unhex(F.sha2(to_json_text(F.struct(*lossless_columns)), 256))
    return deduplicate_by_key(
        with_column_no_pushdown(df, "_digest", digest), ["_digest"]
    ).drop("_digest")


def _is_first_in_arrow_batch(keys: Sequence[str]) -> Column:
    def is_first(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        groups = pa.table([*columns, row_indices], [*keys, "_place"]).group_by(
            list(keys), use_threads=False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("_place", "min")])["_place_min"])
        )

    return F.arrow_udf(is_first, BooleanType()).asNondeterministic()(*keys)
