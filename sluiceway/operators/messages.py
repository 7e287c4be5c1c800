"""Operators for topic messages. A message is uniquely identified by its topic, partition and offset."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.placement import limit_partitions
from sluiceway.operators.running import max_before, sum_before, with_running
from sluiceway.sources.topics import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS


def first_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` messages of each topic by partition and offset, numbered in `message_no`.

    The limit is first applied within each Spark partition, so only those rows are shuffled and deduplicated.
    """
    order_by = ("partition_no", "msg_offset")
    local_rank = F.dense_rank().over(
        Window.partitionBy("_task", "topic").orderBy(*order_by)
    )
    return (
        messages.withColumn("_task", F.spark_partition_id())
        .withColumn("_place", local_rank)
        .filter(F.col("_place") <= limit)
        .select(messages.columns)
        .distinct()
        .withColumn(
            "message_no",
            F.row_number().over(Window.partitionBy("topic").orderBy(*order_by)),
        )
        .filter(F.col("message_no") <= limit)
    )


def with_key_sequence(messages: DataFrame) -> DataFrame:
    """Add `key_seq`, a 1-based sequence number per key and partition. Expects a single, deduplicated topic."""
    sequenced = with_running(
        messages,
        ["msg_key", "partition_no"],
        F.col("msg_offset"),
        key_seq=sum_before(F.lit(1)),
    )
    return sequenced.withColumn("key_seq", F.col("key_seq") + 1)


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message per key and partition, with the number it supersedes in `replaced_count`.

    A null payload is a tombstone that deletes its key. Messages without a key are dropped.
    """
    keys = [*PARTITION_COLUMNS, "msg_key"]
    keyed_messages = messages.filter(F.col("msg_key").isNotNull())
    # Count distinct offsets in a separate aggregation so that only the latest payloads are shuffled.
    replaced_counts = keyed_messages.groupBy(*keys).agg(
        (F.count_distinct("msg_offset") - 1).alias("replaced_count")
    )
    latest_messages = latest_per_key(keyed_messages, keys, ["msg_offset"]).filter(
        F.col("msg_value").isNotNull()
    )
    return latest_messages.join(replaced_counts, keys).select(
        *messages.columns, "replaced_count"
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range and its counts of messages, redeliveries, gaps and late messages."""
    deduplicated = messages.groupBy(*MESSAGE_ID_COLUMNS, "sent_at").agg(
        F.count("*").alias("deliveries")
    )
    offset = F.col("msg_offset")
    running_stats = with_running(
        deduplicated,
        PARTITION_COLUMNS,
        offset,
        previous_offset=max_before(offset),
        latest_sent=max_before(F.col("sent_at")),
    )
    follows_gap = F.try_subtract("msg_offset", F.lit(1)) > F.col("previous_offset")
    return running_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("message_count"),
        F.sum(F.col("deliveries") - 1).alias("redelivered_rows"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(follows_gap).alias("gap_count"),
        F.count_if(F.col("sent_at") < F.col("latest_sent")).alias("late_count"),
    )


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters (keys with at least `share` of their topic's keyed rows) in one pass with a fixed-size sketch.

    There are no false negatives, no key below `share / 2` is returned, and the error in `estimated_rows`
    is at most `topic_rows * share / 4`. These bounds are deterministic, not probabilistic.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of the total row count.
    num_counters = max(4096, math.ceil(16 / share))
    top_keys = F.call_function(
        "approx_top_k",
        F.col("msg_key"),
        F.lit(math.ceil(2 / share)),
        F.lit(num_counters),
    )
    return (
        limit_partitions(messages.filter(F.col("msg_key").isNotNull()))
        .groupBy("topic")
        .agg(top_keys.alias("leaders"), F.count("*").alias("topic_rows"))
        .select(
            "topic",
            F.inline("leaders").alias("msg_key", "estimated_rows"),
            "topic_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("topic_rows") * (0.75 * share))
    )


def payload_bytes() -> Column:
    """Sum payload sizes in bytes, treating null payloads as 0."""
    return F.sum(F.coalesce(F.length("msg_value"), F.lit(0)))
