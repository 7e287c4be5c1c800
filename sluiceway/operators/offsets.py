"""Consumer group offsets and lag, computed from the offset commit log.

A commit has `commit_id`, `group_id`, `topic`, `partition_no` and `next_offset`, the offset to read next.
The commit with the highest `commit_id` takes precedence, even if its offset is lower or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.running import min_before, sum_before, with_running
from sluiceway.sources.storage import materialize
from sluiceway.sources.topics import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS

COMMIT_SCHEMA = "commit_id bigint, group_id string, topic string, partition_no int, next_offset bigint, committed_at timestamp"


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` for each consumer group and partition."""
    return commits.groupBy("group_id", *PARTITION_COLUMNS).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def resolve_starting_offsets(
    commits: DataFrame, messages: DataFrame, group_id: str
) -> DataFrame:
    """Return a consumer group's `start` offset for each non-empty partition.

    Uses the committed offset, or resets to the earliest offset if it is missing, null or out of range.
    """
    committed = get_committed_offsets(commits.filter(F.col("group_id") == group_id))
    return (
        _get_offset_ranges(messages)
        .join(committed, list(PARTITION_COLUMNS), "left")
        .select(*PARTITION_COLUMNS, _start_offset_expr().alias("start"))
    )


def group_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag on every partition of the topics it consumes.

    `unread_messages` counts the distinct messages from the group's starting offset onward, and
    `oldest_unread_at` is their earliest send time. `end_offset` is null for an empty partition.

    To avoid joining each group to its unread messages, the starting offsets are unioned with the
    message offsets, and a single reverse running total per partition gives the lag for all groups.
    """
    partition_keys = list(PARTITION_COLUMNS)
    offset_ranges = _get_offset_ranges(messages)
    committed = get_committed_offsets(commits)
    subscribed = (
        committed.select("group_id", "topic").distinct().join(offset_ranges, "topic")
    )
    positions = subscribed.join(
        committed, ["group_id", *partition_keys], "full"
    ).withColumn("msg_offset", _start_offset_expr())
    positions = materialize(positions, "positions")

    start_offsets = positions.filter(F.isnotnull("last_offset")).select(
        *MESSAGE_ID_COLUMNS, F.lit(True).alias("is_asked")
    )
    all_offsets = (
        messages.select(*MESSAGE_ID_COLUMNS, "sent_at", F.lit(1).alias("messages"))
        .unionByName(start_offsets, allowMissingColumns=True)
        .groupBy(*MESSAGE_ID_COLUMNS)
        .agg(*[F.max(name).alias(name) for name in ("sent_at", "messages", "is_asked")])
    )
    totals = {
        "later": sum_before(F.col("messages")),
        "oldest_later": min_before(F.col("sent_at")),
    }
    unread = with_running(
        materialize(all_offsets, "marks"),
        partition_keys,
        F.bitwise_not("msg_offset"),
        **totals,
    )
    return positions.join(
        unread.filter("is_asked"), list(MESSAGE_ID_COLUMNS), "left"
    ).select(
        "group_id",
        *partition_keys,
        "next_offset",
        F.try_add("last_offset", F.lit(1)).alias("end_offset"),
        (F.zeroifnull("later") + F.zeroifnull("messages")).alias("unread_messages"),
        F.least("oldest_later", "sent_at").alias("oldest_unread_at"),
    )


def _get_offset_ranges(messages: DataFrame) -> DataFrame:
    offset = F.col("msg_offset")
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset")
    )


def _start_offset_expr() -> Column:
    is_in_range = F.col("next_offset") <= F.col("last_offset").cast("decimal(20)") + 1
    return F.when(is_in_range, F.greatest("next_offset", "first_offset")).otherwise(
        F.col("first_offset")
    )
