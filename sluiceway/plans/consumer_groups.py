"""Consume topics as a named consumer group, tracking progress in a committed offsets table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.operators.offsets import resolve_starting_offsets, get_committed_offsets
from sluiceway.operators.placement import broadcast_if_small
from sluiceway.sources import catalog, storage
from sluiceway.sources.topics import PARTITION_COLUMNS, Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.runs import StreamRunConfig

log = logging.getLogger(__name__)


def consume_as_group(
    run: StreamRunConfig,
    topics: Sequence[Topic],
    group: str,
    commits_table: str,
    output_path: str,
) -> None:
    """Append raw messages to Parquet, starting at the group's committed offsets, and commit the new offsets.

    `commits_table` is a commit log (see `operators.offsets`); only this group's commits are appended. Offsets
    are committed only after the output is written: after each batch if all topics deliver in offset order,
    otherwise after the entire backlog, since the files of a folder topic can arrive out of order.
    """
    spark = run.spark
    consumed_offsets_path = f"{run.checkpoint}/reached"
    starting_offsets = _get_initial_offsets(run, topics, group, commits_table)

    def subscribe(topic: Topic) -> DataFrame:
        topic_offsets = dict(
            starting_offsets.filter(F.col("topic") == topic.name)
            .select("partition_no", "start")
            .collect()
        )
        return topic.subscribe(spark, topic_offsets or "earliest", **run.source_options)

    def commit_offsets() -> None:
        if storage.has_glob_match(spark, f"{consumed_offsets_path}/*/part-*"):
            _commit(
                sinks.read_fan_out_output(spark, consumed_offsets_path),
                group,
                commits_table,
            )

    def get_max_offsets(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*PARTITION_COLUMNS).agg(
            F.max("msg_offset").alias("msg_offset")
        )

    messages = reduce(DataFrame.unionByName, map(subscribe, topics))
    joined_df = messages.join(
        broadcast_if_small(starting_offsets), list(PARTITION_COLUMNS), "left"
    )
    unread_df = joined_df.filter(
        F.isnull("start") | (F.col("msg_offset") >= F.col("start"))
    ).drop("start")
    after_batch = (
        (lambda _: commit_offsets())
        if all(topic.in_offset_order for topic in topics)
        else None
    )
    run.feed(
        group=sinks.fan_out_sink(
            unread_df,
            {output_path: lambda batch: batch, consumed_offsets_path: get_max_offsets},
            after_batch,
        )
    )
    commit_offsets()


def _get_initial_offsets(
    run: StreamRunConfig, topics: Sequence[Topic], group: str, commits_table: str
) -> DataFrame:
    """Return the group's starting offsets as of the first run. Later runs resume from the checkpoint."""
    spark = run.spark
    path = f"{run.checkpoint}/starts"
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        messages = reduce(
            DataFrame.unionByName, (topic.read(spark) for topic in topics)
        )
        storage.write_parquet(
            resolve_starting_offsets(
                catalog.read_table(spark, commits_table), messages, group
            ),
            path,
        )
    return spark.read.parquet(path)


def _commit(consumed_offsets: DataFrame, group: str, commits_table: str) -> None:
    """Commit each partition's next offset (last consumed + 1), skipping partitions already at that offset."""
    commits = catalog.read_table(consumed_offsets.sparkSession, commits_table)
    max_offset = F.max("msg_offset")
    next_offsets = consumed_offsets.groupBy(*PARTITION_COLUMNS).agg(
        F.coalesce(F.try_add(max_offset, F.lit(1)), max_offset).alias("next_offset")
    )
    changed_offsets = next_offsets.join(
        get_committed_offsets(commits.filter(F.col("group_id") == group)),
        next_offsets.columns,
        "left_anti",
    )
    max_commit_id = commits.agg(F.max("commit_id")).first()[0] or 0
    # The window is small: one row per topic partition.
    commit_id = (
        F.row_number()
        .over(Window.partitionBy("group_id").orderBy(*PARTITION_COLUMNS))
        .cast("bigint")
        + max_commit_id
    )
    new_commits = changed_offsets.withColumns(
        {"group_id": F.lit(group), "committed_at": F.current_timestamp()}
    )
    count = catalog.append_to_table(
        new_commits.withColumn("commit_id", commit_id).select(commits.columns),
        commits_table,
    )
    log.info("%s committed new offsets for %d partitions", group, count)
