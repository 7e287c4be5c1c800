"""Generic jobs for any topic, regardless of its payload schema."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import json_values
from sluiceway.functions.dates import utc_day
from sluiceway.functions.text import decode_utf8
from sluiceway.operators import sessions
from sluiceway.operators.json_records import (
    MAX_COLUMNS,
    expand_json_to_columns,
    with_json_map,
)
from sluiceway.operators.messages import compact, first_messages
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import write_csv, write_csv_if_not_empty
from sluiceway.sources.partitions import save_partitioned, filter_to_affected_partitions
from sluiceway.sources.topics import MESSAGE_ID_COLUMNS, Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.layers import LayeredTable
from sluiceway.streaming.runs import StreamRunConfig
from sluiceway.streaming.state import (
    deduplicate_by_content_hash,
    use_rocksdb_state_store,
)

log = logging.getLogger(__name__)

SENDER_KEYS = ("topic", "msg_key")


def decode_text_payloads(messages: DataFrame) -> DataFrame:
    """Decode each payload into a `message` string. Invalid UTF-8 yields null and sets `bad_bytes`."""
    text = decode_utf8(F.col("msg_value"))
    is_invalid_utf8 = F.col("msg_value").isNotNull() & text.isNull()
    return messages.select(
        "partition_no",
        "msg_offset",
        "msg_key",
        text.alias("message"),
        is_invalid_utf8.alias("bad_bytes"),
    )


def show_text(run: StreamRunConfig, topic: Topic, preview: int | None = None) -> None:
    """Print every message in full, or a `preview` of each batch. Only the checkpoint is persisted."""
    run.feed(console=sinks.console(decode_text_payloads(run.subscribe(topic)), preview))


def consume_text(
    run: StreamRunConfig,
    topic: Topic,
    output_path: str,
    offsets_path: str,
    preview: int | None = None,
) -> None:
    """Write decoded messages to Parquet, print them as `show_text` does, and track the consumed offsets."""
    messages = run.subscribe(topic)
    decoded_df = decode_text_payloads(messages)
    run.feed(
        files=sinks.parquet_sink(decoded_df, output_path),
        console=sinks.console(decoded_df, preview),
        offsets=sinks.offset_tracking_sink(messages, offsets_path),
    )


def copy_messages(run: StreamRunConfig, topic: Topic, output_path: str) -> None:
    """Copy every message unchanged to a Parquet directory, exactly once."""
    run.feed(files=sinks.parquet_sink(run.subscribe(topic), output_path))


def copy_distinct_messages(
    run: StreamRunConfig, topic: Topic, output_path: str
) -> None:
    """Copy messages to Parquet, deduplicating redeliveries and messages resent under a new offset."""
    deduplicated_df = deduplicate_by_content_hash(
        run.subscribe(topic), [*SENDER_KEYS, "msg_value", "sent_at"]
    )
    with use_rocksdb_state_store(run.spark):
        run.feed(files=sinks.parquet_sink(deduplicated_df, output_path))


def keep_sessions(
    run: StreamRunConfig, topic: Topic, table_path: str, gap_seconds: int = 30
) -> None:
    """Maintain a table of sessions per sender, for `read_sessions`. Redeliveries are deduplicated.

    Each batch is sessionized independently, with sessions split at midnight. These partial sessions are
    combined with earlier ones when layers are merged, so a late message can bridge two existing sessions.
    """
    timestamped_df = (
        run.subscribe(topic)
        .dropna(subset=["msg_key", "sent_at"])
        .select(*MESSAGE_ID_COLUMNS, "msg_key", "sent_at")
    )
    sessionize = partial(
        sessions.build_partial_sessions,
        keys=SENDER_KEYS,
        time="sent_at",
        gap_seconds=gap_seconds,
    )
    table = _open_session_table(run.spark, table_path, gap_seconds)
    run.feed(
        sessions=sinks.summary_merge_sink(
            timestamped_df, sessionize, table, f"{table_path}/seen"
        )
    )


def read_sessions(
    spark: SparkSession, table_path: str, gap_seconds: int = 30
) -> DataFrame:
    """Read the sessions written by `keep_sessions`, merged across days. Use the same `gap_seconds` for both."""
    merged_df = sessions.merge_sessions_across_days(
        _open_session_table(spark, table_path, gap_seconds).read(),
        SENDER_KEYS,
        gap_seconds,
    )
    return merged_df.withColumnRenamed("event_count", "message_count")


def archive_by_day(messages: DataFrame, table: str) -> int:
    """Append new timestamped messages to an archive partitioned by day, and return their count.

    The load is idempotent and append-only, and reads only the affected day partitions.
    """
    timestamped_df = messages.dropna(subset="sent_at").withColumn(
        "sent_day", utc_day(F.col("sent_at"))
    )
    new_df = timestamped_df.distinct()
    if messages.sparkSession.catalog.tableExists(table):
        archived_df = catalog.read_table(messages.sparkSession, table)
        new_df = new_df.join(
            filter_to_affected_partitions(archived_df, timestamped_df, "sent_day"),
            list(MESSAGE_ID_COLUMNS),
            "left_anti",
        )
    count = save_partitioned(new_df, table, "sent_day", "append")
    log.info("archived %d messages in %s", count, table)
    return count


def write_compacted(messages: DataFrame, output_path: str) -> int:
    """Overwrite a Parquet directory with the latest message per key, and return the row count."""
    return storage.write_parquet(compact(messages), output_path)


def export_wide(
    messages: DataFrame, csv_path: str, max_columns: int = MAX_COLUMNS
) -> int:
    """Write a topic's JSON objects as CSV with one column per distinct field, and return the row count."""
    wide_df = expand_json_to_columns(
        messages,
        decode_utf8(F.col("msg_value")),
        ["partition_no", "msg_offset"],
        max_columns,
    )
    return write_csv(wide_df, csv_path)


def export_first(
    messages: DataFrame, csv_path: str, count: int = 10, max_columns: int = MAX_COLUMNS
) -> int:
    """Write the JSON objects among a topic's first `count` messages, in order, as one CSV file."""
    head_df = storage.materialize(first_messages(messages, count), "first")
    wide_df = expand_json_to_columns(
        head_df, decode_utf8(F.col("msg_value")), ["message_no"], max_columns
    )
    return write_csv_if_not_empty(
        wide_df.orderBy("message_no").limit(count).drop("message_no"), csv_path
    )


def member_presence(messages: DataFrame, name: str) -> DataFrame:
    """Return an `is_missing` flag and the string `value` of the field `name` for each JSON object.

    A field set to JSON null counts as present, with a null value.
    """
    fields = F.col("members")
    parsed_df = with_json_map(
        messages, "members", decode_utf8(F.col("msg_value"))
    ).filter(fields.isNotNull())
    is_missing = ~F.map_contains_key(fields, name)
    value = json_values.as_text(fields[name])
    return parsed_df.select(
        "partition_no",
        "msg_offset",
        is_missing.alias("is_missing"),
        value.alias("value"),
    )


def _open_session_table(
    spark: SparkSession, path: str, gap_seconds: int
) -> LayeredTable:
    return LayeredTable(
        spark,
        path,
        lambda df: sessions.merge_sessions_within_days(df, SENDER_KEYS, gap_seconds),
    )
