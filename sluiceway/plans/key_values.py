"""Streaming jobs for a topic of JSON objects with `key` and `value` fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.json_values import as_string, as_text
from sluiceway.functions.text import null_if_empty, decode_utf8
from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.json_records import with_json_struct
from sluiceway.sources.topics import Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.layers import LayeredTable
from sluiceway.streaming.runs import StreamRunConfig

# Schema of the headerless CSV written by `copy_to_csv`.
CSV_SCHEMA = "partition_no int, msg_offset bigint, item_key string, item_value string"

_ORDER_COLUMNS = ("sent_at", "partition_no", "msg_offset")


def register_streaming_view(run: StreamRunConfig, topic: Topic, view: str) -> None:
    """Register the topic as a streaming temp view for SQL queries. Unparsable messages are skipped."""
    item = F.col("item")
    parsed_df = with_json_struct(
        run.subscribe(topic), "item", decode_utf8(F.col("msg_value")), ["key", "value"]
    )
    parsed_df.filter(item.isNotNull()).select(
        "partition_no",
        "msg_offset",
        null_if_empty(as_text(item["key"])).alias("item_key"),
        null_if_empty(as_text(item["value"])).alias("item_value"),
    ).createOrReplaceTempView(view)


def copy_to_csv(
    run: StreamRunConfig,
    topic: Topic,
    csv_path: str,
    view: str = "key_value_items",
    preview: int | None = None,
) -> None:
    """Register a view over the topic and stream it to CSV and the console. `preview` limits console output."""
    register_streaming_view(run, topic, view)
    items = run.spark.table(view)
    run.feed(csv=sinks.csv_sink(items, csv_path), console=sinks.console(items, preview))


def upsert_latest(run: StreamRunConfig, topic: Topic, table_path: str) -> None:
    """Upsert the latest value per string key by `sent_at`, so late messages cannot overwrite newer ones."""
    parsed_df = with_json_struct(
        run.subscribe(topic), "item", decode_utf8(F.col("msg_value")), ["key", "value"]
    )
    item = F.col("item")
    items = parsed_df.select(
        as_string(item["key"]).alias("item_key"),
        as_text(item["value"]).alias("item_value"),
        *_ORDER_COLUMNS,
    )
    run.feed(
        latest=sinks.layers(
            items.dropna(subset="item_key"), _open_latest_table(run.spark, table_path)
        )
    )


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest `item_value` and `sent_at` per `item_key` from a table written by `upsert_latest`."""
    return (
        _open_latest_table(spark, table_path)
        .read()
        .select("item_key", "item_value", "sent_at")
    )


def _open_latest_table(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(
        spark, path, lambda items: latest_per_key(items, ["item_key"], _ORDER_COLUMNS)
    )
