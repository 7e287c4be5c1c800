"""Jobs for a topic that carries both JSON host load readings and plain text.

A reading is a JSON object whose `cpu_percent` and `memory_percent` are both numbers from 0 to 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.dates import utc_hour
from sluiceway.functions.json_values import as_number
from sluiceway.functions.text import decode_utf8
from sluiceway.operators.clustering import kmeans
from sluiceway.operators.columns import with_column_no_pushdown
from sluiceway.operators.json_records import with_json_struct
from sluiceway.sources.topics import Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.layers import LayeredTable
from sluiceway.streaming.runs import StreamRunConfig

METRIC_COLUMNS = ("cpu_percent", "memory_percent")
_RESOURCE_NAMES = ("cpu", "memory")
_POSITION_COLUMNS = ("partition_no", "msg_offset")
_METADATA_COLUMNS = (*_POSITION_COLUMNS, "msg_key", "sent_at")


def with_reading(messages: DataFrame) -> DataFrame:
    """Add a `reading` struct with both metrics, or null if the payload is not a valid reading."""
    parsed_df = with_json_struct(
        messages, "reading", decode_utf8(F.col("msg_value")), METRIC_COLUMNS
    )
    reading = F.col("reading")
    metrics = F.struct(
        *[as_number(reading[metric]).alias(metric) for metric in METRIC_COLUMNS]
    )
    typed_df = with_column_no_pushdown(parsed_df, "reading", metrics)
    cpu_in_range, memory_in_range = (
        reading[metric].between(0, 100) for metric in METRIC_COLUMNS
    )
    return typed_df.withColumn(
        "reading", F.when(cpu_in_range & memory_in_range, reading)
    )


def route_messages(
    run: StreamRunConfig,
    topic: Topic,
    readings_path: str,
    text_path: str,
    dead_path: str,
) -> None:
    """Route each message to one of three outputs: readings, plain text, or dead letters (stored unchanged).

    Text that starts like JSON but is not a valid reading is treated as malformed and dead-lettered.
    """
    message = F.col("message")
    is_plain_text = (message != "") & ~message.rlike(r"\A *+[{\[]")
    route = (
        F.when(F.col("reading").isNotNull(), "reading")
        .when(is_plain_text, "text")
        .otherwise("dead")
    )
    messages = run.subscribe(topic)
    routed_df = (
        with_reading(messages)
        .withColumn("message", decode_utf8(F.col("msg_value")))
        .withColumn("route", route)
    )
    # The batch is cached, so null out the payload columns that a message's route does not write.
    route_by_column = {"message": "text", "msg_value": "dead"}
    routed_df = routed_df.withColumns(
        {
            name: F.when(F.col("route") == target, F.col(name))
            for name, target in route_by_column.items()
        }
    )
    outputs = {
        readings_path: lambda batch: batch.filter("route = 'reading'").select(
            *_METADATA_COLUMNS, "reading.*"
        ),
        text_path: lambda batch: batch.filter("route = 'text'").select(
            *_METADATA_COLUMNS, "message"
        ),
        dead_path: lambda batch: batch.filter("route = 'dead'").select(
            messages.columns
        ),
    }
    run.feed(routes=sinks.fan_out_sink(routed_df, outputs))


def keep_hourly_load(run: StreamRunConfig, topic: Topic, table_path: str) -> None:
    """Maintain a table of load aggregates per sender and UTC hour, for `read_hourly_load`.

    Late readings count toward their event-time hour, and redelivered readings are deduplicated.
    """

    def to_partial_aggregates(readings: DataFrame) -> DataFrame:
        metrics = [
            F.col(f"{name}_percent").alias(f"{agg}_{name}")
            for name in _RESOURCE_NAMES
            for agg in ("sum", "max")
        ]
        hour = utc_hour(F.col("sent_at"))
        initial_count = F.lit(1).cast("bigint")
        return readings.select(
            "msg_key",
            hour.alias("hour_start"),
            initial_count.alias("reading_count"),
            *metrics,
        )

    timestamped_df = _extract_readings(
        run.subscribe(topic).filter(F.col("sent_at").isNotNull())
    )
    run.feed(
        hourly=sinks.summary_merge_sink(
            timestamped_df,
            to_partial_aggregates,
            _open_hourly_table(run.spark, table_path),
            f"{table_path}/seen",
        )
    )


def read_hourly_load(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the reading count and the mean and peak CPU and memory load per sender and hour."""
    metrics = []
    for name in _RESOURCE_NAMES:
        metrics += [
            (F.col(f"sum_{name}") / F.col("reading_count")).alias(f"mean_{name}"),
            f"max_{name}",
        ]
    return (
        _open_hourly_table(spark, table_path)
        .read()
        .select("msg_key", "hour_start", "reading_count", *metrics)
    )


def load_profiles(messages: DataFrame, count: int = 4) -> DataFrame:
    """Fit `count` k-means clusters to CPU and memory load, and return each centroid with its reading count."""
    readings = (
        _extract_readings(messages)
        .select(*_POSITION_COLUMNS, *METRIC_COLUMNS)
        .distinct()
    )
    return kmeans(readings, *METRIC_COLUMNS, count).toDF(
        "cluster_no", "centre_cpu", "centre_memory", "reading_count"
    )


def _extract_readings(messages: DataFrame) -> DataFrame:
    return (
        with_reading(messages)
        .filter(F.col("reading").isNotNull())
        .select("topic", *_METADATA_COLUMNS, "reading.*")
    )


def _open_hourly_table(spark: SparkSession, path: str) -> LayeredTable:
    sum_aggs = [
        F.sum(name).alias(name) for name in ("reading_count", "sum_cpu", "sum_memory")
    ]
    max_aggs = [F.max(name).alias(name) for name in ("max_cpu", "max_memory")]
    return LayeredTable(
        spark,
        path,
        lambda df: df.groupBy("msg_key", "hour_start").agg(*sum_aggs, *max_aggs),
    )
