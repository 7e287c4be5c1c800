"""Ingest an Avro topic into a table whose schema evolves with the messages' writer schemas."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from sluiceway.functions.avro_reader import get_field_types, extract_schema_id
from sluiceway.functions.text import quoted_col
from sluiceway.operators import avro_records
from sluiceway.operators.columns import deduplicate_column_names
from sluiceway.plans.avro_users import USER_TYPES
from sluiceway.sources import storage
from sluiceway.sources.topics import Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.layers import LayeredTable
from sluiceway.streaming.runs import StreamRunConfig

log = logging.getLogger(__name__)

_POSITION_COLUMNS = ["partition_no", "msg_offset"]
_METADATA_COLUMNS = [*_POSITION_COLUMNS, "schema_id"]


@dataclass(frozen=True)
class BatchCounts:
    """Batch metrics: deliveries `stored` or `skipped`, and messages still `held` pending schema registration."""

    stored: int
    skipped: int
    held: int


def ingest_records(
    run: StreamRunConfig,
    topic: Topic,
    registry: DataFrame,
    table_path: str,
    report: Callable[[BatchCounts], None] | None = None,
) -> None:
    """Write one deduplicated row per message, with a column per field name. Query it with `read_records`.

    The registry is reloaded for each batch. Messages with an unknown schema are held until the first batch
    or run after it is registered. Undecodable messages are skipped. A new field adds a column, which is
    null in existing rows, and a field written as both an integer and a string is widened to string.
    """
    spark = run.spark
    table = _open_message_table(spark, table_path)
    held_table = _open_message_table(spark, f"{table_path}/held")

    def process_batch(messages: DataFrame) -> None:
        schemas = storage.refresh_file_listing(registry).select(
            "schema_id", "schema_json"
        )
        incoming = messages.select(
            *_POSITION_COLUMNS,
            "msg_value",
            extract_schema_id(F.col("msg_value")).alias("schema_id"),
        )
        pending = held_table.read() if held_table.schema else incoming.limit(0)
        retryable = pending.join(schemas, "schema_id", "left_semi").withColumn(
            "was_held", F.lit(True)
        )

        with storage.cached(
            incoming.withColumn("was_held", F.lit(False)).unionByName(retryable)
        ) as candidates:
            usage = _summarize_schema_usage(candidates, schemas)
            schema_ids = [row.schema_id for row in usage.schemas]
            schema_jsons = [row.schema_json for row in usage.schemas]
            writer_schemas = spark.createDataFrame(
                pa.table([schema_ids, schema_jsons], schemas.columns), schemas.schema
            )
            field_types = _resolve_field_types(
                table.schema,
                [json.loads(schema_json)["fields"] for schema_json in schema_jsons],
            )
            has_unknown_schema = F.isnotnull("schema_id") & ~F.col("schema_id").isin(
                schema_ids
            )

            ready = candidates.filter(~has_unknown_schema).select(
                *_POSITION_COLUMNS, "msg_value"
            )
            counts = _write_valid_records(
                table,
                avro_records.decode(ready, writer_schemas, field_types, USER_TYPES),
                list(field_types),
                usage.ready,
            )
            unresolved = candidates.filter(has_unknown_schema).select(incoming.columns)
            if usage.any_released:
                held_table.add(
                    pending.filter(has_unknown_schema).unionByName(unresolved),
                    replace=True,
                )
            elif usage.any_unknown:
                held_table.add(unresolved)
        progress = BatchCounts(**counts, held=held_table.count())
        log.log(
            logging.WARNING if progress.skipped or progress.held else logging.INFO,
            "%s: %s",
            table_path,
            progress,
        )
        if report:
            report(progress)

    run.feed(
        records=sinks.foreach_batch_sink(
            run.subscribe(topic), lambda batch, _: process_batch(batch)
        )
    )
    schemas = storage.refresh_file_listing(registry)
    if (
        not table.schema
        or held_table.schema
        and not held_table.read().join(schemas, "schema_id", "left_semi").isEmpty()
    ):
        process_batch(topic.read(spark).limit(0))


def read_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `ingest_records`. Names that collide case-insensitively get a numeric suffix."""
    return _open_message_table(spark, table_path).read()


def read_fields(spark: SparkSession, table_path: str) -> DataFrame:
    """Unpivot `read_records` to one row per message and non-null field, with its original `field_name` and `value_text`."""
    table = _open_message_table(spark, table_path)
    columns = table.schema.fields[len(_METADATA_COLUMNS) :]
    names = F.array([F.lit(column.metadata["field"]) for column in columns]).cast(
        "array<string>"
    )
    values = F.array(
        [quoted_col(column.name).cast("string") for column in columns]
    ).cast("array<string>")
    exploded_fields = F.inline(F.arrays_zip(names, values)).alias(
        "field_name", "value_text"
    )
    return (
        table.read()
        .select(*_METADATA_COLUMNS, exploded_fields)
        .dropna(subset="value_text")
    )


def _open_message_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open a table that deduplicates messages, making redeliveries and batch replays idempotent."""
    return LayeredTable(spark, path, lambda df: df.distinct())


def _summarize_schema_usage(messages: DataFrame, schemas: DataFrame) -> Row:
    """Return the registered `schemas` in use, sorted by ID, and the number of messages `ready` to decode.

    Also flags whether any message has an unknown schema, and whether any was previously held.
    """
    schema_counts = messages.groupBy("schema_id").agg(
        F.count("*").alias("messages"), F.bool_or("was_held").alias("was_held")
    )
    entries = schemas.select(
        "schema_id", F.struct("schema_id", "schema_json").alias("entry")
    )
    has_unknown_schema = F.isnotnull("schema_id") & F.isnull("entry")
    usage = schema_counts.join(entries, "schema_id", "left").agg(
        F.sort_array(F.collect_list("entry")).alias("schemas"),
        F.sum(F.when(~has_unknown_schema, F.col("messages"))).alias("ready"),
        F.bool_or(has_unknown_schema).alias("any_unknown"),
        F.bool_or("was_held").alias("any_released"),
    )
    return usage.first()


def _write_valid_records(
    table: LayeredTable, decoded: DataFrame, fields: list[str], total: int | None
) -> dict[str, int]:
    """Append valid records to the table and return how many of the `total` messages were `stored` and `skipped`."""
    observation = Observation()
    is_valid = F.isnull("fault")
    counts = F.count_if(is_valid).alias("stored"), F.count_if(~is_valid).alias(
        "skipped"
    )
    written = table.add(
        _flatten_records(
            decoded.observe(observation, *counts).filter(is_valid), table.schema, fields
        )
    )
    if written and sum(observation.get.values()) == total:
        return observation.get
    # Recount: metrics observed before a shuffle may be lost if no row passes the filter, and double-count retried tasks.
    return decoded.agg(*counts).first().asDict()


def _resolve_field_types(
    table_schema: StructType | None, writer_schemas: list[list[Mapping]]
) -> dict[str, str]:
    """Map each field to its read type: existing table fields first, then new ones from supported `writer_schemas`."""
    columns = table_schema.fields[len(_METADATA_COLUMNS) :] if table_schema else []
    field_types = {
        column.metadata["field"]: "long" if column.dataType == LongType() else "text"
        for column in columns
    }
    for fields in writer_schemas:
        if all(set(get_field_types(field)) in USER_TYPES for field in fields):
            for field in fields:
                field_types[field["name"]] = (
                    "text"
                    if "string" in get_field_types(field)
                    else field_types.get(field["name"], "long")
                )
    return field_types


def _flatten_records(
    decoded: DataFrame, table_schema: StructType | None, fields: list[str]
) -> DataFrame:
    existing_names = table_schema.names if table_schema else _METADATA_COLUMNS
    names = deduplicate_column_names(
        [*existing_names, *fields[len(existing_names) - len(_METADATA_COLUMNS) :]]
    )[len(_METADATA_COLUMNS) :]
    # Spark resolves field names case-insensitively, so select the fields by position.
    aliases = [f"_field_{index}" for index in range(len(fields))]
    values = [
        F.col(alias)["value"].alias(name, metadata={"field": field})
        for alias, name, field in zip(aliases, names, fields)
    ]
    return decoded.select(
        *_METADATA_COLUMNS, F.inline(F.array("record")).alias(*aliases, "_fault")
    ).select(*_METADATA_COLUMNS, *values)
