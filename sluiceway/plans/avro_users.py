"""Publish and consume Avro user records with schema evolution."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.avro_reader import extract_schema_id
from sluiceway.functions.draws import random_uuid, resolve_seed
from sluiceway.functions.text import quoted_col
from sluiceway.operators import avro_records
from sluiceway.operators.avro_records import WriterSchema
from sluiceway.operators.avro_schemas import find_breaking_fields
from sluiceway.sources import storage
from sluiceway.sources.topics import Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.runs import StreamRunConfig

log = logging.getLogger(__name__)

# The schema registry subject for user schemas, and the message key shared by all user records.
SUBJECT = "users-value"
MESSAGE_KEY = "user-id"

# The fields that consumers read, and the Avro types supported in a user record.
USER_FIELDS = {
    "id": "text",
    "name": "text",
    "age": "long",
    "email": "text",
    "address": "text",
}
USER_TYPES = ({"string"}, {"int"}, {"long"}, {"null", "string"})


def publish_users(
    users: DataFrame,
    registry: DataFrame,
    version: int,
    topic: Topic,
    rejects_path: str,
    subject: str = SUBJECT,
    key: str = MESSAGE_KEY,
    random_ids: bool = False,
) -> int:
    """Publish users as Avro messages using a registered schema version, and return the number published.

    Columns map to fields by name, except that `full_name` maps to `name`. Other fields use their defaults.
    Users missing a required value are written to `rejects_path`. `random_ids` replaces each user's
    unique `id` with a random UUID.
    """
    schema = WriterSchema.registered(registry, subject, version)
    values = {
        "name" if column == "full_name" else column: quoted_col(column)
        for column in users.columns
    }
    if random_ids:
        values["id"] = F.col("_uuid")
        users = users.withColumn("_uuid", random_uuid(F.col("id"), resolve_seed(None)))
    is_valid = schema.accepts(values)
    rejected_count = storage.write_parquet(
        users.filter(~is_valid).drop("_uuid"), rejects_path
    )
    published_count = topic.send(users.filter(is_valid), schema.encode(values), key)
    log.info(
        "published %d users and set aside %d in %s",
        published_count,
        rejected_count,
        rejects_path,
    )
    return published_count


def decode_users(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode messages, adding `schema_id`, `fault`, the user columns, `address_missing` and `age_unreadable`.

    Fields absent from the writer schema are null. `address_missing` distinguishes that from a null address.
    Integers in text fields are cast to strings. An age written as a string becomes null and is flagged.
    """
    record = F.col("record")
    users = avro_records.decode(messages, registry, USER_FIELDS, USER_TYPES).select(
        *messages.columns,
        "schema_id",
        "fault",
        *[record[field]["value"].alias(field) for field in USER_FIELDS],
        record["address"].isNull().alias("address_missing"),
        record["age"]["is_readable"].eqNullSafe(False).alias("age_unreadable"),
    )
    return users.withColumnRenamed("name", "full_name")


def consume_users(
    run: StreamRunConfig,
    topic: Topic,
    registry: DataFrame,
    users_path: str,
    skipped_path: str,
) -> None:
    """Write users from an Avro topic to `users_path`, warning about those whose schema has no address field.

    The registry is reloaded for each batch. Undecodable messages are dead-lettered unchanged to
    `skipped_path` so they can be reprocessed, for example once their schema is registered.
    """

    def decode_batch(batch: DataFrame) -> DataFrame:
        return _drop_valid_payloads(
            decode_users(batch, storage.refresh_file_listing(registry))
        )

    def log_warnings(batch: DataFrame) -> None:
        is_decoded = F.col("fault").isNull()
        warning_conditions = {
            "skipped %d messages that cannot be decoded": ~is_decoded,
            "%d messages have no address field": is_decoded & F.col("address_missing"),
            "%d messages have an age that is no integer, stored as null": is_decoded
            & F.col("age_unreadable"),
        }
        for template, count in zip(
            warning_conditions,
            batch.agg(*map(F.count_if, warning_conditions.values())).first(),
        ):
            if count:
                log.warning(template, count)

    messages = run.subscribe(topic)
    excluded_columns = ("topic", "msg_value", "sent_at", "fault", "age_unreadable")
    outputs = {
        users_path: lambda batch: batch.filter("fault IS NULL").drop(*excluded_columns),
        skipped_path: lambda batch: batch.filter("fault IS NOT NULL").select(
            *messages.columns, "fault"
        ),
    }
    run.feed(users=sinks.fan_out_sink(messages, outputs, log_warnings, decode_batch))


def upgrade_messages(
    messages: DataFrame,
    registry: DataFrame,
    version: int,
    topic: Topic,
    rejects_path: str,
    subject: str = SUBJECT,
) -> DataFrame:
    """Re-encode one topic's messages with a registered schema version and publish them to another topic.

    Preserves keys and ordering, and deduplicates redeliveries. Messages that cannot be re-encoded are
    written to `rejects_path`. Returns the upgraded messages with their `old_schema_id` and `new_value`.
    """
    reencoded = avro_records.reencode(
        messages.distinct(),
        registry,
        WriterSchema.registered(registry, subject, version),
    )
    reencoded = storage.materialize(_drop_valid_payloads(reencoded), "upgrade")
    upgraded = (
        reencoded.filter("fault IS NULL")
        .drop("fault", "msg_value")
        .withColumnRenamed("schema_id", "old_schema_id")
    )
    rejected_count = storage.write_parquet(
        reencoded.filter("fault IS NOT NULL").drop("new_value"), rejects_path
    )
    published_count = topic.send(
        upgraded, F.col("new_value"), F.col("msg_key"), ["partition_no", "msg_offset"]
    )
    log.info(
        "upgraded %d messages and set aside %d in %s",
        published_count,
        rejected_count,
        rejects_path,
    )
    return upgraded


def schema_usage(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the `row_count` per `schema_id` and `fault`, showing which versions are in use and what consumers skip."""
    return (
        decode_users(messages, registry)
        .groupBy("schema_id", "fault")
        .agg(F.count("*").alias("row_count"))
    )


def assess_schema_change_impact(
    candidates: DataFrame, registry: DataFrame, messages: DataFrame
) -> DataFrame:
    """List candidate schema fields that are incompatible with a registered version, with that version's `message_count`."""
    message_counts = messages.groupBy(
        extract_schema_id(F.col("msg_value")).alias("schema_id")
    ).agg(F.count_distinct("partition_no", "msg_offset").alias("message_count"))
    impact = find_breaking_fields(candidates, registry).join(
        message_counts, "schema_id", "left"
    )
    return impact.drop("schema_id").fillna({"message_count": 0})


def _drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set `msg_value` to null for valid messages, since only rejected messages need their raw payload."""
    return decoded.withColumn(
        "msg_value", F.when(F.col("fault").isNotNull(), F.col("msg_value"))
    )
