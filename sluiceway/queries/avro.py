"""Queries on Avro user messages, with registered (`schema_versions`) and proposed (`schema_candidates`) schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions.text import to_lower_hex
from sluiceway.operators.avro_schemas import check_compatibility
from sluiceway.plans import avro_tables, avro_users
from sluiceway.queries.workspace import input_topic, read_input, open_workspace
from sluiceway.sources import catalog
from sluiceway.streaming import sinks


def publish_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish users with schema version 2 and read the payloads back from the topic."""
    with open_workspace(spark, data_dir) as workspace:
        registry = workspace.input("schema_versions")
        topic = workspace.topic("users")
        avro_users.publish_users(
            workspace.input("app_users"), registry, 2, topic, workspace.path("rejects")
        )
        published_df = avro_users.decode_users(topic.read(spark), registry)
        return published_df.select(
            F.col("id").cast("bigint"),
            "msg_key",
            to_lower_hex(F.col("msg_value")).alias("value_hex"),
        )


def _avro_string_sql(text: str) -> str:
    """Build a DuckDB SQL expression that encodes `text` as an Avro string in hexadecimal."""
    remaining_bits = f"((2 * strlen({text})) >> shift)"
    varint_byte = (
        f"printf('%02x', {remaining_bits} % 128 + if({remaining_bits} > 127, 128, 0))"
    )
    length_prefix = f"[{varint_byte} FOR shift IN [0, 7, 14, 21, 28] IF shift = 0 OR {remaining_bits} > 0]"
    return f"array_to_string({length_prefix}, '') || lower(hex({text}))"


PUBLISH_AVRO_SQL = f"""
SELECT id, 'user-id' AS msg_key,
       (SELECT printf('00%08x', schema_id) FROM schema_versions WHERE subject_name = 'users-value' AND version_no = 2)
       || {_avro_string_sql("CAST(id AS VARCHAR)")} || {_avro_string_sql("full_name")}
       || '00' || {_avro_string_sql("email")} AS value_hex
FROM app_users
WHERE full_name IS NOT NULL AND email IS NOT NULL
"""


def avro_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish users with random UUIDs, consume them as a stream and flag missing addresses."""
    with open_workspace(spark, data_dir) as workspace:
        registry = workspace.input("schema_versions")
        topic = workspace.topic("users")
        avro_users.publish_users(
            workspace.input("app_users"),
            registry,
            2,
            topic,
            workspace.path("rejects"),
            random_ids=True,
        )
        avro_users.consume_users(
            workspace.run,
            topic,
            registry,
            workspace.path("users"),
            workspace.path("skipped"),
        )
        users = sinks.read_fan_out_output(spark, workspace.path("users"))
        return users.select(
            "msg_key",
            "id",
            "full_name",
            F.col("age").cast("int"),
            "email",
            "address_missing",
        )


def stream_read_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume users written under several schema versions, skipping messages that cannot be decoded."""
    with open_workspace(spark, data_dir) as workspace:
        registry = workspace.input("schema_versions")
        topic = input_topic(data_dir, "users_avro")
        avro_users.consume_users(
            workspace.run,
            topic,
            registry,
            workspace.path("users"),
            workspace.path("skipped"),
        )
        return sinks.read_fan_out_output(spark, workspace.path("users"))


def stream_avro_evolving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest user messages into a table with schema evolution and return every stored field.

    The consumer starts with each subject's first version. The others are registered after its first batch.
    """
    with open_workspace(spark, data_dir) as workspace:
        is_first = F.col("version_no") == F.min("version_no").over(
            Window.partitionBy("subject_name")
        )
        versions = workspace.input("schema_versions").withColumn("is_first", is_first)
        registry = workspace.table("registry")
        catalog.append_to_table(versions.filter("is_first"), registry)
        pending_versions = [versions.filter("NOT is_first")]

        def register_pending_versions(_: avro_tables.BatchCounts) -> None:
            if pending_versions:
                catalog.append_to_table(pending_versions.pop(), registry)

        avro_tables.ingest_records(
            *workspace.backlog("users_avro"),
            spark.table(registry),
            workspace.path("records"),
            register_pending_versions,
        )
        return avro_tables.read_fields(spark, workspace.path("records"))


def avro_upgrade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the stored user messages with schema version 4 and return the new payloads."""
    with open_workspace(spark, data_dir) as workspace:
        registry = workspace.input("schema_versions")
        messages = input_topic(data_dir, "users_avro").read(spark)
        upgraded_df = avro_users.upgrade_messages(
            messages,
            registry,
            4,
            workspace.topic("users_v4"),
            workspace.path("rejects"),
        )
        value_hex = to_lower_hex(F.col("new_value")).alias("value_hex")
        return upgraded_df.select(
            "partition_no", "msg_offset", "old_schema_id", value_hex
        )


def avro_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored user messages name each schema, and how many of them cannot be decoded and why."""
    registry = read_input(spark, data_dir, "schema_versions")
    return avro_users.schema_usage(
        input_topic(data_dir, "users_avro").read(spark), registry
    )


def check_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each proposed schema is backward compatible with its subject's latest version."""
    return check_compatibility(*_read_schema_inputs(spark, data_dir))


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each proposed schema's incompatible fields per version and the number of affected messages."""
    return avro_users.assess_schema_change_impact(
        *_read_schema_inputs(spark, data_dir),
        input_topic(data_dir, "users_avro").read(spark),
    )


def _read_schema_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "schema_candidates"), read_input(
        spark, data_dir, "schema_versions"
    )
