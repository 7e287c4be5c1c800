"""Streaming jobs. Each query processes all available input and reads back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import to_lower_hex
from sluiceway.operators.messages import payload_bytes
from sluiceway.plans import (
    consumer_groups,
    host_feed,
    key_values,
    message_logs,
    people,
    people_streams,
)
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import (
    AS_OF_DATE,
    input_topic,
    split_into_two_loads,
    open_workspace,
)
from sluiceway.sources import catalog
from sluiceway.sources.csv_files import read_export, restore_csv_files
from sluiceway.sources.topics import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS, FolderTopic
from sluiceway.streaming import sinks

# Maximum rows printed to the console per micro-batch. The queries still write and return all rows.
_PREVIEW_ROWS = 20

_BIRTH_DATE = sql.iso_date(sql.json_field_text("doc", "Date of birth"))
_PERSON_TEXT_EXPRS = [
    f"nullif({sql.json_field_text('doc', people.LABELS[col_name])}, '') AS {col_name}"
    for col_name in people.COLUMNS[1:]
]

_HOST_FEED = f"""(
    SELECT *, coalesce(cpu BETWEEN 0 AND 100 AND memory BETWEEN 0 AND 100, false) AS is_reading
    FROM (
        SELECT *, TRY_CAST(CAST({sql.member("doc", "cpu_percent")} AS VARCHAR) AS DOUBLE) AS cpu,
               TRY_CAST(CAST({sql.member("doc", "memory_percent")} AS VARCHAR) AS DOUBLE) AS memory
        FROM {sql.MESSAGES}
        WHERE topic = 'host_feed'
    )
)"""


def people_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the people files to a topic and stream the typed records to CSV and the console."""
    with open_workspace(spark, data_dir) as workspace:
        people_streams.publish_files(
            spark,
            workspace.people_files(),
            workspace.topic("people"),
            send_id="people_csv",
        )
        people_streams.consume_to_csv(
            workspace.run,
            workspace.topic("people"),
            workspace.path("csv"),
            echo=True,
            preview=_PREVIEW_ROWS,
        )
        return sinks.read_csv_batches(
            spark, workspace.path("csv"), people_streams.CSV_SCHEMA
        ).select(*people.COLUMNS)


PEOPLE_STREAM_SQL = f"SELECT * EXCLUDE (file_name) FROM {sql.PEOPLE_FILE_ROWS}"


def people_topic_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw people topic to CSV as typed records, including malformed messages."""
    with open_workspace(spark, data_dir) as workspace:
        people_streams.consume_to_csv(
            workspace.run, input_topic(data_dir, "people_json"), workspace.path("csv")
        )
        return sinks.read_csv_batches(
            spark, workspace.path("csv"), people_streams.CSV_SCHEMA
        )


PEOPLE_TOPIC_TO_CSV_SQL = f"""
SELECT * REPLACE ({sql.iso_date("date_of_birth")} AS date_of_birth)
FROM (
    SELECT partition_no, msg_offset, {sql.json_field_integer("doc", "Index")} AS idx,
           {", ".join(_PERSON_TEXT_EXPRS)}
    FROM {sql.MESSAGES}
    WHERE topic = 'people_json'
)
"""


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stream the people topic to CSV and return the logged row count per micro-batch."""
    with open_workspace(spark, data_dir) as workspace:
        topic = workspace.topic("people_json")
        for batch_df in split_into_two_loads(
            input_topic(data_dir, "people_json").read(spark), "msg_offset"
        ):
            batch_df.write.mode("append").parquet(topic.path)
            people_streams.consume_to_csv(
                workspace.run, topic, workspace.path("csv"), workspace.path("counts")
            )
        return sinks.read_batch_counts(spark, workspace.path("counts"))


def stream_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running age histogram from the people topic."""
    with open_workspace(spark, data_dir) as workspace:
        people_streams.count_ages(
            workspace.run,
            input_topic(data_dir, "people_json"),
            workspace.table("ages"),
            AS_OF_DATE,
        )
        return catalog.read_table(spark, workspace.table("ages"))


STREAM_AGE_HISTOGRAM_SQL = f"""
SELECT {sql.floored_age("born")} AS age, count(*) AS people_count
FROM (SELECT {_BIRTH_DATE} AS born FROM {sql.MESSAGES} WHERE topic = 'people_json' AND doc IS NOT NULL)
GROUP BY ALL
"""


def stream_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality tests on the people topic and maintain daily failure counts."""
    with open_workspace(spark, data_dir) as workspace:
        table_name = workspace.table("failures")
        people_streams.count_failures_by_day(
            workspace.run, input_topic(data_dir, "people_json"), table_name, AS_OF_DATE
        )
        return catalog.read_table(spark, table_name)


STREAM_QUALITY_BY_DAY_SQL = f"""
SELECT CAST({sql.utc("sent_at")} AS DATE) AS sent_day, count(*) AS row_count, count(*) - count(doc) AS malformed_rows,
       count(doc) - count({sql.json_field_text("doc", "User Id")}) AS null_user_id_rows,
       count(doc) - count(*) FILTER (born BETWEEN DATE '1904-05-09' AND DATE '2026-05-07') AS bad_age_rows
FROM (SELECT *, {_BIRTH_DATE} AS born FROM {sql.MESSAGES} WHERE topic = 'people_json')
GROUP BY ALL
"""


def stream_csv_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the people files into a typed table, restarting the stream between batches."""
    with open_workspace(spark, data_dir) as workspace:
        for batch_df in split_into_two_loads(
            workspace.input("people_csv"), "file_name"
        ):
            landing_files = restore_csv_files(batch_df, workspace.path("inbox"))
            people_streams.ingest_arriving_files(
                workspace.run,
                landing_files,
                workspace.table("people"),
                workspace.path("people"),
            )
        return catalog.read_table(spark, workspace.table("people"))


STREAM_CSV_FILE_INGEST_SQL = f"SELECT * FROM {sql.PEOPLE_FILE_ROWS}"


def key_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream parsable key/value messages to CSV and the console through a declared table."""
    with open_workspace(spark, data_dir) as workspace:
        key_values.copy_to_csv(
            workspace.run,
            input_topic(data_dir, "key_values"),
            workspace.path("csv"),
            preview=_PREVIEW_ROWS,
        )
        return read_export(
            spark, workspace.path("csv"), key_values.CSV_SCHEMA, header=False
        )


KEY_VALUE_STREAM_SQL = f"""
SELECT partition_no, msg_offset, nullif({sql.json_field_text("doc", "key")}, '') AS item_key,
       nullif({sql.json_field_text("doc", "value")}, '') AS item_value
FROM {sql.MESSAGES}
WHERE topic = 'key_values' AND doc IS NOT NULL
"""


def stream_key_value_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the key/value stream into a table holding the latest value per key."""
    with open_workspace(spark, data_dir) as workspace:
        key_values.upsert_latest(
            workspace.run, input_topic(data_dir, "key_values"), workspace.path("latest")
        )
        return key_values.read_latest(spark, workspace.path("latest"))


STREAM_KEY_VALUE_LATEST_SQL = f"""
SELECT {sql.json_field_string("doc", "key")} AS item_key, {sql.json_field_text("doc", "value")} AS item_value, sent_at
FROM {sql.MESSAGES}
WHERE topic = 'key_values' AND item_key IS NOT NULL
WINDOW newest_first AS (PARTITION BY item_key ORDER BY sent_at DESC NULLS LAST, partition_no DESC, msg_offset DESC)
QUALIFY row_number() OVER newest_first = 1
"""


def stream_read_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the host feed and decode each message as a string."""
    with open_workspace(spark, data_dir) as workspace:
        topic = input_topic(data_dir, "host_feed")
        message_logs.consume_text(
            workspace.run,
            topic,
            workspace.path("text"),
            workspace.path("offsets"),
            _PREVIEW_ROWS,
        )
        return spark.read.parquet(workspace.path("text"))


STREAM_READ_TEXT_SQL = f"""
SELECT partition_no, msg_offset, msg_key, text AS message, msg_value IS NOT NULL AND text IS NULL AS bad_bytes
FROM {sql.MESSAGES}
WHERE topic = 'host_feed'
"""


def stream_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the host feed to metric, plain-text and dead-letter sinks, and return the union of their outputs."""
    with open_workspace(spark, data_dir) as workspace:
        routes = ("reading", "text", "dead")
        host_feed.route_messages(
            workspace.run,
            input_topic(data_dir, "host_feed"),
            *map(workspace.path, routes),
        )
        readings_df, text_df, dead_letter_df = (
            sinks.read_fan_out_output(spark, workspace.path(route)).withColumn(
                "route", F.lit(route)
            )
            for route in routes
        )
        routed_df = readings_df.unionByName(
            text_df, allowMissingColumns=True
        ).unionByName(dead_letter_df, allowMissingColumns=True)
        return routed_df.select(
            "partition_no", "msg_offset", "route", *host_feed.METRIC_COLUMNS, "message"
        )


STREAM_ROUTE_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset,
       CASE WHEN is_reading THEN 'reading'
            WHEN text <> '' AND ltrim(text, ' ')[1] NOT IN ('{{', '[') THEN 'text' ELSE 'dead' END AS route,
       CASE WHEN is_reading THEN cpu END AS cpu_percent, CASE WHEN is_reading THEN memory END AS memory_percent,
       CASE WHEN route = 'text' THEN text END AS message
FROM {_HOST_FEED}
"""


def stream_host_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly CPU and memory aggregates per message key."""
    with open_workspace(spark, data_dir) as workspace:
        host_feed.keep_hourly_load(
            workspace.run, input_topic(data_dir, "host_feed"), workspace.path("hourly")
        )
        return host_feed.read_hourly_load(spark, workspace.path("hourly"))


STREAM_HOST_LOAD_HOURLY_SQL = f"""
SELECT msg_key, date_trunc('hour', {sql.utc("sent_at")}) AT TIME ZONE 'UTC' AS hour_start, count(*) AS reading_count,
       avg(cpu) AS mean_cpu, max(cpu) AS max_cpu, avg(memory) AS mean_memory, max(memory) AS max_memory
FROM (SELECT DISTINCT * FROM {_HOST_FEED} WHERE is_reading AND sent_at IS NOT NULL)
GROUP BY ALL
"""


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all topics across stream restarts, including a run with no new data, and return per-partition totals."""
    with open_workspace(spark, data_dir) as workspace:
        topics = FolderTopic(workspace.path("log"))
        for batch_df in split_into_two_loads(
            workspace.input("topic_messages"), "msg_offset"
        ):
            batch_df.write.mode("append").parquet(topics.path)
            message_logs.copy_messages(workspace.run, topics, workspace.path("copy"))
        message_logs.copy_messages(workspace.run, topics, workspace.path("copy"))
        return (
            spark.read.parquet(workspace.path("copy"))
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                payload_bytes().alias("payload_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )


STREAM_RESUME_SQL = """
SELECT topic, partition_no, count(*) AS row_count,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM topic_messages
GROUP BY ALL
"""


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all topics, deduplicating redelivered messages and producer resends."""
    with open_workspace(spark, data_dir) as workspace:
        message_logs.copy_distinct_messages(
            workspace.run, input_topic(data_dir), workspace.path("distinct")
        )
        deduplicated_df = spark.read.parquet(workspace.path("distinct"))
        return deduplicated_df.select(
            "topic",
            "msg_key",
            "sent_at",
            to_lower_hex(F.col("msg_value")).alias("value_hex"),
        )


STREAM_DROP_DUPLICATES_SQL = """
SELECT DISTINCT topic, msg_key, sent_at, lower(hex(msg_value)) AS value_hex FROM topic_messages
"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages by topic and key, closing a session after more than 30 seconds of inactivity."""
    with open_workspace(spark, data_dir) as workspace:
        message_logs.keep_sessions(
            workspace.run, input_topic(data_dir), workspace.path("sessions")
        )
        return message_logs.read_sessions(spark, workspace.path("sessions"))


STREAM_SENDER_SESSIONS_SQL = """
WITH pauses AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY topic, msg_key ORDER BY sent_at) AS pause
    FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_key IS NOT NULL AND sent_at IS NOT NULL)
)
SELECT topic, msg_key, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS message_count
FROM (
    SELECT *, count(*) FILTER (pause > 30000000) OVER (PARTITION BY topic, msg_key ORDER BY sent_at) AS burst
    FROM pauses
)
GROUP BY topic, msg_key, burst
"""


def stream_consumer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off the backlog of the group `stream-group` in all topics, commit its offsets, and read what it stored."""
    with open_workspace(spark, data_dir) as workspace:
        (stream_run, topics), commit_log = workspace.backlog(), workspace.input_as_copy(
            "consumer_offsets"
        )
        consumer_groups.consume_as_group(
            stream_run, [topics], "stream-group", commit_log, workspace.path("consumed")
        )
        consumed_df = sinks.read_fan_out_output(spark, workspace.path("consumed"))
        return consumed_df.select(
            *MESSAGE_ID_COLUMNS,
            "msg_key",
            to_lower_hex(F.col("msg_value")).alias("value_hex"),
        )


STREAM_CONSUMER_GROUP_SQL = f"""
SELECT topic, partition_no, msg_offset, msg_key, lower(hex(msg_value)) AS value_hex
FROM topic_messages
LEFT JOIN (SELECT * FROM {sql.COMMITTED_OFFSETS} WHERE group_id = 'stream-group') USING (topic, partition_no)
QUALIFY next_offset IS NULL OR msg_offset >= next_offset
        OR CAST(next_offset AS HUGEINT) - 1 > max(msg_offset) OVER (PARTITION BY topic, partition_no)
"""
