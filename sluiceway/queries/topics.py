"""Queries that publish tables to topics and batch-process the messages in `topic_messages`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import to_lower_hex, decode_utf8
from sluiceway.operators import messages
from sluiceway.operators.json_records import count_json_fields
from sluiceway.operators.offsets import group_lag
from sluiceway.plans import host_feed, message_logs, people, people_streams, publishing
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import (
    AS_OF_DATE,
    input_topic,
    split_into_two_loads,
    read_input,
    open_workspace,
)
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import ROW, CsvFiles


def publish_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish job titles from `people` as unkeyed text messages and read them back."""
    with open_workspace(spark, data_dir) as workspace:
        topic = workspace.topic("job_titles")
        publishing.publish_text(workspace.input("people"), "job_title", topic)
        message = decode_utf8(F.col("msg_value")).alias("message")
        return topic.read(spark).select(
            "msg_key", message, F.length("msg_value").alias("byte_count")
        )


PUBLISH_TEXT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS msg_key, job_title AS message, CAST(strlen(job_title) AS INT) AS byte_count
FROM people
WHERE job_title IS NOT NULL
"""


def publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each survey row as a JSON object with a fixed key, then read back and parse the messages."""
    with open_workspace(spark, data_dir) as workspace:
        survey_df = workspace.input("survey_values")
        topic = workspace.topic("figures")
        publishing.publish_json(survey_df, topic, key="test-key")
        messages_df = topic.read(spark).select(
            "msg_key", decode_utf8(F.col("msg_value")).alias("message")
        )
        return messages_df.select(
            "*", F.inline(F.array(F.from_json("message", survey_df.schema)))
        )


def publish_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rows in file order, keyed by series, and return their partitions, offsets and per-key sequence numbers."""
    with open_workspace(spark, data_dir) as workspace:
        topic = workspace.topic("series")
        publishing.publish_ordered(
            workspace.input("series_values"),
            topic,
            "series_reference",
            ["line_pos"],
            "first load",
        )
        line_pos = F.from_json(decode_utf8(F.col("msg_value")), "line_pos bigint")[
            "line_pos"
        ]
        messages_df = topic.read(spark).select(
            line_pos.alias("line_pos"), "msg_key", "partition_no", "msg_offset"
        )
        sequenced_df = messages.with_key_sequence(messages_df)
        return sequenced_df.select(
            "line_pos", "msg_key", "key_seq", "partition_no", "msg_offset"
        )


def publish_and_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records for men over 30 in index order, export the first ten messages to CSV and read them back."""
    with open_workspace(spark, data_dir) as workspace:
        topic = workspace.topic("men")
        sample_path = workspace.path("sample")
        people_streams.publish_men_over(
            spark, workspace.people_files(), workspace.path("people"), topic, AS_OF_DATE
        )
        storage.make_folder(spark, sample_path)
        message_logs.export_first(topic.read(spark), sample_path, 10)
        columns = list(people_streams.ENRICHED_LABELS)
        raw_df = CsvFiles(sample_path, multiline=True).by_position(
            spark, columns, origin=True
        )
        # The sample is a single unsplit file, so its row numbers are consecutive and start at 0.
        typed_df = people.cast_columns(
            raw_df.select((F.col(ROW) + 1).alias("message_no"), *columns)
        )
        return typed_df.withColumns(
            {
                col_name: F.col(col_name).cast("int")
                for col_name in ("message_no", "age")
            }
        )


PUBLISH_AND_SAMPLE_SQL = f"""
SELECT CAST(row_number() OVER in_order AS INT) AS message_no, * EXCLUDE (file_name)
FROM {sql.enrich_people(sql.PEOPLE_FILE_ROWS)}
WHERE sex = 'Male' AND age > 30
WINDOW in_order AS (ORDER BY {", ".join(f"{col_name} NULLS FIRST" for col_name in people.COLUMNS)})
QUALIFY message_no <= 10
"""


def stream_take_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten messages per topic without waiting for new messages."""
    first_messages_df = messages.first_messages(input_topic(data_dir).read(spark), 10)
    return first_messages_df.select(
        "topic", "message_no", "partition_no", "msg_offset", "msg_key", _value_hex()
    )


STREAM_TAKE_N_SQL = """
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY partition_no, msg_offset) AS INT) AS message_no,
       partition_no, msg_offset, msg_key, lower(hex(msg_value)) AS value_hex
FROM (SELECT DISTINCT * FROM topic_messages)
QUALIFY message_no <= 10
"""


def json_discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's JSON field names with their occurrence and null counts."""
    field_counts_df = count_json_fields(
        input_topic(data_dir).read(spark), ["topic"], decode_utf8(F.col("msg_value"))
    )
    return field_counts_df.drop("mean_place")


JSON_DISCOVER_COLUMNS_SQL = f"""
SELECT topic, column_name, count(*) AS present_rows,
       count(*) - count(nullif(json_type(last_first[list_position(names, column_name)]), 'NULL')) AS null_rows
FROM (
    SELECT topic, unnest(list_distinct(json_keys(doc))) AS column_name,
           list_reverse(json_keys(doc)) AS names, list_reverse(json_extract(doc, '$.*')) AS last_first
    FROM {sql.MESSAGES}
)
GROUP BY ALL
"""


def json_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the people topic's JSON objects to CSV with one column per field and read them back."""
    with open_workspace(spark, data_dir) as workspace:
        message_logs.export_wide(
            input_topic(data_dir, "people_json").read(spark), workspace.path("wide")
        )
        column_types = {"partition_no": "int", "msg_offset": "bigint"}
        return CsvFiles(
            workspace.path("wide"), multiline=True, types=column_types
        ).by_name(spark)


def check_field_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `address` value and a missing-field flag for each JSON object in the people topic."""
    presence_df = message_logs.member_presence(
        input_topic(data_dir, "people_json").read(spark), "address"
    )
    return presence_df.withColumnsRenamed(
        {"is_missing": "address_missing", "value": "address"}
    )


CHECK_FIELD_PRESENT_SQL = f"""
SELECT partition_no, msg_offset, NOT list_contains(json_keys(doc), 'address') AS address_missing,
       {sql.json_field_text("doc", "address")} AS address
FROM {sql.MESSAGES}
WHERE topic = 'people_json' AND doc IS NOT NULL
"""


def people_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile `people` with its topic and return missing, duplicated and unknown indexes."""
    messages_df = input_topic(data_dir, "people_json").read(spark)
    return people_streams.reconcile(read_input(spark, data_dir, "people"), messages_df)


PEOPLE_TOPIC_RECONCILE_SQL = f"""
WITH sent AS (
    SELECT {sql.json_field_integer("doc", "Index")} AS idx, count(DISTINCT (partition_no, msg_offset)) AS n
    FROM {sql.MESSAGES}
    WHERE topic = 'people_json' AND idx IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(known.idx, sent.idx) AS idx,
       CASE WHEN known.idx IS NULL THEN 'unknown' WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'doubled' END AS issue,
       coalesce(n, 0) AS message_count
FROM (SELECT DISTINCT idx FROM people) AS known FULL JOIN sent ON known.idx = sent.idx
WHERE issue IS NOT NULL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, offset gaps and out-of-order timestamps per partition."""
    return messages.audit_offsets(input_topic(data_dir).read(spark))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, partition_no, count(*) AS message_count, CAST(sum(n) - count(*) AS BIGINT) AS redelivered_rows,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (sent_at < latest) AS late_count
FROM (
    SELECT *, CAST(msg_offset AS HUGEINT) - lag(msg_offset) OVER in_order AS step, max(sent_at) OVER in_order AS latest
    FROM (SELECT topic, partition_no, msg_offset, sent_at, count(*) AS n FROM topic_messages GROUP BY ALL)
    WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
GROUP BY ALL
"""


def topic_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted log with the latest message per key, excluding tombstoned keys."""
    with open_workspace(spark, data_dir) as workspace:
        message_logs.write_compacted(
            workspace.input("topic_messages"), workspace.path("compacted")
        )
        compacted_df = spark.read.parquet(workspace.path("compacted"))
        return compacted_df.select(
            "topic",
            "partition_no",
            "msg_key",
            "msg_offset",
            _value_hex(),
            "replaced_count",
        )


TOPIC_COMPACT_SQL = """
SELECT topic, partition_no, msg_key, msg_offset, lower(hex(msg_value)) AS value_hex,
       count(*) OVER same_key - 1 AS replaced_count
FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
"""


def topic_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics by day in two batches with overlapping dates and return totals per day and topic."""
    with open_workspace(spark, data_dir) as workspace:
        for batch_df in split_into_two_loads(
            workspace.input("topic_messages"), "msg_offset"
        ):
            message_logs.archive_by_day(batch_df, workspace.table("archive"))
        return (
            catalog.read_table(spark, workspace.table("archive"))
            .groupBy("sent_day", "topic")
            .agg(
                F.count("*").alias("message_count"),
                messages.payload_bytes().alias("payload_bytes"),
            )
        )


TOPIC_ARCHIVE_BY_DAY_SQL = f"""
SELECT CAST({sql.utc("sent_at")} AS DATE) AS sent_day, topic, count(*) AS message_count,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM (SELECT DISTINCT * FROM topic_messages WHERE sent_at IS NOT NULL)
GROUP BY ALL
"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a topic's keyed rows and could cause partition skew."""
    return messages.heavy_keys(input_topic(data_dir).read(spark), share=0.01)


def host_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the host feed's CPU and memory readings into four load profiles."""
    return host_feed.load_profiles(input_topic(data_dir, "host_feed").read(spark))


def _value_hex() -> Column:
    return to_lower_hex(F.col("msg_value")).alias("value_hex")


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed offset and lag (unread message count) per consumer group and partition."""
    with open_workspace(spark, data_dir) as workspace:
        return group_lag(
            workspace.input("consumer_offsets"), workspace.input("topic_messages")
        )


CONSUMER_GROUP_LAG_SQL = f"""
WITH messages AS (SELECT DISTINCT topic, partition_no, msg_offset, sent_at FROM topic_messages),
standing AS (
    SELECT *
    FROM (SELECT DISTINCT group_id, topic FROM consumer_offsets)
    JOIN (SELECT topic, partition_no, CAST(max(msg_offset) AS HUGEINT) + 1 AS beyond FROM messages GROUP BY ALL)
        USING (topic)
    FULL JOIN {sql.COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
)
SELECT s.group_id, s.topic, s.partition_no, s.next_offset, TRY_CAST(s.beyond AS BIGINT) AS end_offset,
       count(m.msg_offset) AS unread_messages, min(m.sent_at) AS oldest_unread_at
FROM standing s
LEFT JOIN messages m ON m.topic = s.topic AND m.partition_no = s.partition_no
    AND m.msg_offset >= CASE WHEN s.next_offset <= s.beyond THEN s.next_offset ELSE {-(2**63)} END
GROUP BY ALL
"""
