"""Publish people records as JSON messages, and stream them from topics and incoming files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.dates import age_by_calendar_sql, age_by_months, utc_day
from sluiceway.functions.json_values import as_integer, as_text, to_json_text
from sluiceway.functions.text import decode_utf8
from sluiceway.operators.json_records import with_json_struct
from sluiceway.operators.quality import InRange, NotNull
from sluiceway.plans import people
from sluiceway.plans.people_files import read_people, write_enriched
from sluiceway.sources.csv_files import FILE, ROW, SPLIT_COLUMNS, CsvFiles
from sluiceway.sources.topics import Topic
from sluiceway.streaming import sinks
from sluiceway.streaming.runs import StreamRunConfig

log = logging.getLogger(__name__)

ENRICHED_LABELS = {**people.LABELS, "age": "Age"}

# Default key for `publish_men_over`. Using a single key preserves message order.
MESSAGE_KEY = "sensor-1"

# Schema of the headerless CSV written by `consume_to_csv`.
CSV_SCHEMA = (
    "partition_no int, msg_offset bigint, idx bigint, user_id string, first_name string, last_name string, "
    "sex string, email string, phone string, date_of_birth date, job_title string"
)


def publish_files(
    spark: SparkSession, files: CsvFiles, topic: Topic, send_id: str | None = None
) -> int:
    """Publish each row of the people files as JSON, keyed by source file and in line order."""
    people_df = read_people(spark, files, origin=True)
    count = topic.send(
        people_df,
        to_json_text(_build_labelled_struct(people.LABELS)),
        F.col(FILE),
        [*SPLIT_COLUMNS, ROW],
        send_id,
    )
    log.info("published %d people", count)
    return count


def publish_men_over(
    spark: SparkSession,
    files: CsvFiles,
    parquet_path: str,
    topic: Topic,
    as_of: date,
    age_bound: int = 30,
    key: str = MESSAGE_KEY,
) -> int:
    """Write all enriched people to Parquet, then publish the men over `age_bound` as JSON in index order."""
    men_df = write_enriched(spark, files, parquet_path, as_of).filter(
        people.is_man_over(age_bound)
    )
    count = topic.send(
        men_df,
        to_json_text(_build_labelled_struct(ENRICHED_LABELS), keep_nulls=True),
        key,
        list(ENRICHED_LABELS),
    )
    log.info("published %d men over %d", count, age_bound)
    return count


def with_person(
    messages: DataFrame, columns: Sequence[str] = people.COLUMNS
) -> DataFrame:
    """Parse the given person columns from each message, and flag well-formed payloads with `is_object`.

    `idx` must be a JSON integer; the other fields are read as strings. An invalid field nulls only its
    own column, while a malformed payload nulls all of them.
    """
    labels = {name: people.LABELS[name] for name in columns}
    parsed_df = with_json_struct(
        messages, "_person", decode_utf8(F.col("msg_value")), list(labels.values())
    )
    raw_fields = {name: F.col("_person")[label] for name, label in labels.items()}
    typed_fields = {
        name: as_integer(value) if name == "idx" else as_text(value)
        for name, value in raw_fields.items()
    }
    return parsed_df.withColumns(
        {"is_object": F.col("_person").isNotNull(), **typed_fields}
    ).drop("_person")


def consume_to_csv(
    run: StreamRunConfig,
    topic: Topic,
    csv_path: str,
    count_log: str | None = None,
    echo: bool = False,
    preview: int | None = None,
) -> None:
    """Append every message of a people topic to typed CSV. `echo` also prints it, or a `preview` of each batch."""
    parsed_df = people.with_birth_date(with_person(run.subscribe(topic)))
    output_df = parsed_df.select("partition_no", "msg_offset", *people.COLUMNS)
    console_sinks = {"console": sinks.console(output_df, preview)} if echo else {}
    run.feed(csv=sinks.csv_batch_sink(output_df, csv_path, count_log), **console_sinks)


def count_ages(run: StreamRunConfig, topic: Topic, table: str, as_of: date) -> None:
    """Maintain a table with the running count of well-formed messages per age."""
    parsed_df = people.with_birth_date(
        with_person(run.subscribe(topic), ["date_of_birth"]).filter("is_object")
    )
    ages = parsed_df.select(age_by_months(F.col("date_of_birth"), as_of).alias("age"))
    run.feed(ages=sinks.running_totals_sink(people.age_histogram(ages), table))


def count_failures_by_day(
    run: StreamRunConfig, topic: Topic, table: str, as_of: date
) -> None:
    """Maintain a table counting malformed messages and people data test failures per UTC day."""
    is_object = F.col("is_object")
    daily_counts = (
        with_person(run.subscribe(topic), ["user_id", "date_of_birth"])
        .withColumn("age", F.expr(age_by_calendar_sql("date_of_birth", as_of)))
        .groupBy(utc_day(F.col("sent_at")).alias("sent_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_object).alias("malformed_rows"),
            F.count_if(is_object & NotNull("user_id").fails()).alias(
                "null_user_id_rows"
            ),
            F.count_if(
                is_object & InRange("age", *people.VALID_AGE_RANGE).fails()
            ).alias("bad_age_rows"),
        )
    )
    run.feed(failures=sinks.running_totals_sink(daily_counts, table))


def ingest_arriving_files(
    run: StreamRunConfig, files: CsvFiles, table: str, table_path: str
) -> None:
    """Append each new people file in a watched directory to a typed table, exactly once."""
    raw_df = files.watch(run.spark, people.COLUMNS, **run.source_options)
    typed_df = people.cast_columns(raw_df).withColumnRenamed(FILE, "file_name")
    run.feed(table=sinks.table_sink(typed_df, table, table_path))


def reconcile(loaded: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each `idx` that is missing, duplicated or unknown in the topic, with `issue` and `message_count`."""
    message_counts = (
        with_person(messages, ["idx"])
        .filter(F.col("idx").isNotNull())
        .groupBy("idx")
        .agg(F.count_distinct("partition_no", "msg_offset").alias("message_count"))
    )
    source_keys = loaded.select("idx", F.lit(True).alias("is_known")).distinct()
    count = F.coalesce("message_count", F.lit(0))
    issue = (
        F.when(F.col("is_known").isNull(), "unknown")
        .when(count == 0, "missing")
        .when(count > 1, "doubled")
    )
    joined_df = source_keys.join(message_counts, "idx", "full")
    return joined_df.select(
        "idx", issue.alias("issue"), count.alias("message_count")
    ).dropna(subset="issue")


def _build_labelled_struct(labels: Mapping[str, str]) -> Column:
    return F.struct(*[F.col(name).alias(label) for name, label in labels.items()])
