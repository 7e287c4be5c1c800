"""Test that streaming jobs produce the same results across restarts, late data and replayed batches.

The edge-case inputs are shuffled and delivered in several files, with a job run after each. Before one
of the runs, the last batch's commit record is deleted from the checkpoint to simulate a crash just
before the commit. The last file is backdated by 30 days.
"""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable
from dataclasses import replace
from itertools import cycle
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluiceway.functions.text import to_lower_hex
from sluiceway.operators.offsets import group_lag
from sluiceway.plans import (
    avro_tables,
    avro_users,
    consumer_groups,
    host_feed,
    key_values,
    message_logs,
    people_streams,
    users,
)
from sluiceway.queries import avro, streams
from sluiceway.queries.users import STREAM_USER_CHANGES_MERGE_SQL
from sluiceway.queries.workspace import AS_OF_DATE, INPUT_SCHEMAS, read_input
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import CsvFiles, read_export
from sluiceway.sources.topics import FolderTopic
from sluiceway.streaming import sinks
from sluiceway.streaming.runs import StreamRunConfig
from tests.avro_codec import frame_message, integer, record_schema
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    run_sql,
    to_tuples,
)


class StreamTestHarness:
    """Manage the input directory, output path and output table name for a streaming job under test."""

    def __init__(
        self, run: StreamRunConfig, data_dir: str, base_dir: Path, namespace: str
    ) -> None:
        self.run = run
        self.data_dir = data_dir
        self.folder = base_dir
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.table = f"{namespace}.output"
        self.inbox.mkdir()

    def topic(self, name: str | None = None) -> FolderTopic:
        return FolderTopic(str(self.inbox), name)

    def play(self, job: Callable[[], None], source: str = "topic_messages") -> None:
        rows = read_input_rows(self.data_dir, source)
        random.Random(3).shuffle(rows)
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(rows[batch_id::3], INPUT_SCHEMAS[source]),
                self.inbox / f"{batch_id}.parquet",
            )
            if batch_id == 2:
                backdate_file(self.inbox / "2.parquet")
            job()
            if batch_id == 1:
                delete_batch_checkpoint_records(self.run, 1)

    def fill(self, num_files: int, source: str = "topic_messages") -> None:
        rows = read_input_rows(self.data_dir, source)
        for i in range(num_files):
            pq.write_table(
                make_arrow_table(rows[i::num_files], INPUT_SCHEMAS[source]),
                self.inbox / f"{i}.parquet",
            )

    def assert_result(self, result_df, query: str) -> None:
        assert_matches_sql(result_df, self.data_dir, query)

    def stored(self):
        return catalog.read_table(self.run.spark, self.table)


class MergeJobCase(NamedTuple):
    """A job that merges the `source` input into a layered table, and an assertion on that table."""

    source: str
    start: Callable[[StreamRunConfig], None]
    check: Callable[[], None]


def backdate_file(path: Path) -> None:
    timestamp = time.time() - 30 * 86_400
    os.utime(path, (timestamp, timestamp))


def delete_batch_checkpoint_records(run: StreamRunConfig, batch_id: int) -> None:
    commit_files = [
        path
        for path in Path(run.checkpoint).glob("*/commits/*")
        if str(batch_id) in path.name
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.fixture
def stage(run, odd_dir, tmp_path, namespace) -> StreamTestHarness:
    return StreamTestHarness(run, odd_dir, tmp_path, namespace)


@pytest.fixture(params=["latest", "hourly", "sessions", "users"])
def merging(request, spark, stage) -> MergeJobCase:
    output_path = stage.output
    input_dir = str(stage.inbox)
    hourly_sql = streams.STREAM_HOST_LOAD_HOURLY_SQL
    if request.param == "users":
        users.init_cdc_table(
            read_input(spark, stage.data_dir, "app_users"), output_path
        )
    run_merge, source, read_result, expected_sql = {
        "latest": (
            key_values.upsert_latest,
            "key_values",
            key_values.read_latest,
            streams.STREAM_KEY_VALUE_LATEST_SQL,
        ),
        "hourly": (
            host_feed.keep_hourly_load,
            "host_feed",
            host_feed.read_hourly_load,
            hourly_sql,
        ),
        "sessions": (
            message_logs.keep_sessions,
            None,
            message_logs.read_sessions,
            streams.STREAM_SENDER_SESSIONS_SQL,
        ),
        "users": (
            users.follow_requests,
            input_dir,
            users.followed_users,
            STREAM_USER_CHANGES_MERGE_SQL,
        ),
    }[request.param]
    return MergeJobCase(
        "user_changes" if source == input_dir else "topic_messages",
        lambda run: run_merge(
            run, input_dir if source == input_dir else stage.topic(source), output_path
        ),
        lambda: stage.assert_result(read_result(spark, output_path), expected_sql),
    )


def test_people_csv_and_batch_counts_are_written_exactly_once(spark, run, stage):
    log_dir = str(stage.folder / "counts")
    stage.play(
        lambda: people_streams.consume_to_csv(
            run, stage.topic("people_json"), stage.output, log_dir, echo=True
        )
    )
    written_df = sinks.read_csv_batches(spark, stage.output, people_streams.CSV_SCHEMA)
    stage.assert_result(written_df, streams.PEOPLE_TOPIC_TO_CSV_SQL)
    batch_ids, row_counts = zip(
        *sorted(to_tuples(sinks.read_batch_counts(spark, log_dir)))
    )
    assert (batch_ids, sum(row_counts)) == ((0, 1, 2), written_df.count())


def test_age_counts_survive_restarts(run, stage):
    stage.play(
        lambda: people_streams.count_ages(
            run, stage.topic("people_json"), stage.table, AS_OF_DATE
        )
    )
    stage.assert_result(stage.stored(), streams.STREAM_AGE_HISTOGRAM_SQL)


def test_failure_counts_survive_restarts(run, stage):
    stage.play(
        lambda: people_streams.count_failures_by_day(
            run, stage.topic("people_json"), stage.table, AS_OF_DATE
        )
    )
    stage.assert_result(stage.stored(), streams.STREAM_QUALITY_BY_DAY_SQL)


def test_key_values_are_copied_exactly_once(spark, run, stage):
    stage.play(
        lambda: key_values.copy_to_csv(run, stage.topic("key_values"), stage.output)
    )
    stage.assert_result(
        read_export(spark, stage.output, key_values.CSV_SCHEMA, False),
        streams.KEY_VALUE_STREAM_SQL,
    )


def test_merge_includes_late_rows_and_ignores_redeliveries(run, stage, merging):
    stage.play(lambda: merging.start(run), merging.source)
    merging.check()
    assert not list(Path(run.checkpoint).glob("*/state"))


def test_crash_during_commit_causes_no_data_loss_or_duplicates(
    run, stage, merging, monkeypatch
):
    original_publish = storage.publish
    failure_modes = cycle(["before", "well", "after", "well", "well"])

    def publish_with_failures(spark, staging_path: str, path: str) -> None:
        failure_mode = next(failure_modes) if "/manifests/" in path else "well"
        if failure_mode != "before":
            original_publish(spark, staging_path, path)
        if failure_mode != "well":
            raise OSError("planted fault")

    monkeypatch.setattr(storage, "publish", publish_with_failures)
    stage.fill(4, merging.source)
    crash_count = 0
    while not list(Path(run.checkpoint).glob("*/commits/3")):
        try:
            merging.start(replace(run, files_per_batch=1))
        except StreamingQueryException as exc:
            assert "planted fault" in str(exc)
            crash_count += 1
    assert crash_count >= 2
    merging.check()


def test_messages_are_routed_exactly_once_and_dead_letters_keep_raw_bytes(
    spark, run, stage
):
    paths = {route: str(stage.folder / route) for route in ("reading", "text", "dead")}
    stage.play(
        lambda: host_feed.route_messages(run, stage.topic("host_feed"), *paths.values())
    )
    expected_rows = to_tuples(
        run_sql(stage.data_dir, streams.STREAM_ROUTE_MESSAGES_SQL)
    )
    for route, path in paths.items():
        routed_df = sinks.read_fan_out_output(spark, path).select(
            "partition_no", "msg_offset"
        )
        assert_same_rows(
            routed_df, [row[:2] for row in expected_rows if row[2] == route]
        )
    assert set(to_tuples(sinks.read_fan_out_output(spark, paths["dead"]))) < set(
        read_input_rows(stage.data_dir, "topic_messages")
    )


def test_messages_are_copied_exactly_once(spark, run, stage):
    stage.play(lambda: message_logs.copy_messages(run, stage.topic(), stage.output))
    message_logs.copy_messages(run, stage.topic(), stage.output)
    assert_same_rows(
        spark.read.parquet(stage.output),
        read_input_rows(stage.data_dir, "topic_messages"),
    )


def test_messages_are_deduplicated_across_restarts(spark, run, stage):
    stage.play(
        lambda: message_logs.copy_distinct_messages(run, stage.topic(), stage.output)
    )
    value_hex = to_lower_hex(F.col("msg_value")).alias("value_hex")
    deduplicated_df = spark.read.parquet(stage.output).select(
        "topic", "msg_key", "sent_at", value_hex
    )
    stage.assert_result(deduplicated_df, streams.STREAM_DROP_DUPLICATES_SQL)


def test_totals_accumulate_across_batches_in_one_run(run, stage):
    stage.fill(3)
    people_streams.count_ages(
        replace(run, files_per_batch=1),
        stage.topic("people_json"),
        stage.table,
        AS_OF_DATE,
    )
    stage.assert_result(stage.stored(), streams.STREAM_AGE_HISTOGRAM_SQL)
    assert list(Path(run.checkpoint).glob("*/commits/2"))


def test_consumer_group_reads_backlog_once_and_commits_only_its_own_offsets(
    spark, run, stage
):
    stage.fill(3)
    initial_df = read_input(spark, stage.data_dir, "consumer_offsets")
    catalog.append_to_table(initial_df, stage.table)
    counts = []
    for _ in range(2):
        throttled_run = replace(run, files_per_batch=1)
        consumer_groups.consume_as_group(
            throttled_run, [stage.topic()], "stream-group", stage.table, stage.output
        )
        delete_batch_checkpoint_records(run, 2)
        counts.append(stage.stored().count())
    consumed_df = sinks.read_fan_out_output(spark, stage.output).withColumn(
        "value_hex", to_lower_hex(F.col("msg_value"))
    )
    stage.assert_result(
        consumed_df.drop("msg_value", "sent_at"), streams.STREAM_CONSUMER_GROUP_SQL
    )
    assert counts[0] == counts[1] and {
        row[1] for row in to_tuples(stage.stored().exceptAll(initial_df))
    } == {"stream-group"}
    lag_df = group_lag(stage.stored(), stage.topic().read(spark)).filter(
        "group_id = 'stream-group' AND end_offset > 0"
    )
    assert set(to_tuples(lag_df.select("unread_messages"))) == {(0,)}


def test_uses_schema_registered_between_batches(spark, run, stage, monkeypatch):
    registry_dir = stage.folder / "registry"
    original_decode = avro_users.decode_users
    registry_dir.mkdir()
    versions = [
        [(schema_id, "users-value", schema_id, record_schema(("id", "long")))]
        for schema_id in (2, 1)
    ]

    def register_next_schema() -> None:
        pq.write_table(
            make_arrow_table(versions.pop(), INPUT_SCHEMAS["schema_versions"]),
            registry_dir / f"{len(versions)}.parquet",
        )

    def decode_and_register(*args):
        decoded = original_decode(*args)
        if versions:
            register_next_schema()
        return decoded

    for schema_id in (1, 2):
        message = (
            "users",
            0,
            schema_id,
            None,
            frame_message(schema_id, integer(41 + schema_id)),
            None,
        )
        pq.write_table(
            make_arrow_table([message], INPUT_SCHEMAS["topic_messages"]),
            stage.inbox / f"{schema_id}.parquet",
        )
    backdate_file(stage.inbox / "1.parquet")
    register_next_schema()
    monkeypatch.setattr(avro_users, "decode_users", decode_and_register)
    registry_df = spark.read.parquet(str(registry_dir))
    skipped_dir = str(stage.folder / "skipped")
    avro_users.consume_users(
        replace(run, files_per_batch=1),
        stage.topic(),
        registry_df,
        stage.output,
        skipped_dir,
    )
    assert_same_rows(
        sinks.read_fan_out_output(spark, stage.output).select("schema_id", "id"),
        [(1, "42"), (2, "43")],
    )


def test_pending_messages_are_ingested_after_schema_is_registered(spark, run, stage):
    versions_df = read_input(spark, stage.data_dir, "schema_versions")
    reports = []
    catalog.append_to_table(versions_df.filter("schema_id < 10"), stage.table)
    registry_df = spark.table(stage.table)

    def ingest() -> None:
        avro_tables.ingest_records(
            run, stage.topic("users_avro"), registry_df, stage.output, reports.append
        )

    stage.play(ingest)
    assert (
        dict(avro_tables.read_records(spark, stage.output).dtypes).items()
        >= {"age": "bigint"}.items()
    )
    catalog.append_to_table(versions_df.filter("schema_id >= 10"), stage.table)
    ingest()
    assert reports[-2].held > reports[-1].held == 2 and reports[0].skipped
    dtypes = dict(avro_tables.read_records(spark, stage.output).dtypes)
    assert (
        dtypes.items()
        >= {
            "age": "string",
            "country": "string",
            "ID_2": "string",
            "schema_id_2": "bigint",
        }.items()
    )
    expected_df = avro.stream_avro_evolving_table(spark, stage.data_dir)
    assert_same_rows(avro_tables.read_fields(spark, stage.output), expected_df)


def test_avro_users_are_stored_or_skipped_exactly_once_with_warnings(
    spark, run, stage, caplog
):
    registry_df = read_input(spark, stage.data_dir, "schema_versions")
    skipped_dir = str(stage.folder / "skipped")
    stage.play(
        lambda: avro_users.consume_users(
            run, stage.topic("users_avro"), registry_df, stage.output, skipped_dir
        )
    )
    assert "cannot be decoded" in caplog.text and "no address field" in caplog.text
    stored_df = sinks.read_fan_out_output(spark, stage.output)
    assert_same_rows(stored_df, avro.stream_read_avro(spark, stage.data_dir))
    processed_count = (
        stored_df.count() + sinks.read_fan_out_output(spark, skipped_dir).count()
    )
    assert processed_count == stage.topic("users_avro").read(spark).count()


def test_incoming_files_are_ingested_exactly_once(run, stage):
    for file_index in range(3):
        (stage.inbox / f"people {file_index}.csv").write_text(
            f"Index,User Id\n{file_index},id\n"
        )
        if file_index == 2:
            backdate_file(stage.inbox / "people 2.csv")
        people_streams.ingest_arriving_files(
            run, CsvFiles(str(stage.inbox)), stage.table, stage.output
        )
        if file_index == 1:
            delete_batch_checkpoint_records(run, 1)
    loaded_rows = [
        (Path(name).name, index)
        for name, index in to_tuples(stage.stored().select("file_name", "idx"))
    ]
    assert sorted(loaded_rows) == [
        (f"people {file_index}.csv", file_index) for file_index in range(3)
    ]


def test_consumer_starts_from_earliest_latest_or_stored_offsets(spark, run, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"), "words")

    def send(message: str) -> None:
        topic.send(spark.range(1), F.lit(message), "key")

    def consume(name: str, starting_offsets) -> list[str]:
        consumer_run = replace(
            run, checkpoint=f"{run.checkpoint}/{name}", start=starting_offsets
        )
        message_logs.consume_text(
            consumer_run, topic, str(tmp_path / name), str(tmp_path / f"{name}_offsets")
        )
        return sorted(
            row["message"] for row in spark.read.parquet(str(tmp_path / name)).collect()
        )

    send("a")
    assert consume("first", "earliest") == ["a"]
    assert consume("second", "latest") == []
    send("b")
    assert consume("second", "latest") == ["b"]
    assert consume(
        "third", sinks.read_tracked_offsets(spark, str(tmp_path / "first_offsets"))
    ) == ["b"]


def test_sink_failure_stops_job_and_its_other_sinks(spark, run, tmp_path):
    topic = FolderTopic(str(tmp_path / "log"), "words")
    topic.send(spark.range(1), F.lit("a"))
    periodic_run = replace(run, every="1 second")
    messages_df = periodic_run.subscribe(topic)
    failing_sink = sinks.foreach_batch_sink(
        messages_df, lambda df, _: df.select(F.raise_error("planted fault")).collect()
    )
    with pytest.raises(Exception, match="planted fault"):
        periodic_run.feed(console=sinks.console(messages_df), broken=failing_sink)
    assert not spark.streams.active
