"""Tests for Kafka topics using a fake Spark connector that records the options and messages it receives."""

from __future__ import annotations

import json
import sys
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from sluiceway.plans.message_logs import copy_messages
from sluiceway.session import override_settings
from sluiceway.sources.topics import MESSAGE_SCHEMA, KafkaTopic, open_topic
from sluiceway.streaming.runs import StreamRunConfig
from tests.helpers import make_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return FakeKafkaReader(self._records())

    def simpleStreamReader(self, schema):
        return FakeKafkaStreamReader(self._records())

    def writer(self, schema, overwrite):
        return FakeKafkaWriter(dict(self.options))

    def _records(self):
        """Return a single record whose value is the JSON-encoded connector options."""
        options = json.dumps(dict(self.options)).encode()
        return [
            (b"key", options, self.options["subscribe"], 3, 15, datetime(2025, 4, 20))
        ]


class FakeKafkaReader(DataSourceReader):
    def __init__(self, records):
        self.records = records

    def read(self, partition):
        return iter(self.records)


class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, records):
        self.records = records

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        return iter(self.records[start["next"] :]), {"next": len(self.records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records[start["next"] : end["next"]])


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, records):
        sent = [(record.key, bytes(record.value).decode()) for record in records]
        report_path = Path(self.options["reports"], f"{time.time_ns()}.json")
        report_path.write_text(
            json.dumps(
                {
                    "options": self.options,
                    "sent": sent,
                    "stage": TaskContext.get().stageId(),
                }
            )
        )
        return WriterCommitMessage()


@pytest.fixture(autouse=True)
def connector(spark, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "sluiceway.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )


def test_read_starts_at_earliest_offset_and_returns_message_schema(spark):
    messages_df = open_topic("kafka://broker.example:9092#people").read(spark)
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    (message,) = messages_df.collect()
    assert message[:4] == ("people", 3, 15, "key")
    expected = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "people",
        "startingoffsets": "earliest",
    }
    assert json.loads(message["msg_value"]) == expected


def test_stream_starts_at_stored_offsets(spark, tmp_path):
    config = StreamRunConfig(spark, str(tmp_path / "checkpoint"), start={3: 15})
    copy_messages(
        config, KafkaTopic("broker.example:9092", "people"), str(tmp_path / "copy")
    )
    (message,) = spark.read.parquet(str(tmp_path / "copy")).collect()
    assert json.loads(json.loads(message["msg_value"])["startingoffsets"]) == {
        "people": {"3": 15}
    }


def test_stream_passes_batch_size_and_options_to_connector(spark, tmp_path):
    config = StreamRunConfig(
        spark,
        str(tmp_path / "checkpoint"),
        messages_per_batch=500,
        options={"kafka.group.id": "team"},
    )
    copy_messages(
        config,
        open_topic("kafka://broker.example#people", {"minPartitions": "9"}),
        str(tmp_path / "copy"),
    )
    options = json.loads(
        spark.read.parquet(str(tmp_path / "copy")).first()["msg_value"]
    )
    assert (
        options.items()
        >= {
            "maxoffsetspertrigger": "500",
            "kafka.group.id": "team",
            "minpartitions": "9",
        }.items()
    )


def test_send_preserves_order_per_key_with_one_idempotent_producer_at_a_time(
    spark, tmp_path
):
    topic = KafkaTopic("broker.example:9092", "numbers", {"reports": str(tmp_path)})
    id_col = F.col("id")
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key = F.when(id_col % 2 == 0, id_col % 10)
        assert (
            topic.send(
                spark.range(600).repartition(6), id_col.cast("string"), key, ["id"]
            )
            == 600
        )
    reports = [json.loads(path.read_text()) for path in sorted(tmp_path.iterdir())]
    for msg_key, expected in (
        (None, range(1, 600, 2)),
        *((str(digit), range(digit, 600, 10)) for digit in (0, 4, 8)),
    ):
        key_reports = [report for report in reports if msg_key in dict(report["sent"])]
        assert [
            int(value)
            for report in key_reports
            for key, value in report["sent"]
            if key == msg_key
        ] == list(expected)
        assert len({report["stage"] for report in key_reports}) == len(key_reports)
    assert max(len(report["sent"]) for report in reports) < 150
    expected_options = {
        "topic": "numbers",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    assert reports[0]["options"].items() >= expected_options.items()


def test_send_with_id_requires_send_log_and_is_idempotent(spark, tmp_path):
    topic = KafkaTopic("broker.example:9092", "numbers", {"reports": str(tmp_path)})
    with pytest.raises(ValueError, match="send_log"):
        topic.send(spark.range(3), F.lit("a"), send_id="once")
    topic_with_log = replace(topic, send_log=str(tmp_path / "sends"))
    assert [
        topic_with_log.send(spark.range(3), F.lit("a"), send_id="once")
        for _ in range(2)
    ] == [3, 0]
    assert (
        sum(
            len(json.loads(path.read_text())["sent"])
            for path in tmp_path.glob("*.json")
        )
        == 3
    )
