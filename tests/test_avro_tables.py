"""Tests that Avro topic ingestion reads and decodes each message once and reports every delivery.

All messages are synthetic, and some are deliberately corrupted.
"""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Observation

from sluiceway.operators import avro_records
from sluiceway.plans import avro_tables
from sluiceway.plans.avro_tables import BatchCounts
from sluiceway.sources.topics import MESSAGE_SCHEMA, FolderTopic
from sluiceway.streaming.layers import LayeredTable
from tests.avro_codec import frame_message, integer, record_schema, string
from tests.helpers import make_arrow_table, assert_same_rows, make_df

FIRST = (1, record_schema(("id", "long")))
SECOND = (2, record_schema(("id", "long"), ("name", "string")))
UNSUPPORTED_SCHEMA = (3, record_schema(("ratio", "double")))


@pytest.fixture
def land(spark, run, tmp_path):
    """Return a function that ingests (offset, payload) pairs with the given registry schemas and returns batch counts."""
    topic_dir, file_ids = tmp_path / "inbox", count()
    topic_dir.mkdir()

    def ingest_messages(messages: list[tuple], *schemas: tuple) -> list[BatchCounts]:
        if messages:
            rows = [
                ("users", 0, offset, None, payload, None)
                for offset, payload in messages
            ]
            pq.write_table(
                make_arrow_table(rows, MESSAGE_SCHEMA),
                topic_dir / f"{next(file_ids)}.parquet",
            )
        registry_df = make_df(spark, schemas, "schema_id bigint, schema_json string")
        reports = []
        avro_tables.ingest_records(
            run,
            FolderTopic(str(topic_dir)),
            registry_df,
            str(tmp_path / "table"),
            reports.append,
        )
        return reports

    return ingest_messages


def read_stored_fields(spark, tmp_path) -> DataFrame:
    return avro_tables.read_fields(spark, str(tmp_path / "table")).select(
        "msg_offset", "field_name", "value_text"
    )


def with_row_counter(df: DataFrame, accumulator) -> DataFrame:
    """Return the rows of `df` unchanged, adding the row count to `accumulator` on every evaluation."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_message_is_fetched_and_decoded_once_even_if_schema_arrives_late(
    spark, land, monkeypatch
):
    fetched, decoded, reread = (spark.sparkContext.accumulator(0) for _ in range(3))
    subscribe = FolderTopic.subscribe
    decode = avro_records.decode
    read = LayeredTable.read
    monkeypatch.setattr(
        FolderTopic,
        "subscribe",
        lambda *args, **kwargs: with_row_counter(subscribe(*args, **kwargs), fetched),
    )
    monkeypatch.setattr(
        avro_records,
        "decode",
        lambda messages, *args: decode(with_row_counter(messages, decoded), *args),
    )
    monkeypatch.setattr(
        LayeredTable, "read", lambda table: with_row_counter(read(table), reread)
    )

    assert land(
        [
            (1, frame_message(1, integer(7))),
            (2, frame_message(2, integer(8), string("a"))),
        ],
        FIRST,
    ) == [BatchCounts(1, 0, 1)]
    assert land([(3, frame_message(1, integer(9)))], FIRST, SECOND) == [
        BatchCounts(2, 0, 0)
    ]
    assert (fetched.value, decoded.value) == (3, 3)
    # The pending message is read at the end of the first run, on release, and when still-pending messages are retained.
    assert reread.value == 3


@pytest.mark.parametrize("copies", [1, 2])
def test_invalid_and_duplicate_messages_are_reported_regardless_of_duplicate_schemas(
    spark, land, tmp_path, copies
):
    valid = (1, frame_message(1, integer(7)))
    late_schema = (2, frame_message(2, integer(8), string("")))
    unknown_schema = (3, frame_message(99))
    invalid = list(
        enumerate(
            [
                None,
                b"",
                b"\x00\x00",
                b"plain text",
                frame_message(1),
                frame_message(3, bytes(8)),
            ],
            10,
        )
    )
    truncated = (4, frame_message(2, integer(8)))
    no_offset = (None, frame_message(1, integer(5)))
    schemas = [FIRST, UNSUPPORTED_SCHEMA] * copies

    assert land(
        [
            valid,
            valid,
            late_schema,
            late_schema,
            unknown_schema,
            truncated,
            no_offset,
            *invalid,
        ],
        *schemas,
    ) == [BatchCounts(3, 6, 3)]
    assert land([valid, late_schema], *schemas) == [BatchCounts(1, 0, 3)]
    assert land([late_schema, unknown_schema], *schemas, SECOND) == [
        BatchCounts(2, 1, 1)
    ]
    expected = [(1, "id", "7"), (2, "id", "8"), (2, "name", ""), (None, "id", "5")]
    assert_same_rows(read_stored_fields(spark, tmp_path), expected)


def test_batches_without_output_report_counts_and_retain_pending_messages(
    spark, land, tmp_path
):
    assert land([]) == [BatchCounts(0, 0, 0)]
    assert land([(1, None), (2, frame_message(2, integer(8), string("a")))]) == [
        BatchCounts(0, 1, 1)
    ]
    assert land([(3, frame_message(1))], FIRST) == [BatchCounts(0, 1, 1)]
    assert read_stored_fields(spark, tmp_path).isEmpty()
    assert land([], FIRST, SECOND) == [BatchCounts(1, 0, 0)]
    assert_same_rows(
        read_stored_fields(spark, tmp_path), [(2, "id", "8"), (2, "name", "a")]
    )


def test_batch_counts_are_exact_when_task_metrics_are_double_counted(land, monkeypatch):
    class DoubleCountingObservation(Observation):
        @property
        def get(self):
            return {name: 2 * value for name, value in super().get.items()}

    monkeypatch.setattr(avro_tables, "Observation", DoubleCountingObservation)
    assert land([(1, frame_message(1, integer(7))), (2, None)], FIRST) == [
        BatchCounts(1, 1, 0)
    ]
