"""Tests that JSON parsing preserves values and accepts large documents. All payloads are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluiceway.plans import message_logs, user_api
from sluiceway.queries import streams, topics, users
from sluiceway.queries.workspace import INPUT_SCHEMAS
from tests.helpers import assert_same_rows, make_df, to_tuples, utc, write_inputs

NUMERIC_LITERALS = [
    "12345678901234567.89",
    "1e999",
    "1e-999",
    "12345678.5",
    "-0",
    "1.50",
    '[1.10,{"1.5":"2.50"}]',
]


def messages(topic: str, payloads: list[str]) -> list[tuple]:
    return [
        (topic, 0, offset, None, payload.encode(), None)
        for offset, payload in enumerate(payloads)
    ]


def make_api_responses(bodies: list[str]) -> list[tuple]:
    return [
        (response_id, utc("2025-04-20"), 200, body)
        for response_id, body in enumerate(bodies)
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (streams.key_value_stream, "item_value"),
        (streams.stream_key_value_latest, "item_value"),
        (streams.people_topic_to_csv, "phone"),
        (topics.check_field_present, "address"),
        (topics.json_to_wide_table, "address"),
        (users.api_payload_to_wide_table, "address"),
    ],
)
def test_numeric_literals_are_preserved_verbatim(spark, tmp_path, query, column):
    objects = [
        f'{{"key": "{i}", "value": {n}, "Phone":{n} ,"address": {n}}}'
        for i, n in enumerate(NUMERIC_LITERALS)
    ]
    inputs = {
        "topic_messages": messages("key_values", objects)
        + messages("people_json", objects),
        "api_responses": make_api_responses([f"[{','.join(objects)}]"]),
    }
    result_df = query(spark, write_inputs(tmp_path, inputs))
    assert_same_rows(
        result_df.select(column), [(number,) for number in NUMERIC_LITERALS]
    )


def test_messages_with_deeply_nested_or_large_fields_are_not_dropped(spark, tmp_path):
    large_values = ["[" * 50_000 + "]" * 50_000, "9" * 5000, f'"{"x" * 20_100_000}"']
    payloads = [
        f'{{"other": {large_value}, "key": "k", "value": {"7" * 1001}}}'
        for large_value in large_values
    ]
    data_dir = write_inputs(
        tmp_path, {"topic_messages": messages("key_values", payloads)}
    )
    result_df = streams.key_value_stream(spark, data_dir)
    assert_same_rows(result_df, [(0, offset, "k", "7" * 1001) for offset in range(3)])


def test_responses_with_large_fields_are_not_dropped(spark):
    bodies = [
        f'[{{"id": 1, "name": "{"x" * 20_100_000}"}}]',
        f'[{{"id": 2, "name": "Jo", "other": {"9" * 1001}}}]',
    ]
    responses_df = make_df(
        spark, make_api_responses(bodies), INPUT_SCHEMAS["api_responses"]
    )
    assert_same_rows(
        user_api.extract_users(responses_df).select("id", F.length("full_name")),
        [(1, 20_100_000), (2, 2)],
    )
    assert to_tuples(user_api.failures_by_day(responses_df).select("bad_bodies")) == [
        (0,)
    ]


def test_parsing_preserves_session_config(spark, odd_dir):
    original_conf = spark.conf.getAll
    users.users_api_reconcile(spark, odd_dir).count()
    assert spark.conf.getAll == original_conf


def test_export_wide_enforces_max_columns(spark, tmp_path):
    messages_df = make_df(
        spark,
        messages("wide", ['{"a": 1, "b": 2, "c": 3}']),
        INPUT_SCHEMAS["topic_messages"],
    )
    with pytest.raises(ValueError, match="more than 2 member names; raise max_columns"):
        message_logs.export_wide(messages_df, str(tmp_path), max_columns=2)
    assert message_logs.export_wide(messages_df, str(tmp_path), max_columns=3) == 1
