"""Tests for Avro messages and schemas against reference implementations of the codec and schema resolution rules."""

from __future__ import annotations

import json
import random
from collections import Counter
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.avro_records import WriterSchema
from sluiceway.plans import avro_users
from sluiceway.queries import avro
from sluiceway.queries.workspace import read_input
from sluiceway.sources.topics import FolderTopic
from tests import avro_codec
from tests.avro_codec import branches, frame_message, integer, string
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_input_rows,
    parse_strict_json,
    to_tuples,
    write_inputs,
)
from tests.odd_inputs import build_edge_case_inputs

NUMERIC_TYPES = ["int", "long", "float", "double"]
PRIMITIVE_TYPES = ["null", "boolean", "bytes", "string", *NUMERIC_TYPES]


@pytest.fixture(scope="session")
def damaged_dir(spark, tmp_path_factory) -> str:
    """Return an input directory of synthetic messages with randomly corrupted or truncated payloads."""
    inputs = build_edge_case_inputs()
    rng = random.Random(7)
    base_payloads = [
        row[4]
        for row in inputs["topic_messages"]
        if row[0] == "users_avro" and 6 < len(row[4] or b"") < 100
    ]

    def make_corrupt_payload() -> bytes:
        payload = bytearray(rng.choice(base_payloads))
        payload[rng.randrange(5, len(payload))] = rng.choice(
            [0, 1, 2, 127, 128, 255, rng.randrange(256)]
        )
        return bytes(payload[: rng.choice([None, None, rng.randrange(len(payload))])])

    messages = [
        ("users_avro", 0, offset, None, make_corrupt_payload(), None)
        for offset in range(12_000)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("damaged"), {**inputs, "topic_messages": messages}
    )


@pytest.fixture(params=["standard", "odd", "damaged"])
def messages_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def registry(spark, odd_dir):
    return read_input(spark, odd_dir, "schema_versions")


def registered(data_dir: str) -> dict[int, list[dict]]:
    return {
        row[0]: json.loads(row[3])["fields"]
        for row in read_input_rows(data_dir, "schema_versions")
    }


def read_user_schemas(data_dir: str) -> dict[int, list[dict]]:
    supported_types = [{"string"}, {"int"}, {"long"}, {"null", "string"}]
    return {
        schema_id: fields
        for schema_id, fields in registered(data_dir).items()
        if all(set(branches(field["type"])) in supported_types for field in fields)
    }


def read_avro_messages(data_dir: str) -> list[tuple]:
    return [
        row[1:5]
        for row in read_input_rows(data_dir, "topic_messages")
        if row[0] == "users_avro"
    ]


def encode_user_v4(record: dict) -> bytes:
    def encode_string(name: str, default: str | None = None) -> bytes:
        avro_type, value = record.get(
            name, ("string" if default is not None else "absent", default)
        )
        if avro_type not in ("string", "bytes"):
            raise ValueError(name)
        return string(value if avro_type == "string" else value.decode())

    avro_type, age = record.get("age", ("long", 0))
    if avro_type not in ("int", "long"):
        raise ValueError("age")
    address = (
        b"\x00"
        if record.get("address", ("null",))[0] == "null"
        else b"\x02" + encode_string("address")
    )
    return (
        encode_string("id", "")
        + encode_string("email")
        + encode_string("name")
        + integer(age)
        + encode_string("country", "ZZ")
        + address
    )


def parse_flat_fields(schema_json: str | None) -> list[dict] | None:
    schema = parse_strict_json(schema_json)
    try:
        is_flat = all(
            field["name"] and set(branches(field["type"])) <= set(PRIMITIVE_TYPES)
            for field in schema["fields"]
        )
        return schema["fields"] if schema["type"] == "record" and is_flat else None
    except (KeyError, TypeError):
        return None


def bad_fields(reader_fields: list[dict], writer_fields: list[dict]) -> dict[str, str]:
    def can_read(reader: str, writer: str) -> bool:
        if reader in NUMERIC_TYPES and writer in NUMERIC_TYPES:
            return NUMERIC_TYPES.index(reader) >= NUMERIC_TYPES.index(writer)
        return reader == writer or {reader, writer} == {"string", "bytes"}

    writer_types = {field["name"]: branches(field["type"]) for field in writer_fields}
    errors = {}
    for field in reader_fields:
        if field["name"] not in writer_types and "default" not in field:
            errors[field["name"]] = "no_default"
        for writer in writer_types.get(field["name"], []):
            if not any(can_read(reader, writer) for reader in branches(field["type"])):
                errors[field["name"]] = "bad_type"
    return errors


def test_consumed_users_match_reference_codec(spark, messages_dir):
    schemas = read_user_schemas(messages_dir)
    expected = []
    for partition, offset, key, payload in read_avro_messages(messages_dir):
        if decoded := avro_codec.decode(payload, schemas):
            schema_id, record = decoded
            values = [
                record.get(name, (None, None))[1]
                for name in ("id", "name", "age", "email", "address")
            ]
            cast_values = [None if value is None else str(value) for value in values]
            cast_values[2] = values[2] if isinstance(values[2], int) else None
            expected.append(
                (
                    partition,
                    offset,
                    key,
                    schema_id,
                    *cast_values,
                    "address" not in record,
                )
            )
    assert_same_rows(avro.stream_read_avro(spark, messages_dir), expected)


def test_evolving_table_fields_match_reference_codec(spark, data_dir):
    schemas = read_user_schemas(data_dir)
    expected = []
    for partition, offset, _, payload in set(read_avro_messages(data_dir)):
        schema_id, record = avro_codec.decode(payload, schemas) or (None, {})
        non_null_fields = [
            (name, str(value))
            for name, (_, value) in record.items()
            if value is not None
        ]
        expected += [
            (partition, offset, schema_id, *field) for field in non_null_fields
        ]
    assert_same_rows(avro.stream_avro_evolving_table(spark, data_dir), expected)


def test_schema_json_is_joined_to_rows_only_when_registry_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch, capsys
):
    small_registry_df = avro.avro_schema_usage(spark, odd_dir)
    small_registry_df.explain()
    assert "schema_json" not in capsys.readouterr().out
    monkeypatch.setattr("sluiceway.operators.placement.BROADCAST_BYTES", 0)
    assert_same_rows(avro.avro_schema_usage(spark, odd_dir), small_registry_df)


def test_upgraded_messages_match_reference_codec(spark, messages_dir):
    schemas, expected = registered(messages_dir), []
    (target_id,) = [
        row[0]
        for row in read_input_rows(messages_dir, "schema_versions")
        if row[1:3] == ("users-value", 4)
    ]
    for partition, offset, _, payload in set(read_avro_messages(messages_dir)):
        if decoded := avro_codec.decode(payload, schemas):
            try:
                expected.append(
                    (
                        partition,
                        offset,
                        decoded[0],
                        frame_message(target_id, encode_user_v4(decoded[1])).hex(),
                    )
                )
            except ValueError:
                continue
    assert_same_rows(avro.avro_upgrade_messages(spark, messages_dir), expected)


def test_schema_usage_counts_messages_by_schema_and_error(spark, messages_dir):
    known = registered(messages_dir)
    supported = read_user_schemas(messages_dir)

    def classify_payload(payload: bytes | None) -> tuple[int | None, str | None]:
        if not payload or len(payload) < 5 or payload[0]:
            return None, "bad_frame" if payload else "empty"
        schema_id = int.from_bytes(payload[1:5], "big")
        if schema_id not in supported:
            return schema_id, (
                "unsupported_schema" if schema_id in known else "unknown_schema"
            )
        return schema_id, None if avro_codec.decode(payload, supported) else "malformed"

    counts = Counter(
        classify_payload(payload) for *_, payload in read_avro_messages(messages_dir)
    )
    assert_same_rows(
        avro.avro_schema_usage(spark, messages_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_users_round_trip_with_distinct_uuids(spark, data_dir):
    rows = to_tuples(avro.avro_user_stream(spark, data_dir))
    complete_users = [
        row for row in read_input_rows(data_dir, "app_users") if None not in row
    ]
    expected = [("user-id", name, 0, email, True) for _, name, email in complete_users]
    assert_same_rows([(row[0], *row[2:]) for row in rows], expected)
    assert len({row[1] for row in rows}) == len(rows)
    assert all(
        str(UUID(row[1])) == row[1] and UUID(row[1]).version == 4 for row in rows
    )


def test_compatibility_check_follows_schema_resolution_rules(spark, data_dir):
    versions = sorted(
        read_input_rows(data_dir, "schema_versions"), key=lambda row: row[2]
    )
    expected = []
    latest = {
        subject: (version, json.loads(schema)["fields"])
        for _, subject, version, schema in versions
    }
    for candidate, subject, schema in read_input_rows(data_dir, "schema_candidates"):
        version, writer_fields = latest.get(subject, (None, None))
        if version is None or parse_flat_fields(schema) is None:
            expected.append(
                (candidate, version, "invalid" if version else "no_subject", None)
            )
        else:
            incompatible_fields = ",".join(
                sorted(bad_fields(parse_flat_fields(schema), writer_fields))
            )
            expected.append(
                (
                    candidate,
                    version,
                    "incompatible" if incompatible_fields else "compatible",
                    incompatible_fields or None,
                )
            )
    assert_same_rows(avro.check_schema_change(spark, data_dir), expected)


def test_schema_change_impact_counts_messages_per_incompatible_version(spark, data_dir):
    header_counts = Counter(
        (payload or b"")[:5] for *_, payload in set(read_avro_messages(data_dir))
    )
    expected = [
        (candidate, version, field, reason, header_counts[frame_message(schema_id)])
        for candidate, subject, schema in read_input_rows(data_dir, "schema_candidates")
        for schema_id, writer_subject, version, writer_schema in read_input_rows(
            data_dir, "schema_versions"
        )
        if subject == writer_subject
        for field, reason in bad_fields(
            parse_flat_fields(schema) or [], json.loads(writer_schema)["fields"]
        ).items()
    ]
    assert_same_rows(avro.schema_change_impact(spark, data_dir), expected)


def test_payload_matches_apache_avro_library(spark, registry):
    values = {
        "id": F.lit("u1"),
        "name": F.lit("Al"),
        "age": F.lit(64),
        "email": F.lit("a@b"),
    }
    payload = (
        spark.range(1)
        .select(WriterSchema.registered(registry, "users-value", 2).encode(values))
        .first()[0]
    )
    assert payload.hex() == "0000000007" + "04753104416c800106614062"


def test_users_missing_required_values_are_rejected(spark, registry, tmp_path):
    users_df = make_df(
        spark,
        [(1, "Jo", ""), (2, None, "a"), (3, "Al", None)],
        "id bigint, full_name string, email string",
    )
    topic = FolderTopic(str(tmp_path / "log"), "users")
    rejects_path = str(tmp_path / "rejects")
    assert (
        avro_users.publish_users(
            users_df, registry, 2, topic, rejects_path, random_ids=True
        )
        == 1
    )
    assert_same_rows(
        spark.read.parquet(rejects_path), [(2, None, "a"), (3, "Al", None)]
    )


def test_publish_fails_before_writing_on_missing_column_or_schema_version(
    spark, registry, tmp_path
):
    users_df = make_df(spark, [(1, "a")], "id bigint, email string")
    topic = FolderTopic(str(tmp_path / "log"), "users")
    rejects_path = str(tmp_path / "rejects")
    with pytest.raises(ValueError, match="no column and no default for name"):
        avro_users.publish_users(users_df, registry, 2, topic, rejects_path)
    with pytest.raises(LookupError, match="version 9"):
        avro_users.publish_users(users_df, registry, 9, topic, rejects_path)
    assert not list(tmp_path.iterdir())
