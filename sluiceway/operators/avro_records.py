"""Encode and decode Avro payloads using schemas from a registry table."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import avro_reader, avro_writer
from sluiceway.operators.placement import fits_broadcast

_SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint"}


@dataclass(frozen=True)
class Field:
    """A writable Avro field: a string, int or long, optionally in a union with null."""

    name: str
    kind: str
    union: tuple[str, ...]
    has_default: bool
    default: Any

    @classmethod
    def parse(cls, field_def: Mapping[str, Any]) -> Field:
        """Parse one entry of a schema's `fields` list."""
        branches = avro_reader.get_field_types(field_def)
        non_null_types = [branch for branch in branches if branch != "null"]
        if len(non_null_types) != 1 or non_null_types[0] not in _SPARK_TYPES:
            raise ValueError(
                f"cannot write field {field_def['name']} of type {field_def['type']}"
            )
        union = branches if isinstance(field_def["type"], list) else ()
        return cls(
            field_def["name"],
            non_null_types[0],
            union,
            "default" in field_def,
            field_def.get("default"),
        )

    def accepts(self, value: Column) -> Column:
        """Check whether `value` is valid for this field's type and nullability."""
        return value.try_cast(_SPARK_TYPES[self.kind]).isNotNull() | (
            value.isNull() & F.lit("null" in self.union)
        )

    def encode(self, value: Column) -> Column:
        """Encode `value` as Avro bytes, or return null if it is invalid for this field."""
        encoder = (
            avro_writer.write_string
            if self.kind == "string"
            else avro_writer.write_integer
        )
        encoded = encoder(value.try_cast(_SPARK_TYPES[self.kind]))
        if not self.union:
            return encoded
        union_tags = {
            branch: F.lit(bytes([2 * index])) for index, branch in enumerate(self.union)
        }
        return F.when(value.isNull(), union_tags.get("null")).otherwise(
            F.concat(union_tags[self.kind], encoded)
        )


@dataclass(frozen=True)
class WriterSchema:
    """A registered record schema used to encode messages."""

    schema_id: int
    fields: tuple[Field, ...]

    @classmethod
    def registered(
        cls, registry: DataFrame, subject: str, version: int
    ) -> WriterSchema:
        """Look up one version of a subject. Raises `LookupError` if it is not registered."""
        entry = registry.filter(
            (F.col("subject_name") == subject) & (F.col("version_no") == version)
        ).first()
        if entry is None:
            raise LookupError(f"version {version} of {subject} is not registered")
        return cls(
            entry["schema_id"],
            tuple(map(Field.parse, json.loads(entry["schema_json"])["fields"])),
        )

    def accepts(self, values: Mapping[str, Column]) -> Column:
        """Check whether `values` can be encoded, without the cost of building the payload."""
        return reduce(
            and_,
            [field.accepts(value) for field, value in self._filled(values)],
            F.lit(True),
        )

    def encode(self, values: Mapping[str, Column]) -> Column:
        """Encode `values`, keyed by field name, as a framed payload; null if any value is invalid for its field.

        Missing fields use their defaults. Raises `ValueError` if a missing field has no default.
        """
        encoded = [field.encode(value) for field, value in self._filled(values)]
        return F.concat(avro_writer.frame_header(self.schema_id), *encoded)

    def _filled(self, values: Mapping[str, Column]) -> list[tuple[Field, Column]]:
        missing_fields = [
            field.name
            for field in self.fields
            if field.name not in values and not field.has_default
        ]
        if missing_fields:
            raise ValueError(
                f"no column and no default for {', '.join(missing_fields)}"
            )
        return [
            (field, values.get(field.name, F.lit(field.default)))
            for field in self.fields
        ]


def decode(
    messages: DataFrame,
    registry: DataFrame,
    wanted: Mapping[str, str],
    allowed: Collection[set[str]] | None = None,
) -> DataFrame:
    """Decode each `msg_value` with its writer schema. Supports batch and streaming DataFrames.

    Adds `schema_id`, `record` (see `avro_reader.read_record`) and `fault`, which holds the failure
    reason or null on success. The registry is broadcast if its measured size is small enough;
    otherwise it is joined to the messages.
    """
    payload = F.col("msg_value")
    schemas = registry.select("schema_id", "schema_json")
    framed = messages.withColumn("schema_id", avro_reader.extract_schema_id(payload))
    if fits_broadcast(schemas):
        record = avro_reader.read_record(
            payload, F.col("schema_id"), dict(schemas.collect()).get, wanted, allowed
        )
    else:
        framed = framed.join(schemas, "schema_id", "left")
        record = avro_reader.read_record(
            payload, F.col("schema_json"), lambda text: text, wanted, allowed
        )
    error_reason = (
        F.when(payload.isNull() | (F.length(payload) == 0), "empty")
        .when(F.col("schema_id").isNull(), "bad_frame")
        .when(F.col("record").isNull(), "unknown_schema")
        .otherwise(F.col("record")[avro_reader.ERROR_FIELD])
    )
    return framed.withColumn("record", record).select(
        *messages.columns, "schema_id", "record", error_reason.alias("fault")
    )


def reencode(
    messages: DataFrame, registry: DataFrame, target: WriterSchema
) -> DataFrame:
    """Re-encode messages with the `target` schema, adding the original `schema_id`, `new_value` and `fault`.

    `new_value` is set on success and `fault` on failure. Fields are matched by name: those missing from
    the writer schema use their defaults, and those not in `target` are dropped.
    """
    field_values = {}
    is_compatible = F.col("fault").isNull()
    for index, field in enumerate(target.fields):
        decoded = F.col("record")[field.name]
        is_compatible &= F.coalesce(decoded["is_readable"], F.lit(field.has_default))
        field_values[f"_field_{index}"] = F.when(
            decoded.isNull(), F.lit(field.default)
        ).otherwise(decoded["value"])
    payload = target.encode(
        {
            field.name: F.col(column)
            for field, column in zip(target.fields, field_values)
        }
    )
    error_reason = F.coalesce(
        "fault", F.when(F.col("new_value").isNull(), "unfit_record")
    )
    return (
        decode(messages, registry, {field.name: field.kind for field in target.fields})
        .withColumns(field_values)
        .withColumn("new_value", F.when(is_compatible, payload))
        .select(
            *messages.columns, "schema_id", "new_value", error_reason.alias("fault")
        )
    )
