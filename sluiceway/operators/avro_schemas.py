"""Parse Avro record schemas stored in DataFrames and check their backward compatibility.

A registry has `schema_id`, `subject_name`, `version_no` and `schema_json`. Candidates have
`candidate_id`, `subject_name` and `schema_json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.avro_reader import COMPATIBLE_WRITER_TYPES
from sluiceway.functions.json_values import as_array, as_object, as_string
from sluiceway.operators.columns import with_column_no_pushdown
from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.json_records import with_parsed_json


def with_parsed_fields(schemas: DataFrame) -> DataFrame:
    """Parse `schema_json` and replace it with `fields` and `is_flat`.

    Each field has `name`, `branches` (its type names), `is_union` and `has_default`. `is_flat` is true
    for a record schema whose fields are uniquely named and are all primitives or unions of primitives.
    """

    def get_attribute(json_value: Column, name: str) -> Column:
        return as_object(json_value, [name])[name]

    def get_type_name(type_def: Column) -> Column:
        return F.coalesce(
            as_string(type_def),
            as_string(get_attribute(type_def, "type")),
            F.lit("unknown"),
        )

    def parse_field(field_def: Column) -> Column:
        union = as_array(get_attribute(field_def, "type"))
        return F.struct(
            as_string(get_attribute(field_def, "name")).alias("name"),
            F.transform(
                F.coalesce(union, F.array(get_attribute(field_def, "type"))),
                get_type_name,
            ).alias("branches"),
            union.isNotNull().alias("is_union"),
            F.array_contains(F.json_object_keys(field_def), "default").alias(
                "has_default"
            ),
        )

    def is_primitive(field: Column) -> Column:
        return field["name"].isNotNull() & F.forall(
            field["branches"], lambda branch: branch.isin(*COMPATIBLE_WRITER_TYPES)
        )

    schema, fields = F.col("_schema"), F.col("fields")
    field_defs = F.when(
        as_string(get_attribute(schema, "type")) == "record",
        as_array(get_attribute(schema, "fields")),
    )
    parsed = with_parsed_json(schemas, "_schema", F.col("schema_json"))
    is_flat = F.forall(fields, is_primitive) & (
        F.size(F.array_distinct(fields["name"])) == F.size(fields)
    )
    return (
        with_column_no_pushdown(parsed, "fields", F.transform(field_defs, parse_field))
        .withColumn("is_flat", F.coalesce(is_flat, F.lit(False)))
        .drop("_schema", "schema_json")
    )


def check_compatibility(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Check whether each candidate can read records written with the latest version of its subject.

    `verdict` is `no_subject`, `invalid`, `incompatible` or `compatible`, and `bad_fields` lists the
    incompatible fields.
    """
    latest_schemas = with_parsed_fields(
        latest_per_key(registry, ["subject_name"], ["version_no"])
    )
    joined = with_parsed_fields(candidates).join(
        _select_writer_schemas(latest_schemas), "subject_name", "left"
    )
    incompatible_names = F.array_sort(_incompatible_fields()["field_name"])
    verdict = (
        F.when(F.col("version_no").isNull(), "no_subject")
        .when(~F.col("is_flat"), "invalid")
        .when(F.size("_bad") > 0, "incompatible")
        .otherwise("compatible")
    )
    return joined.withColumn("_bad", incompatible_names).select(
        "candidate_id",
        F.col("version_no").alias("latest_version"),
        verdict.alias("verdict"),
        F.when(verdict == "incompatible", F.array_join("_bad", ",")).alias(
            "bad_fields"
        ),
    )


def find_breaking_fields(candidates: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per incompatible field for each valid candidate and registered version of its subject."""
    joined = (
        with_parsed_fields(candidates)
        .filter("is_flat")
        .join(_select_writer_schemas(with_parsed_fields(registry)), "subject_name")
    )
    return joined.select(
        "candidate_id", "version_no", "schema_id", F.inline(_incompatible_fields())
    )


def _select_writer_schemas(versions: DataFrame) -> DataFrame:
    return versions.select(
        "subject_name", "version_no", "schema_id", F.col("fields").alias("written")
    )


def _incompatible_fields() -> Column:
    """Return `field_name` and `reason` for each reader field in `fields` that cannot be resolved against `written`."""
    allowed_pairs = [
        f"{reader} {writer}"
        for reader, writers in COMPATIBLE_WRITER_TYPES.items()
        for writer in writers
    ]

    def check_field(field: Column) -> Column:
        def can_read(writer_type: Column) -> Column:
            return F.exists(
                field["branches"],
                lambda branch: F.concat_ws(" ", branch, writer_type).isin(
                    allowed_pairs
                ),
            )

        writer_field = F.get(
            F.filter("written", lambda x: x["name"] == field["name"]), 0
        )
        reason = F.when(
            writer_field.isNull() & ~field["has_default"], "no_default"
        ).when(~F.forall(writer_field["branches"], can_read), "bad_type")
        return F.struct(field["name"].alias("field_name"), reason.alias("reason"))

    return F.filter(
        F.transform("fields", check_field), lambda result: result["reason"].isNotNull()
    )
