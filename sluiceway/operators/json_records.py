"""Parse JSON text into columns and serialize rows as JSON.

Field names are case-sensitive, and the last occurrence of a duplicate name is used. Field values use
the `functions.json_values` representation; read them with its `as_text`, `as_string` and similar helpers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions import json_values
from sluiceway.functions.numbers import floor_div
from sluiceway.operators.columns import (
    deduplicate_column_names,
    with_column_no_pushdown,
)

MAX_COLUMNS = 10_000


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a column with the parsed value of `text`; null unless it is exactly one valid JSON value."""
    parsed = with_column_no_pushdown(
        df, name, json_values.parse_wrapped_document(json_values.tag_scalars(text))
    )
    return parsed.withColumn(name, json_values.unwrap_document(F.col(name)))


def with_json_struct(
    df: DataFrame, name: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct of the given `fields`; null unless `text` is exactly one valid JSON object.

    Other fields are validated but not materialized, which makes this the fastest parser.
    """
    return _with_json_object(df, name, json_values.tag_scalars(text), fields)


def with_json_map(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map of all fields keyed by name; null unless `text` is exactly one valid JSON object."""
    return _with_deduplicated_fields(df, name, json_values.tag_scalars(text))


def count_json_fields(df: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """Count `present_rows` and `null_rows` for each group and top-level field (`column_name`).

    `mean_place` is the field's average position within its objects. Text that is not a single JSON
    object is ignored.
    """
    return (
        _with_deduplicated_fields(df, "_members", text)
        .select(*keys, F.posexplode("_members").alias("_place", "column_name", "_text"))
        .groupBy(*keys, "column_name")
        .agg(
            F.count("*").alias("present_rows"),
            F.count_if(F.col("_text").isNull()).alias("null_rows"),
            F.avg("_place").alias("mean_place"),
        )
    )


def expand_json_to_columns(
    df: DataFrame,
    text: Column,
    keep_cols: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Return one row per JSON object, with `keep_cols` and a string column for each top-level field found.

    Columns are ordered by average field position. A name that differs from an earlier one only by case
    gets a suffix, as tables cannot hold both. Raises `ValueError` for more than `max_columns` names,
    since they are then likely data rather than a schema; `count_json_fields` has no such limit.
    """
    field_stats = (
        count_json_fields(df, [], text)
        .orderBy("mean_place", "column_name")
        .take(max_columns + 1)
    )
    if len(field_stats) > max_columns:
        raise ValueError(
            f"the objects have more than {max_columns} member names; raise max_columns to allow that"
        )
    field_names = [row["column_name"] for row in field_stats]
    # Spark resolves field names case-insensitively, so extract fields by position.
    aliases = [f"_member_{index}" for index in range(len(field_names))]
    parsed = with_json_struct(df, "_object", text, field_names).filter(
        F.col("_object").isNotNull()
    )
    flattened = parsed.select(
        *keep_cols, F.inline(F.array("_object")).alias(*aliases, "_spare")
    )
    stringified = flattened.select(
        *keep_cols,
        *[json_values.as_text(F.col(alias)).alias(alias) for alias in aliases],
    )
    return stringified.toDF(*deduplicate_column_names([*keep_cols, *field_names]))


def to_json_pages(df: DataFrame, key: str, record: Column, page_size: int) -> DataFrame:
    """Serialize rows as paginated JSON arrays of `record`, in descending key order.

    A page covers `page_size` consecutive values of the unique integer `key`, which bounds its size
    without numbering the rows.
    """
    records = F.sort_array(
        F.collect_list(F.struct(F.col(key), record.alias("record"))), asc=False
    )["record"]
    return df.groupBy(floor_div(F.col(key), page_size).alias("page_no")).agg(
        F.count("*").alias("row_count"),
        F.max(key).alias("first_key"),
        F.min(key).alias("last_key"),
        json_values.to_json_text(records, keep_nulls=True).alias("page_json"),
    )


def _with_json_object(
    df: DataFrame, name: str, text: Column, fields: Sequence[str] | None
) -> DataFrame:
    parsed = with_column_no_pushdown(
        df.withColumn(name, text),
        name,
        json_values.parse_wrapped_object(F.col(name), fields),
    )
    return parsed.withColumn(name, json_values.unwrap_object(F.col(name)))


def _with_deduplicated_fields(df: DataFrame, name: str, text: Column) -> DataFrame:
    parsed = F.col(name)
    field_names = F.map_keys(name)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(field_names, index + 2, F.size(field_names)), entry["key"]
        )

    has_duplicates = F.size(F.array_distinct(field_names)) < F.size(field_names)
    deduplicated = F.when(
        has_duplicates,
        F.map_from_entries(F.filter(F.map_entries(parsed), is_last_occurrence)),
    ).otherwise(parsed)
    return with_column_no_pushdown(
        _with_json_object(df, name, text, None), name, deduplicated
    )
