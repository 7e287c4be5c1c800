"""Parquet tables and views in Spark's catalog. Names are `table` or `namespace.table`."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.functions.text import quote_identifier
from sluiceway.sources import storage

log = logging.getLogger(__name__)

# Spark's readers skip files whose names start with an underscore.
_STATE_FILE = "_state.json"


def quote_qualified_name(name: str) -> str:
    """Quote each part of an optionally qualified name."""
    return ".".join(quote_identifier(part) for part in name.split("."))


def quote_string_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace (also called a dataset or database) if it does not exist."""
    location_clause = (
        f" LOCATION {quote_string_literal(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(namespace)}{location_clause}"
    )


@contextmanager
def using_namespace(spark: SparkSession, namespace: str) -> Iterator[None]:
    """Resolve unqualified table and view names against `namespace` for the duration of the block."""
    previous_namespace = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(quote_qualified_name(namespace))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_namespace)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, so that writes from streams or other applications are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def register_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Register Parquet files as an external table without copying them."""
    # Qualify the path, or the catalog would resolve a relative one against the namespace location.
    spark.catalog.createTable(
        table, path=storage.qualify_path(spark, path), source="parquet", schema=schema
    )


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view from a SQL query."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} AS {query}")


def append_to_table(df: DataFrame, table: str) -> int:
    """Append `df` by column name, creating the table if needed, and return the number of rows written."""
    return storage.write_and_count(
        df, lambda writer: writer.saveAsTable(table, "parquet", "append")
    )


def replace_table(
    df: DataFrame, table: str, state: Mapping[str, Any] | None = None
) -> int:
    """Replace the table's data and schema with `df` and return the number of rows written.

    `df` may be derived from the table itself. The table alternates between two locations: the
    inactive one is overwritten, and the catalog points to it only after the write completes. A failed
    job therefore leaves the old data intact, and existing readers are unaffected until the next
    replacement. `state` is committed together with the data and can be read with `read_table_state`.
    """
    spark = df.sparkSession
    table_info = (
        _describe_table(spark, table) if spark.catalog.tableExists(table) else {}
    )
    if table_info.get("Type") == "VIEW":
        raise ValueError(f"{table} is a view, not a table")
    new_location = _get_inactive_location(spark, table, table_info.get("Location", ""))
    row_count = storage.write_parquet(df, new_location)
    if state:
        storage.write_metadata(spark, f"{new_location}/{_STATE_FILE}", dict(state))
    if not table_info:
        register_external_table(spark, table, new_location, df.schema)
    elif (
        _is_flat_external_parquet(table_info) and spark.table(table).dtypes == df.dtypes
    ):
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table)} SET LOCATION {quote_string_literal(new_location)}"
        )
    else:
        _recreate_table(
            spark,
            table,
            new_location,
            df.schema,
            owns_files=table_info["Type"] == "MANAGED",
        )
    spark.catalog.refreshTable(table)
    return row_count


def read_table_state(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return the state that `replace_table` stored with the current data, or an empty dict if there is none."""
    return (
        storage.read_metadata(spark, f"{table_location(spark, table)}/{_STATE_FILE}")
        or {}
    )


def table_location(spark: SparkSession, table: str) -> str:
    """Return the table's storage location."""
    return _describe_table(spark, table)["Location"]


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_qualified_name(table)}").collect()
    return {row["col_name"]: row["data_type"] for row in rows}


def _get_inactive_location(spark: SparkSession, table: str, location: str) -> str:
    namespace, _, name = table.lower().rpartition(".")
    namespace_uri = spark.catalog.getDatabase(
        namespace or spark.catalog.currentDatabase()
    ).locationUri
    suffix_a = f"/{name}.turns/a"
    suffix_b = f"/{name}.turns/b"
    return unquote(namespace_uri).rstrip("/") + (
        suffix_b if location.endswith(suffix_a) else suffix_a
    )


def _is_flat_external_parquet(table_info: Mapping[str, str]) -> bool:
    is_flat = not {"# Partition Information", "Num Buckets"} & table_info.keys()
    return (
        is_flat
        and table_info["Type"] == "EXTERNAL"
        and table_info["Provider"].lower() == "parquet"
    )


def _recreate_table(
    spark: SparkSession,
    table: str,
    new_location: str,
    schema: StructType,
    owns_files: bool,
) -> None:
    """Recreate the table. A managed one (`owns_files`) is kept as a backup, as dropping it would delete its files."""
    backup_table = f"{table}_retired_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"ALTER TABLE {quote_qualified_name(table)} RENAME TO {quote_qualified_name(backup_table)}"
    )
    try:
        register_external_table(spark, table, new_location, schema)
    except Exception:
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(backup_table)} RENAME TO {quote_qualified_name(table)}"
        )
        raise
    if owns_files:
        log.info("the earlier rows of %s are kept as %s", table, backup_table)
    else:
        spark.sql(f"DROP TABLE {quote_qualified_name(backup_table)}")
