"""Load CSV files of any layout into all-text database tables, deriving the columns from the file headers."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.csv_cells import split_cells
from sluiceway.functions.text import normalize_header
from sluiceway.operators.placement import broadcast_if_small
from sluiceway.sources import storage
from sluiceway.sources.csv_files import BYTE_ORDER_MARK, FILE, CsvFiles
from sluiceway.sources.databases import Database

log = logging.getLogger(__name__)

# Maximum identifier length that common databases accept without truncation.
_MAX_IDENTIFIER_BYTES = 63
_DIGEST_LENGTH = 16


@dataclass(frozen=True)
class LoadedTable:
    """Load result for one table: its name, header names in column order and appended row count."""

    name: str
    headers: Sequence[str]
    rows: int


def load_by_header(
    spark: SparkSession,
    files: CsvFiles,
    database: Database,
    table_prefix: str,
    rejects_path: str,
) -> list[LoadedTable]:
    """Append each file to the all-text table for its set of column names, creating the table if absent.

    Column names are trimmed and lower-cased. Files with the same names, in any order, share a table named
    `table_prefix` plus a hash of those names. Files with a missing header or an empty or duplicate column
    name are listed at `rejects_path`. The append to each table is atomic.
    """
    headers = storage.materialize(_validate_headers(files.headers(spark)), "headers")
    rejected_df = headers.dropna(subset="reason").select(
        "file_name", "reason", F.col("line_text").alias("header")
    )
    log.info(
        "%s lists %d rejected files",
        rejects_path,
        storage.write_parquet(rejected_df, rejects_path),
    )

    accepted_df = headers.filter(F.isnull("reason")).withColumn(
        "columns", F.sort_array("names")
    )
    digest = F.left(F.sha2(F.to_json("columns"), 256), F.lit(_DIGEST_LENGTH))
    layouts = accepted_df.withColumn("layout", digest)
    # Collects only one row per target table.
    target_tables = sorted(layouts.select("layout", "columns").distinct().collect())
    if not target_tables:
        return []
    staged_df = _read_cells_by_layout(
        files, layouts, max(len(names) for _, names in target_tables)
    )

    loaded_tables = []
    for layout, names in target_tables:
        columns = [
            F.col("cells")[index].alias(_shorten_column_name(name))
            for index, name in enumerate(names)
        ]
        table = f"{table_prefix}_{layout}"
        count = database.append(
            staged_df.filter(F.col("layout") == layout).select(columns), table
        )
        log.info("loaded %d rows into %s (%s)", count, table, ", ".join(names))
        loaded_tables.append(LoadedTable(table, names, count))
    return loaded_tables


def _validate_headers(headers: DataFrame) -> DataFrame:
    names = F.col("names")
    reason = (
        F.when(names == F.array(F.lit("")), "no_header")
        .when(F.array_contains(names, ""), "empty_column")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_column")
    )
    cells = split_cells(F.regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", ""))
    return headers.withColumn("names", F.transform(cells, normalize_header)).withColumn(
        "reason", reason
    )


def _read_cells_by_layout(
    files: CsvFiles, layouts: DataFrame, max_columns: int
) -> DataFrame:
    """Return each row's `cells` in target column order, parsed once and staged in partitions by `layout`."""
    spark = layouts.sparkSession
    cell_columns = [f"cell_{index}" for index in range(max_columns)]
    source_indices = F.transform(
        "columns", lambda name: F.array_position("names", name).cast("int") - 1
    )
    file_mappings = layouts.select(
        F.col("file_name").alias(FILE), "layout", source_indices.alias("places")
    )
    raw_df = files.by_position(spark, cell_columns, origin=True).select(
        FILE, F.array(*cell_columns).alias("cells")
    )
    reordered_df = raw_df.join(broadcast_if_small(file_mappings), FILE).select(
        F.transform("places", lambda index: F.col("cells")[index]).alias("cells"),
        "layout",
    )
    staging_path = storage.create_scratch_folder(spark, "cells")
    reordered_df.write.parquet(staging_path, "append", partitionBy="layout")
    return spark.read.schema(reordered_df.schema).parquet(staging_path)


def _shorten_column_name(header: str) -> str:
    """Truncate the name and add a hash suffix if it exceeds the database identifier limit."""
    encoded = header.encode()
    if len(encoded) <= _MAX_IDENTIFIER_BYTES:
        return header
    prefix = encoded[: _MAX_IDENTIFIER_BYTES - _DIGEST_LENGTH - 1].decode(
        errors="ignore"
    )
    return f"{prefix}_{hashlib.sha256(encoded).hexdigest()[:_DIGEST_LENGTH]}"
