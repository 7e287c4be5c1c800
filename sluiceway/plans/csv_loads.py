"""Load arbitrary CSV files with a header row into catalog tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.draws import random_timestamp, resolve_seed
from sluiceway.operators.ordering import number_rows_in_file_order
from sluiceway.operators.profiling import apply_types, infer_types, with_inferred_types
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import CsvFiles, read_export, write_csv

log = logging.getLogger(__name__)

# Inclusive range for randomly generated creation timestamps.
CREATED_FROM = datetime(2023, 1, 1)
CREATED_UNTIL = datetime(2025, 1, 1)


def export_and_load(df: DataFrame, csv_path: str, dataset: str, table: str) -> int:
    """Overwrite a CSV directory with `df`, append that CSV to a table, and return the row count.

    The dataset and table are created if they do not exist.
    """
    spark = df.sparkSession
    count = write_csv(df, csv_path)
    catalog.create_namespace(spark, dataset)
    catalog.append_to_table(
        read_export(spark, csv_path, df.schema), f"{dataset}.{table}"
    )
    log.info("loaded %d rows from %s into %s.%s", count, csv_path, dataset, table)
    return count


def load_with_ids(
    spark: SparkSession,
    files: CsvFiles,
    csv_path: str,
    dataset: str,
    table: str,
    seed: int | None = None,
    detect_types: bool = False,
) -> int:
    """Add a 1-based `id` in file order and a random `created_date`, then load the rows and preview the table.

    Columns without a declared type remain strings unless `detect_types` is set.
    """
    created_date = random_timestamp(
        F.col("id"), resolve_seed(seed), CREATED_FROM, CREATED_UNTIL
    )
    with number_rows_in_file_order(
        files.by_name(spark, origin=True), "id"
    ) as numbered_df:
        df = with_inferred_types(numbered_df) if detect_types else numbered_df
        count = export_and_load(
            df.withColumn("created_date", created_date), csv_path, dataset, table
        )
    spark.table(f"{dataset}.{table}").show(10)
    return count


def load_inferred(
    spark: SparkSession, files: CsvFiles, table: str, append: bool = False
) -> DataFrame:
    """Infer the schema from all rows, write the typed rows to a table, and return the inferred types.

    The table is replaced unless `append` is set.
    """
    raw_df = files.by_name(spark)
    column_types = storage.materialize(infer_types(raw_df), "types")
    typed_df = apply_types(
        raw_df, dict(column_types.select("column_name", "inferred_type").collect())
    )
    count = (
        catalog.append_to_table(typed_df, table)
        if append
        else catalog.replace_table(typed_df, table)
    )
    log.info("loaded %d rows into %s", count, table)
    return column_types
