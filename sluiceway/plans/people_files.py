"""Batch jobs for CSV exports of the people dataset."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.csv_cells import has_open_quote, is_blank, split_cells
from sluiceway.functions.dates import to_iso_date
from sluiceway.functions.numbers import to_integer
from sluiceway.functions.text import normalize_header, null_if_empty
from sluiceway.operators.columns import with_column_no_pushdown
from sluiceway.operators.ordering import number_rows_in_file_order, sort_with_salt
from sluiceway.operators.placement import broadcast_if_small, limit_partitions
from sluiceway.plans import people
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import FILE, CsvFiles, read_export, write_csv
from sluiceway.sources.databases import Database

log = logging.getLogger(__name__)

TEXT_TABLE_COLUMNS = ("index", *people.COLUMNS[1:])


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected input for a single load."""

    loaded: int
    rejected: int


def read_people(
    spark: SparkSession, files: CsvFiles, origin: bool = False
) -> DataFrame:
    """Read CSV files with the fixed people schema, matching columns by position and ignoring header names."""
    return people.cast_columns(files.by_position(spark, people.COLUMNS, origin))


def write_enriched(
    spark: SparkSession, files: CsvFiles, parquet_path: str, as_of: date
) -> DataFrame:
    """Overwrite a Parquet directory with all enriched people, sorted by `idx`, and return its rows."""
    # Spark reads its input twice to sort it, so enrich after sorting.
    enriched_df = people.enrich(sort_with_salt(read_people(spark, files), "idx"), as_of)
    count = storage.write_parquet(enriched_df, parquet_path)
    log.info("stored %d people in %s", count, parquet_path)
    return spark.read.schema(enriched_df.schema).parquet(parquet_path)


def run_etl(
    spark: SparkSession,
    files: CsvFiles,
    parquet_path: str,
    csv_path: str,
    table: str,
    as_of: date,
    age_bound: int = 30,
) -> int:
    """Enrich the people files, write the result to Parquet, CSV and a table, and print a summary.

    Every output is overwritten, so the job is idempotent. The summary shows the first ten people, the
    first ten men over `age_bound` and the age histogram. Returns the number of people.
    """
    enriched_df = write_enriched(spark, files, parquet_path, as_of)
    write_csv(enriched_df, csv_path)
    count = catalog.replace_table(
        read_export(spark, csv_path, enriched_df.schema), table
    )
    for preview_df in (enriched_df, enriched_df.filter(people.is_man_over(age_bound))):
        limit_partitions(preview_df).orderBy("idx").show(10)
    people.age_histogram(enriched_df).orderBy("age").show()
    return count


def quarantine_files(
    spark: SparkSession, files: CsvFiles, accepted_path: str, quarantine_path: str
) -> LoadReport:
    """Write valid lines of people files as typed rows, and quarantine invalid lines unchanged with a reason."""
    with number_rows_in_file_order(
        files.lines(spark), "line_no", per_file=True
    ) as lines:
        return quarantine_lines(
            lines.withColumnRenamed(FILE, "file_name"), accepted_path, quarantine_path
        )


def quarantine_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> LoadReport:
    """Validate and write lines as in `quarantine_files`, given `file_name`, 1-based `line_no` and `line_text`.

    Headers and blank lines are skipped.
    """
    text = F.col("line_text")
    fields = {
        name: null_if_empty(F.get("_cells", index))
        for index, name in enumerate(people.COLUMNS)
    }
    reason = (
        F.when(has_open_quote(text), "open_quote")
        .when(F.size("_cells") != len(people.COLUMNS), "cell_count")
        .when(to_integer(fields["idx"], padded=False).isNull(), "bad_index")
        .when(fields["user_id"].isNull(), "no_user_id")
        .when(
            fields["date_of_birth"].isNotNull()
            & to_iso_date(fields["date_of_birth"]).isNull(),
            "bad_date",
        )
    )
    data_lines = lines.filter((F.col("line_no") != 1) & ~is_blank(text))
    validated_df = with_column_no_pushdown(
        data_lines, "_cells", split_cells(text)
    ).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    location_columns = ["file_name", "line_no"]
    # Cache so each line is split only once, keeping the raw text only for invalid lines.
    with storage.cached(
        validated_df.withColumns({**fields, "line_text": F.when(~is_valid, text)}).drop(
            "_cells"
        )
    ) as cached_df:
        valid_df = people.cast_columns(
            cached_df.filter(is_valid).select(*location_columns, *people.COLUMNS)
        )
        invalid_df = cached_df.filter(~is_valid).select(
            *location_columns, "reason", "line_text"
        )
        report = LoadReport(
            storage.write_parquet(valid_df, accepted_path),
            storage.write_parquet(invalid_df, quarantine_path),
        )
    log.info("accepted %d lines and quarantined %d", report.loaded, report.rejected)
    return report


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's `data_lines` count and the `reason` `load_as_text` would reject it, if any."""
    is_header = F.col("line_no") == 1
    text = F.col("line_text")
    file_summaries = lines.groupBy("file_name").agg(
        F.count_if(~is_header & ~is_blank(text)).alias("data_lines"),
        F.max(F.when(is_header, text).otherwise("")).alias("line_text"),
    )
    return check_headers(file_summaries).select("file_name", "data_lines", "reason")


def check_headers(headers: DataFrame) -> DataFrame:
    """Parse each header's `line_text` into normalized `names`, with a `reason` if invalid for the text table."""
    names = F.col("names")
    reason = (
        F.when(names == F.array(F.lit("")), "no_header")
        .when(
            F.size(F.array_except(names, F.lit(list(TEXT_TABLE_COLUMNS)))) > 0,
            "unknown_column",
        )
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_column")
    )
    normalized_names = F.transform(split_cells(F.col("line_text")), normalize_header)
    return headers.withColumn("names", normalized_names).withColumn("reason", reason)


def load_as_text(
    spark: SparkSession,
    files: CsvFiles,
    database: Database,
    table: str,
    rejects_path: str,
) -> LoadReport:
    """Append people files to an all-string table, mapping fields to columns by each file's own header.

    A file whose normalized header is missing or has unknown or duplicate columns is rejected
    entirely and listed at `rejects_path`. The report counts loaded rows and rejected files.
    """
    headers = storage.materialize(check_headers(files.headers(spark)), "headers")
    rejected_df = headers.dropna(subset="reason").select(
        "file_name", "reason", F.col("line_text").alias("header")
    )

    positions = F.array(
        *[
            F.array_position("names", name).cast("int") - 1
            for name in TEXT_TABLE_COLUMNS
        ]
    )
    column_mappings = headers.filter(F.col("reason").isNull()).select(
        F.col("file_name").alias(FILE), positions.alias("places")
    )
    raw_df = files.by_position(spark, people.COLUMNS, origin=True).select(
        FILE, F.array(*people.COLUMNS).alias("cells")
    )
    aligned_df = raw_df.join(broadcast_if_small(column_mappings), FILE).select(
        *[
            F.get("cells", F.col("places")[index]).alias(name)
            for index, name in enumerate(TEXT_TABLE_COLUMNS)
        ]
    )
    rejected_count = storage.write_parquet(rejected_df, rejects_path)
    report = LoadReport(database.append(aligned_df, table), rejected_count)
    log.info(
        "loaded %d rows into %s; %s lists %d rejected files",
        report.loaded,
        table,
        rejects_path,
        rejected_count,
    )
    return report
