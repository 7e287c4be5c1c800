"""Queries that read, validate, load and export the people and residents CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.operators.columns import parse_header_names
from sluiceway.plans import people, people_files, residents, text_loads
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import (
    AS_OF_DATE,
    INPUT_SCHEMAS,
    split_into_two_loads,
    read_input,
    open_workspace,
)
from sluiceway.sources import storage
from sluiceway.sources.csv_files import CsvFiles, read_export, write_csv


def people_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and enrich the people data, write it to Parquet, CSV and a table, and read the table back."""
    with open_workspace(spark, data_dir) as workspace:
        table = workspace.table("people")
        people_files.run_etl(
            spark,
            workspace.people_files(),
            workspace.path("parquet"),
            workspace.path("csv"),
            table,
            AS_OF_DATE,
        )
        return spark.table(table)


PEOPLE_ETL_SQL = (
    f"SELECT * EXCLUDE (file_name) FROM {sql.enrich_people(sql.PEOPLE_FILE_ROWS)}"
)


def people_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line of the people files against the schema and return the quarantined lines."""
    with open_workspace(spark, data_dir) as workspace:
        people_files.quarantine_lines(
            workspace.input("people_csv"),
            workspace.path("accepted"),
            workspace.path("quarantine"),
        )
        return spark.read.parquet(workspace.path("quarantine"))


PEOPLE_CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
            WHEN len(cells) <> 9 THEN 'cell_count'
            WHEN {sql.integer("cells[1]", padded=False)} IS NULL THEN 'bad_index'
            WHEN cells[2] = '' THEN 'no_user_id'
            WHEN cells[8] <> '' AND {sql.iso_date("cells[8]")} IS NULL THEN 'bad_date' END AS reason,
       line_text
FROM {sql.PEOPLE_LINES}
WHERE line_no <> 1 AND trim(line_text, ' ') <> '' AND reason IS NOT NULL
"""


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lower-case the column names of each people file and flag name collisions."""
    return parse_header_names(
        read_input(spark, data_dir, "people_csv").filter(F.col("line_no") == 1)
    )


NORMALIZE_COLUMN_NAMES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM (
    SELECT *, lower(trim(raw_name, ' ')) AS column_name
    FROM (
        SELECT file_name, CAST(generate_subscripts(cells, 1) AS INT) AS column_no, unnest(cells) AS raw_name
        FROM {sql.PEOPLE_LINES}
        WHERE line_no = 1 AND trim(line_text, ' ') <> ''
    )
)
"""


def load_people_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people files by column name into an all-text database table and read it back."""
    with open_workspace(spark, data_dir) as workspace:
        database = workspace.database
        table = workspace.database_table("people")
        people_files.load_as_text(
            spark,
            workspace.people_files(),
            database,
            table,
            workspace.path("rejected_files"),
        )
        return database.read(spark, table).withColumnRenamed("index", "idx")


LOAD_PEOPLE_AS_TEXT_SQL = f"""
WITH accepted AS (
    SELECT file_name, list(column_name ORDER BY column_no) AS names
    FROM ({NORMALIZE_COLUMN_NAMES_SQL})
    GROUP BY file_name
    HAVING bool_and(column_name IN {people_files.TEXT_TABLE_COLUMNS} AND NOT collides)
)
SELECT nullif(cells[list_position(names, 'index')], '') AS idx,
       {", ".join(f"nullif(cells[list_position(names, '{name}')], '') AS {name}" for name in people.COLUMNS[1:])}
FROM {sql.PEOPLE_LINES} JOIN accepted USING (file_name)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
"""


def load_any_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people files into one all-text table per set of column names and return the union of the tables.

    Each row holds its table's sorted column names and its values in that order, as two newline-delimited strings.
    """

    def read_loaded_table(table: text_loads.LoadedTable) -> DataFrame:
        df = workspace.database.read(spark, table.name)
        joined_cells = F.array_join(F.array(*map(quoted_col, df.columns)), "\n", "")
        return df.select(F.lit("\n".join(table.headers)), joined_cells)

    with open_workspace(spark, data_dir) as workspace:
        table_prefix = workspace.database_table("csv")
        rejects_path = workspace.path("rejected_files")
        tables = text_loads.load_by_header(
            spark,
            workspace.people_files(),
            workspace.database,
            table_prefix,
            rejects_path,
        )
        empty_df = spark.range(0).select(
            F.lit("").alias("table_columns"), F.lit("").alias("row_cells")
        )
        return reduce(DataFrame.union, map(read_loaded_table, tables), empty_df)


_BOM_STRIPPED_LINES = """(
    SELECT * REPLACE (if(line_no = 1, regexp_replace(line_text, '^\\x{feff}', ''), line_text) AS line_text)
    FROM people_csv
)"""

LOAD_ANY_CSV_SQL = f"""
WITH accepted AS (
    SELECT file_name, list_transform(cells, lambda cell: lower(trim(cell, ' '))) AS names
    FROM {sql.with_cells(_BOM_STRIPPED_LINES)}
    WHERE line_no = 1 AND NOT list_contains(names, '') AND list_unique(names) = len(names)
)
SELECT array_to_string(list_sort(names), chr(10)) AS table_columns,
       array_to_string([coalesce(cells[list_position(names, name)], '') FOR name IN list_sort(names)], chr(10))
           AS row_cells
FROM {sql.PEOPLE_LINES} JOIN accepted USING (file_name)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
"""


def people_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each people file for loading by column name; return its data line count and any rejection reason."""
    return people_files.validate_files(read_input(spark, data_dir, "people_csv"))


PEOPLE_FILE_VERDICTS_SQL = f"""
WITH headers AS (
    SELECT file_name, bool_and(column_name IN {people_files.TEXT_TABLE_COLUMNS}) AS known, bool_or(collides) AS twice
    FROM ({NORMALIZE_COLUMN_NAMES_SQL})
    GROUP BY file_name
)
SELECT file_name, count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines,
       CASE WHEN known IS NULL THEN 'no_header' WHEN NOT known THEN 'unknown_column'
            WHEN twice THEN 'repeated_column' END AS reason
FROM people_csv LEFT JOIN headers USING (file_name)
GROUP BY ALL
"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the people data as CSV in two batches (overwrite, then append) and read it all back as strings."""
    with open_workspace(spark, data_dir) as workspace:
        for batch_df, mode in zip(
            split_into_two_loads(workspace.input("people"), "idx"),
            ("overwrite", "append"),
        ):
            write_csv(batch_df, workspace.path("export"), mode)
        return (
            CsvFiles(workspace.path("export"), multiline=True).by_name(spark).fillna("")
        )


CSV_ROUND_TRIP_SQL = "SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM people"


def min_age_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export residents aged 20 or older with their values unchanged and read the export back."""
    with open_workspace(spark, data_dir) as workspace:
        storage.make_folder(spark, workspace.path("export"))
        residents.export_min_age(
            spark,
            workspace.input_as_csv("residents"),
            workspace.path("export"),
            20,
            workspace.path("rejects"),
        )
        return read_export(
            spark, workspace.path("export"), INPUT_SCHEMAS["residents"]
        ).fillna("")


MIN_AGE_EXPORT_SQL = (
    f"SELECT coalesce(COLUMNS(*), '') FROM residents WHERE {sql.integer('age')} >= 20"
)


def residents_age_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minimum-age export and return the residents rejected because their age is not an integer."""
    with open_workspace(spark, data_dir) as workspace:
        residents.export_min_age(
            spark,
            workspace.input_as_csv("residents"),
            workspace.path("export"),
            20,
            workspace.path("rejects"),
        )
        return read_export(
            spark, workspace.path("rejects"), INPUT_SCHEMAS["residents"]
        ).fillna("")


RESIDENTS_AGE_REJECTS_SQL = (
    f"SELECT coalesce(COLUMNS(*), '') FROM residents WHERE {sql.integer('age')} IS NULL"
)


def format_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each resident's name, age and city as a sentence."""
    return residents.sentences(read_input(spark, data_dir, "residents"))


FORMAT_RESIDENTS_SQL = """
SELECT concat(full_name, ' is ', age, ' years old and lives in ', city, '.') AS sentence FROM residents
"""
