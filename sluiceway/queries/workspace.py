"""Standard input tables and the temporary workspace in which each query runs its job."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.offsets import COMMIT_SCHEMA
from sluiceway.session import apply_tuning_defaults
from sluiceway.sources import catalog, storage
from sluiceway.sources.csv_files import CsvFiles, write_csv, restore_csv_files
from sluiceway.sources.databases import (
    CatalogDatabase,
    Database,
    open_embedded_database,
    open_database,
)
from sluiceway.sources.topics import MESSAGE_SCHEMA, FolderTopic
from sluiceway.streaming.runs import StreamRunConfig

log = logging.getLogger(__name__)

# Snapshot date of the standard inputs, also used as the reference date for computing ages.
AS_OF_DATE = date(2025, 5, 8)

JDBC_URL_SETTING = "spark.sluiceway.jdbc.url"

_MESSAGES_PER_SEGMENT = 1_000_000
_BACKLOG_BATCHES = 2

# Each input is a Parquet file or folder called <name>.parquet.
INPUT_SCHEMAS = {
    "api_responses": "response_id bigint, fetched_at timestamp, http_status int, response_body string",
    "app_users": "id bigint, full_name string, email string",
    "consumer_offsets": COMMIT_SCHEMA,
    "people": (
        "idx bigint, user_id string, first_name string, last_name string, sex string, email string, "
        "phone string, date_of_birth string, job_title string"
    ),
    "people_csv": "file_name string, line_no bigint, line_text string",
    "residents": "full_name string, age string, city string",
    "schema_candidates": "candidate_id bigint, subject_name string, schema_json string",
    "schema_versions": "schema_id bigint, subject_name string, version_no int, schema_json string",
    "series_values": (
        "line_pos bigint, series_reference string, time_period string, data_value string, "
        "value_status string, units string, magnitude string, released_on string"
    ),
    "survey_values": (
        "variable_name string, variable_code string, survey_year bigint, value_text string, industry_code string"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "user_changes": "change_id bigint, op string, id bigint, full_name string, email string, requested_at timestamp",
    "word_counts": "corpus string, word string, word_count bigint",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of a standard input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def input_topic(data_dir: str, name: str | None = None) -> FolderTopic:
    """Return one topic from the standard message log, or all topics if `name` is None."""
    return FolderTopic(input_path(data_dir, "topic_messages"), name)


def split_into_two_loads(df: DataFrame, key_column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into two roughly equal loads by hashing `key_column`, so rows with the same key stay together."""
    is_first_load = F.xxhash64(key_column) < 0
    return df.filter(is_first_load), df.filter(~is_first_load)


class Workspace:
    """An isolated scratch folder and catalog namespace for one query. Files are kept until the application ends."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = storage.create_scratch_folder(spark, "query")
        self._tag = uuid.uuid4().hex[:16]

    @cached_property
    def namespace(self) -> str:
        """The workspace's namespace in the catalog, created on first use."""
        name = f"sluiceway_{self._tag}"
        catalog.create_namespace(self.spark, name, self.path("tables"))
        return name

    @property
    def run(self) -> StreamRunConfig:
        """Config for a stream that processes available data and stops. Reusing it resumes from the checkpoint."""
        return StreamRunConfig(self.spark, self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return a table name qualified with the workspace's namespace."""
        return f"{self.namespace}.{name}"

    @cached_property
    def database(self) -> Database:
        """The database configured by `JDBC_URL_SETTING`, or an embedded database if it is unset.

        An embedded database is not accessible from other JVMs, so on a cluster without the setting this
        logs a warning and falls back to the workspace's catalog namespace.
        """
        if url := self.spark.conf.get(JDBC_URL_SETTING, None):
            return open_database(self.spark, url)
        if re.fullmatch(
            r"local(\[.*\])?", self.spark.sparkContext.master
        ) and self.root.startswith("file:"):
            return open_embedded_database(self.spark, self.root.removeprefix("file:"))
        log.warning(
            "%s is not set, so tables of Spark's catalog stand in for the database",
            JDBC_URL_SETTING,
        )
        return CatalogDatabase(self.namespace)

    def database_table(self, name: str) -> str:
        """Return a database table name unique to this workspace."""
        return f"{name}_{self._tag}"

    def topic(self, name: str) -> FolderTopic:
        """Return a topic stored in the workspace."""
        return FolderTopic(self.path(f"topics/{name}"), name)

    def input(self, name: str) -> DataFrame:
        """Read a standard input table."""
        return read_input(self.spark, self.data_dir, name)

    def input_as_table(self, name: str) -> str:
        """Register an input as an external table for read-only jobs and return the table name."""
        catalog.register_external_table(
            self.spark,
            self.table(name),
            input_path(self.data_dir, name),
            self.input(name).schema,
        )
        return self.table(name)

    def input_as_copy(self, name: str) -> str:
        """Copy an input into a table that jobs can modify and return the table name."""
        catalog.replace_table(self.input(name), self.table(name))
        return self.table(name)

    def input_as_csv(
        self, name: str, order: str | None = None, **column_types: str
    ) -> CsvFiles:
        """Write an input as CSV with a header, recreating the export it was loaded from."""
        df = self.input(name)
        write_csv(df.orderBy(order) if order else df, self.path(name))
        return CsvFiles(self.path(name), multiline=True, types=column_types)

    def backlog(self, name: str | None = None) -> tuple[StreamRunConfig, FolderTopic]:
        """Copy an input topic into bounded segments and return a multi-batch stream config and the copy."""
        cores = self.spark.sparkContext.defaultParallelism
        topic = FolderTopic(self.path("segments"), name)
        messages_df = (
            input_topic(self.data_dir, name)
            .read(self.spark)
            .repartition(_BACKLOG_BATCHES * cores)
        )
        messages_df.write.option("maxRecordsPerFile", _MESSAGES_PER_SEGMENT).parquet(
            topic.path
        )
        return replace(self.run, files_per_batch=cores), topic

    def people_files(self) -> CsvFiles:
        """Restore the CSV files whose lines are stored in the `people_csv` input."""
        return restore_csv_files(self.input("people_csv"), self.path("people_files"))

    def input_in_database(self, name: str, key_column: str) -> tuple[Database, str]:
        """Load an input into a database table indexed on `key_column` and return the database and table name."""
        self.database.append(self.input(name), self.database_table(name), key_column)
        return self.database, self.database_table(name)


@contextmanager
def open_workspace(spark: SparkSession, data_dir: str) -> Iterator[Workspace]:
    """Yield a new workspace, applying the session tuning defaults for the duration of the block."""
    with apply_tuning_defaults(spark):
        yield Workspace(spark, data_dir)
