"""Database table access through JDBC or a Spark catalog namespace."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.text import quoted_col
from sluiceway.sources import catalog, storage

log = logging.getLogger(__name__)

# Spark config keys for database credentials, which keep them out of URLs. Spark redacts the password in logs.
CREDENTIAL_SETTINGS = {
    "user": "spark.sluiceway.jdbc.user",
    "password": "spark.sluiceway.jdbc.password",
}
# Config keys for `JdbcDatabase.keyless_readers` and `JdbcDatabase.split_by`.
READERS_SETTING = "spark.sluiceway.jdbc.readers"
SPLIT_SETTING = "spark.sluiceway.jdbc.splitBy"

IS_DELETED = "is_deleted"

_STAGING_ATTEMPTS = 3


class Database(Protocol):
    """Interface for reading and writing database tables."""

    def read(
        self, spark: SparkSession, table: str, key: str | None = None
    ) -> DataFrame:
        """Read the full table. `key` names an integer column used to partition the read."""

    def append(self, rows: DataFrame, table: str, key: str | None = None) -> int:
        """Atomically append rows, matching columns by name, and return the row count.

        If the table does not exist, it is created and optimized for reads by `key`.
        """

    def change(self, changes_df: DataFrame, table: str, key: str) -> None:
        """Atomically apply updates and deletes, ignoring unmatched keys.

        `changes_df` must have one row per key, with all of the table's columns and the `IS_DELETED` flag.
        """


@dataclass(frozen=True)
class CatalogDatabase:
    """A Spark catalog namespace of Parquet tables."""

    namespace: str

    def read(
        self, spark: SparkSession, table: str, key: str | None = None
    ) -> DataFrame:
        """Read the full table. Spark partitions the read by file, so `key` is ignored."""
        return catalog.read_table(spark, f"{self.namespace}.{table}")

    def append(self, rows: DataFrame, table: str, key: str | None = None) -> int:
        """Append rows in a single Spark write, which commits its files once all tasks succeed."""
        catalog.create_namespace(rows.sparkSession, self.namespace)
        return catalog.append_to_table(rows, f"{self.namespace}.{table}")

    def change(self, changes_df: DataFrame, table: str, key: str) -> None:
        """Apply updates and deletes by writing a new copy of the table and swapping it in."""
        target_df = self.read(changes_df.sparkSession, table)
        updates_df = (
            changes_df.filter(~changes_df[IS_DELETED])
            .drop(IS_DELETED)
            .join(target_df, key, "left_semi")
        )
        merged_df = target_df.join(changes_df, key, "left_anti").unionByName(updates_df)
        catalog.replace_table(
            merged_df.select(*map(quoted_col, target_df.columns)),
            f"{self.namespace}.{table}",
        )


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database that uses ANSI identifier quoting, such as PostgreSQL or Derby.

    `properties`, such as `user` and `password`, are passed to every connection. A table without an
    integer key is read by `keyless_readers` tasks, each of which runs a full table scan. Its rows are
    partitioned by the integer SQL expression `split_by` (e.g. a hash), or by total string length by default.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_task: int = 250_000
    max_writers: int = 32
    keyless_readers: int = 8
    split_by: str | None = None

    def read(
        self, spark: SparkSession, table: str, key: str | None = None
    ) -> DataFrame:
        """Read the full table in parallel, partitioned by `key` ranges or, without a key, by `split_by`."""
        # Derby stores Spark strings as CLOBs, which it cannot compare, so disable predicate pushdown for it.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": str(not self.url.startswith("jdbc:derby:")),
        }
        read_jdbc = partial(
            spark.read.jdbc,
            self.url,
            _quote_table_name(table),
            properties={**options, **self.properties},
        )
        predicates = (
            self._key_ranges(spark, table, key)
            if key
            else self._remainder_classes(read_jdbc())
        )
        return read_jdbc(predicates=predicates or None)

    def append(self, rows: DataFrame, table: str, key: str | None = None) -> int:
        """Append rows in a single transaction. Index `key` so that range reads avoid a full table scan."""
        columns = ", ".join(map(_quote_identifier, rows.columns))
        self._write(rows.limit(0), table)
        if key:
            self._ensure_index(rows.sparkSession, table, key)
        return self._stage_and_run(
            rows,
            table,
            lambda staging_table: f"INSERT INTO {_quote_table_name(table)} ({columns}) SELECT {columns} FROM {staging_table}",
        )

    def change(self, changes_df: DataFrame, table: str, key: str) -> None:
        """Apply updates and deletes in a single transaction, transferring only the changed rows."""
        update_columns = [
            _quote_identifier(name)
            for name in changes_df.columns
            if name not in (key, IS_DELETED)
        ]
        merge_clauses = (
            f"ON t.{_quote_identifier(key)} = s.{_quote_identifier(key)} "
            f"WHEN MATCHED AND s.{_quote_identifier(IS_DELETED)} THEN DELETE "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in update_columns)}"
        )
        self._stage_and_run(
            changes_df,
            table,
            lambda staging_table: f"MERGE INTO {_quote_table_name(table)} t USING {staging_table} s {merge_clauses}",
        )

    def _stage_and_run(
        self, rows: DataFrame, table: str, build_sql: Callable[[str], str]
    ) -> int:
        """Load rows into a staging table, run a single statement against it, and return the row count.

        Spark tasks commit independently, so a task retried after its commit writes duplicates. The staging
        table is therefore used only if its row count matches the input, which is computed only once.
        """
        rows = storage.materialize(rows, "staged")
        row_count = rows.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            self._write(rows.limit(0), staging_table, "errorifexists")
            try:
                self._write(rows, staging_table)
                with self._statement(rows.sparkSession) as statement:
                    if _integers(
                        statement,
                        f"SELECT COUNT(*) FROM {_quote_table_name(staging_table)}",
                    ) == [row_count]:
                        statement.execute(build_sql(_quote_table_name(staging_table)))
                        return row_count
            finally:
                with self._statement(rows.sparkSession) as statement:
                    statement.execute(f"DROP TABLE {_quote_table_name(staging_table)}")
            log.warning(
                "a retried task wrote rows for %s twice; staging them again", table
            )
        raise RuntimeError(f"could not stage the rows for {table} exactly once")

    def _key_ranges(self, spark: SparkSession, table: str, key: str) -> list[str]:
        """Build range predicates of `rows_per_task` rows each in one key scan, even for unevenly spaced keys."""
        column = _quote_identifier(key)
        sorted_keys_sql = f"SELECT {column} FROM {_quote_table_name(table)} WHERE {column} IS NOT NULL ORDER BY {column}"
        numbered_keys_sql = f'SELECT {column}, ROW_NUMBER() OVER () AS "_place" FROM ({sorted_keys_sql}) sorted'
        boundaries_sql = f'SELECT {column} FROM ({numbered_keys_sql}) numbered WHERE MOD("_place", {self.rows_per_task:d}) = 0'
        with self._statement(spark) as statement:
            boundaries = sorted(set(_integers(statement, boundaries_sql)))
        if not boundaries:
            return []
        bounded_predicates = [
            f"{column} > {low} AND {column} <= {high}"
            for low, high in pairwise(boundaries)
        ]
        return [
            f"{column} IS NULL",
            f"{column} <= {boundaries[0]}",
            *bounded_predicates,
            f"{column} > {boundaries[-1]}",
        ]

    def _remainder_classes(self, table: DataFrame) -> list[str]:
        """Build modulo predicates to partition the read of a table without a key.

        SQL has no portable hash function, but string lengths distribute well across a few tasks.
        """
        string_columns = [
            _quote_identifier(name)
            for name, data_type in table.dtypes
            if data_type == "string"
        ]
        split_expr = self.split_by or " + ".join(
            f"COALESCE(LENGTH({column}), 0)" for column in string_columns
        )
        partition_expr = (
            f"COALESCE(ABS(MOD({split_expr}, {self.keyless_readers:d})), 0)"
        )
        return (
            [
                f"{partition_expr} = {partition_id}"
                for partition_id in range(self.keyless_readers)
            ]
            if split_expr
            else []
        )

    def _ensure_index(self, spark: SparkSession, table: str, key: str) -> None:
        schema, _, name = table.rpartition(".")
        with self._statement(spark) as statement:
            index_info = (
                statement.getConnection()
                .getMetaData()
                .getIndexInfo(None, schema or None, name, False, True)
            )
            indexed_columns = set()
            while index_info.next():
                indexed_columns.add(
                    (
                        index_info.getString("COLUMN_NAME"),
                        index_info.getInt("ORDINAL_POSITION"),
                    )
                )
            if (key, 1) not in indexed_columns:
                index_name = _quote_identifier(f"{name}_by_{key}")
                statement.execute(
                    f"CREATE INDEX {index_name} ON {_quote_table_name(table)} ({_quote_identifier(key)})"
                )

    def _write(self, rows: DataFrame, table: str, mode: str = "append") -> None:
        options = {"batchsize": "10000", "numPartitions": str(self.max_writers)}
        rows.write.jdbc(
            self.url, _quote_table_name(table), mode, {**options, **self.properties}
        )

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[Any]:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def open_database(spark: SparkSession, address: str) -> Database:
    """Return the database for `address`, which is a JDBC URL or a catalog namespace."""
    if not address.startswith("jdbc:"):
        return CatalogDatabase(address)
    credentials = {
        name: spark.conf.get(config_key, None)
        for name, config_key in CREDENTIAL_SETTINGS.items()
    }
    return JdbcDatabase(
        address,
        {name: value for name, value in credentials.items() if value is not None},
        keyless_readers=int(
            spark.conf.get(READERS_SETTING, None) or JdbcDatabase.keyless_readers
        ),
        split_by=spark.conf.get(SPLIT_SETTING, None),
    )


def open_embedded_database(
    spark: SparkSession, folder: str, rows_per_task: int = 10_000
) -> JdbcDatabase:
    """Return an embedded Derby database stored in a local folder. Requires a single-JVM session."""
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return JdbcDatabase(
        f"jdbc:derby:{folder}/database;create=true", rows_per_task=rows_per_task
    )


def _integers(statement: Any, query: str) -> list[int]:
    """Execute a single-column query and return its values as integers."""
    result_set = statement.executeQuery(query)
    values = []
    while result_set.next():
        values.append(result_set.getLong(1))
    return values


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _quote_table_name(table: str) -> str:
    return ".".join(map(_quote_identifier, table.split(".")))
