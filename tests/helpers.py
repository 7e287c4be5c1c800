"""Test helpers for comparing results and building small DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.queries.workspace import INPUT_SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def with_failing_task(rows: DataFrame) -> DataFrame:
    """Add a partition whose task always fails."""
    failing_df = rows.sparkSession.range(1, numPartitions=1).where(
        "raise_error(concat('planted fault ', id)) IS NULL"
    )
    return rows.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_inputs(directory: Path, inputs: Mapping[str, list[tuple]]) -> str:
    """Write the standard input tables to `directory` as Parquet. Tables missing from `inputs` are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(inputs.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_input_rows(data_dir: str, name: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def parse_strict_json(text: str | bytes | None):
    """Parse exactly one UTF-8 JSON value, returning None for invalid input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text or "",
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got!r:.600} is not {wanted!r:.600}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} are not {expected.schema.types}"
    assert_same_rows(actual, expected)


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        to_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows,
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, 0 if value is None else value) for value in values]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def count_executed_queries(spark: SparkSession) -> int:
    """Return the number of SQL executions so far, including those evicted from the driver's status store."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return 0 if executions.isEmpty() else executions.last().executionId() + 1
