"""Data quality tests. A test passes when it finds no violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col


@dataclass(frozen=True)
class NotNull:
    """Check that `column` has no nulls. Empty strings are allowed."""

    column: str
    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        """Return a predicate matching rows that violate the test."""
        return quoted_col(self.column).isNull()


@dataclass(frozen=True)
class InRange:
    """Check that `column` is non-null and between `low` and `high`, inclusive."""

    column: str
    low: Any
    high: Any
    name: ClassVar[str] = "in_range"

    def fails(self) -> Column:
        """Return a predicate matching rows that violate the test."""
        return quoted_col(self.column).isNull() | ~quoted_col(self.column).between(
            self.low, self.high
        )


@dataclass(frozen=True)
class Unique:
    """Check that `column` has no duplicate values. Nulls are ignored."""

    column: str
    name: ClassVar[str] = "unique"

    def counts(self, df: DataFrame) -> DataFrame:
        """Return the `row_count` of each distinct value, including null."""
        return df.groupBy(quoted_col(self.column)).agg(F.count("*").alias("row_count"))

    def fails(self) -> Column:
        """Return a predicate matching rows of `counts` that violate the test."""
        return quoted_col(self.column).isNotNull() & (F.col("row_count") > 1)


DataTest = NotNull | InRange | Unique
DataTestConfig = Mapping[str, Sequence[str | Mapping[str, Sequence[Any]]]]


def parse_test_config(config: DataTestConfig) -> list[DataTest]:
    """Build tests from a config such as `{"age": ["not_null", {"in_range": [0, 120]}]}`."""
    test_classes = {
        test_class.name: test_class for test_class in (NotNull, InRange, Unique)
    }
    tests = []
    for column, entries in config.items():
        for entry in entries:
            for name, arguments in (
                {entry: ()} if isinstance(entry, str) else entry
            ).items():
                if name not in test_classes:
                    raise ValueError(
                        f"unknown test {name!r} on {column}; choose from {', '.join(test_classes)}"
                    )
                tests.append(test_classes[name](column, *arguments))
    return tests


def find_violations(df: DataFrame, test: DataTest) -> DataFrame:
    """Return the rows that fail a test or, for `Unique`, the duplicate values with their `row_count`."""
    return (test.counts(df) if isinstance(test, Unique) else df).filter(test.fails())


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, with that column's name in `column_name`."""
    null_columns = F.array(
        *[F.when(NotNull(column).fails(), column) for column in required_columns]
    )
    any_null = reduce(
        lambda left, right: left | right,
        [NotNull(column).fails() for column in required_columns],
    )
    return df.filter(any_null).select(
        F.explode(F.array_compact(null_columns)).alias("column_name"), "*"
    )


def run_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one result row per test: `column_name`, `test_name`, `model_rows`, `failures` and `passed`.

    All row-level tests share a single scan.
    """
    row_tests = [test for test in tests if not isinstance(test, Unique)]
    results = [_evaluate_tests(df, row_tests, F.count("*"))] if row_tests else []
    total_rows = F.coalesce(F.sum("row_count"), F.lit(0))
    results += [
        _evaluate_tests(test.counts(df), [test], total_rows)
        for test in tests
        if isinstance(test, Unique)
    ]
    if not results:
        raise ValueError("no tests were declared")
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )


def _evaluate_tests(
    df: DataFrame, tests: Sequence[DataTest], total_rows: Column
) -> DataFrame:
    results = [
        F.struct(
            F.lit(test.column).alias("column_name"),
            F.lit(test.name).alias("test_name"),
            total_rows.alias("model_rows"),
            F.count_if(test.fails()).alias("failures"),
        )
        for test in tests
    ]
    return df.agg(F.array(*results).alias("verdicts")).select(F.inline("verdicts"))
