"""Models: named views and tables over loaded data, each with the data tests it should pass."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.dates import age_by_calendar_sql
from sluiceway.operators.grouping import latest_per_key
from sluiceway.operators.quality import DataTestConfig, parse_test_config, run_tests
from sluiceway.plans import people
from sluiceway.sources import catalog
from sluiceway.sources.databases import CatalogDatabase, Database

log = logging.getLogger(__name__)

TESTS: dict[str, DataTestConfig] = {
    "first_name_j": {"user_id": ["not_null", "unique"], "first_name": ["not_null"]},
    "calculate_age": {
        "user_id": ["not_null"],
        "age": ["not_null", {"in_range": people.VALID_AGE_RANGE}],
    },
    "unique_people": {"user_id": ["not_null", "unique"]},
    "first_model": {"id": ["not_null", "unique"]},
    "second_model": {"id": ["not_null", "unique"]},
}


def extract_table(
    spark: SparkSession,
    database: Database,
    source: str,
    target: str,
    key: str | None = None,
) -> None:
    """Expose a database table in the catalog as `target` for downstream views.

    Tables in external databases are copied, with parallel reads partitioned on the integer column `key`.
    """
    if isinstance(database, CatalogDatabase):
        catalog.create_view(
            spark,
            target,
            f"TABLE {catalog.quote_qualified_name(f'{database.namespace}.{source}')}",
        )
    else:
        catalog.replace_table(database.read(spark, source, key), target)


def publish_calculate_age(
    spark: SparkSession, source: str, namespace: str, as_of: date | None = None
) -> str:
    """Create the `calculate_age` view, which adds each person's calendar age and drops the `sex` column."""
    view = f"{namespace}.calculate_age"
    age_sql = age_by_calendar_sql("date_of_birth", as_of)
    catalog.create_view(
        spark,
        view,
        f"SELECT * EXCEPT (sex), {age_sql} AS age FROM {catalog.quote_qualified_name(source)}",
    )
    return view


def publish_first_name_j(spark: SparkSession, source: str, namespace: str) -> str:
    """Create the `first_name_j` view of people whose first name starts with J, without the `sex` column."""
    view = f"{namespace}.first_name_j"
    query = f"SELECT * EXCEPT (sex) FROM {catalog.quote_qualified_name(source)} WHERE first_name LIKE 'J%'"
    catalog.create_view(spark, view, query)
    return view


def build_people_models(
    spark: SparkSession, source: str, namespace: str, as_of: date | None = None
) -> DataFrame:
    """Create the `first_name_j` and `calculate_age` views and return their test results."""
    publish_first_name_j(spark, source, namespace)
    publish_calculate_age(spark, source, namespace, as_of)
    return verdicts(spark, namespace, ["first_name_j", "calculate_age"])


def build_unique_people(people_df: DataFrame, namespace: str) -> DataFrame:
    """Build the `unique_people` table, deduplicated by `user_id`, and return its test results.

    The row with the highest `idx` is kept, and `row_count` holds the user's row count before deduplication.
    """
    table = f"{namespace}.unique_people"
    keyed_df = people_df.filter(F.col("user_id").isNotNull()).select(
        "user_id", *people_df.drop("user_id").columns
    )
    catalog.replace_table(
        latest_per_key(keyed_df, ["user_id"], ["idx"], row_count=F.count("*")), table
    )
    return verdicts(people_df.sparkSession, namespace, ["unique_people"])


def build_id_models(
    spark: SparkSession, sources: Sequence[str], namespace: str, filter_id: int = 1
) -> DataFrame:
    """Union the source tables' ids into a table, create a filtered view on it, and return their test results.

    The table is `first_model`, and the view `second_model` selects the rows whose `id` equals `filter_id`.
    """
    table = f"{namespace}.first_model"
    id_dfs = [spark.table(source).select("id") for source in sources]
    catalog.replace_table(reduce(DataFrame.unionByName, id_dfs), table)
    query = (
        f"SELECT * FROM {catalog.quote_qualified_name(table)} WHERE id = {filter_id:d}"
    )
    catalog.create_view(spark, f"{namespace}.second_model", query)
    return verdicts(spark, namespace, ["first_model", "second_model"])


def verdicts(
    spark: SparkSession,
    namespace: str,
    models: Sequence[str],
    tests: Mapping[str, DataTestConfig] = TESTS,
) -> DataFrame:
    """Run the models' data tests and return one row per test. Failures do not stop other tests or drop rows."""

    def run_model_tests(model: str) -> DataFrame:
        results = run_tests(
            spark.table(f"{namespace}.{model}"), parse_test_config(tests[model])
        )
        return results.select(F.lit(model).alias("model_name"), "*")

    return reduce(DataFrame.unionByName, map(run_model_tests, models))


def run_sql_tests(
    spark: SparkSession, namespace: str, tests: Mapping[str, str]
) -> DataFrame:
    """Run named SQL tests, each of which selects failing rows from a namespace's models and tables.

    Returns one row per test with `test_name`, `status`, `failures` and `error`. The status is `pass` if the
    query returns no rows and `fail` otherwise. SQL that is not a query or cannot run gets the status `error`
    and an error message; the remaining tests still run.
    """

    def run_sql_test(name: str, query: str) -> dict[str, str | int]:
        try:
            # Wrap the SQL in a subquery so that non-query statements are never executed.
            failures = spark.sql(
                f"SELECT 1 FROM (\n{query.strip().rstrip(';')}\n)"
            ).count()
        except (PySparkException, Py4JJavaError) as exc:
            reason = str(getattr(exc, "java_exception", exc)).strip().splitlines()[0]
            log.warning("%s cannot run: %s", name, reason)
            return {"test_name": name, "status": "error", "error": reason}
        log.log(
            logging.WARNING if failures else logging.INFO,
            "%s: %d failures",
            name,
            failures,
        )
        return {
            "test_name": name,
            "status": "fail" if failures else "pass",
            "failures": failures,
        }

    schema = pa.schema(
        {
            "test_name": pa.string(),
            "status": pa.string(),
            "failures": pa.int64(),
            "error": pa.string(),
        }
    )
    with catalog.using_namespace(spark, namespace):
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [run_sql_test(*test) for test in tests.items()], schema
            )
        )


def report_test_results(results_df: DataFrame) -> bool:
    """Log each test's failure count from the output of `verdicts`, and return whether all tests passed."""
    results = results_df.collect()
    for result in results:
        level = logging.INFO if result["passed"] else logging.WARNING
        log.log(
            level,
            "%(model_name)s.%(column_name)s %(test_name)s: %(failures)d failures",
            result.asDict(),
        )
    return all(result["passed"] for result in results)
