"""Reports, models and data quality tests for the `people` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.dates import age_by_calendar_sql
from sluiceway.operators import quality
from sluiceway.operators.ordering import sort_with_salt
from sluiceway.operators.profiling import profile_text
from sluiceway.plans import models, people
from sluiceway.queries import sql_parts as sql
from sluiceway.queries.workspace import AS_OF_DATE, read_input, open_workspace

_CALENDAR_AGE = sql.calendar_age(sql.iso_date("date_of_birth"))
_ENRICHED_PEOPLE = sql.enrich_people(
    f"(SELECT * REPLACE ({sql.iso_date('date_of_birth')} AS date_of_birth) FROM people)"
)


def _read_enriched_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.enrich(
        people.with_birth_date(read_input(spark, data_dir, "people")), AS_OF_DATE
    )


def people_men_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return men older than 30 with their uppercased job title and age, sorted by index."""
    return sort_with_salt(
        _read_enriched_people(spark, data_dir).filter(people.is_man_over(30)), "idx"
    )


PEOPLE_MEN_OVER_30_SQL = (
    f"SELECT * FROM {_ENRICHED_PEOPLE} WHERE sex = 'Male' AND age > 30 ORDER BY idx"
)


def people_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people per age, sorted by age."""
    return people.age_histogram(_read_enriched_people(spark, data_dir)).orderBy("age")


PEOPLE_AGE_HISTOGRAM_SQL = f"""
SELECT age, count(*) AS people_count FROM {_ENRICHED_PEOPLE} GROUP BY age ORDER BY age NULLS FIRST
"""


def job_title_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount and age statistics per uppercased job title."""
    return people.job_title_summary(_read_enriched_people(spark, data_dir))


JOB_TITLE_AGE_SUMMARY_SQL = f"""
SELECT job_title, count(*) AS people_count, count(*) FILTER (sex = 'Male' AND age > 30) AS men_over_30,
       min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age, median(CAST(age AS DOUBLE)) AS median_age
FROM {_ENRICHED_PEOPLE}
GROUP BY job_title
"""


def people_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column to determine which not-null and uniqueness tests can pass."""
    return profile_text(read_input(spark, data_dir, "people"), people.COLUMNS[1:])


PEOPLE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{col_name}' AS column_name,
           CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count,
           CAST(coalesce(sum(n) FILTER (v = ''), 0) AS BIGINT) AS empty_count,
           count(v) AS distinct_count, CAST(max(length(v)) AS INT) AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value, max(n) FILTER (v IS NOT NULL) AS top_count
    FROM (SELECT {col_name} AS v, count(*) AS n FROM people GROUP BY v)
    """ for col_name in people.COLUMNS[1:])


def people_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping rows that are transitively linked by user ID or email."""
    return people.identity_groups(read_input(spark, data_dir, "people"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name and row index of each null in a required column."""
    required_cols = ["user_id", "first_name", "date_of_birth"]
    return quality.find_null_violations(
        read_input(spark, data_dir, "people"), required_cols
    ).select("column_name", "idx")


CHECK_NOT_NULL_SQL = """
SELECT 'user_id' AS column_name, idx FROM people WHERE user_id IS NULL
UNION ALL SELECT 'first_name', idx FROM people WHERE first_name IS NULL
UNION ALL SELECT 'date_of_birth', idx FROM people WHERE date_of_birth IS NULL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate user IDs with their row counts."""
    return quality.find_violations(
        read_input(spark, data_dir, "people"), quality.Unique("user_id")
    )


CHECK_UNIQUE_SQL = "SELECT user_id, count(*) AS row_count FROM people GROUP BY user_id HAVING count(user_id) > 1"


def check_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose calendar age is null or outside the range 0 to 120."""
    age = F.expr(age_by_calendar_sql("date_of_birth", AS_OF_DATE))
    ages_df = read_input(spark, data_dir, "people").select(
        "idx", "user_id", "date_of_birth", age.alias("age")
    )
    return quality.find_violations(
        ages_df, quality.InRange("age", *people.VALID_AGE_RANGE)
    )


CHECK_AGE_RANGE_SQL = f"""
SELECT idx, user_id, date_of_birth, {_CALENDAR_AGE} AS age
FROM people
WHERE age IS NULL OR age < 0 OR age > 120
"""


def model_calculate_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract `people` from a database, then publish, test and return the `calculate_age` view."""
    with open_workspace(spark, data_dir) as workspace:
        models.extract_table(
            spark,
            *workspace.input_in_database("people", "idx"),
            workspace.table("people"),
            key="idx",
        )
        view_name = models.publish_calculate_age(
            spark, workspace.table("people"), workspace.namespace, AS_OF_DATE
        )
        models.report_test_results(
            models.verdicts(spark, workspace.namespace, ["calculate_age"])
        )
        return spark.table(view_name)


MODEL_CALCULATE_AGE_SQL = f"SELECT * EXCLUDE (sex), {_CALENDAR_AGE} AS age FROM people"


def model_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, test and return the view of people whose first name starts with J."""
    with open_workspace(spark, data_dir) as workspace:
        view_name = models.publish_first_name_j(
            spark, workspace.input_as_table("people"), workspace.namespace
        )
        models.report_test_results(
            models.verdicts(spark, workspace.namespace, ["first_name_j"])
        )
        return spark.table(view_name)


MODEL_FIRST_NAME_SQL = (
    "SELECT * EXCLUDE (sex) FROM people WHERE starts_with(first_name, 'J')"
)


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both people views and return the result of each declared test."""
    with open_workspace(spark, data_dir) as workspace:
        results_df = models.build_people_models(
            spark, workspace.input_as_table("people"), workspace.namespace, AS_OF_DATE
        )
        return results_df.drop("model_rows")


MODEL_TEST_SUITE_SQL = f"""
WITH j AS ({MODEL_FIRST_NAME_SQL}), aged AS ({MODEL_CALCULATE_AGE_SQL}),
repeated AS (SELECT user_id FROM j GROUP BY user_id HAVING count(user_id) > 1)
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('first_name_j', 'user_id', 'not_null', (SELECT count(*) - count(user_id) FROM j)),
    ('first_name_j', 'user_id', 'unique', (SELECT count(*) FROM repeated)),
    ('first_name_j', 'first_name', 'not_null', (SELECT count(*) - count(first_name) FROM j)),
    ('calculate_age', 'user_id', 'not_null', (SELECT count(*) - count(user_id) FROM aged)),
    ('calculate_age', 'age', 'not_null', (SELECT count(*) - count(age) FROM aged)),
    ('calculate_age', 'age', 'in_range', (SELECT count(*) FROM aged WHERE age IS NULL OR age < 0 OR age > 120))
) AS tests(model_name, column_name, test_name, failures)
"""


def people_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize, test and return the people model deduplicated by user ID."""
    with open_workspace(spark, data_dir) as workspace:
        models.report_test_results(
            models.build_unique_people(workspace.input("people"), workspace.namespace)
        )
        return spark.table(workspace.table("unique_people"))


PEOPLE_DEDUPE_SQL = """
SELECT user_id, * EXCLUDE (user_id), count(*) OVER (PARTITION BY user_id) AS row_count
FROM people
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY idx DESC) = 1
"""


# Example user-defined data tests. The last is intentionally invalid to show how errors are reported.
_SQL_DATA_TESTS = {
    "age_check": "SELECT * FROM calculate_age WHERE age IS NULL OR age NOT BETWEEN 0 AND 120",
    "known_user": "SELECT * FROM user_changes ANTI JOIN app_users USING (id) WHERE id IS NOT NULL",
    "unique_email": "SELECT email FROM app_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1",
    "id_present": "SELECT * FROM app_users WHERE id IS NULL",
    "broken": "SELECT no_such_column FROM app_users",
}


def check_sql_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `calculate_age` view and run SQL data tests against it and the user tables."""
    with open_workspace(spark, data_dir) as workspace:
        models.publish_calculate_age(
            spark, workspace.input_as_table("people"), workspace.namespace, AS_OF_DATE
        )
        for table_name in ("app_users", "user_changes"):
            workspace.input_as_table(table_name)
        return models.run_sql_tests(spark, workspace.namespace, _SQL_DATA_TESTS).drop(
            "error"
        )


CHECK_SQL_TESTS_SQL = f"""
SELECT test_name, CASE WHEN failures > 0 THEN 'fail' WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status, failures
FROM (
    VALUES
        ('age_check', (SELECT count(*) FROM people WHERE coalesce({_CALENDAR_AGE}, -1) NOT BETWEEN 0 AND 120)),
        ('known_user', (SELECT count(id) FROM user_changes WHERE id NOT IN (SELECT id FROM app_users))),
        ('unique_email', (SELECT count(*) FROM (SELECT 1 FROM app_users GROUP BY email HAVING count(email) > 1))),
        ('id_present', (SELECT count(*) - count(id) FROM app_users)),
        ('broken', NULL)
) AS verdicts (test_name, failures)
"""
