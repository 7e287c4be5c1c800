"""Column definitions, transformations and reports for the people dataset."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.dates import age_by_months, to_iso_date
from sluiceway.functions.numbers import to_integer
from sluiceway.functions.text import null_if_empty
from sluiceway.operators.components import find_connected_components
from sluiceway.operators.profiling import with_median_contribution

# Column names in file order, mapped to their labels in CSV headers and JSON messages.
LABELS = {
    "idx": "Index",
    "user_id": "User Id",
    "first_name": "First Name",
    "last_name": "Last Name",
    "sex": "Sex",
    "email": "Email",
    "phone": "Phone",
    "date_of_birth": "Date of birth",
    "job_title": "Job Title",
}
COLUMNS = tuple(LABELS)

# Inclusive age range accepted by the data tests.
VALID_AGE_RANGE = (0, 120)


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Cast `idx` and `date_of_birth` from strings. Invalid values become null and the row is kept.

    IDs and phone numbers remain strings to preserve leading zeros.
    """
    return with_birth_date(raw_df).withColumn(
        "idx", to_integer(F.col("idx"), padded=False)
    )


def with_birth_date(people: DataFrame) -> DataFrame:
    """Parse `date_of_birth` as an ISO date."""
    return people.withColumn("date_of_birth", to_iso_date(F.col("date_of_birth")))


def enrich(people: DataFrame, as_of: date) -> DataFrame:
    """Uppercase `job_title` and add `age`. Expects typed input columns."""
    return people.withColumns(
        {
            "job_title": F.upper("job_title"),
            "age": age_by_months(F.col("date_of_birth"), as_of),
        }
    )


def is_man_over(age: int) -> Column:
    """Return a predicate on enriched rows that matches men strictly older than `age`."""
    return (F.col("sex") == "Male") & (F.col("age") > age)


def age_histogram(people: DataFrame) -> DataFrame:
    """Return the `people_count` per `age`, including null ages. Also supports streaming DataFrames."""
    return people.groupBy("age").agg(F.count("*").alias("people_count"))


def job_title_summary(people: DataFrame, age_bound: int = 30) -> DataFrame:
    """Return the headcount, count of men over `age_bound`, and min, max, mean and exact median age per job title.

    Expects enriched input. All statistics are derived from an age histogram per title, so skew
    toward common titles adds no cost.
    """
    men_count_column = f"men_over_{age_bound}"
    histogram = people.groupBy("job_title", "age").agg(
        F.count("*").alias("people"),
        F.count_if(is_man_over(age_bound)).alias(men_count_column),
    )
    known_age_count = F.when(F.col("age").isNotNull(), F.col("people"))
    return (
        with_median_contribution(histogram, ["job_title"], "age", "people")
        .groupBy("job_title")
        .agg(
            F.sum("people").alias("people_count"),
            F.sum(men_count_column).alias(men_count_column),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            (F.sum(F.col("age") * F.col("people")) / F.sum(known_age_count)).alias(
                "mean_age"
            ),
            F.sum("median_share").alias("median_age"),
        )
    )


def identity_groups(people: DataFrame) -> DataFrame:
    """Resolve identities by finding connected components of records that share a user ID or email.

    Emails are compared ignoring surrounding spaces and ASCII case. Returns each `idx` with its
    group's minimum `idx` as `group_idx`, and the `group_size`.
    """
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    components = find_connected_components(
        people,
        "idx",
        [null_if_empty(F.col("user_id")), null_if_empty(normalized_email)],
    )
    return components.toDF("idx", "group_idx", "group_size")
