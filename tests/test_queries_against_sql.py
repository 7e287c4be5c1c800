"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from sluiceway.queries import (
    avro,
    csv_files,
    people,
    series,
    streams,
    topics,
    users,
    warehouse,
)
from tests.helpers import assert_matches_sql, run_sql, to_tuples

QUERIES_WITH_SQL = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (avro, csv_files, people, series, streams, topics, users, warehouse)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            people.people_men_over_30,
            people.PEOPLE_MEN_OVER_30_SQL,
            id="people_men_over_30",
        ),
        pytest.param(
            people.people_age_histogram,
            people.PEOPLE_AGE_HISTOGRAM_SQL,
            id="people_age_histogram",
        ),
        pytest.param(users.users_list, users.USERS_LIST_SQL, id="users_list"),
        pytest.param(warehouse.top_words, warehouse.TOP_WORDS_SQL, id="top_words"),
        pytest.param(
            warehouse.top_survey_values,
            warehouse.TOP_SURVEY_VALUES_SQL,
            id="top_survey_values",
        ),
    ],
)
def test_sorted_query_returns_rows_in_order(spark, odd_dir, query, sql):
    assert to_tuples(query(spark, odd_dir)) == to_tuples(run_sql(odd_dir, sql))
