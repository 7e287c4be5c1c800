"""Tests for queries on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from sluiceway.queries import people, series, topics, users, warehouse
from tests.helpers import assert_same_rows, utc, write_inputs

MONDAY, TUESDAY, FRIDAY = (utc(f"2025-04-{day}") for day in (21, 22, 25))

SERIES_VALUES = [
    ("A", "2020.01", "100"),
    ("A", "2020.03", "999"),
    ("A", "2020.03", " 3e2 "),
    ("A", "2020.03", "NA"),
    ("A", "2020.05", "200"),
    ("A", "2020.13", "1"),
    ("B", "2019.12", "0"),
    ("B", "2020.01", "50"),
    ("b", "2020.01", "700"),
    ("NA", "2020.01", "1"),
]
SERIES_ROWS = [
    (position, *values, None, None, None, None)
    for position, values in enumerate(SERIES_VALUES)
]

SURVEY_VALUES = {
    ("X", 2018): ["007", "007", " -4 ", "1,250", "C", "C", None],
    ("X", 2019): ["+25", "3.0", "2e4"],
    ("X", 2021): ["1"],
    (None, 2019): ["5", ""],
}
SURVEY_ROWS = [
    ("Sales", *key, value, None)
    for key, values in SURVEY_VALUES.items()
    for value in values
]


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **inputs: query(spark, write_inputs(tmp_path, inputs))


def make_person_row(
    idx: int, sex: str | None = None, born: str | None = None, title: str | None = None
) -> tuple:
    return (idx, None, None, None, sex, None, None, born, title)


def test_period_changes(result_of):
    expected = [
        ("A", "2020.01", 1.0, None, None, None),
        ("A", "2020.03", 3.0, "2020.01", 1.0, 3.0),
        ("A", "2020.05", 2.0, "2020.03", 3.0, 2 / 3),
        ("B", "2019.12", 0.0, None, None, None),
        ("B", "2020.01", 0.5, "2019.12", 0.0, None),
        ("b", "2020.01", 7.0, None, None, None),
    ]
    assert_same_rows(
        result_of(series.series_period_change, series_values=SERIES_ROWS), expected
    )


def test_trend_fit(result_of):
    # The trend line for series A equals 2 in March 2020, 14 months before the forecast period.
    expected = [("A", 3, 0.25, 5.5), ("B", 2, 0.5, 6.5)]
    assert_same_rows(
        result_of(series.series_trend_fit, series_values=SERIES_ROWS), expected
    )


def test_job_title_age_summary(result_of):
    rows = [
        *[make_person_row(1, "Male", "1994-05-08", "Straßen warden")] * 2,
        make_person_row(2, "Male", "1994-05-09", "STRASSEN WARDEN"),
        make_person_row(3, "Female", "2025-06-01", "strassen warden"),
        make_person_row(4, "Male", "1950-02-30", "strassen warden"),
        make_person_row(5, "male", "1975-01-01"),
        make_person_row(6, title=" clerk"),
    ]
    expected = [
        ("STRASSEN WARDEN", 5, 2, -1, 31, 22.75, 30.5),
        (None, 1, 0, 50, 50, 50.0, 50.0),
        (" CLERK", 1, 0, None, None, None, None),
    ]
    assert_same_rows(result_of(people.job_title_age_summary, people=rows), expected)


def test_yearly_totals(result_of):
    expected = [
        ("X", 2018, 3, 10, None),
        ("X", 2019, 1, 25, 15),
        ("X", 2021, 1, 1, None),
    ]
    assert_same_rows(
        result_of(warehouse.survey_yearly_totals, survey_values=SURVEY_ROWS), expected
    )


def test_cast_audit(result_of):
    expected = [
        ("X", 2018, 3, 1, 3, "C"),
        ("X", 2019, 1, 0, 2, "2e4"),
        ("X", 2021, 1, 0, 0, None),
    ]
    expected.append((None, 2019, 1, 0, 1, ""))
    assert_same_rows(
        result_of(warehouse.survey_cast_audit, survey_values=SURVEY_ROWS), expected
    )


def test_offset_audit(result_of):
    messages = [
        (3, None),
        (4, FRIDAY),
        (4, FRIDAY),
        (7, MONDAY),
        (8, TUESDAY),
        (9, FRIDAY),
        (20, None),
    ]
    rows = [("t", 0, offset, None, None, ts) for offset, ts in messages] + [
        ("t", 1, 5, None, None, MONDAY)
    ]
    expected = [("t", 0, 6, 1, 3, 20, 2, 2), ("t", 1, 1, 0, 5, 5, 0, 0)]
    assert_same_rows(
        result_of(topics.topic_offset_audit, topic_messages=rows), expected
    )


def test_compaction(result_of):
    messages = [
        (1, "a", b"x"),
        (1, "a", b"x"),
        (2, "a", None),
        (3, "a", b"\xff"),
        (4, "b", b"y"),
        (5, "b", None),
    ]
    messages += [(6, "A", b""), (7, None, b"z")]
    rows = [("t", 0, *message, None) for message in messages] + [
        ("t", 1, 0, "a", b"0", None)
    ]
    expected = [
        ("t", 0, "a", 3, "ff", 2),
        ("t", 0, "A", 6, "", 0),
        ("t", 1, "a", 0, "30", 0),
    ]
    assert_same_rows(result_of(topics.topic_compact, topic_messages=rows), expected)


def test_consumer_group_lag(result_of):
    messages = [(2, MONDAY), (5, FRIDAY), (5, FRIDAY), (6, None), (9, TUESDAY)]
    rows = [("t", 0, offset, None, None, ts) for offset, ts in messages] + [
        ("t", 1, 0, None, None, None)
    ]
    commit_log = [
        ("back", 0, 10),
        ("back", 0, 3),
        ("done", 0, 10),
        ("done", 1, 1),
        ("past", 0, 11),
        ("past", 7, 4),
    ]
    commits = [
        (i, group, "t", partition, offset, None)
        for i, (group, partition, offset) in enumerate(commit_log)
    ]
    expected = [
        ("back", "t", 0, 3, 10, 3, TUESDAY),
        ("back", "t", 1, None, 1, 1, None),
        ("done", "t", 0, 10, 10, 0, None),
        ("done", "t", 1, 1, 1, 0, None),
        ("past", "t", 0, 11, 10, 4, MONDAY),
        ("past", "t", 1, None, 1, 1, None),
        ("past", "t", 7, 4, None, 0, None),
    ]
    assert_same_rows(
        result_of(
            topics.consumer_group_lag, topic_messages=rows, consumer_offsets=commits
        ),
        expected,
    )


def test_change_history(result_of):
    changes = [
        (10, "edit", 1, "Joe"),
        (10, "edit", 1, "Joe"),
        (20, "edit", 1, None),
        (30, "delete", 1, None),
    ]
    changes += [
        (40, "edit", 1, "Ghost"),
        (50, "edit", 9, "Stranger"),
        (60, "add", None, "New"),
    ]
    inputs = {
        "app_users": [(1, "Jo", "j"), (2, "Al", "a")],
        "user_changes": [(*row, None, None) for row in changes],
    }
    expected = [
        (1, 1, "Jo", "j", None, 10, False),
        (1, 2, "Joe", None, 10, 20, False),
        (1, 3, None, None, 20, 30, True),
        (2, 1, "Al", "a", None, None, False),
    ]
    assert_same_rows(result_of(users.users_change_history, **inputs), expected)


def test_api_reconciliation(result_of):
    user_rows = [(1, "Jo", None), (2, "Al", ""), (3, "Mo", None)]
    responses = [
        (
            1,
            FRIDAY,
            200,
            '[{"id": 1, "name": "Old"}, {"id": 1, "name": "Jo"}, {"id": 2, "name": "Al"}, {"id": "3"}]',
        ),
        (
            2,
            MONDAY,
            200,
            '[{"id": 1, "name": "Older"}, {"id": 4, "name": 5, "email": "e"}]',
        ),
        (3, FRIDAY, 500, '[{"id": 3, "name": "Mo"}]'),
    ]
    expected = [
        (2, "differs", "Al", "", "Al", None),
        (3, "only_table", "Mo", None, None, None),
        (4, "only_api", None, None, None, "e"),
    ]
    assert_same_rows(
        result_of(
            users.users_api_reconcile, app_users=user_rows, api_responses=responses
        ),
        expected,
    )


def test_topic_reconciliation(result_of):
    indexes = [
        (0, "1"),
        (0, "1"),
        (1, "2"),
        (2, "2"),
        (3, '"3"'),
        (4, "3.0"),
        (5, "8"),
        (6, "8"),
    ]
    messages = [
        ("people_json", 0, offset, None, f'{{"Index": {idx}}}'.encode(), None)
        for offset, idx in indexes
    ]
    result_df = result_of(
        topics.people_topic_reconcile,
        people=list(map(make_person_row, [1, 1, 2, 3])),
        topic_messages=messages,
    )
    assert_same_rows(
        result_df, [(2, "doubled", 2), (3, "missing", 0), (8, "unknown", 2)]
    )
