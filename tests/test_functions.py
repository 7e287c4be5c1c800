from __future__ import annotations

import csv
import json
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.functions import csv_cells, dates, draws, numbers, text
from sluiceway.functions.json_values import as_text
from sluiceway.operators.json_records import with_parsed_json, with_json_map
from tests.helpers import make_df, parse_strict_json, to_tuples, utc
from tests.odd_inputs import MAX, MIN

# Each example runs a Spark job, so use few examples with many values each.
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, dtype="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in to_tuples(df.select(function(F.col("value"))))]


def assert_expected_outputs(spark, function, cases: dict, dtype="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, dtype))) == cases
    )


def test_to_integer_accepts_only_ascii_digits_with_optional_sign(spark):
    invalid = [
        None,
        "",
        "1.0",
        "1e3",
        "0x1F",
        "1_000",
        "1,234",
        "\t7",
        "7\n",
        "２",
        str(MAX + 1),
    ]
    assert_expected_outputs(
        spark,
        numbers.to_integer,
        {"007": 7, " +7 ": 7, str(MIN): MIN, **dict.fromkeys(invalid)},
    )
    assert_expected_outputs(
        spark,
        lambda column: numbers.to_integer(column, padded=False),
        {"-7": -7, " 7": None},
    )


def test_to_number_accepts_only_finite_decimals(spark):
    invalid = [None, "", ".", "12d", "1f", "0x1p3", "NaN", "Infinity", "1e999", "1,250"]
    assert_expected_outputs(
        spark,
        numbers.to_number,
        {".5": 0.5, "5.": 5.0, " -1.2e+03 ": -1200.0, **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    "value", ["", "ten", "1.5", "1_000", "1 OR 1=1", str(MAX + 1), True]
)
def test_parse_integer_parameter_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        numbers.parse_integer_parameter(value)


def test_totals_raise_on_bigint_overflow(spark):
    with pytest.raises(PySparkException, match="a total is beyond 64 bits"):
        apply_column_function(
            spark,
            lambda value: numbers.to_bigint_or_fail(numbers.wide(value) + 1, "a total"),
            [MAX],
            "bigint",
        )


def test_floor_division_is_exact(spark):
    cases = {value: value // 1000 for value in (MIN, -1001, -1000, -1, 0, 999, MAX)}
    assert_expected_outputs(
        spark, lambda value: numbers.floor_div(value, 1000), cases, "bigint"
    )


def test_range_bucket_counts_boundaries_at_or_below_value(spark):
    cases = {
        value: sum(bound <= value for bound in (-2, 3, 8))
        for value in (MIN, *range(-4, 14), MAX)
    }
    assert_expected_outputs(
        spark, lambda value: numbers.range_bucket(value, -2, 10, 5), cases, "bigint"
    )


@pytest.mark.parametrize(
    ("born", "as_of", "by_months", "by_calendar"),
    [
        ("1995-05-08", date(2025, 5, 8), 30, 30),
        ("1995-05-09", date(2025, 5, 8), 29, 29),
        ("2000-02-29", date(2025, 2, 28), 25, 24),
        ("2025-08-01", date(2025, 5, 8), -1, 0),
        ("2001-02-29", date(2025, 5, 8), None, None),
    ],
)
def test_age_calculations_differ_on_leap_days_and_future_birth_dates(
    spark, born, as_of, by_months, by_calendar
):
    assert_expected_outputs(
        spark,
        lambda column: dates.age_by_months(dates.to_iso_date(column), as_of),
        {born: by_months},
    )
    assert_expected_outputs(
        spark,
        lambda _: F.expr(dates.age_by_calendar_sql("value", as_of)),
        {born: by_calendar},
    )


def test_day_and_hour_truncation_use_utc(spark):
    timestamps = [
        utc("1969-12-31 23:59:59.999999"),
        utc("2025-04-20"),
        utc("2025-04-20 23:30"),
    ]
    assert apply_column_function(spark, dates.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        apply_column_function(spark, dates.utc_hour, timestamps, "timestamp") == hours
    )


def test_random_values_are_uniform_with_inclusive_bounds(spark):
    counts = Counter(
        apply_column_function(
            spark,
            lambda key: draws.random_integer(key, 1, 1, 10),
            range(10_000),
            "bigint",
        )
    )
    assert sorted(counts) == list(range(1, 11))
    assert all(850 < count < 1150 for count in counts.values())
    start = datetime(2024, 12, 31, 23, 59, 59)
    end = datetime(2025, 1, 1)
    timestamps = apply_column_function(
        spark,
        lambda key: draws.random_timestamp(key, 1, start, end),
        range(50),
        "bigint",
    )
    assert set(timestamps) == {start, end}


def test_random_values_depend_on_seed_not_partitioning(spark):
    def generate_uuids(seed, num_partitions):
        return set(
            to_tuples(
                spark.range(100)
                .repartition(num_partitions)
                .select("id", draws.random_uuid(F.col("id"), seed))
            )
        )

    assert generate_uuids(1, 1) == generate_uuids(1, 7)
    assert not generate_uuids(1, 1) & generate_uuids(2, 1)


def test_fill_template_inserts_values_literally(spark):
    cases = {"{value} %s \\1": "{<{value} %s \\1>}", None: "{<>}"}
    assert_expected_outputs(spark, lambda _: text.fill_template("{{<{value}>}}"), cases)


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=30,
    )
)
def test_split_cells_parses_python_csv_writer_output(spark, records):
    class EchoBuffer:
        write = staticmethod(str)

    lines = [
        csv.writer(EchoBuffer(), lineterminator="").writerow(record)
        for record in records
    ]
    assert apply_column_function(spark, csv_cells.split_cells, lines) == records


@FAST_HYPOTHESIS_SETTINGS
@given(st.randoms(use_true_random=True))
def test_json_validation_matches_python_parser(spark, rng):
    def make_mutated_json() -> str:
        # Build a synthetic input by replacing or inserting a fragment in valid JSON.
        valid_json = rng.choice(
            ['{"a": [1, {"b": null}], "a": "x"}', "{}", '[{"a": 1.5}, "}"]']
        )
        start = rng.randrange(len(valid_json) + 1)
        fragment = rng.choice(["", " ", *"{}[],:\"\\0'", "}]", "},{", '],"a":['])
        return valid_json[:start] + fragment + valid_json[start + rng.randrange(3) :]

    input_df = make_df(
        spark, [(make_mutated_json(),) for _ in range(400)], "text string"
    )
    parsed_df = with_json_map(
        with_parsed_json(input_df, "document", F.col("text")), "members", F.col("text")
    )
    for input_text, is_json, keys in to_tuples(
        parsed_df.select("text", F.isnotnull("document"), F.map_keys("members"))
    ):
        expected = parse_strict_json(input_text)
        assert is_json == (expected is not None), input_text
        assert (keys and sorted(keys)) == (
            sorted(expected) if isinstance(expected, dict) else None
        ), input_text


def test_json_field_text_uses_last_value_for_duplicate_keys(spark):
    json_prefix = json.dumps(
        {"s": " é\n", "none": None, "nested": {"b": [1, True], "a": "x"}, "twice": 1}
    )[:-1]
    members_df = with_json_map(
        spark.range(1), "members", F.lit(json_prefix + ', "twice": 2.5}')
    )
    parsed = members_df.select(
        F.transform_values("members", lambda _, value: as_text(value))
    ).first()[0]
    assert parsed == {
        "s": " é\n",
        "none": None,
        "nested": '{"b":[1,true],"a":"x"}',
        "twice": "2.5",
    }
