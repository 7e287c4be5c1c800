"""Tests for queries with no SQL equivalent, using Python reference implementations or exact round trips."""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from sluiceway.queries import (
    people,
    series,
    sql_parts,
    streams,
    topics,
    users,
    warehouse,
)
from tests.helpers import (
    assert_same_rows,
    read_input_rows,
    run_sql,
    parse_strict_json,
    to_tuples,
)


def read_topic_json_objects(data_dir: str, topic: str) -> list[tuple[int, int, dict]]:
    messages = [
        row for row in read_input_rows(data_dir, "topic_messages") if row[0] == topic
    ]
    parsed = [
        (partition, offset, parse_strict_json(payload))
        for _, partition, offset, _, payload, _ in messages
    ]
    return [row for row in parsed if isinstance(row[2], dict)]


def assert_is_wide_table_of(wide_df, objects: list[tuple[int, int, dict]]) -> None:
    """Assert that `wide_df` has two key columns, then one column per JSON field, suffixed on name collisions."""
    field_names = {name for *_, fields in objects for name in fields}
    columns = [
        column if column in field_names else re.sub(r"_\d+$", "", column)
        for column in wide_df.columns[2:]
    ]
    assert sorted(columns) == sorted(field_names)

    fields_by_key = {
        (source_id, position): fields for source_id, position, fields in objects
    }
    rows = to_tuples(wide_df)
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in objects])
    for row in rows:
        for actual, expected in zip(row[2:], map(fields_by_key[row[:2]].get, columns)):
            if expected is None or isinstance(expected, str):
                assert actual == (expected or None)
            else:
                assert json.dumps(json.loads(actual)) == json.dumps(expected)


def test_identity_groups_match_connected_components(spark, data_dir):
    ids_by_match_key = defaultdict(set)
    for idx, user_id, _, _, _, email, *_ in read_input_rows(data_dir, "people"):
        ids_by_match_key["idx", idx].add(idx)
        for match_key in ("user_id", user_id), (
            "email",
            (email or "").strip(" ").encode().lower(),
        ):
            if match_key[1]:
                ids_by_match_key[match_key].add(idx)
    groups = {}
    for linked_ids in ids_by_match_key.values():
        merged = linked_ids.union(*(groups.get(idx, ()) for idx in linked_ids))
        groups.update(dict.fromkeys(merged, merged))
    expected = [(idx, min(group), len(group)) for idx, group in groups.items()]
    assert_same_rows(people.people_identity_groups(spark, data_dir), expected)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    clean_sql = f"""
        SELECT raw.units, clean.data_value
        FROM series_values AS raw JOIN ({series.CLEAN_SERIES_SQL}) AS clean USING (line_pos)
    """
    for units, value in to_tuples(run_sql(data_dir, clean_sql)):
        values[units].append(value)
    result = to_tuples(series.approx_series_quantiles(spark, data_dir))
    expected = [
        (units, percentile, len(values[units]))
        for units in values
        for percentile in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    for units, percentile, count, estimate in result:
        sorted_values = sorted(values[units])
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) <= (percentile / 100 + 0.005) * count
        )
        assert (
            bisect_right(sorted_values, estimate) >= (percentile / 100 - 0.005) * count
        )


def test_ingested_rows_are_numbered_in_file_order_and_spread_over_two_years(
    spark, data_dir
):
    rows = sorted(to_tuples(series.ingest_and_partition(spark, data_dir)))
    input_rows = sorted(read_input_rows(data_dir, "series_values"))
    expected = [
        (i, row[0], *(value or None for value in row[1:4]))
        for i, row in enumerate(input_rows, 1)
    ]
    assert [row[:5] for row in rows] == expected
    for *_, created_at, partition_date in rows:
        assert datetime(2023, 1, 1) <= created_at <= datetime(2025, 1, 1)
        assert (created_at.microsecond, created_at.date()) == (0, partition_date)
    half_year_counts = Counter((row[5].year, row[5].month > 6) for row in rows)
    assert min(count for _, count in half_year_counts.most_common(4)) > len(rows) / 7


def test_batch_counts_sum_to_topic_message_count(spark, data_dir):
    counts = dict(to_tuples(streams.stream_batch_counts(spark, data_dir)))
    assert sorted(counts) == [0, 1]
    assert sum(counts.values()) == sum(
        row[0] == "people_json" for row in read_input_rows(data_dir, "topic_messages")
    )


def test_published_json_round_trips(spark, data_dir):
    result_df = topics.publish_json(spark, data_dir)
    rows = to_tuples(result_df)
    assert_same_rows(
        [row[2:] for row in rows], read_input_rows(data_dir, "survey_values")
    )
    for key, message, *values in rows:
        fields = {
            name: value
            for name, value in zip(result_df.columns[2:], values)
            if value is not None
        }
        assert (key, json.loads(message)) == ("test-key", fields)


def test_each_key_is_published_to_one_partition_in_file_order(spark, data_dir):
    rows = to_tuples(topics.publish_ordered(spark, data_dir))
    input_rows = read_input_rows(data_dir, "series_values")
    assert_same_rows(
        [row[:2] for row in rows], [(row[0], row[1] or "") for row in input_rows]
    )
    assert len({row[3:] for row in rows}) == len(rows)
    positions_by_key = defaultdict(list)
    for _, key, *position in sorted(rows):
        positions_by_key[key].append(position)
    for positions in positions_by_key.values():
        sequence, partitions, offsets = map(list, zip(*positions))
        assert sequence == list(range(1, len(positions) + 1))
        assert len(set(partitions)) == 1
        assert offsets == sorted(offsets)


def test_wide_table_contains_all_message_fields(spark, data_dir):
    assert_is_wide_table_of(
        topics.json_to_wide_table(spark, data_dir),
        read_topic_json_objects(data_dir, "people_json"),
    )


def test_wide_table_contains_all_api_payload_fields(spark, data_dir):
    bodies = {
        row[0]: parse_strict_json(row[3])
        for row in read_input_rows(data_dir, "api_responses")
        if row[2] == 200
    }
    objects = [
        (response_id, position, item)
        for response_id, body in bodies.items()
        if isinstance(body, list)
        for position, item in enumerate(body, 1)
        if isinstance(item, dict)
    ]
    assert_is_wide_table_of(users.api_payload_to_wide_table(spark, data_dir), objects)


def test_heavy_key_estimates_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        (row[0], row[3])
        for row in read_input_rows(data_dir, "topic_messages")
        if row[3] is not None
    )
    totals = Counter(topic for topic, _ in counts.elements())
    result = to_tuples(topics.approx_heavy_keys(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for topic, key, estimate, total in result:
        assert total == totals[topic]
        assert counts[topic, key] >= 0.005 * total
        assert abs(estimate - counts[topic, key]) <= 0.005 * total


def test_load_cluster_inertia_is_close_to_best_reference_kmeans_run(spark, data_dir):
    deduplicated = {
        row[:2]: row[2] for row in read_topic_json_objects(data_dir, "host_feed")
    }
    metrics = [
        (fields.get("cpu_percent"), fields.get("memory_percent"))
        for fields in deduplicated.values()
    ]
    points = np.array(
        [
            pair
            for pair in metrics
            if all(type(x) in (int, float) and 0 <= x <= 100 for x in pair)
        ]
    )

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_lloyd_inertia(centroids):
        for _ in range(30):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        return squared_distances(centroids).min(axis=1).sum()

    result = sorted(to_tuples(topics.host_load_clusters(spark, data_dir)))
    assert [row[0] for row in sorted(result, key=lambda row: row[1:3])] == [1, 2, 3, 4]
    centroids = np.array([row[1:3] for row in result])
    labels = squared_distances(centroids).argmin(axis=1)
    for cluster, (*_, count) in enumerate(result):
        assert count == (labels == cluster).sum()
        assert (
            np.linalg.norm(points[labels == cluster].mean(axis=0) - centroids[cluster])
            < 0.05
        )
    rng = np.random.default_rng(1)
    best_inertia = min(
        compute_lloyd_inertia(rng.choice(points, 4, replace=False)) for _ in range(200)
    )
    assert squared_distances(centroids).min(axis=1).sum() <= 1.02 * best_inertia


def test_paginated_users_json_export_round_trips(spark, data_dir):
    pages = defaultdict(list)
    for user_id, name, email in sorted(
        read_input_rows(data_dir, "app_users"), reverse=True
    ):
        pages[user_id // 1000].append({"id": user_id, "name": name, "email": email})
    expected = [
        (page_num, len(page), page[0]["id"], page[-1]["id"], page)
        for page_num, page in sorted(pages.items())
    ]
    exported = sorted(to_tuples(users.users_json_export(spark, data_dir)))
    assert [(*row[:4], json.loads(row[4])) for row in exported] == expected


def test_approx_distinct_word_counts_are_within_tolerance(spark, data_dir):
    words = defaultdict(list, {(True, None): []})
    for corpus, word, _ in read_input_rows(data_dir, "word_counts"):
        if word is not None:
            words[False, corpus].append(word)
            words[True, None].append(word)
    result = to_tuples(warehouse.approx_distinct_words(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(group_words)) for key, group_words in words.items()],
    )
    for is_total, corpus, _, estimate in result:
        exact = len(set(words[is_total, corpus]))
        assert abs(estimate - exact) <= 0.03 * exact


def test_survey_write_back_returns_top_totals_with_age_column(spark, data_dir):
    filtered_from_clause = (
        f"FROM survey_values WHERE {sql_parts.integer('value_text')} >= 10000000"
    )
    expected = run_sql(
        data_dir,
        warehouse.TOP_SURVEY_VALUES_SQL.replace(
            "FROM survey_values", filtered_from_clause
        ),
    )
    rows = to_tuples(warehouse.survey_write_back(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(1 <= row[-1] <= 100 for row in rows)
