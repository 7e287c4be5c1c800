from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from sluiceway.operators import (
    changes,
    clustering,
    components,
    messages,
    profiling,
    quality,
    sessions,
)
from sluiceway.operators.columns import with_normalized_names
from sluiceway.operators.grouping import find_hot_keys
from sluiceway.operators.json_records import expand_json_to_columns
from sluiceway.operators.ordering import with_row_number, number_rows_in_file_order
from sluiceway.operators.running import (
    max_before,
    next_position,
    sum_before,
    with_running,
)
from sluiceway.session import override_settings
from sluiceway.sources.csv_files import CsvFiles
from tests.helpers import assert_same_rows, make_df, to_tuples
from tests.odd_inputs import MAX, MIN


@pytest.mark.parametrize(
    ("low", "high"), [(0, 40), (-(10**6), 10**6), (0, 2**40), (MIN, MAX)]
)
def test_running_aggregates_match_python_reference_for_any_position_range(
    spark, low, high
):
    rng, rows, expected = random.Random(high), [], []
    for key, size in [("a", 150), (None, 150), *((name, 1) for name in "bcdefghijk")]:
        sampled_positions = {
            low,
            high,
            *range(10, 30),
            *(rng.randint(low, high) for _ in range(size)),
        }
        positions = [None, *sorted(sampled_positions)]
        values = [rng.choice([None, rng.randrange(-50, 500)]) for _ in positions]
        for i, (position, value) in enumerate(zip(positions, values)):
            preceding = [value for value in values[:i] if value is not None]
            rows.append((key, position, value))
            expected.append(
                (
                    *rows[-1],
                    sum(preceding),
                    max(preceding, default=None),
                    [*positions, None][i + 1],
                )
            )
    position, value = F.col("position"), F.col("value")
    aggregates = {
        "total": sum_before(value),
        "top": max_before(value),
        "next": next_position(position),
    }
    shuffled_df = make_df(
        spark, rng.sample(rows, len(rows)), "key string, position bigint, value bigint"
    )
    for hot_keys in (None, find_hot_keys(shuffled_df, ["key"])):
        assert_same_rows(
            with_running(shuffled_df, ["key"], position, hot_keys, **aggregates),
            expected,
        )


def test_rows_are_numbered_without_gaps(spark):
    ids = sorted(random.Random(1).sample(range(-(10**12), 10**12), 500))
    numbered_df = with_row_number(
        make_df(spark, [(value,) for value in ids], "id bigint"),
        F.col("id"),
        "place",
        first=10,
    )
    assert_same_rows(numbered_df, list(enumerate(ids, 10)))


def test_row_numbers_follow_file_order_across_files_and_splits(spark, tmp_path):
    for file_index, name in enumerate(["part-2.csv", "part-10.csv", "rest.csv"]):
        (tmp_path / name).write_text(
            "cell\n" + "".join(f"{file_index * 300 + line}\n" for line in range(1, 301))
        )
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        with number_rows_in_file_order(
            CsvFiles(str(tmp_path)).by_name(spark, origin=True), "id"
        ) as numbered_df:
            assert_same_rows(numbered_df, [(line, str(line)) for line in range(1, 901)])


@pytest.mark.parametrize("multiline", [False, True])
def test_blank_and_malformed_lines_leave_no_gaps_in_row_numbers(
    spark, tmp_path, multiline
):
    (tmp_path / "odd.csv").write_text(
        'a,b\n1,2\n\n   \n,\n""\n"x\ny",3\n4,5,6\n\t\na,b\n"open,7\n'
    )
    files = CsvFiles(str(tmp_path), multiline)
    with number_rows_in_file_order(
        files.by_name(spark, origin=True), "id"
    ) as numbered_df:
        assert_same_rows(
            numbered_df,
            [(i, *row) for i, row in enumerate(to_tuples(files.by_name(spark)), 1)],
        )


def test_long_chain_forms_one_component_regardless_of_node_order(spark):
    nodes = [*range(150), *random.Random(1).sample(range(150, 300), 150)]
    rows = [(node, i // 2, (i + 1) // 2) for i, node in enumerate(nodes)] + [
        (-1, None, None)
    ]
    chain_df = make_df(spark, rows, "node bigint, left int, right int")
    components_df = components.find_connected_components(
        chain_df, "node", [F.col("left"), F.col("right")]
    )
    assert_same_rows(components_df, [(node, 0, 300) for node in nodes] + [(-1, -1, 1)])


@pytest.mark.parametrize("seed", range(3))
def test_change_log_replay_matches_applying_changes_sequentially(spark, seed):
    rng = random.Random(seed)
    users = {
        user_id: f"user {user_id}" for user_id in rng.sample(range(1, 30), 8 * seed)
    }
    ops = rng.choices(["add", "edit", "edit", "delete"], k=150)
    change_log = [
        (i * 3, op, rng.randrange(70), rng.choice([None, str(i)]))
        for i, op in enumerate(ops)
    ]
    users_df = make_df(spark, list(users.items()), "id bigint, name string")
    changes_df = make_df(
        spark,
        change_log + change_log[::7],
        "change_id bigint, op string, id bigint, name string",
    )
    inserts_df = changes.build_insert_rows(
        users_df, changes_df, "id", changes.get_max_key(users_df, "id") + 1
    )

    last_id = max(users, default=0)
    for _, op, user_id, name in change_log:
        if op == "add":
            last_id += 1
            users[last_id] = name
        elif op == "edit" and user_id in users:
            users[user_id] = name
        elif op == "delete":
            users.pop(user_id, None)
    assert_same_rows(
        changes.replay_change_log(users_df, inserts_df, changes_df, "id"),
        list(users.items()),
    )


def test_session_can_span_multiple_days(spark):
    seconds_df = spark.range(0, 3 * 86_400, 30).union(
        spark.range(3 * 86_400 + 1, 3 * 86_400 + 3)
    )
    events_df = seconds_df.select(
        F.lit("k").alias("key"), F.timestamp_seconds("id").alias("at")
    )
    daily_df = sessions.merge_sessions_within_days(
        sessions.build_partial_sessions(events_df, ["key"], "at", 30), ["key"], 30
    )
    merged_df = sessions.merge_sessions_across_days(daily_df, ["key"], 30)
    spans_df = merged_df.select(
        F.unix_seconds("first_at"), F.unix_seconds("last_at"), "event_count"
    )
    assert_same_rows(spans_df, [(0, 259_170, 8640), (259_201, 259_202, 2)])


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(0.0, 0.0)],
        [(1.0, 2.0), (1.0, 3.0)],
        [(99.0, 99.0), (50.0, 50.0), (50.0, 50.000001), (50.000001, 50.0)],
    ],
)
def test_kmeans_returns_one_centroid_per_point_for_at_most_k_distinct_points(
    spark, points
):
    centroids_df = clustering.kmeans(
        make_df(spark, points * 3, "x double, y double"), "x", "y", 4
    )
    assert_same_rows(
        centroids_df,
        [(cluster_id, *point, 3) for cluster_id, point in enumerate(sorted(points), 1)],
    )


def test_kmeans_finds_small_distant_cluster(spark):
    dense_points = [
        (x + i % 10 / 10, i // 10 / 100) for x in (0.0, 10.0, 20.0) for i in range(1000)
    ]
    centroids_df = clustering.kmeans(
        make_df(spark, dense_points + [(100.0, 100.0)] * 2, "x double, y double"),
        "x",
        "y",
        4,
    )
    assert [row[3] for row in sorted(to_tuples(centroids_df))] == [1000, 1000, 1000, 2]


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    id_col = F.col("id")
    key = (
        F.when(id_col % 100 == 0, "heavy")
        .when(id_col % 250 == 1, "light")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(200_000).select(F.lit("t").alias("topic"), key.alias("msg_key"))
    ((_, heavy_key, estimate, _),) = to_tuples(messages.heavy_keys(df, share=0.01))
    assert heavy_key == "heavy" and abs(estimate - 2000) <= 500
    for *_, distinct_count in to_tuples(
        profiling.estimate_distinct(df, "topic", "msg_key")
    ):
        assert distinct_count == pytest.approx(197_202, rel=0.03)


def test_single_nonconforming_value_determines_inferred_type(spark):
    last_row = {
        "whole": "NA",
        "decimal": "1.5",
        "huge": str(MAX + 1),
        "word": "x",
        "mixed": "2024-02-29",
    }
    schema = ", ".join(f"{name} string" for name in [*last_row, "day", "blank"])
    raw_df = make_df(
        spark,
        [(" 7",) * 5 + ("2024-02-29", "")] * 500 + [(*last_row.values(), None, "null")],
        schema,
    )
    types = {name: dtype for name, dtype, _ in to_tuples(profiling.infer_types(raw_df))}
    assert list(map(types.get, raw_df.columns)) == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "date",
        "string",
    ]
    *_, typical_row, edge_case_row = to_tuples(profiling.apply_types(raw_df, types))
    assert typical_row == (7, 7.0, 7.0, " 7", " 7", date(2024, 2, 29), None)
    assert edge_case_row == (None, 1.5, 2.0**63, "x", "2024-02-29", None, None)


def test_data_quality_tests_return_violations(spark):
    df = make_df(
        spark,
        [("a", None), ("a", -1), (None, 0), (None, 120), ("", 121)],
        "name string, age int",
    )
    tests = quality.parse_test_config(
        {"name": ["not_null", "unique"], "age": [{"in_range": [0, 120]}]}
    )
    not_null, unique, in_range = (quality.find_violations(df, test) for test in tests)
    assert_same_rows(not_null, [(None, 0), (None, 120)])
    assert_same_rows(unique, [("a", 2)])
    assert_same_rows(in_range, [("a", None), ("a", -1), ("", 121)])
    with pytest.raises(ValueError, match="unknown test 'positive'"):
        quality.parse_test_config({"age": ["positive"]})


def test_column_name_collision_after_normalization_raises(spark):
    df = spark.range(1).select("id", "id")
    assert with_normalized_names(df.toDF(" User Id ", "Ünï")).columns == [
        "user id",
        "ünï",
    ]
    with pytest.raises(ValueError, match="collide"):
        with_normalized_names(df.toDF("Name", " name"))


def test_json_expansion_beyond_max_columns_raises_instead_of_truncating(spark):
    json_df = spark.range(5).select(
        F.format_string('{"name%d": 1}', "id").alias("text")
    )
    assert (
        len(expand_json_to_columns(json_df, F.col("text"), max_columns=5).columns) == 5
    )
    with pytest.raises(ValueError, match="more than 4 member names"):
        expand_json_to_columns(json_df, F.col("text"), max_columns=4)
