"""Test that pivot index search exactly matches brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import pivot_search, queries
from tests.helpers import assert_same_rows, make_df, read_input_rows, to_tuples
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_search(index_rows, query_rows, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in index_rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def run_pivot_search(spark, index_rows, query_rows, k: int, rows_per_group: int = 4096):
    index = pivot_search.build_index(
        with_conflicting_columns(make_df(spark, index_rows, VECTORS_SCHEMA), "pivot"),
        shard_rows=rows_per_group,
    )
    queries_df = with_conflicting_columns(
        make_df(spark, query_rows, VECTORS_SCHEMA).toDF("query_id", "vector"),
        "query",
        "score",
    )
    return pivot_search.search(index, queries_df, k, lane_rows=rows_per_group)


@pytest.mark.parametrize("rows_per_group", [25, 4096])
def test_search_handles_varying_norms_ties_and_skew(spark, rows_per_group):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, size=(6, 3))
    vectors = (
        centroids[rng.integers(6, size=4000)] + rng.integers(-6, 7, size=(4000, 3))
    ).tolist()
    vectors += [[210, -210, 210]] * 2000 + [[0, 0, 0], [7], []]
    index_rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_rows = index_rows[::100] + index_rows[-3:] + [(-1, [1, 2, 3, 4])]
    assert_same_rows(
        run_pivot_search(spark, index_rows, query_rows, 5, rows_per_group),
        brute_force_search(index_rows, query_rows, 5),
    )


def test_small_index_handles_duplicates_large_values_and_invalid_rows(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [large_value, 3]),
        (2, [large_value, 2]),
        (2, [large_value, 2]),
        (3, [-large_value, large_value]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (9, [2**62, 2**62])]
    assert_same_rows(
        run_pivot_search(
            spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 5
        ),
        brute_force_search(valid_rows, valid_rows, 5),
    )
    assert run_pivot_search(spark, invalid_rows, valid_rows, 5).count() == 0


def test_upper_bounds_prune_distant_pivots(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        np.vstack([np.eye(4), -np.eye(4)]) * 1000, 200, axis=0
    ) + rng.integers(-9, 9, (1600, 4))
    index = pivot_search.build_index(
        make_df(spark, list(enumerate(vectors.astype(int).tolist())), VECTORS_SCHEMA)
    )
    upper_bounds = index.pivots.ceilings(vectors[:1])
    assert (
        np.count_nonzero(upper_bounds >= np.sort(vectors @ vectors[0])[-5])
        <= len(index.shards) / 2
    )


def test_fixed_point_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([3e38],),
    ]
    fixed_point_df = make_df(spark, rows, "embedding array<float>").select(
        pivot_search.to_fixed_point(F.col("embedding"), 256)
    )
    assert [vector for (vector,) in to_tuples(fixed_point_df)] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_top_inner_products_on_standard_embeddings(spark, standard_dir):
    rows = read_input_rows(standard_dir, "embeddings")
    index_rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector, _ in rows
    ]
    expected = brute_force_search(
        index_rows, [row for row in index_rows if row[0] % 50 == 0], 5
    )
    assert_same_rows(queries.top_inner_products(spark, standard_dir), expected)
