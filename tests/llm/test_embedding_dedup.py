"""Tests for embedding deduplication against a brute-force, double-precision pairwise comparison."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from sluiceway.llm import queries
from sluiceway.llm.embedding_dedup import group_near_duplicate_vectors, quantize
from tests.helpers import assert_same_rows, make_df, read_input_rows
from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import find_connected_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_duplicate_groups(rows, threshold: float = 0.93) -> list[tuple]:
    valid_rows = [
        (vec_id, np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(valid_rows, 2)
        if a[2] == b[2] and a[1] @ b[1] >= threshold
    ]
    group_by_id = find_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, sum(vec_id in edge for edge in edges), group, vec_id == group)
        for vec_id, group in group_by_id.items()
    ]


def test_quantization_error_is_within_bound():
    unit_vectors = np.random.default_rng(0).standard_cauchy((400, 24))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    codes, scales, errors = quantize(unit_vectors)
    approx_cosines = codes.astype(np.int64) @ codes.T * np.outer(scales, scales)
    assert codes.dtype == np.int8 and errors.max() < 0.03
    assert (
        np.abs(unit_vectors @ unit_vectors.T - approx_cosines)
        <= np.outer(1 + errors, 1 + errors) - 1
    ).all()


@pytest.mark.parametrize("tile_rows", [40, 4096])
def test_grouping_handles_near_threshold_invalid_and_heavily_duplicated_vectors(
    spark, tile_rows
):
    rng, vectors = np.random.default_rng(1), []
    for offset in (-1e-3, -1e-7, 1e-7, 1e-3) * 10:
        base, orthogonal = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        vectors += [
            base * 1e-6,
            (0.93 + offset) * base + math.sqrt(1 - (0.93 + offset) ** 2) * orthogonal,
        ]
    centroid = rng.normal(size=16)
    vectors += [centroid] * 100 + [
        centroid + rng.normal(size=16) * 0.3 for _ in range(300)
    ]
    vectors += [
        np.array([math.cos(step / 3), math.sin(step / 3)])
        for step in rng.permutation(15)
    ]
    labelled = [(vector.tolist(), 0) for vector in vectors] + [
        (centroid.tolist(), label) for label in (1, None, None)
    ]
    for invalid_vector in (
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ):
        labelled += [(invalid_vector, 0), (invalid_vector, 0)]
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "node", "kept", "n_links"
    )
    assert_same_rows(
        group_near_duplicate_vectors(embeddings_df, tile_rows=tile_rows),
        reference_duplicate_groups(rows),
    )


def test_grouping_handles_duplicate_rows_null_ids_and_large_magnitudes(spark):
    rows = [
        (4, [1.0, 0.0], 0),
        (4, [1.0, 0.0], 0),
        (None, [1e300, 1e290], 0),
        (None, [0.0, 1.0], 0),
    ]
    expected = [
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
        (None, 0, None, False),
    ]
    assert_same_rows(
        group_near_duplicate_vectors(make_df(spark, rows, EMBEDDINGS_SCHEMA)), expected
    )


def test_query_matches_reference_on_standard_embeddings(spark, standard_dir):
    expected = reference_duplicate_groups(read_input_rows(standard_dir, "embeddings"))
    assert_same_rows(queries.embedding_groups(spark, standard_dir), expected)
