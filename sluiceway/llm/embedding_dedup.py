"""Exact near-duplicate detection for embeddings, using tiled, int8-quantized matrix multiplication.

A unit vector u is approximated by int8 codes times a scale, with L2 quantization error e(u).
By Cauchy-Schwarz, the true cosine similarity exceeds the approximate dot product by at most
e(u) + e(v) + e(u)e(v). Only candidate pairs whose upper bound reaches the threshold are recomputed in
double precision, so there are no false negatives or false positives.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into tiles
of bounded size, and each tile pair is processed as one group. A group emits link counts and a spanning
forest instead of all matching pairs. Compute cost is still quadratic in the distinct vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.groups import salted_left_join, merge_components, with_component_id
from sluiceway.llm.vectors import is_finite, to_matrix
from sluiceway.llm.workers import ship_package
from sluiceway.operators.placement import broadcast_if_small
from sluiceway.sources.storage import materialize

_INT8_MAX = 127
_CHUNK_ROWS = 256
# Well above the floating-point error in computing the upper bound.
_ROUNDING_TOLERANCE = 1e-9


def group_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 4096
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and `kept` for each row.

    Two rows are linked if they have the same `label` and `embedding` length, and their cosine similarity is
    at least `threshold`. Exact duplicates are linked to each other. Rows with a null label or a null, empty,
    zero or non-finite vector have no links. `kept` is true when `vec_id` equals `component_id`, so rows
    with a null id are never kept. `tile_rows` affects only the execution plan.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine, from -1 to 1")
    ship_package(vectors.sparkSession)
    embedding = F.col("embedding")
    is_valid = (
        F.isnotnull("label")
        & is_finite(embedding)
        & F.exists(embedding, lambda value: value != 0)
    )
    # Match identical vectors by digest, so embeddings only need to be shuffled for the comparison itself.
    digest = F.when(
        is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", embedding)), 256))
    )
    row_id = F.monotonically_increasing_id().alias("row")
    hashed_df = materialize(
        vectors.select("vec_id", "label", embedding, digest.alias("digest"), row_id),
        "rows",
    )
    valid_df = hashed_df.filter(F.isnotnull("digest"))
    distinct_df = valid_df.groupBy("digest").agg(
        *[F.first(name).alias(name) for name in ("label", "embedding")],
        F.min("row").alias("node"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
    )
    distinct_df = materialize(distinct_df, "vectors")

    matches_df = materialize(
        _compare_tiles(distinct_df, threshold, tile_rows), "findings"
    )
    links_df = matches_df.select(
        F.col("node").alias("left"), F.col("leader").alias("right")
    )
    neighbor_counts_df = matches_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    link_counts_df = distinct_df.join(neighbor_counts_df, "node", "left").select(
        "digest",
        "node",
        "first_id",
        (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
    )
    components_df = with_component_id(link_counts_df, "node", links_df).select(
        "digest", "n_links", "component_id"
    )
    clustered_df = salted_left_join(valid_df, components_df, ["digest"], "row")
    invalid_df = hashed_df.filter(F.isnull("digest")).withColumns(
        {"n_links": F.lit(0), "component_id": F.col("vec_id")}
    )
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return clustered_df.unionByName(invalid_df).select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )


def quantize(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the int8 codes, scale and L2 quantization error of each unit vector."""
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def _compare_tiles(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return the neighbor count (`partners`) and local component root (`leader`) per linked `node` and tile pair."""
    blocking_keys = ["label", "dimensions"]
    keyed_df = distinct_df.withColumn("dimensions", F.size("embedding"))
    with_counts_df = keyed_df.join(
        broadcast_if_small(
            materialize(keyed_df.groupBy(blocking_keys).count(), "labels")
        ),
        blocking_keys,
    )
    num_tiles = F.ceil(F.col("count") / tile_rows)
    replicated_df = with_counts_df.select(
        *blocking_keys,
        "node",
        "copies",
        "embedding",
        F.pmod(F.xxhash64("node"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _link_tiles(
            tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")]), threshold
        )

    tile_pairs = replicated_df.groupBy(*blocking_keys, "low", "high")
    return tile_pairs.applyInArrow(
        compare_tile_pair, "node bigint, partners bigint, leader bigint"
    )


def _link_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    embeddings = to_matrix(tile_pair["embedding"]).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    embeddings = np.ldexp(
        embeddings, -np.frexp(np.abs(embeddings).max(axis=1, keepdims=True))[1]
    )
    indices_by_side = (
        np.flatnonzero(tiles == tile_pair[side][0].as_py()) for side in ("low", "high")
    )

    neighbor_counts = np.zeros(len(tile_pair), np.int64)
    roots = np.arange(len(tile_pair))
    for left, right in _iter_similar_pairs(embeddings, *indices_by_side, threshold):
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        roots = merge_components(roots, left, right)
    return pa.table(
        {"node": nodes, "partners": neighbor_counts, "leader": nodes[roots]}
    ).filter(neighbor_counts > 0)


def _iter_similar_pairs(
    embeddings: np.ndarray,
    low_indices: np.ndarray,
    high_indices: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs (i, j) that meet `threshold`, with i in `low_indices`, j in `high_indices` and i < j."""
    norms = np.linalg.norm(embeddings, axis=1)
    codes, scales, errors = quantize(embeddings / norms[:, None])
    # Matrix multiplication is only fast on floats, which represent these small integers and their sums exactly.
    codes = codes.astype(
        np.float32 if embeddings.shape[1] * _INT8_MAX**2 < 2**24 else np.float64
    )
    for offset in range(0, len(low_indices), _CHUNK_ROWS):
        rows = low_indices[offset : offset + _CHUNK_ROWS]
        columns = high_indices[high_indices > rows[0]]
        upper_bounds = (
            codes[rows] @ codes[columns].T * np.outer(scales[rows], scales[columns])
        )
        upper_bounds += np.outer(1 + errors[rows], 1 + errors[columns]) - 1
        is_candidate = (upper_bounds >= threshold - _ROUNDING_TOLERANCE) & (
            rows[:, None] < columns
        )
        candidate_idx = np.ix_(is_candidate.any(axis=1), is_candidate.any(axis=0))
        rows = rows[candidate_idx[0].ravel()]
        columns = columns[candidate_idx[1].ravel()]
        cosines = (
            embeddings[rows]
            @ embeddings[columns].T
            / np.outer(norms[rows], norms[columns])
        )
        left, right = np.nonzero(is_candidate[candidate_idx] & (cosines >= threshold))
        yield rows[left], columns[right]
