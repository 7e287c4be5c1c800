"""Exact top-k search by integer inner product, over a pivot-distance index.

One extra coordinate lifts all indexed vectors to the same norm M. A query gets 0 there, and then
distance^2 = |q|^2 + M^2 - 2 * score, so the highest scores are the nearest points.

Each vector is keyed by its nearest pivot and its distance from it, its *radius*. By the triangle
inequality, a query at distance d from the pivot is at least |d - radius| from the vector. A search
therefore scans a pivot's annuli in order of that lower bound, and stops once the bound rules out a
top-k result. The first pass probes one shard of each query's nearest pivot, its *home shard*. The
k-th best score found there decides which other pivots the second pass has to probe.

Each pivot's vectors are partitioned into shards and its queries are salted into lanes, so group sizes
stay bounded. Pruning is effective on clustered vectors; on uniformly distributed ones, the search
approaches a blocked full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.arrays import nested_literal
from sluiceway.llm.vectors import is_finite, to_matrix
from sluiceway.llm.workers import ship_package
from sluiceway.operators.grouping import top_k_per_group
from sluiceway.sources.storage import materialize

_ANNULUS_ROWS = 256
_PLACED_AT_ONCE, _ROUTED_AT_ONCE = 1024, 64
_SAMPLE_PER_PIVOT = 16
_KMEANS_ITERATIONS = 5
_NO_SCORE = -(2**63)
_NO_HITS = np.zeros((3, 0), np.int64)
# Below this squared norm, no inner product overflows 64 bits.
_MAX_SQUARED_NORM = 2.0**62
# Bounds are computed in floating point, so widen them by far more than the rounding error.
_BOUND_TOLERANCE = 1e-6
_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_PROBES_SCHEMA = "query bigint, query_id bigint, vector array<bigint>, bar bigint, pivot int, distance double, is_home boolean"


@dataclass(frozen=True)
class Pivots:
    """The lifted pivot `points`, the squared norm of lifted vectors, and each pivot's min and max radius."""

    points: np.ndarray
    square: float
    inner: np.ndarray
    outer: np.ndarray

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each pivot."""
        return _pairwise_distances(
            np.pad(queries.astype(np.float64), ((0, 0), (0, 1))), self.points
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on member scores for each query and pivot."""
        return _score_upper_bounds(
            queries, self.distances(queries), self.inner, self.outer, self.square
        )


@dataclass(frozen=True)
class PivotIndex:
    """The stored `members` (vec_id, vector, pivot, radius, shard), their `pivots` and each pivot's shard count."""

    members: DataFrame
    pivots: Pivots
    shards: list[int]


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null for null, non-finite or overflowing vectors."""
    scaled = F.transform(embedding, lambda value: value.cast("double") * scale)
    return F.when(
        is_finite(embedding) & (_squared_norm(scaled) < _MAX_SQUARED_NORM),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def build_index(
    vectors: DataFrame, max_pivots: int = 1024, shard_rows: int = 4096
) -> PivotIndex:
    """Index every row's `vec_id` and integer `vector`. Pivots are fitted on 16 sampled rows each.

    Rows are dropped if the id, the vector or a component is null, or if the vector's norm is 2^31 or
    more, since its scores could overflow. Vectors with fewer dimensions are zero-padded.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    count, dimensions, square = valid_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(_squared_norm(F.col("vector")))
    ).first()
    dimensions = dimensions or 0
    square = square or 0.0
    valid_df = valid_df.withColumn("vector", _resize_vector(dimensions))
    points = _fit_pivot_points(
        valid_df,
        count,
        dimensions,
        square,
        min(max_pivots, math.ceil(math.sqrt(count) / 4)),
    )

    assigned_df = valid_df.mapInArrow(
        partial(_place, points=points, square=square),
        "vec_id bigint, vector array<bigint>, pivot int, radius double",
    )
    assigned_df = materialize(
        assigned_df.withColumn("row", F.monotonically_increasing_id()), "index"
    )
    shard_counts = [0] * len(points)
    min_radii = np.full(len(points), np.inf)
    max_radii = np.zeros(len(points))
    pivot_stats_df = assigned_df.groupBy("pivot").agg(
        F.count("*"), F.min("radius"), F.max("radius")
    )
    for pivot, size, min_radius, max_radius in pivot_stats_df.collect():
        shard_counts[pivot], min_radii[pivot], max_radii[pivot] = (
            math.ceil(size / shard_rows),
            min_radius,
            max_radius,
        )
    members_df = assigned_df.withColumn(
        "shard", F.pmod(F.hash("row"), _lookup_by_pivot(shard_counts))
    ).drop("row")
    return PivotIndex(
        members_df, Pivots(points, square, min_radii, max_radii), shard_counts
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int, lane_rows: int = 4096
) -> DataFrame:
    """Return the top `k` members for each `query_id` and integer `vector`: 1-based `rank`, `vec_id` and `score`.

    Ties go to the lower id. Members with the query's id are excluded, and duplicate members are ranked
    separately. Every query row is searched, including duplicates, except those `build_index` would drop.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_df = _filter_valid_vectors(queries, "query_id").withColumn(
        "vector", _resize_vector(index.pivots.points.shape[1] - 1)
    )
    valid_df = materialize(
        valid_df.withColumn("query", F.monotonically_increasing_id()), "queries"
    )
    home_hits_df = materialize(
        _search_pass(
            index, valid_df.withColumn("bar", F.lit(_NO_SCORE)), True, k, lane_rows
        ),
        "hits",
    )
    thresholds_df = home_hits_df.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("bar")
    )
    with_threshold_df = valid_df.join(thresholds_df, "query", "left").withColumn(
        "bar", F.coalesce("bar", F.lit(_NO_SCORE))
    )
    hits_df = home_hits_df.unionByName(
        _search_pass(index, with_threshold_df, False, k, lane_rows)
    )
    ranked_df = top_k_per_group(hits_df, ["query"], "score", ["vec_id"], k)
    return ranked_df.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )


def _search_pass(
    index: PivotIndex, queries: DataFrame, at_home: bool, k: int, lane_rows: int
) -> DataFrame:
    """Return hits scoring at least `bar`, from each query's home shard if `at_home`, else its other candidate shards."""
    routed_df = queries.select("query", "query_id", "vector", "bar")
    routed_df = materialize(
        routed_df.mapInArrow(
            partial(_route_queries, pivots=index.pivots, at_home=at_home),
            _PROBES_SCHEMA,
        ),
        "visits",
    )
    # Replicate each shard once per lane of queries probing it; skip pivots with no probes.
    lane_counts = [0] * len(index.shards)
    for pivot, probe_count in routed_df.groupBy("pivot").count().collect():
        lane_counts[pivot] = math.ceil(
            probe_count / lane_rows / (index.shards[pivot] if at_home else 1)
        )
    num_shards = _lookup_by_pivot(index.shards)
    num_lanes = _lookup_by_pivot(lane_counts)
    square = index.pivots.square
    members_df = index.members.filter(num_lanes > 0).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_lanes - 1))
    )
    probes_df = (
        routed_df.withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .filter(
            (
                F.col("is_home")
                & (F.col("shard") == F.pmod(F.xxhash64("query"), num_shards))
            )
            == at_home
        )
        .withColumn("lane", F.pmod(F.hash("query"), num_lanes))
    )

    def scan_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        return _scan_annuli(probes, shard, square, k)

    group_keys = ["pivot", "shard", "lane"]
    return (
        probes_df.groupBy(group_keys)
        .cogroup(members_df.groupBy(group_keys))
        .applyInArrow(scan_shard, _HITS_SCHEMA)
    )


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.isnotnull(id_col) & (_squared_norm(F.col("vector")) < _MAX_SQUARED_NORM)
    )


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _resize_vector(dimensions: int) -> Column:
    return F.slice(
        F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), dimensions)),
        1,
        dimensions,
    )


def _lookup_by_pivot(values: list[int]) -> Column:
    return nested_literal(values, "array<int>")[F.col("pivot")]


def _fit_pivot_points(
    df: DataFrame, row_count: int, dimensions: int, square: float, pivots: int
) -> np.ndarray:
    """Run k-means with farthest-first initialization on a bounded sample. Pivot quality does not affect results."""
    if not row_count:
        return np.zeros((0, dimensions + 1))
    sample_size = _SAMPLE_PER_PIVOT * pivots
    sample_df = (
        df.sample(min(1.0, 2 * sample_size / row_count), seed=0)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
    )
    lifted = _lift_vectors(to_matrix(sample_df.toArrow()["vector"]), square)
    seed_indices = []
    min_distances = np.full(len(lifted), np.inf)
    for _ in range(pivots):
        seed_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(lifted - lifted[seed_indices[-1]], axis=1)
        )
    points = lifted[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _pairwise_distances(lifted, points).argmin(axis=1)
        points = np.stack(
            [
                lifted[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return points


def _place(
    batches: Iterator[pa.RecordBatch], points: np.ndarray, square: float
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, _PLACED_AT_ONCE):
        distances = _pairwise_distances(
            _lift_vectors(to_matrix(batch["vector"]), square), points
        )
        with_pivot = batch.append_column(
            "pivot", pa.array(distances.argmin(axis=1), pa.int32())
        )
        yield with_pivot.append_column("radius", pa.array(distances.min(axis=1)))


def _route_queries(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, at_home: bool
) -> Iterator[pa.RecordBatch]:
    """Pair each query with its nearest pivot if `at_home`, else with every pivot that could meet its score threshold."""
    has_members = np.isfinite(pivots.inner)
    for queries in _split_batches(batches, _ROUTED_AT_ONCE):
        if not has_members.any():
            continue
        vectors = to_matrix(queries["vector"])
        distances = pivots.distances(vectors)
        home_pivots = np.where(has_members, distances, np.inf).argmin(axis=1)
        candidate_pairs = np.nonzero(
            pivots.ceilings(vectors) >= queries["bar"].to_numpy()[:, None]
        )
        rows, probed_pivots = (
            (np.arange(len(queries)), home_pivots) if at_home else candidate_pairs
        )
        yield (
            queries.take(rows)
            .append_column("pivot", pa.array(probed_pivots, pa.int32()))
            .append_column("distance", pa.array(distances[rows, probed_pivots]))
            .append_column("is_home", pa.array(probed_pivots == home_pivots[rows]))
        )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _scan_annuli(probes: pa.Table, shard: pa.Table, square: float, k: int) -> pa.Table:
    """Return each query's top `k` members of one shard, among those that meet its score threshold."""
    rows, ids, scores = (
        _find_top_k_hits(probes, shard.sort_by("radius"), square, k)
        if probes and shard
        else _NO_HITS
    )
    matched_queries = probes.select(["query", "query_id"]).take(rows)
    return matched_queries.append_column("vec_id", [ids]).append_column(
        "score", [scores]
    )


def _find_top_k_hits(
    probes: pa.Table, shard: pa.Table, square: float, k: int
) -> np.ndarray:
    """Return one (probe row, member id, score) column per hit. Each iteration scans each query's next-best annulus."""
    ids = shard["vec_id"].to_numpy()
    radii = shard["radius"].to_numpy()
    members = to_matrix(shard["vector"])
    query_ids = probes["query_id"].to_numpy()
    vectors = to_matrix(probes["vector"])
    starts = np.arange(0, len(shard), _ANNULUS_ROWS)
    distances = probes["distance"].to_numpy()[:, None]
    upper_bounds = _score_upper_bounds(
        vectors, distances, radii[starts], np.maximum.reduceat(radii, starts), square
    )

    hits = _NO_HITS
    thresholds = probes["bar"].to_numpy().copy()
    for next_annuli in np.argsort(-upper_bounds, axis=1).T:
        is_active = upper_bounds[np.arange(len(thresholds)), next_annuli] >= thresholds
        if not is_active.any():
            break
        candidates = [hits]
        for annulus in np.unique(next_annuli[is_active]):
            rows = np.flatnonzero(is_active & (next_annuli == annulus))
            annulus_slice = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            scores = _inner_products(vectors[rows], members[annulus_slice])
            query_idx, member_idx = np.nonzero(
                (scores >= thresholds[rows, None])
                & (query_ids[rows, None] != ids[annulus_slice])
            )
            candidates.append(
                np.stack(
                    (
                        rows[query_idx],
                        ids[annulus_slice][member_idx],
                        scores[query_idx, member_idx],
                    )
                )
            )
        hits = np.concatenate(candidates, axis=1)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        thresholds[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
        hits = hits[:, ranks < k]
    return hits


def _score_upper_bounds(
    queries: np.ndarray,
    distances: np.ndarray,
    min_radii: np.ndarray,
    max_radii: np.ndarray,
    square: float,
) -> np.ndarray:
    """Return an upper bound on member scores for each query and radius range."""
    min_distances = np.maximum(
        np.maximum(min_radii - distances, distances - max_radii), 0
    )
    squared_norm_sums = (
        np.square(queries, dtype=np.float64).sum(axis=1, keepdims=True) + square
    )
    return (squared_norm_sums * (1 + _BOUND_TOLERANCE) - min_distances**2) / 2 + 1


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster floating-point matmul when it loses no precision."""
    if (
        left.shape[1]
        * int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        >= 2**53
    ):
        return left @ right.T
    return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)


def _lift_vectors(vectors: np.ndarray, square: float) -> np.ndarray:
    values = vectors.astype(np.float64)
    return np.column_stack(
        (values, np.sqrt(np.maximum(square - np.square(values).sum(axis=1), 0)))
    )


def _pairwise_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(vectors).sum(axis=1)[:, None]
        + np.square(points).sum(axis=1)
        - 2 * vectors @ points.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
