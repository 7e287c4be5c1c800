"""Near-duplicate document detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most k bits, one of their k // 2 + 1 segments differs in at most
one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard, so candidate
pairs can be found with an equi-join. These long segments collide far less often than the k + 1
short segments of an exact-match index. Fingerprints are deduplicated before the search.

Equal signatures also match outside the small *block* of bits that contains their wildcard. Each
fingerprint is therefore shuffled once per block, keyed by the rest of that block's segment (its
*bucket*), and its signatures are generated after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluiceway.functions.text import quoted_col
from sluiceway.llm.arrays import nested_literal
from sluiceway.llm.groups import salted_left_join, with_component_id
from sluiceway.llm.workers import apply_text_udf
from sluiceway.operators.grouping import with_group_totals
from sluiceway.session import override_settings, shuffle_partitions
from sluiceway.sources.storage import materialize

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4
_VOTE_BATCH_SIZE = 2**16
# Longer blocks would shuffle less data, but each extra bit doubles the largest bucket a task may have to sort.
_BLOCK_BITS = 6


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of `text`. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count once per occurrence.
    A text with too few words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the lowest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so all texts with no
    words form one group. Rows with a null id are matched as usual; a group with only null ids has a null
    `component_id`.
    """
    rows, components = _group_fingerprints(docs, F.lit(0), shingle_words, max_distance)
    return salted_left_join(rows, components, ["fingerprint"], "row").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the lowest id (nulls last) in each near-duplicate group, with all its columns.

    Ties on id are broken by a hash of the whole row, and identical rows are deduplicated.
    """
    _, components = _group_fingerprints(
        docs, _row_key(docs), shingle_words, max_distance
    )
    keys_to_keep = materialize(
        components.groupBy("root").agg(F.min("first_key").alias("key")).select("key"),
        "leaders",
    )
    rows = docs.select(
        _row_key(docs).alias("key"),
        F.struct(*map(quoted_col, docs.columns)).alias("row"),
    )
    # Each task emits one row per key, and the join reuses the window's sort order.
    deduplicated = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduplicated.join(keys_to_keep.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int = 256
) -> DataFrame:
    """Return edges (`left`, `right`) between the distinct `fingerprint` values.

    The edges yield the same connected components as the full set of near-duplicate pairs.

    A fingerprint is *hot* if more than `skew_threshold` others share one of its segments. Hot fingerprints
    are never compared pairwise, which keeps the join linear. They are connected through shared midpoints
    instead, and salted for the join with the remaining, *sparse* fingerprints. A bucket holds at most
    64 * (`skew_threshold` + 1) sparse fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    segments = [
        segment.tolist()
        for segment in np.array_split(np.arange(BITS), max_distance // 2 + 1)
    ]
    fingerprint_col = F.col("fingerprint")
    segment_values = fingerprints.select(
        fingerprint_col,
        F.posexplode(
            F.array(
                *[fingerprint_col.bitwiseAND(_to_bitmask(bits)) for bits in segments]
            )
        ),
    )
    segment_counts = with_group_totals(
        segment_values, ["pos", "col"], "fingerprint", holders=(F.sum, F.lit(1))
    )
    hot_fingerprints = materialize(
        segment_counts.filter(F.col("holders") > skew_threshold + 1)
        .select(fingerprint_col)
        .distinct(),
        "crowded",
    )

    # Filter out nulls so both sides of the self-join have the same plan and reuse the same shuffle.
    sparse = fingerprints.filter(fingerprint_col.isNotNull()).join(
        hot_fingerprints.hint("merge"), "fingerprint", "left_anti"
    )
    # Set the partition count explicitly, or AQE would size tasks by these rows rather than their exploded signatures.
    bucket = _bucket_key(segments)
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    sparse = (
        _explode_blocks(sparse, segments)
        .repartition(num_partitions, bucket)
        .withColumn("bucket", bucket)
    )
    sparse_edges = _find_edges_within_buckets(sparse, segments, max_distance)
    if hot_fingerprints.isEmpty():
        return sparse_edges

    hot_blocks = _explode_blocks(hot_fingerprints, segments)
    sparse_in_hot_buckets = sparse.join(
        hot_blocks.select(bucket.alias("bucket")).distinct().hint("merge"), "bucket"
    )
    sparse_signatures = _explode_signatures(sparse_in_hot_buckets, segments).select(
        fingerprint_col.alias("other"), "variant", "bits"
    )
    candidates = salted_left_join(
        _explode_signatures(hot_blocks, segments),
        sparse_signatures,
        ["variant", "bits"],
        "fingerprint",
    )
    verified = candidates.filter(_should_emit_pair(segments, max_distance))
    edges = sparse_edges.unionByName(
        verified.select(fingerprint_col.alias("left"), F.col("other").alias("right"))
    )
    return edges.unionByName(_find_edges_via_midpoints(hot_fingerprints, max_distance))


def _group_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct fingerprints with their component and lowest `key`."""
    row_id = F.monotonically_increasing_id().alias("row")
    rows = docs.select(
        "doc_id",
        key.alias("key"),
        fingerprint(shingle_words).alias("fingerprint"),
        row_id,
    )
    rows = materialize(rows, "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.min("key").alias("first_key")
    )
    distinct = materialize(distinct, "distinct")
    return rows, with_component_id(
        distinct, "fingerprint", find_near_duplicate_edges(distinct, max_distance)
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a sort key that orders rows by id (nulls last) and breaks ties with a row hash."""
    metadata_json = F.to_json(
        F.struct(*[quoted_col(name) for name in docs.columns if name != "text"])
    )
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text", metadata_json).alias("digest"),
    )


def _split_into_blocks(segments: list[list[int]]) -> list[list[int]]:
    return [
        bits[start : start + _BLOCK_BITS]
        for bits in segments
        for start in range(0, len(bits), _BLOCK_BITS)
    ]


def _explode_blocks(fingerprints: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Explode each `fingerprint` into one row per `block` index."""
    return fingerprints.select(
        "fingerprint",
        F.explode(F.lit(list(range(len(_split_into_blocks(segments)))))).alias("block"),
    )


def _bucket_key(segments: list[list[int]]) -> Column:
    """Mask `fingerprint` to the segment containing `block`, excluding the block's own bits."""
    bucket_masks = _bitmask_array(
        set(bits) - set(block)
        for bits in segments
        for block in _split_into_blocks([bits])
    )
    return F.col("fingerprint").bitwiseAND(bucket_masks[F.col("block")])


def _explode_signatures(blocks: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Explode each block into one row per `wildcard` bit.

    `variant` is the mask for the rest of the segment, and `bits` is the masked fingerprint.
    """
    variant_masks = _bitmask_array(
        [bit for bit in bits if bit != wildcard]
        for bits in segments
        for wildcard in bits
    )
    return (
        blocks.withColumn(
            "wildcard",
            F.explode(
                nested_literal(_split_into_blocks(segments), "array<array<int>>")[
                    F.col("block")
                ]
            ),
        )
        .withColumn("variant", variant_masks[F.col("wildcard")])
        .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("variant")))
    )


def _find_edges_within_buckets(
    blocks: DataFrame, segments: list[list[int]], max_distance: int
) -> DataFrame:
    """Find near-duplicate edges without another shuffle. `blocks` must be partitioned by `bucket`.

    Segments that differ in one bit have a 0 and a 1 at that position, so each side of the join needs only
    half of the signatures. A segment's first variant goes to both sides so that equal segments also match.
    """
    signatures = _explode_signatures(blocks, segments)
    pair_cols = ("fingerprint", "other")
    is_set = F.bit_get("fingerprint", "wildcard") == 1
    is_first = _is_first_variant(segments)
    right_signatures = signatures.filter(is_set | is_first).withColumnRenamed(
        "fingerprint", "other"
    )
    # Force a sort-merge join: Spark estimates one signature per fingerprint rather than 64,
    # and would otherwise broadcast them through the driver.
    edges = (
        signatures.filter(~is_set | is_first)
        .join(right_signatures.hint("merge"), ["bits", "variant", "bucket"])
        .filter(
            _should_emit_pair(segments, max_distance)
            & (~is_first | (F.col("fingerprint") < F.col("other")))
        )
        .select(
            F.least(*pair_cols).alias("left"), F.greatest(*pair_cols).alias("right")
        )
    )
    # By default Spark reshuffles on all join keys. Salted joins rely on that, so disable it for this query only.
    with override_settings(
        blocks.sparkSession, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        return materialize(edges, "pairs")


def _is_first_variant(segments: list[list[int]]) -> Column:
    return F.col("variant").isin([_to_bitmask(bits[1:]) for bits in segments])


def _should_emit_pair(segments: list[list[int]], max_distance: int) -> Column:
    """Check whether a candidate pair is within `max_distance` and should be emitted for this variant.

    Equal segments match on every variant, so only the first variant emits them.
    """
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    variant = F.col("variant")
    should_emit = _is_first_variant(segments)
    for segment_mask in map(_to_bitmask, segments):
        should_emit |= (variant.bitwiseAND(segment_mask) != 0) & (
            differing_bits.bitwiseAND(segment_mask) != 0
        )
    return (F.bit_count(differing_bits) <= max_distance) & should_emit


def _find_edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect each fingerprint to the lowest fingerprint near each of its midpoints.

    A midpoint is a value within half of `max_distance` of the fingerprint. The number of fingerprints per
    midpoint has a bound that depends only on the distance: at most 65 for a distance of 2.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = _bitmask_array(
        bits
        for count in range(outer_radius + 1)
        for bits in combinations(range(BITS), count)
    )
    exploded = fingerprints.select("fingerprint", F.explode(flip_masks).alias("flips"))
    midpoint_window = Window.partitionBy(
        F.col("fingerprint").bitwiseXOR(F.col("flips"))
    )
    min_fingerprint = F.min(
        F.when(F.bit_count("flips") <= inner_radius, F.col("fingerprint"))
    ).over(midpoint_window)
    return exploded.select(
        F.col("fingerprint").alias("left"), min_fingerprint.alias("right")
    ).filter("`left` != `right`")


def _bitmask_array(bit_sets: Iterable[Iterable[int]]) -> Column:
    return nested_literal(list(map(_to_bitmask, bit_sets)), "array<bigint>")


def _to_bitmask(bits: Iterable[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        votes = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
        majority_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(majority_bits).view("<i8"))
