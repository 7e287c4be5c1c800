"""Subword tokenization as a relational query.

Every short substring of a word is joined to the piece vocabulary. The matches form the edges of the
word's lattice, and a Viterbi pass finds the minimum-cost path to each position in the word.

This is sufficient for unigram models. BPE ranks merges rather than paths, so the minimum-cost path
through the full lattice often differs from the BPE encoding. For BPE models, a preliminary pass prunes
the edges that a higher-priority merge overlaps or contains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.llm.arrays import nested_literal, let
from sluiceway.llm.piece_model import ID_BITS, PieceModel
from sluiceway.operators.columns import with_column_no_pushdown
from sluiceway.session import override_settings
from sluiceway.sources.storage import materialize

# At roughly 30 edges per word, a task can aggregate this many words in memory without sorting or spilling.
WORDS_PER_TASK = 2**14

# Spark groups, sorts and folds integers much faster than structs, so edges are bit-packed. Values are (shift, bits).
_EDGE_BIT_FIELDS = {
    "cost": (ID_BITS + 12, 31),
    "start": (ID_BITS + 6, 6),
    "stop": (ID_BITS, 6),
    "id": (0, ID_BITS),
}


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add token `ids` to a materialized table of distinct words from `PieceModel.words`, and materialize the result.

    Out-of-vocabulary characters use byte fallback if the model supports it, and the unknown token otherwise.
    """
    num_partitions = max(1, math.ceil(words_df.count() / WORDS_PER_TASK))
    hash_agg_settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * WORDS_PER_TASK
        )
    }
    edges = _apply_bpe_merges(F.col("edges")) if model.is_bpe else F.col("edges")
    ids = let(
        edges, lambda valid_edges: _find_viterbi_path(F.col("word"), valid_edges, model)
    )
    with override_settings(words_df.sparkSession, hash_agg_settings):
        lattices_df = _build_lattices(
            words_df.repartition(num_partitions, "word"), model
        )
        return materialize(
            lattices_df.select(*map(quoted_col, words_df.columns), ids.alias("ids")),
            "lexicon",
        )


def _build_lattices(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add each word's lattice `edges`, sorted by ascending cost and then by position."""
    word = F.col("word")
    start = F.col("start")
    stop = F.col("stop")
    substrings_df = (
        words_df.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(stop - model.longest_piece, F.lit(0)), stop - 1)
            ),
        )
        .withColumn("substring", word.substr(start + 1, stop - start))
    )
    # Safe to broadcast: the table has at most one row per vocabulary entry.
    pieces_df = F.broadcast(words_df.sparkSession.createDataFrame(model.table()))
    packed_edge = sum(
        F.shiftleft(F.col(name).cast("bigint"), shift)
        for name, (shift, _) in _EDGE_BIT_FIELDS.items()
    )
    # Integer join keys are faster to probe than strings. `between` checks string equality without becoming a join key.
    piece = F.col("piece")
    substring = F.col("substring")
    join_condition = (F.xxhash64(piece) == F.xxhash64(substring)) & piece.between(
        substring, substring
    )
    matches_df = substrings_df.join(pieces_df, join_condition, "left").filter(
        F.isnotnull("id") | (stop - start == 1)
    )
    edges_df = with_column_no_pushdown(
        matches_df.fillna({"id": model.unknown_id, "cost": model.unknown_cost}),
        "edge",
        packed_edge,
    )
    return edges_df.groupBy(*map(quoted_col, words_df.columns)).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )


def _apply_bpe_merges(edges: Column) -> Column:
    """Return the edges that remain as tokens after BPE merging. The accumulator is a bitmask of token boundaries."""

    def is_aligned(edge: Column, boundaries: Column) -> Column:
        return (F.getbit(boundaries, _unpack_edge_field(edge, "start")) == 1) & (
            F.getbit(boundaries, _unpack_edge_field(edge, "stop")) == 1
        )

    def interior_mask(edge: Column) -> Column:
        return _power_of_two(_unpack_edge_field(edge, "stop")) - _power_of_two(
            _unpack_edge_field(edge, "start") + 1
        )

    def merge(boundaries: Column, edge: Column) -> Column:
        return F.when(
            is_aligned(edge, boundaries),
            boundaries.bitwiseAND(F.bitwise_not(interior_mask(edge))),
        ).otherwise(boundaries)

    def select_final_edges(boundaries: Column) -> Column:
        return F.filter(
            edges,
            lambda edge: is_aligned(edge, boundaries)
            & (boundaries.bitwiseAND(interior_mask(edge)) == 0),
        )

    return F.aggregate(edges, F.lit(-1).cast("bigint"), merge, select_final_edges)


def _find_viterbi_path(word: Column, edges: Column, model: PieceModel) -> Column:
    """Return the token ids on the minimum-cost path by folding over edge end positions. Ties go to the longer edge.

    Avoids `concat` and `array_position`, which are slow in the interpreted mode that Spark uses for lambdas.
    """

    def extend_path(prefix: Column, edge: Column) -> Column:
        piece_id = _unpack_edge_field(edge, "id")
        stop = _unpack_edge_field(edge, "stop")
        new_ids = F.when(piece_id != model.unknown_id, F.array(piece_id)).otherwise(
            _encode_byte_fallback(word, stop, model)
        )
        ids = F.flatten(F.array(prefix["ids"], new_ids))
        return _path(
            prefix["cost"] + _unpack_edge_field(edge, "cost"), prefix["stop"], stop, ids
        )

    def append_best_path(paths: Column, stop: Column) -> Column:
        def build_candidate(edge: Column) -> Column:
            prefixes = F.filter(
                paths, lambda path: path["stop"] == _unpack_edge_field(edge, "start")
            )
            return F.transform(prefixes, lambda path: extend_path(path, edge))[0]

        incoming_edges = F.filter(
            edges, lambda edge: _unpack_edge_field(edge, "stop") == stop
        )
        return F.array_append(
            paths, F.array_min(F.transform(incoming_edges, build_candidate))
        )

    stops = F.array_distinct(
        F.sort_array(F.transform(edges, lambda edge: _unpack_edge_field(edge, "stop")))
    )
    empty_path = _path(
        F.lit(0).cast("bigint"), F.lit(0), F.lit(0), F.array().cast("array<int>")
    )
    return F.aggregate(
        stops,
        F.array(empty_path),
        append_best_path,
        lambda paths: F.element_at(paths, -1)["ids"],
    )


def _path(cost: Column, last_start: Column, stop: Column, ids: Column) -> Column:
    return F.struct(
        cost.alias("cost"),
        last_start.alias("last_start"),
        stop.alias("stop"),
        ids.alias("ids"),
    )


def _encode_byte_fallback(word: Column, position: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return F.array(F.lit(model.unknown_id))
    hex_bytes = F.regexp_extract_all(
        F.hex(word.substr(position, F.lit(1))), F.lit(".."), 0
    )
    return F.transform(
        hex_bytes,
        lambda hex_byte: nested_literal(model.byte_ids, "array<int>")[
            F.conv(hex_byte, 16, 10).cast("int")
        ],
    )


def _unpack_edge_field(edge: Column, name: str) -> Column:
    shift, bits = _EDGE_BIT_FIELDS[name]
    return F.shiftright(edge, shift).bitwiseAND(2**bits - 1).cast("int")


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)
