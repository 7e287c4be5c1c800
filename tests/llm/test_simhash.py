"""Test SimHash fingerprints and groups against an all-pairs reference implementation."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from sluiceway.llm import queries, simhash
from sluiceway.llm.groups import with_component_id
from sluiceway.session import override_settings
from sluiceway.sources.storage import materialize
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_input_rows,
    count_executed_queries,
    to_tuples,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text, *_ in rows}
    component_ids = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if is_within_hamming_distance(fingerprints[a], fingerprints[b], 2)
        ],
    )
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, *_ in rows
    ]


def is_within_hamming_distance(left: int, right: int, distance: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= distance


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_groups_match_reference_for_edge_case_long_and_edited_texts(spark):
    rng = random.Random(1)
    original = generate_prose(rng, 1500)
    edited_texts = [original.replace(". ", f" edit{i}. ", 1) for i in range(12)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edited_texts,
                original,
                original.upper(),
                "word " * 70_000,
            ]
        )
    )
    rows += rows[-4:-1]
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in reference_duplicate_groups(rows)
    ]
    assert len({(value, group) for _, value, group in expected}) > len(
        {group for *_, group in expected}
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "fingerprint", "component_id", "key"
    )
    assert_same_rows(simhash.group_near_duplicates(docs), expected)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 256), (1, 2), (2, 256), (2, 3), (2, 0), (3, 2)]
)
def test_edges_produce_same_components_as_all_pairs(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 1 << 31, 1 << 32}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(to_signed_int64(value))
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = to_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, distance, crowd)
    )
    assert all(is_within_hamming_distance(*edge, distance) for edge in edges)
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_finds_near_duplicate_pairs_regardless_of_flipped_bit_positions(
    spark, distance
):
    rng = random.Random(distance)
    bit_flips = [
        *combinations(range(64), 1),
        *combinations(range(64), 2),
        *(rng.sample(range(64), 4) for _ in range(500)),
    ]
    base_fingerprints = [rng.getrandbits(64) for _ in bit_flips]
    pairs = [
        (to_signed_int64(base), to_signed_int64(base ^ sum(1 << bit for bit in bits)))
        for base, bits in zip(base_fingerprints, bit_flips)
    ]
    fingerprints_df = make_df(
        spark, [(value,) for pair in pairs for value in pair], "fingerprint bigint"
    )
    expected = {
        (min(pair), max(pair))
        for pair in pairs
        if is_within_hamming_distance(*pair, distance)
    }
    assert (
        set(to_tuples(simhash.find_near_duplicate_edges(fingerprints_df, distance)))
        == expected
    )


def test_null_fingerprints_produce_no_edges(spark):
    assert to_tuples(
        simhash.find_near_duplicate_edges(
            make_df(spark, [(None,), (0,), (6,)], "fingerprint bigint"), 2
        )
    ) == [(0, 6)]


def test_grouping_preserves_rows_with_null_or_duplicate_ids_and_texts(spark):
    rows = [
        (None, "a b c"),
        (4, "a b c"),
        (4, "a b c"),
        (4, "d e f"),
        (None, "g h i"),
        (7, None),
        (6, ""),
    ]
    groups_df = simhash.group_near_duplicates(make_df(spark, rows, DOCS_SCHEMA)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(None, 4), (4, 4), (4, 4), (4, 4), (None, None), (7, 6), (6, 6)]
    )
    assert simhash.group_near_duplicates(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (3, "other words here"),
        (None, "a b c"),
        (None, "no id at all"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (9, None), (8, "")], DOCS_SCHEMA), "key", "row", "copy"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], rows[5], (8, "")]
    )


def test_signatures_are_not_broadcast_for_small_fingerprint_table(spark, capsys):
    fingerprints_df = materialize(
        spark.range(500).select(F.xxhash64("id").alias("fingerprint")), "fingerprints"
    )
    simhash.find_near_duplicate_edges(fingerprints_df, 2).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_signatures_are_joined_without_being_shuffled(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.collect()
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(simhash, "materialize", explain_and_materialize)
    fingerprints_df = materialize(
        spark.range(500).select(F.xxhash64("id").alias("fingerprint")), "fingerprints"
    )
    simhash.find_near_duplicate_edges(
        fingerprints_df.union(fingerprints_df.selectExpr("fingerprint ^ 4")), 2
    ).explain()
    plans = capsys.readouterr().out
    assert re.search("SortMergeJoin.*variant", plans) and not re.search(
        "Exchange.*variant|Broadcast", plans
    )
    assert re.search("ReusedExchange.*block", plans)


def test_signatures_in_skewed_buckets_stay_salted(spark, capsys):
    skewed_df = materialize(
        spark.range(300).withColumnRenamed("id", "fingerprint"), "fingerprints"
    )
    simhash.find_near_duplicate_edges(skewed_df, 2).explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"Sort.*_share.*\n.*Exchange.*_share", plan)
        and "Broadcast" not in plan
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_component_ids_are_joined_without_broadcast(spark, capsys):
    groups_df = simhash.group_near_duplicates(
        make_df(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")], DOCS_SCHEMA)
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }
    groups_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_deduplication_does_not_broadcast_retained_keys(spark, capsys):
    simhash.drop_near_duplicates(
        make_df(spark, [(1, "a b c"), (2, "d e f")], DOCS_SCHEMA)
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_single_batch_chain_has_same_query_count_as_single_edge(spark):
    def count_queries_for_chain(length: int) -> int:
        vertices_df = spark.range(length + 1).withColumn("first_id", F.col("id") + 7)
        initial_query_count = count_executed_queries(spark)
        edges_df = spark.range(length).select(
            F.col("id").alias("left"), (F.col("id") + 1).alias("right")
        )
        assert_same_rows(
            with_component_id(vertices_df, "id", edges_df).select(
                "root", "component_id"
            ),
            [(0, 7)] * (length + 1),
        )
        return count_executed_queries(spark) - initial_query_count

    assert count_queries_for_chain(40) == count_queries_for_chain(1)


def test_chains_that_span_batches_are_connected(spark):
    pairs = [(left, left + 2) for left in range(10)]
    vertices_df = spark.range(13).withColumn("first_id", F.col("id"))
    edges_df = make_df(spark, pairs, "left bigint, right bigint")
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        components_df = with_component_id(vertices_df, "id", edges_df)
    assert dict(
        to_tuples(components_df.select("id", "component_id"))
    ) == find_connected_components(range(13), pairs)


def test_rejects_max_distance_above_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_edges(
            spark.range(1).select(F.col("id").alias("fingerprint")), 9
        )


def test_simhash_groups_on_standard_documents(spark, standard_dir):
    expected = reference_duplicate_groups(read_input_rows(standard_dir, "documents"))
    assert_same_rows(
        queries.simhash_groups(spark, standard_dir),
        [
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ],
    )
