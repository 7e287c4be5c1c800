"""Tests that a layered table writes incrementally, compacts its layers and deletes only its own obsolete layers."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluiceway.operators.grouping import latest_per_key
from sluiceway.streaming.layers import LayeredTable
from tests.helpers import (
    assert_same_rows,
    with_failing_task,
    list_part_files,
    count_executed_queries,
    to_tuples,
)


def make_latest_per_key_table(spark, table_dir) -> LayeredTable:
    return LayeredTable(
        spark, str(table_dir), lambda df: latest_per_key(df, ["id"], ["version"])
    )


def make_versioned_df(spark, keys: int, version: int):
    return spark.range(keys).withColumn("version", F.lit(version))


def test_small_batch_writes_incrementally_and_failed_batch_leaves_table_unchanged(
    spark, tmp_path
):
    table = make_latest_per_key_table(spark, tmp_path)
    table.add(make_versioned_df(spark, 50_000, 1))
    files_before = list_part_files(tmp_path)
    assert table.add(make_versioned_df(spark, 40, 2)) == 40
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_part_files(tmp_path) ^ files_before
        )
        == 40
    )
    with pytest.raises(Exception, match="planted fault"):
        table.add(with_failing_task(make_versioned_df(spark, 100, 3)))
    assert_same_rows(table.read().groupBy("version").count(), [(1, 49_960), (2, 40)])


def test_replayed_batches_are_deduplicated_per_stream(spark, tmp_path):
    table = LayeredTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch in [("one", 0), ("one", 1), ("one", 1), ("other", 0)]:
        table.add(spark.range(5), batch)
    assert to_tuples(table.read()) == [(30,)]


def test_compaction_deletes_only_layers_from_current_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluiceway.streaming.layers._RETAINED_VERSIONS", 1)
    make_latest_per_key_table(spark, tmp_path).add(make_versioned_df(spark, 3, 0))
    (existing_layer,) = tmp_path.glob("layer-*")
    table = make_latest_per_key_table(spark, tmp_path)
    for version in range(1, 11):
        table.add(make_versioned_df(spark, 3, version))
    assert_same_rows(table.read(), [(key, 10) for key in range(3)])
    assert existing_layer.exists() and len(list(tmp_path.glob("layer-*"))) == 3


def test_read_distinguishes_missing_table_from_empty_table(spark, tmp_path):
    table = make_latest_per_key_table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(make_versioned_df(spark, 0, 1))
    assert (table.read().columns, table.read().count()) == (["id", "version"], 0)


def test_count_skips_query_for_single_layer_and_merges_multiple_layers(spark, tmp_path):
    table = make_latest_per_key_table(spark, tmp_path)
    assert table.count() == 0
    table.add(make_versioned_df(spark, 5, 1).union(make_versioned_df(spark, 2, 2)))
    queries_before = count_executed_queries(spark)
    assert (table.count(), count_executed_queries(spark)) == (5, queries_before)
    table.add(make_versioned_df(spark, 7, 3))
    assert table.count() == 7
