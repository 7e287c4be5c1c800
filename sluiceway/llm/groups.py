"""Connected components and joins for skewed data, where one distinct item may account for much of the table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.workers import ship_package
from sluiceway.operators.components import contract_to_stars
from sluiceway.operators.grouping import SALT_COLUMN, with_group_totals, with_salt
from sluiceway.sources.storage import materialize


def with_component_id(
    nodes_df: DataFrame, node_col: str, links_df: DataFrame
) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component.

    `node_col` is the unique key of `nodes_df`, referenced by `left` and `right` in `links_df`. The
    component's minimum key is added as `root`.
    """
    ship_package(nodes_df.sparkSession)
    edges_df = links_df.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    edges_df = edges_df.filter(F.col("parent") < F.col("node")).distinct()
    stars_df = contract_to_stars(
        materialize(
            edges_df.mapInArrow(_contract_edges_per_batch, edges_df.schema), "links"
        )
    )
    parents_df = stars_df.withColumnRenamed("node", node_col).hint("merge")
    with_roots_df = nodes_df.join(parents_df, node_col, "left").withColumn(
        "root", F.coalesce("parent", node_col)
    )
    return with_group_totals(
        with_roots_df, ["root"], node_col, component_id=(F.min, F.col("first_id"))
    ).drop("parent")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which has few rows per join key, salting `df` to spread each key across all tasks.

    Neither side is broadcast, because Spark greatly underestimates the size of exploded rows.
    """
    salted_df = with_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(*keys, SALT_COLUMN)
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*keys, SALT_COLUMN], "left"
    ).drop(SALT_COLUMN)


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the (`left`, `right`) edges and return the minimum index in each node's component."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_edges_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract components within each batch of edges, so only paths that span batches need further shuffles."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        parents = nodes[
            merge_components(np.arange(len(nodes)), *np.split(endpoints, 2))
        ]
        yield pa.record_batch([nodes, parents], schema=batch.schema).filter(
            parents < nodes
        )
