"""Connected components of rows that are transitively linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). They shorten long paths geometrically and never increase the edge count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sluiceway.operators.grouping import (
    SALT_COLUMN,
    top_k,
    with_group_totals,
    with_salt,
)
from sluiceway.session import shuffle_partitions
from sluiceway.sources.storage import materialize


def find_connected_components(
    df: DataFrame, node_col: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Return each distinct node with its component's minimum node as `root` and node count as `size`.

    Two rows are linked if they match on any one of `match_keys`; nulls never match. Rows with the same
    node must be identical. The minimum node with a given value is that value's *anchor*. Only anchors
    enter the graph, so a value shared by a million rows costs no more there than one shared by two.
    """
    members = _members(df, node_col, match_keys)
    anchor_edges = members.select(
        F.explode("anchors").alias("node"), F.col("anchor").alias("parent")
    )
    stars = contract_to_stars(
        anchor_edges.filter(F.col("parent") < F.col("node")).distinct()
    )

    # Compute roots and sizes per (anchor, salt) bucket to avoid skew in both joins.
    bucket_counts = (
        members.groupBy("anchor", SALT_COLUMN)
        .count()
        .join(stars.withColumnRenamed("node", "anchor"), "anchor", "left")
        .select(
            "anchor",
            F.col(SALT_COLUMN).alias("share"),
            "count",
            F.coalesce("parent", "anchor").alias("root"),
        )
    )
    component_sizes = with_group_totals(
        bucket_counts, ["root"], "anchor", size=(F.sum, F.col("count"))
    )
    assignments = members.join(
        component_sizes.withColumnRenamed("share", SALT_COLUMN),
        ["anchor", SALT_COLUMN],
        "left",
    )
    all_nodes = (
        df.select(F.col(node_col).alias("node"))
        .distinct()
        .join(assignments, "node", "left")
    )
    return all_nodes.select(
        F.col("node").alias(node_col),
        F.coalesce("root", "node").alias("root"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from `node` to a smaller `parent` until each points to its component's minimum node."""
    while True:
        observation = Observation()
        contracted = _small_star(_large_star(edges)).observe(
            observation, F.count_if("moved").alias("moved")
        )
        edges = materialize(contracted.drop("moved"), "edges")
        if not observation.get["moved"]:
            return edges


def _members(df: DataFrame, node_col: str, match_keys: Sequence[Column]) -> DataFrame:
    """Return each node that shares a value with another, with those values' `anchors` and their minimum as `anchor`."""
    values = df.select(
        F.col(node_col).alias("node"),
        F.posexplode(F.array(*match_keys)).alias("link", "value"),
    )
    values = values.dropna(subset="value")
    join_keys = ["link", "value"]
    value_stats = values.groupBy(*join_keys).agg(
        F.min("node").alias("anchor"),
        F.max("node").alias("last"),
        F.count("*").alias("rows"),
    )
    shared_values = materialize(value_stats.filter(F.col("rows") > 1), "values")
    # Broadcast the top N values (N = shuffle partitions), so no remaining value exceeds an average partition.
    hot_values = F.broadcast(
        top_k(shared_values, "rows", join_keys, shuffle_partitions(df.sparkSession))
    )
    joined = values.join(hot_values, join_keys).unionByName(
        values.join(hot_values, join_keys, "anti").join(shared_values, join_keys)
    )
    anchors_per_key = [
        F.min(F.when(F.col("link") == index, F.col("anchor")))
        for index in range(len(match_keys))
    ]
    members = (
        joined.filter(F.col("anchor") < F.col("last"))
        .groupBy("node")
        .agg(
            F.array(*anchors_per_key).alias("anchors"), F.min("anchor").alias("anchor")
        )
    )
    return materialize(with_salt(members, "node"), "members")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent, if it has one."""
    both_directions = F.array(
        F.struct(F.col("parent").alias("centre"), F.col("node").alias("neighbour")),
        F.struct(F.col("node").alias("centre"), F.col("parent").alias("neighbour")),
    )
    adjacency = edges.select(F.inline(both_directions))
    return (
        with_group_totals(
            adjacency, ["centre"], "neighbour", lowest=(F.min, F.col("neighbour"))
        )
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("lowest", "centre").alias("parent"),
            (F.col("lowest") < F.col("centre")).alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    is_extra_parent = F.col("parent") > F.col("lowest")
    return (
        with_group_totals(edges, ["node"], "parent", lowest=(F.min, F.col("parent")))
        .select(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("parent"),
            (F.col("moved") | is_extra_parent).alias("moved"),
        )
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )
