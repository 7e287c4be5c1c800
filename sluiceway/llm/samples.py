"""Bounded, deterministic samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.workers import sanitized_text
from sluiceway.sources.storage import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and the full `text` of at most `max_rows` documents, sampled by a hash of the id.

    `labels` has `doc_id` and `label`. Null ids, null labels and ids with conflicting labels are
    dropped. Documents are deduplicated by id, keeping the lexicographically greatest text.
    """
    valid_labels_df = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", F.col("lowest").alias("label"))
    )
    # Pre-filter by hash bucket so the single task that merges the top N stays small, however many labels there are.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels_df.count(), 1)))
    sampled_labels_df = (
        valid_labels_df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
    sampled_docs_df = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return materialize(
        sampled_docs_df.groupBy("doc_id", "label").agg(F.max("text").alias("text")),
        "sample",
    )
