"""Word frequency reports over the volumes of each `corpus`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.grouping import top_k, top_k_per_group
from sluiceway.operators.profiling import estimate_distinct


def word_totals(counts: DataFrame) -> DataFrame:
    """Sum the counts per corpus and word as `total_count`."""
    return counts.groupBy("corpus", "word").agg(
        F.sum("word_count").alias("total_count")
    )


def top_overall(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` (corpus, word) pairs by total count, in descending order."""
    return top_k(word_totals(counts), "total_count", ["corpus", "word"], k)


def top_by_corpus(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most frequent words per corpus, ranked from 1."""
    totals = word_totals(
        counts.filter(F.col("word").isNotNull() & F.col("word_count").isNotNull())
    )
    ranked_df = top_k_per_group(totals, ["corpus"], "total_count", ["word"], k)
    return ranked_df.select("corpus", "rank_no", "word", "total_count")


def vocabulary_sizes(counts: DataFrame) -> DataFrame:
    """Return the approximate `distinct_words` count per corpus and across all corpora."""
    return estimate_distinct(counts, "corpus", "word").withColumnRenamed(
        "distinct_count", "distinct_words"
    )
