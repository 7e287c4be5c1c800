"""Soft domain classification with naive Bayes over hashed words, using only column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.arrays import nested_literal, let
from sluiceway.llm.workers import sanitized_text

MAX_DOMAINS = 256
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes parameters: a log prior per domain, and a log likelihood per domain and hash bucket."""

    domains: list[str]
    buckets: int
    priors: list[float]
    likelihoods: list[list[float]]


def fit_domain_classifier(
    labelled_df: DataFrame, num_buckets: int = 4096
) -> DomainClassifier:
    """Train a classifier that predicts the domain `label` from `text`, ignoring rows with a null label.

    To bound the model size, raises `ValueError` if there are more than `MAX_DOMAINS` domains.
    """
    train_df = labelled_df.select(F.col("label").cast("string"), "text").dropna(
        subset="label"
    )
    doc_counts = dict(
        train_df.groupBy("label").count().orderBy("label").take(MAX_DOMAINS + 1)
    )
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    word_counts = {domain: [_SMOOTHING] * num_buckets for domain in doc_counts}
    hashed_df = train_df.select(
        "label", F.explode(_hash_words_to_buckets(num_buckets)).alias("bucket")
    )
    for domain, bucket, count in hashed_df.groupBy("label", "bucket").count().collect():
        word_counts[domain][bucket] += count
    likelihoods = [
        _to_log_probabilities(bucket_counts) for bucket_counts in word_counts.values()
    ]
    return DomainClassifier(
        list(doc_counts),
        num_buckets,
        _to_log_probabilities(list(doc_counts.values())),
        likelihoods,
    )


def with_posteriors(docs_df: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add `n_tokens` (whitespace-delimited word count) and `posteriors` (a map of domain probabilities summing to 1).

    Words are not independent, so the log likelihood of n words is divided by sqrt(n). This keeps
    mixed and short texts spread across several domains. Empty or null text gets the priors, and a
    classifier with no domains produces empty maps.
    """
    parameters = [
        {"prior": prior, "words": likelihoods}
        for prior, likelihoods in zip(classifier.priors, classifier.likelihoods)
    ]
    models = nested_literal(
        parameters, "array<struct<prior: double, words: array<double>>>"
    )

    def compute_logit(model: Column, buckets: Column) -> Column:
        log_likelihood = let(
            model["words"],
            lambda table: F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + table[bucket]
            ),
        )
        return model["prior"] + log_likelihood / F.sqrt(
            F.greatest(F.size(buckets), F.lit(1))
        )

    def classify(buckets: Column) -> Column:
        probabilities = let(
            F.transform(models, lambda model: compute_logit(model, buckets)), _softmax
        )
        posteriors = F.map_from_arrays(
            nested_literal(classifier.domains, "array<string>"), probabilities
        )
        return F.struct(
            F.size(buckets).cast("bigint").alias("n_tokens"),
            posteriors.alias("posteriors"),
        )

    scored_df = docs_df.withColumn(
        "posteriors", let(_hash_words_to_buckets(classifier.buckets), classify)
    )
    return scored_df.withColumns(
        {name: F.col("posteriors")[name] for name in ("n_tokens", "posteriors")}
    )


def _hash_words_to_buckets(num_buckets: int) -> Column:
    return F.transform(
        F.regexp_extract_all(sanitized_text(), F.lit(r"\S+"), 0),
        lambda word: F.pmod(F.hash(word), num_buckets),
    )


def _softmax(logits: Column) -> Column:
    def to_probability(logit: Column) -> Column:
        return 1 / F.aggregate(
            logits, F.lit(0.0), lambda acc, other: acc + F.exp(other - logit)
        )

    return F.transform(logits, to_probability)


def _to_log_probabilities(counts: list[float]) -> list[float]:
    total = sum(counts)
    return [round(math.log(count / total), 3) for count in counts]
