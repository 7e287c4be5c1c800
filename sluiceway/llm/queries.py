"""Predefined queries that run each corpus operator over the standard tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import (
    domains,
    embedding_dedup,
    mixing,
    pieces,
    pii,
    pivot_search,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from sluiceway.llm.pii_examples import generate_synthetic_examples
from sluiceway.llm.pii_rules import CERTAIN_PATTERNS
from sluiceway.llm.tables import (
    PIECE_MODEL_FILE,
    is_held_out,
    sample_language_examples,
    read_documents,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from sluiceway.llm.workers import sanitized_text
from sluiceway.session import apply_tuning_defaults
from sluiceway.sources.storage import materialize, create_scratch_folder

CONTEXT_TOKENS = 1024


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans marked `certain`, and all `spans` as text.

    Spans are formatted as `kind:start:end`. Those detected only by the boosted trees get a `likely_` prefix.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = F.when(span["certain"], span["kind"]).otherwise(
                F.concat(F.lit("likely_"), span["kind"])
            )
            return F.concat_ws(":", kind, span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii_spans", lambda span: span["certain"])
    with apply_tuning_defaults(spark):
        detector = pii.fit_detector(generate_synthetic_examples(spark))
    return pii.with_pii_spans(read_documents(spark, data_dir), detector).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in CERTAIN_PATTERNS],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    with apply_tuning_defaults(spark):
        groups_df = simhash.group_near_duplicates(
            read_documents(spark, data_dir), shingle_words=3, max_distance=2
        )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids, read them back, and return each one's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    with apply_tuning_defaults(spark):
        token_files.write_token_files(
            read_table(spark, data_dir, "documents"), path, tokenizer_path, end_id=1
        )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece `ids`, its token count, and whether decoding reproduces its text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.xxhash64(sanitized_text()).alias("text_hash")
    )
    with apply_tuning_defaults(spark):
        encoded_df = pieces.encode(docs, model_path)
    is_lossless = F.xxhash64(pieces.decode_ids(F.col("ids"), model_path)) == F.col(
        "text_hash"
    )
    num_tokens = F.size("ids").cast("bigint")
    return encoded_df.select(
        "doc_id", "ids", num_tokens.alias("n_tokens"), is_lossless.alias("round_trip")
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors and sampling rate, for a mixture as large as the corpus.

    Languages and sources are weighted by the square roots of their sizes, and rates are capped at 4.
    """
    docs = read_documents(spark, data_dir)
    with apply_tuning_defaults(spark):
        scored_df = domains.with_posteriors(
            docs, domains.fit_domain_classifier(sample_language_examples(docs))
        )
        scored_df = materialize(
            scored_df.select("doc_id", "source", "n_tokens", "posteriors"), "classified"
        )
        rates_df = mixing.with_sampling_rates(
            scored_df,
            mixing.compute_temperature_targets(scored_df, exponent=0.5),
            budget=1.0,
            max_rate=4.0,
        )
    return rates_df.withColumns(
        {
            "posteriors": F.to_json("posteriors"),
            "expected_tokens": F.col("rate") * F.col("n_tokens"),
            "copies": mixing.copies(),
        }
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, linking same-label vectors with cosine similarity >= 0.93."""
    with apply_tuning_defaults(spark):
        return embedding_dedup.group_near_duplicate_vectors(
            read_table(spark, data_dir, "embeddings"), threshold=0.93
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, from a model trained without held-out labels."""
    docs = read_documents(spark, data_dir)
    with apply_tuning_defaults(spark):
        model = toxicity.fit_toxicity_model(
            docs, read_training_labels(spark, data_dir, "toxic")
        )
    scored_df = toxicity.with_toxicity(docs, model, threshold=0.5)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "offending"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return token_counts.with_prefix_counts(
        read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        token_counts.token_count().alias("n_tokens"),
        (token_counts.token_count() > CONTEXT_TOKENS).alias("over_limit"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 50, return the five others with the highest fixed-point inner product."""
    vector = pivot_search.to_fixed_point(F.col("embedding"), scale=256)
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    with apply_tuning_defaults(spark):
        return pivot_search.search(
            pivot_search.build_index(vectors_df), queries_df, k=5
        )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score, fitted without held-out labels; scores of at least 0.3 pass."""
    docs = read_documents(spark, data_dir)
    with apply_tuning_defaults(spark):
        model = quality.fit_quality_model(
            docs, read_training_labels(spark, data_dir, "quality")
        )
    scored_df = quality.with_quality(docs, model, threshold=0.3)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
