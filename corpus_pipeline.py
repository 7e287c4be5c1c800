"""Training corpus pipeline: toxicity filtering, near-deduplication, PII redaction, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the directory of the standard
tables. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import domains, mixing, pieces, pii, simhash, tables, toxicity
from sluiceway.llm.pii_examples import generate_synthetic_examples
from sluiceway.session import apply_tuning_defaults
from sluiceway.sources.storage import materialize

# Minimum target fraction of cleaned tokens. Without it, one tiny source would shrink the mixture to almost nothing.
MIN_MIXTURE_BUDGET = 0.6


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic."""
    labelled_docs = tables.read_table(spark, sf_dir, "documents")
    with apply_tuning_defaults(spark):
        model = toxicity.fit_toxicity_model(
            labelled_docs, tables.read_training_labels(spark, sf_dir, "toxic")
        )
    return toxicity.drop_toxic(docs, model, threshold=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash group."""
    with apply_tuning_defaults(spark):
        return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute `n_chars`."""
    with apply_tuning_defaults(spark):
        detector = pii.fit_detector(generate_synthetic_examples(spark))
    return pii.redact(docs, detector).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, weighting each source and predicted language by the square root of its size.

    Sampling rates are capped at 1, since upsampling would undo the deduplication. The scarcest source or language
    limits the mixture size; if that falls below `MIN_MIXTURE_BUDGET`, the target weights are relaxed instead.
    """
    with apply_tuning_defaults(spark):
        classifier = domains.fit_domain_classifier(
            tables.sample_language_examples(docs)
        )
        return mixing.sample_mixture(
            docs, classifier, budget=MIN_MIXTURE_BUDGET, max_rate=1.0, grow=True
        )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding `ids` and `n_tokens` and replacing `text` with the decoded ids."""
    model_path = tables.resolve_tokenizer_path(tables.PIECE_MODEL_FILE)
    with apply_tuning_defaults(spark):
        encoded = pieces.encode(docs, model_path)
    return encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "text": pieces.decode_ids(F.col("ids"), model_path),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet in shared storage."""
    docs = tables.read_documents(spark, sf_dir)
    with apply_tuning_defaults(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
