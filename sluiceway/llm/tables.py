"""Helpers for accessing the standard corpus tables and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.samples import sample_labelled_docs
from sluiceway.queries.workspace import input_path
from sluiceway.sources.storage import estimate_size_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_FOLDS = 5
_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) or `embeddings`."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the files are too small to yield enough splits."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if _BYTES_PER_CORE < estimate_size_bytes(docs) < num_cores * _BYTES_PER_CORE
        else docs
    )


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels table, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def sample_language_examples(docs: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Sample up to `max_rows` documents for the domain classifier, using `lang` as the `label`."""
    return sample_labelled_docs(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_rows
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the local `TOKENIZER_DIR`."""
    if directory:
        return f"{directory}/{filename}"
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return f"file://{Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename).resolve()}"
