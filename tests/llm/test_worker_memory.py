"""Test that Python workers use little memory, since they share executor memory with the JVM heap."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluiceway.llm import pieces, toxicity
from sluiceway.llm.tables import PIECE_MODEL_FILE, resolve_tokenizer_path
from tests.helpers import to_tuples
from tests.llm.corpora import generate_prose

MB = 2**20
ROWS = 3000
# Synthetic test data.
TEXT = generate_prose(random.Random(1), 800)


@pytest.fixture
def docs(spark):
    """Return a single-partition DataFrame with about 12 MB of text."""
    return spark.range(ROWS, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.lit(TEXT).alias("text")
    )


@pytest.fixture
def sizes(spark):
    """Return a list accumulator for collecting byte sizes from tasks."""
    return spark.sparkContext.accumulator([], AddingAccumulatorParam([]))


def track_peak_memory(func, peak_accumulator):
    """Wrap `func` to record each call's peak Python and NumPy memory usage in `peak_accumulator`."""

    def wrapper(*args, **kwargs):
        tracemalloc.start()
        try:
            return func(*args, **kwargs)
        finally:
            peak_accumulator.add([tracemalloc.get_traced_memory()[1]])
            tracemalloc.stop()

    return wrapper


def test_encoding_peak_memory_is_bounded(docs, sizes, monkeypatch):
    for name in ("_rare_words", "_assemble"):
        monkeypatch.setattr(
            pieces, name, track_peak_memory(getattr(pieces, name), sizes)
        )
    path = resolve_tokenizer_path(PIECE_MODEL_FILE).removeprefix("file://")
    expected = SentencePieceProcessor(model_file=path).encode(TEXT)
    assert to_tuples(pieces.encode(docs, path).groupBy("ids").count()) == [
        (expected, ROWS)
    ]
    assert max(sizes.value) < 20 * MB


def test_word_count_batch_size_is_bounded(docs, sizes, monkeypatch):
    count_words = pieces._count_words

    def count_words_with_size_tracking(batches, content):
        for batch in batches:
            sizes.add([batch.nbytes])
            yield from count_words([batch], content)

    monkeypatch.setattr(pieces, "_count_words", count_words_with_size_tracking)
    pieces.build_lexicon(docs, resolve_tokenizer_path(PIECE_MODEL_FILE))
    assert sum(sizes.value) >= ROWS * len(TEXT) and max(sizes.value) < 5 * MB


def test_toxicity_scoring_peak_memory_is_bounded(docs, sizes, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "_scored_sentences",
        track_peak_memory(toxicity._scored_sentences, sizes),
    )
    model = toxicity.ToxicityModel(pa.array(["zorp"]), np.array([20.0]), -8.0, -8.0)
    assert toxicity.drop_toxic(docs, model).count() == ROWS
    assert max(sizes.value) < 12 * MB
