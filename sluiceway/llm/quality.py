"""Document quality scoring by weighted k-nearest neighbours in a latent semantic space.

Each document is encoded as a TF-IDF vector over its words, word shapes and repetition counts.
A truncated SVD of the labelled documents projects it to a few dense dimensions. The labelled
vectors are broadcast, and every document is compared with all of them, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.samples import sample_labelled_docs
from sluiceway.llm.words import DictionaryEncodedWords, extract_distinct_terms
from sluiceway.llm.workers import interleave, lists_from_lengths, apply_text_udf

# Features counting words that equal the previous word, and bigrams already seen in the document.
REPETITION_TERMS = ("repeated word", "repeated pair")
# A word's shape keeps single punctuation marks, and collapses each run of these classes to a placeholder.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
    (r"[\pP\pS]{2,}", "##"),
)
_MAX_TERM_LENGTH = 64
_BLOCK_ROWS = 256
_EPSILON = 1e-9


@dataclass(frozen=True)
class TermWeights:
    """The vocabulary `terms`, ending with the `REPETITION_TERMS`, and the `idf` of each."""

    terms: pa.Array
    idf: np.ndarray

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the texts' L2-normalized TF-IDF vectors, one block of rows at a time."""
        words = DictionaryEncodedWords.at_spaces(texts)
        num_terms = len(self.terms)
        term_indices = (
            pc.index_in(_extract_terms(words.distinct).values, self.terms)
            .fill_null(num_terms)
            .to_numpy()
            .reshape(-1, 2)
        )
        for block_start in range(0, len(texts), _BLOCK_ROWS):
            offsets = words.bounds[block_start : block_start + _BLOCK_ROWS + 1]
            counts = np.zeros((len(offsets) - 1, num_terms))
            for row, start, stop in zip(counts, offsets, offsets[1:]):
                word_ids = words.index[start:stop].astype(np.int64)
                row[:] = np.bincount(
                    term_indices[word_ids].ravel(), minlength=num_terms + 1
                )[:num_terms]
                row[-2] = np.count_nonzero(word_ids[:-1] == word_ids[1:])
                row[-1] = np.count_nonzero(
                    np.diff(np.sort(word_ids[:-1] << 32 | word_ids[1:])) == 0
                )
            yield _l2_normalize(counts * self.idf)


@dataclass(frozen=True)
class QualityModel:
    """The TF-IDF `weights`, the SVD components (`axes`), and the training documents' latent `vectors` and `labels`."""

    weights: TermWeights
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_terms: int = 1024,
    dimensions: int = 48,
) -> QualityModel:
    """Fit on at most `max_examples` documents whose `label` is 1 (good) or 0; see `sample_labelled_docs`.

    The three limits bound the model's size, which is under 4 MB by default.
    """
    examples_df = sample_labelled_docs(
        docs, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    weights = _fit_term_weights(examples_df, max_terms)
    vector = apply_text_udf(partial(_vectorize_texts, weights=weights), "array<float>")
    sample = (
        examples_df.select("doc_id", "label", vector.alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        pc.list_flatten(sample["vector"])
        .to_numpy()
        .reshape(-1, len(weights.terms))
        .astype(np.float64)
    )
    eigenvalues, components = np.linalg.eigh(matrix.T @ matrix)
    components = components[:, eigenvalues > _EPSILON][:, -dimensions:]
    return QualityModel(
        weights,
        components,
        _l2_normalize(matrix @ components),
        sample["label"].to_numpy().astype(np.float64),
    )


def with_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the neighbours' similarity-weighted mean label, and `predicted` (1 if `score` >= `threshold`).

    Examples tied with the k-th neighbour also vote, and only positive cosine similarities count. A text
    with no such neighbour, such as an empty or null one, has no quality signal and scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        lambda texts: _scores(texts, broadcast_model.value, neighbours), "double"
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def compute_vote_weights(similarities: np.ndarray) -> np.ndarray:
    """Return each neighbour's vote weight, which grows steeply as its cosine similarity approaches 1."""
    return similarities / (1.01 - similarities)


def _fit_term_weights(examples_df: DataFrame, max_terms: int) -> TermWeights:
    terms = apply_text_udf(
        partial(extract_distinct_terms, terms_of=_extract_terms), "array<string>"
    )
    terms_df = examples_df.select(F.explode(terms).alias("term"))
    doc_freq_df = (
        terms_df.filter(F.length("term") <= _MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(F.count("*").alias("documents"))
    )
    top_terms = doc_freq_df.orderBy(F.desc("documents"), "term").take(max_terms - 1)
    idf = 1 + np.log(
        (1 + examples_df.count()) / (1 + np.array([row.documents for row in top_terms]))
    )
    return TermWeights(
        pa.array([*(row.term for row in top_terms), *REPETITION_TERMS]),
        np.append(idf, [1.0, 1.0]),
    )


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Return two terms for each word: its lowercase form and its shape."""
    shapes = words = pc.utf8_trim_whitespace(words)
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    terms = interleave(
        [pc.utf8_lower(words), pc.binary_join_element_wise("shape", shapes, " ")]
    )
    return lists_from_lengths(terms, np.full(len(words), 2))


def _vectorize_texts(texts: pa.Array, weights: TermWeights) -> pa.ListArray:
    matrix = np.concatenate(
        [block.astype(np.float32) for block in weights.blocks(texts)]
    )
    return lists_from_lengths(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _scores(texts: pa.Array, model: QualityModel, neighbours: int) -> pa.Array:
    if not len(model.labels):
        return pa.array(np.zeros(len(texts)))
    kth = -min(neighbours, len(model.labels))
    scores = []
    for block in model.weights.blocks(texts):
        similarities = _l2_normalize(block @ model.axes) @ model.vectors.T
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        rows, neighbour_idx = np.nonzero(similarities >= min_similarity)
        vote_weights = compute_vote_weights(similarities[rows, neighbour_idx])
        positive, total = (
            np.bincount(rows, votes, len(block))
            for votes in (vote_weights * model.labels[neighbour_idx], vote_weights)
        )
        scores.append(positive / np.where(total > 0, total, 1))
    return pa.array(np.concatenate(scores))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > _EPSILON, norms, np.inf)
