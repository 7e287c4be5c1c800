"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's probability is a logistic function of its *cues* (term features), and a document's is the
noisy-OR of its sentence probabilities. Labels are document-level, so training must attribute each toxic
label to some sentence, which also identifies the offending sentences. A single insult is therefore not
diluted in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sluiceway.functions.text import quoted_col
from sluiceway.llm.samples import sample_labelled_docs
from sluiceway.llm.words import DictionaryEncodedWords, extract_distinct_terms
from sluiceway.llm.workers import (
    WORD_SLICE_BYTES,
    lengths_to_offsets,
    interleave,
    lists_from_row_indices,
    lists_from_lengths,
    apply_text_udf,
    flatten_with_row_indices,
)

STEM_LENGTHS = (5, 7)
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*$"""
# Critical value of the G statistic at p = 0.001.
_MIN_EVIDENCE = 10.83
# The penalty on a cue's weight decays by a factor of e each time its G statistic increases by this amount.
_EVIDENCE_SCALE = 4.0
_INITIAL_LOGIT = -8.0
_STEPS = 400
_STEP_SIZE = 0.15
_MOMENTUM = 0.9
_SCALE_DECAY = 0.99


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the noisy-OR toxicity model.

    A sentence's logit is `bias` plus the `weights` of its distinct `cues`, which are words and word stems.
    `leak` is the logit that a document is toxic even though none of its sentences is.
    """

    cues: pa.Array
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_cues: int = 4096
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents whose `label` is 1 (toxic) or 0; see `sample_labelled_docs`.

    Unless both classes are present, no cues are selected and the scores are uninformative.
    """
    examples = sample_labelled_docs(
        docs, labels.filter(F.col("label").isin(0, 1)), max_examples
    )
    selected_cues = _select_cues(examples, max_cues)
    cues = pa.array([row.term for row in selected_cues], pa.string())
    sentence_cues = apply_text_udf(
        partial(_find_cues_by_sentence, cues=cues),
        "array<array<int>>",
        WORD_SLICE_BYTES,
    )
    bags = (
        examples.withColumn("sentences", sentence_cues)
        .select(
            "doc_id",
            "label",
            F.size("sentences").alias("size"),
            F.filter("sentences", _is_non_empty).alias("cued"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    *weights, bias, leak = _fit_noisy_or(
        bags, np.array([row.evidence for row in selected_cues])
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        cues.take(nonzero_indices),
        np.array(weights)[nonzero_indices],
        float(bias),
        float(leak),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least `threshold`) and the `offending` sentences.

    Each offending sentence has zero-based character offsets `start` and `end` (exclusive) and its own
    `score`. These are the sentences that reach the threshold or, if only the whole document does, its
    highest-scoring sentences. An empty or null text has no sentences, so its score is the leak probability.
    """
    result_type = "array<struct<start: int, end: int, score: double>>"
    sentences = F.col("offending")
    no_leak_prob = F.lit(float(_sigmoid(-model.leak)))
    score = 1 - F.aggregate(
        sentences,
        no_leak_prob,
        lambda clean_prob, sentence: clean_prob * (1 - sentence["score"]),
    )
    offending = F.aggregate(
        sentences,
        F.lit(0.0),
        lambda max_score, sentence: F.greatest(max_score, sentence["score"]),
        lambda max_score: F.filter(
            sentences,
            lambda sentence: sentence["score"] >= F.least(max_score, F.lit(threshold)),
        ),
    )
    is_toxic = F.col("score") >= threshold
    return (
        docs.withColumn(
            "offending",
            apply_text_udf(
                partial(_scored_sentences, model=model), result_type, WORD_SLICE_BYTES
            ),
        )
        .withColumn("score", score)
        .withColumn("predicted", is_toxic.cast("int"))
        .withColumn(
            "offending",
            F.when(is_toxic, offending).otherwise(F.array().cast(result_type)),
        )
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    rows = docs.select("text", F.struct(*map(quoted_col, docs.columns)).alias("row"))
    return (
        with_toxicity(rows, model, threshold)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def _is_non_empty(items: Column) -> Column:
    return F.size(items) > 0


def _select_cues(examples: DataFrame, max_cues: int) -> list[Row]:
    """Select the terms most significantly overrepresented in toxic documents, using the G-test."""
    num_docs, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_toxic in (0, num_docs):
        return []
    terms = apply_text_udf(
        partial(extract_distinct_terms, terms_of=_extract_terms),
        "array<string>",
        WORD_SLICE_BYTES,
    )
    counts = (
        examples.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("label") == 1).alias("toxic"),
        )
    )

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (F.col("documents") * expected_rate)),
        ).otherwise(0.0)

    toxic_rate = num_toxic / num_docs
    g_statistic = g_contribution(F.col("toxic"), toxic_rate) + g_contribution(
        F.col("documents") - F.col("toxic"), 1 - toxic_rate
    )
    significant_terms = counts.filter(
        (F.col("toxic") > toxic_rate * F.col("documents"))
        & (g_statistic >= _MIN_EVIDENCE)
    )
    return (
        significant_terms.select("term", g_statistic.alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
        .take(max_cues)
    )


def _fit_noisy_or(bags: pa.Table, g_statistics: np.ndarray) -> np.ndarray:
    """Fit the nonnegative cue weights, the bias and the leak to the labels using projected Adam.

    The penalty targets only cues with weak evidence. Otherwise an insult that always co-occurs with
    others would be dropped.
    """
    num_cues = len(g_statistics)
    penalties = np.exp((_MIN_EVIDENCE - g_statistics) / _EVIDENCE_SCALE)
    is_toxic = bags["label"].to_numpy() == 1
    sentences, bag_indices = flatten_with_row_indices(bags["cued"].combine_chunks())
    cue_indices, sentence_indices = flatten_with_row_indices(sentences)
    cue_indices = cue_indices.to_numpy()
    no_cue_counts = bags["size"].to_numpy() - np.bincount(
        bag_indices, minlength=len(bags)
    )

    params = np.concatenate((np.ones(num_cues), [_INITIAL_LOGIT, _INITIAL_LOGIT]))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        bias, leak = params[-2:]
        logits = bias + np.bincount(
            sentence_indices, params[cue_indices], len(sentences)
        )
        # A document is non-toxic with probability exp(-hazard).
        hazard = (
            _softplus(leak)
            + no_cue_counts * _softplus(bias)
            + np.bincount(bag_indices, _softplus(logits), len(bags))
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[bag_indices] * _sigmoid(logits)
        weight_grad = (
            np.bincount(cue_indices, logit_grad[sentence_indices], num_cues) + penalties
        )
        bias_grad = logit_grad.sum() + (hazard_grad * no_cue_counts).sum() * _sigmoid(
            bias
        )
        gradient = np.concatenate(
            (weight_grad, [bias_grad, hazard_grad.sum() * _sigmoid(leak)])
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        params -= (
            _STEP_SIZE
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-9)
        )
        params[:num_cues] = np.maximum(params[:num_cues], 0)
    return params


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Extract the lowercased alphanumeric tokens and their stems from each word."""
    tokens, word_indices = flatten_with_row_indices(
        pc.split_pattern_regex(
            pc.utf8_lower(pc.utf8_ltrim_whitespace(words)), r"[^\pL\pM\pN]+"
        )
    )
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    tokens, word_indices = tokens.filter(is_non_empty), word_indices[is_non_empty]
    forms = [
        tokens,
        *(
            pc.utf8_replace_slice(tokens, length, 2**31, f"*{length}")
            for length in STEM_LENGTHS
        ),
    ]
    return lists_from_row_indices(
        interleave(forms), np.repeat(word_indices, len(forms)), len(words)
    )


def _split_sentences(words: DictionaryEncodedWords) -> DictionaryEncodedWords:
    """Regroup words by sentence. A sentence ends at a line break or at terminal punctuation followed by a space."""
    starts_line = pc.match_substring(words.distinct, "\n").to_numpy(
        zero_copy_only=False
    )
    ends_sentence = pc.match_substring_regex(words.distinct, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    is_boundary = np.append(starts_line[words.index], True)
    is_boundary[1:] |= ends_sentence[words.index]
    is_boundary[words.bounds] = True
    return replace(words, bounds=np.flatnonzero(is_boundary))


def _lookup_cue_indices(
    sentences: DictionaryEncodedWords, cues: pa.Array
) -> pa.ListArray:
    terms, word_indices = flatten_with_row_indices(_extract_terms(sentences.distinct))
    cue_indices = pc.index_in(terms, cues).fill_null(-1).to_numpy()
    cues_per_word = lists_from_row_indices(
        cue_indices[cue_indices >= 0],
        word_indices[cue_indices >= 0],
        len(sentences.distinct),
    )
    return sentences.expand_distinct(cues_per_word)


def _find_cues_by_sentence(texts: pa.Array, cues: pa.Array) -> pa.ListArray:
    words = DictionaryEncodedWords.at_spaces(texts)
    sentences = _split_sentences(words)
    return lists_from_lengths(
        _lookup_cue_indices(sentences, cues),
        np.diff(np.searchsorted(sentences.bounds, words.bounds)),
    )


def _scored_sentences(texts: pa.Array, model: ToxicityModel) -> pa.ListArray:
    words = DictionaryEncodedWords.at_spaces(texts)
    sentences = _split_sentences(words)
    cue_indices, sentence_indices = flatten_with_row_indices(
        _lookup_cue_indices(sentences, model.cues)
    )
    scores = _sigmoid(
        model.bias
        + np.bincount(
            sentence_indices,
            model.weights[cue_indices.to_numpy()],
            len(sentences.bounds) - 1,
        )
    )

    sentence_counts = np.diff(np.searchsorted(sentences.bounds, words.bounds))
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.index]
    )
    text_starts = np.repeat(char_offsets[words.bounds[:-1]], sentence_counts)
    first_word_indices = sentences.bounds[:-1]
    trimmed_lengths = pc.utf8_length(
        pc.utf8_ltrim_whitespace(words.distinct.take(words.index[first_word_indices]))
    ).to_numpy()
    starts = char_offsets[first_word_indices + 1] - trimmed_lengths - text_starts
    ends = char_offsets[sentences.bounds[1:]] - text_starts
    fields = [starts.astype(np.int32), ends.astype(np.int32), scores]
    return lists_from_lengths(
        pa.StructArray.from_arrays(fields, ["start", "end", "score"]), sentence_counts
    )


def _softplus(logit: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logit)


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return np.exp(-_softplus(-logit))
