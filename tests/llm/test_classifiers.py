"""Tests for the toxicity and quality classifiers on held-out documents. All text and toxic words are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluiceway.llm import quality, queries, toxicity
from sluiceway.llm.samples import sample_labelled_docs
from tests.helpers import assert_same_rows, make_df, read_input_rows, to_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TOXIC_WORDS = ("blorp", "snargle", "wug")


def generate_toxic_text(draw: random.Random, words: int) -> str:
    tokens = generate_prose(draw, words).split(" ")
    tokens.insert(draw.randrange(len(tokens)), draw.choice(TOXIC_WORDS))
    return " ".join(tokens)


def generate_low_quality_text(draw: random.Random, words: int) -> str:
    tokens = generate_prose(draw, words).split()
    return draw.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * words)]
    )


def make_labelled_docs(spark, text_generators):
    """Build 400 documents and their labels, generating each text with `text_generators[label]`."""
    rng = random.Random(0)
    labels = [(i, int(rng.random() < 0.3)) for i in range(400)]
    texts = [text_generators[label](rng, rng.randint(20, 200)) for _, label in labels]
    return documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity_model(
        *make_labelled_docs(spark, (generate_prose, generate_toxic_text))
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality_model(
        *make_labelled_docs(spark, (generate_low_quality_text, generate_prose))
    )


def test_sample_respects_size_limit_and_excludes_ambiguous_labels(spark):
    docs = make_df(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        DOCS_SCHEMA,
    )
    labels = make_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    assert_same_rows(
        sample_labelled_docs(with_conflicting_columns(docs, "label"), labels, 10),
        [(1, 1, "b"), (2, 0, "")],
    )
    assert (
        sample_labelled_docs(
            *make_labelled_docs(spark, (generate_prose, generate_prose)), 50
        ).count()
        == 50
    )


def test_toxicity_model_classifies_unseen_documents(spark, toxicity_model):
    rng = random.Random(9)
    texts = [
        (generate_prose, generate_toxic_text)[i % 2](rng, rng.choice([3, 100, 20_000]))
        for i in range(40)
    ]
    scored_df = toxicity.with_toxicity(documents(spark, texts), toxicity_model)
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(i, i % 2) for i in range(40)]
    )


def test_returns_offsets_of_toxic_sentences(spark, toxicity_model):
    text = "Ká 🙂 lo mi. Su “BLORP,ta” ri!  Vo ne?\nka wug lo\nMi su."
    (row,) = toxicity.with_toxicity(documents(spark, [text]), toxicity_model).collect()
    assert [text[sentence.start : sentence.end] for sentence in row.offending] == [
        "Su “BLORP,ta” ri!",
        "ka wug lo",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = toxicity.ToxicityModel(
        pa.array(["rude", "mean"]), np.array([2.0, 0.5]), bias=-3.0, leak=-2.0
    )
    docs = documents(spark, ["Rude rude. Fine. Mean and rude.", "", None])
    rows = sorted(toxicity.with_toxicity(docs, model).collect())
    p_clean = [1 / (1 + math.exp(logit)) for logit in (-2.0, -1.0, -3.0, -0.5)]
    assert [row.score for row in rows] == pytest.approx(
        [1 - math.prod(p_clean), 1 - p_clean[0], 1 - p_clean[0]]
    )
    assert [[sentence.start for sentence in row.offending] for row in rows] == [
        [17],
        [],
        [],
    ]


def test_drop_toxic_preserves_clean_edge_case_and_duplicate_rows(spark, toxicity_model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "Ka lo."), (None, "Ka lo.")]
    docs = with_conflicting_columns(
        make_df(spark, [*clean_rows, (0, "Ka snargle.")], DOCS_SCHEMA), "score", "row"
    )
    assert_same_rows(
        toxicity.drop_toxic(docs, toxicity_model),
        [(*row, *["clash"] * 3) for row in clean_rows],
    )


def test_quality_model_classifies_unseen_documents(spark, quality_model):
    rng = random.Random(9)
    texts = [
        (generate_low_quality_text, generate_prose)[i % 2](
            rng, rng.choice([30, 100, 400])
        )
        for i in range(60)
    ]
    scored_df = quality.with_quality(documents(spark, texts), quality_model)
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(i, i % 2) for i in range(60)]
    )


def test_quality_scores_match_brute_force_knn(spark, quality_model):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 50_000),
        *(
            f"{generate_low_quality_text(rng, i % 9 + 2)} {generate_prose(rng, 20)}"
            for i in range(300)
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "predicted"
    ).coalesce(1)
    scores = dict(
        to_tuples(
            quality.with_quality(docs, quality_model, neighbours=40).select(
                "doc_id", "score"
            )
        )
    )
    assert scores[0] == scores[1] == 0 and any(
        0.1 < score < 0.9 for score in scores.values()
    )
    for i, text in enumerate(texts):
        latent = (
            next(quality_model.weights.blocks(pa.array([text or ""])))[0]
            @ quality_model.axes
        )
        cosines = quality_model.vectors @ latent / (np.linalg.norm(latent) or 1)
        is_neighbour = (cosines >= sorted(cosines)[-40] - 1e-9) & (cosines > 1e-9)
        weights = quality.compute_vote_weights(cosines[is_neighbour])
        assert scores[i] == pytest.approx(
            weights @ quality_model.labels[is_neighbour] / weights.sum()
            if is_neighbour.any()
            else 0
        )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_produce_valid_scores(spark, labels):
    docs = documents(spark, ["Ka lo mi.", None])
    labels_df = make_df(spark, labels, LABELS_SCHEMA)
    toxicity_df = toxicity.with_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels_df)
    )
    for scored_df in (
        toxicity_df,
        quality.with_quality(docs, quality.fit_quality_model(docs, labels_df)),
    ):
        rows = sorted(scored_df.collect())
        assert all(0 <= row.score <= 1 for row in rows) and rows[0].predicted == (
            labels[0][1] if labels else 0
        )


@pytest.mark.parametrize(
    ("query", "name"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_queries_are_accurate_without_label_leakage(
    spark, tables_dir, tmp_path, query, name
):
    data_dir = tables_dir / "sf0.01"
    labels = pq.read_table(data_dir / "labels.parquet")
    is_held_out = np.array(
        [
            zlib.crc32(str(doc_id).encode()) % 5 == 0
            for doc_id in labels["doc_id"].to_pylist()
        ]
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    pq.write_table(labels.filter(~is_held_out), tmp_path / "labels.parquet")

    rows = to_tuples(
        query(spark, str(data_dir)).select("doc_id", "held_out", "score", "predicted")
    )
    assert len(rows) == len(read_input_rows(str(data_dir), "documents"))
    assert_same_rows(
        query(spark, str(tmp_path)).select("doc_id", "held_out", "score", "predicted"),
        rows,
    )
    predictions = {
        doc_id: prediction for doc_id, held_out, _, prediction in rows if held_out
    }
    ground_truth = to_tuples(labels.filter(is_held_out).select(["doc_id", name]))
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in ground_truth]) > 0.95
    )
