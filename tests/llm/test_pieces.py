"""Tests that the DataFrame-based lattice tokenizer produces the same token IDs as SentencePiece."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sluiceway.llm import pieces, queries
from sluiceway.llm.piece_model import MAX_WORD_LENGTH, PieceModel
from sluiceway.llm.tables import PIECE_MODEL_FILE, resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df, read_input_rows, to_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL_FILE).removeprefix("file://")


def write_unigram_model(directory: Path, *extra_types: int) -> str:
    """Write a synthetic unigram model that has no byte pieces and collapses repeated spaces. Return its path."""
    rng, proto = random.Random(2), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    ngrams = {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)}
    for piece in sorted(
        {*"▁abc", *ngrams, *(f"▁{piece}" for piece in ngrams if len(piece) == 2)}
    ):
        proto.pieces.add(piece=piece, score=-rng.randint(1000, 9000) / 1024)
    for piece_type in extra_types:
        proto.pieces.add(piece="<extra>", type=piece_type)
    (directory / "unigram.model").write_bytes(proto.SerializeToString())
    return str(directory / "unigram.model")


@pytest.mark.parametrize("common_words", [0, 50, pieces.MAX_COMMON_WORDS])
def test_bpe_ids_are_independent_of_broadcast_size(spark, model_path, common_words):
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(common_words)
    random_texts = [
        reference.decode(rng.choices(range(259, rng.choice([900, 32_000])), k=40))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "mark ▁ inside",
                generate_prose(rng, 20_000),
                "ab" * 20_000,
            ]
        )
    )
    rows += [
        rows[20],
        (None, "no id"),
        (None, "none either"),
        (20, "same id, another text"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "ids", "key", "rare", "word"
    )
    encoded_df = pieces.encode(docs, model_path, common_words)
    assert encoded_df.columns == ["doc_id", "key", "rare", "word", "odd. name", "ids"]
    assert_same_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, reference.encode(text or "")) for doc_id, text in rows],
    )


def test_common_word_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(pieces, "xxh64_intdigest", lambda word, seed: len(word))
    common_words = pa.table({"hash": [1, 2, 2, 2], "word": ["a", "ab", "cd", "ef"]})
    words = pa.array(["ef", "gh", "a", "long", "ab", "b", "cd"])
    assert pieces._lookup_word_indices(words, common_words).tolist() == [
        3,
        -1,
        0,
        -1,
        1,
        -1,
        2,
    ]
    assert pieces._lookup_word_indices(words, common_words[:0]).tolist() == [-1] * len(
        words
    )


def test_unigram_encoding_selects_highest_scoring_path(spark, tmp_path):
    path = write_unigram_model(tmp_path)
    rng = random.Random(3)
    reference = SentencePieceProcessor(model_file=path)
    texts = [
        None,
        "  ",
        "xyz",
        *("".join(rng.choices("aabbcc  x", k=rng.randint(1, 30))) for _ in range(200)),
    ]
    for doc_id, ids in to_tuples(pieces.encode(documents(spark, texts), path)):
        expected = reference.encode(texts[doc_id] or "")
        # Ignore order, because permutations of the same pieces have equal scores.
        assert sorted(ids) == sorted(expected) and reference.decode(
            ids
        ) == reference.decode(expected)


def test_lexicon_counts_words_and_limits_word_length(spark, model_path):
    lexicon = pieces.build_lexicon(
        documents(spark, ["the the the", "a" * 5000 + " " * 5000]), model_path
    )
    word_counts = dict(to_tuples(lexicon.select("word", "uses")))
    assert word_counts[" the"] == 3 and max(map(len, word_counts)) <= MAX_WORD_LENGTH


def test_decode_matches_reference_and_returns_null_for_invalid_ids(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    valid_id_lists = [
        *(reference.encode(text or "") for text in EDGE_CASE_TEXTS),
        [1, 272, 0, 200, 2],
        [272, 200],
        [35, 272],
    ]
    id_lists = [*valid_id_lists, None, [272, None], [-1], [32_000]]
    df = make_df(spark, list(enumerate(id_lists)), "n int, ids array<int>")
    expected = [*map(reference.decode, valid_id_lists), None, None, None, None]
    assert_same_rows(
        df.select("n", pieces.decode_ids(F.col("ids"), model_path)),
        list(enumerate(expected)),
    )


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(
            Path(
                write_unigram_model(tmp_path, ModelProto.SentencePiece.USER_DEFINED)
            ).read_bytes()
        )


def test_query_matches_reference_on_standard_documents(spark, standard_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    encoded = [
        (doc_id, reference.encode(text))
        for doc_id, text, *_ in read_input_rows(standard_dir, "documents")
    ]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_same_rows(queries.sentencepiece_round_trip(spark, standard_dir), expected)
