"""Test that precomputed token counts match tokenizing each prefix from scratch."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluiceway.llm import queries, token_counts
from sluiceway.llm.tables import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df, read_input_rows, to_tuples
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def count():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_BPE).removeprefix("file://")
    )
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


def test_prefix_counts_match_reference_tokenizer(spark, count):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r  \x1c\x85''srelvdtmAé1.,!<🙂漢",
        "<|endoftext|>",
        "<|endof",
        "the",
        "ing",
        "ation",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(3000)),
    ]
    counts_df = token_counts.with_prefix_counts(
        documents(spark, texts), resolve_tokenizer_path(BYTE_BPE)
    )
    for _, text, counts in to_tuples(counts_df):
        assert counts == [
            count(text[: end + 1]) for end in range(len(text or ""))
        ], text


def test_truncates_to_budget_and_counts_tokens_from_prefix_counts(spark, count):
    rows = [
        (1, "Internationalization is extraordinarily unrepresentative."),
        (None, ""),
        (3, None),
        (4, "🙂🙂 ok"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[0]], DOCS_SCHEMA), "prefix_counts"
    )
    counts_df = token_counts.with_prefix_counts(docs, resolve_tokenizer_path(BYTE_BPE))
    assert counts_df.columns == docs.columns
    limits_df = counts_df.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(12))))
    results = to_tuples(
        limits_df.select(
            "text",
            "n",
            token_counts.truncate_to_budget(limits_df.n),
            token_counts.token_count(limits_df.n),
        )
    )
    assert len(results) == 5 * 13
    for text, limit, truncated, num_tokens in results:
        prefixes = [(text or "")[:end] for end in range(70)]
        assert truncated == max(
            (prefix for prefix in prefixes if count(prefix) <= limit), key=len
        )
        assert num_tokens == count(prefixes[limit])


def test_very_long_texts_and_words(spark, count):
    texts = [generate_prose(random.Random(1), 100_000), "ab" * 100_000, " " * 100_000]
    counts_df = token_counts.with_prefix_counts(
        documents(spark, texts), resolve_tokenizer_path(BYTE_BPE)
    )
    lengths_df = counts_df.select(
        "doc_id", token_counts.token_count(), token_counts.token_count(77_777)
    )
    assert_same_rows(
        lengths_df,
        [
            (doc_id, count(text), count(text[:77_777]))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_rejects_non_byte_level_bpe_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        token_counts.with_prefix_counts(
            documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_token_lengths_on_standard_documents(spark, standard_dir, count):
    rows = read_input_rows(standard_dir, "documents")
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 1024)
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(queries.token_lengths(spark, standard_dir), expected)
