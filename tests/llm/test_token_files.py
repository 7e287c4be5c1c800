"""Test lossless round trips and corruption detection for the range coder and token files."""

from __future__ import annotations

import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluiceway.llm import queries, token_files
from sluiceway.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from sluiceway.llm.tables import resolve_tokenizer_path
from sluiceway.llm.tokenizing import load_tokenizer
from sluiceway.llm.words import WordCache
from tests.helpers import assert_same_rows, make_df, read_input_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*" \n\t 'srelldAé́İ1.,!<🙂漢", "<|endoftext|>", "the", "ing"]),
    max_size=14,
)


def read_tokenizer_definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name).removeprefix("file://")).read_text(
        encoding="utf-8"
    )


def reference_layout(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(WORD_BPE))
    offset = 0
    layout = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        layout.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return layout


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 150_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, MAX_VOCABULARY])
def test_blocks_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = np.where(
        np.arange(count) < count // 2,
        vocabulary - 1,
        rng.integers(vocabulary, size=count),
    )
    assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids: np.ndarray) -> float:
        block = encode_block(ids, 1024)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(0)
    # De Bruijn sequence: each id has 17 successors, but the previous two ids determine the next.
    de_bruijn_parts = [
        part for a in range(17) for part in ([a], *([a, b] for b in range(a + 1, 17)))
    ]
    assert measure_bits_per_id(rng.integers(1024, size=200_000)) < 10.4
    assert measure_bits_per_id(rng.integers(16, size=200_000)) < 4.4
    assert measure_bits_per_id(np.resize(rng.permutation(1000), 200_000)) < 0.6
    assert (
        measure_bits_per_id(np.resize(np.concatenate(de_bruijn_parts), 200_000)) < 0.6
    )


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    # Deliberately corrupt the block by truncating it or flipping a bit at each byte offset.
    block = encode_block(np.arange(40), 50)
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([50]), 50)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json", "prefixed"])
def test_per_word_tokenization_matches_reference_tokenizer(name):
    if name == "prefixed":
        prefixed_config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
        prefixed_config["pre_tokenizer"]["add_prefix_space"] = True
    definition = (
        json.dumps(prefixed_config)
        if name == "prefixed"
        else read_tokenizer_definition(name)
    )
    reference_tokenizer, (tokenize, _) = Tokenizer.from_str(definition), load_tokenizer(
        definition
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            EDGE_CASE_FRAGMENTS.map("".join) | st.text(max_size=10),
            min_size=1,
            max_size=8,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert tokenize(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_word_cache_resets_when_full():
    cache = WordCache(
        lambda words: pa.array([[len(word)] for word in words], pa.list_(pa.int32())),
        limit=40,
    )
    for text, lengths in [
        ("a bb ccc", [1, 3, 4]),
        ("dddd bb", [4, 3]),
        ("", []),
        ("a ccc bb", [1, 4, 3]),
    ]:
        assert cache.expand(pa.array([text])).to_pylist() == [lengths]


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(random.Random(0), 30_000), "last"],
            start=-3,
        )
    )
    rows = [(None, "no id"), *rows, rows[-1]]
    docs = with_conflicting_columns(
        make_df(spark, rows[::-1], DOCS_SCHEMA), "ids", "start", "part"
    )
    token_files.write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1, block_ids=200
    )
    assert_same_rows(
        token_files.read_token_files(spark, str(tmp_path)), reference_layout(rows)
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_files.write_token_files(
            docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1
        )


def test_read_fails_on_corrupt_file(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, ["some text"]),
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    blocks = pq.read_table(tmp_path / "blocks")
    # Add a deliberately truncated copy of the block.
    corrupt_blocks = blocks.set_column(
        blocks.column_names.index("block"), "block", [[blocks["block"][0].as_py()[:-1]]]
    )
    pq.write_table(corrupt_blocks, tmp_path / "blocks" / "part-damaged.parquet")
    with pytest.raises(Exception, match="CorruptBlockError"):
        token_files.read_token_files(spark, str(tmp_path)).collect()


def test_token_file_index_on_standard_documents(spark, standard_dir):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_layout(
            sorted(read_input_rows(standard_dir, "documents"))
        )
    ]
    assert_same_rows(queries.token_file_index(spark, standard_dir), expected)
