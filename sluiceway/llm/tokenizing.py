"""Batch tokenization with the `tokenizers` library, cached per distinct word when that gives identical results."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sluiceway.llm.words import WordCache
from sluiceway.llm.workers import lengths_to_offsets, lists_from_lengths

# Tokenizer steps that never cross a word boundary, each with the settings required to guarantee that.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_KEEPING_SPLITTERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
)
_SPACE_DROPPING_SPLITTERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_WORDS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.int32())


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> tuple[Callable[[pa.Array], pa.ListArray], int]:
    """Load a tokenizer from JSON and return a function that maps texts to token ids, plus the vocabulary size.

    No special tokens are added, and padding and truncation are disabled. The function and its word cache
    are reused across tasks.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    if _supports_per_word_encoding(config, _SPACE_DROPPING_SPLITTERS):
        return WordCache(partial(_encode_joined, tokenizer)).expand, vocab_size
    if splits_bytes_by_word(config):
        return WordCache(partial(_encode_each, tokenizer)).expand, vocab_size
    return lambda texts: _encode_each(tokenizer, texts.to_pylist()), vocab_size


def splits_bytes_by_word(config: dict) -> bool:
    """Check whether a tokenizer is byte-level and encodes each word independently, including its spaces."""
    return _supports_per_word_encoding(config, _SPACE_KEEPING_SPLITTERS)


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        (tokenizer.encode(text, add_special_tokens=False).ids for text in texts),
        _ID_LIST_TYPE,
    )


def _encode_joined(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words in space-joined batches, using far fewer calls than `_encode_each`.

    The tokenizer must drop the spaces inserted between words.
    """
    encoded_batches = [pa.array([], _ID_LIST_TYPE)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_starts = lengths_to_offsets(np.fromiter(map(len, batch), np.int64) + 1)
        encoded_batches.append(
            lists_from_lengths(
                np.array(encoding.ids, np.int32),
                np.diff(np.searchsorted(token_starts, word_starts)),
            )
        )
    return pa.concat_arrays(encoded_batches)


def _supports_per_word_encoding(
    config: dict, supported_pre_tokenizers: tuple[dict, ...]
) -> bool:
    """Check whether encoding words separately is guaranteed to give the same ids as encoding the full text."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def matches_any(step: dict, supported_steps: tuple[dict, ...]) -> bool:
        return any(required.items() <= step.items() for required in supported_steps)

    def spans_words(token: dict) -> bool:
        return any(
            map(token.get, ("lstrip", "rstrip", "single_word"))
        ) or WordCache.cuts(token["content"])

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            matches_any(step, _WORD_NORMALIZERS)
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and any(
            matches_any(step, supported_pre_tokenizers) for step in pre_tokenizers[:1]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(map(spans_words, config["added_tokens"]))
    )
