"""Exact token counts of every prefix of a text, for a byte-level BPE tokenizer.

Cutting a text changes how its end is tokenized, so the offsets of the whole text's tokens do not
tell how many tokens a prefix has. Dynamic programming does. A sequence of tokens is a BPE encoding
exactly if each neighbouring pair, encoded alone, stays that pair. So just one token can end a given
prefix, and the prefix has one token more than the prefix before that token.

The counts are stored as a column. Lengths, truncation and budgets are then plain expressions over it.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluiceway.llm.tokenizing import splits_bytes_by_word
from sluiceway.llm.words import WordCache
from sluiceway.llm.workers import apply_text_udf, sanitized_text
from sluiceway.sources import storage

_PAIR_CACHE_SIZE = 2**18


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `prefix_counts`, whose n-th element is the token count of the text's first n characters.

    No special tokens are added; one that appears in the text counts as a single token. The array is
    empty for an empty or null text. Raises `ValueError` if the tokenizer is not plain byte-level BPE.
    """
    definition = storage.read_bytes(docs.sparkSession, tokenizer_path).decode()
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise ValueError(
            f"{tokenizer_path} is not a byte-level BPE tokenizer that leaves its input unchanged"
        )
    return docs.withColumn(
        "prefix_counts",
        apply_text_udf(
            partial(_compute_prefix_counts, definition=definition), "array<int>"
        ),
    )


def token_count(num_chars: Column | int | None = None) -> Column:
    """Return the token count of the first `num_chars` characters, or of the whole text by default."""
    length = F.size("prefix_counts")
    end = length if num_chars is None else F.least(F.lit(num_chars), length).cast("int")
    return F.coalesce(F.get("prefix_counts", end - 1), F.lit(0)).cast("bigint")


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most `max_tokens` tokens.

    Counts can decrease as a word is completed, so a shorter prefix may still exceed the limit.
    """
    valid_lengths = F.transform(
        "prefix_counts",
        lambda count, index: F.when(count <= F.lit(max_tokens), index + 1),
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def truncate_to_budget(max_tokens: Column | int) -> Column:
    """Truncate the text to the longest prefix that encodes to at most `max_tokens` tokens."""
    return F.left(sanitized_text(), max_prefix_length(max_tokens))


class _PrefixCounter:
    """Computes the prefix token counts of a single word by dynamic programming."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._vocabulary = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stays_apart)

    def increments(self, word: str) -> list[int]:
        """Return the change in token count at each character."""
        counts, parts = [0], self._specials.split(word)
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            # A special token is tokenized as ordinary text until its last character.
            counts += self._plain_counts(plain_text + special_token[:-1], counts[-1])
            counts.append(counts[-len(special_token)] + 1)
        counts += self._plain_counts(parts[-1], counts[-1])
        return [after - before for before, after in pairwise(counts)]

    def _plain_counts(self, text: str, base_count: int) -> list[int]:
        counts = [base_count]
        prev_start = 0
        count_overrides = {}
        for symbols, (start, stop) in self._split(text):
            byte_counts = self._byte_counts(symbols, counts[-1])
            if len(symbols) == stop - start:
                counts += byte_counts[1:]
            else:
                counts += [
                    byte_counts[end]
                    for end in accumulate(
                        len(char.encode()) for char in text[start:stop]
                    )
                ]
            # A prefix is pre-tokenized differently from the full text only if it ends in whitespace
            # or a partial contraction.
            if start and text[start - 1 : start + 1].isspace():
                count_overrides[start + 1] = counts[prev_start] + self._count(
                    text[prev_start : start + 1]
                )
            elif text[start] == "'" and stop - start == 3:
                count_overrides[start + 2] = counts[start] + self._count(
                    text[start : start + 2]
                )
            prev_start = start
        for end, count in count_overrides.items():
            counts[end] = count
        return counts[1:]

    def _count(self, text: str) -> int:
        return sum(
            self._byte_counts(symbols, 0)[-1] for symbols, _ in self._split(text)
        )

    def _byte_counts(self, symbols: str, base_count: int) -> list[int]:
        """Return `base_count` plus the token count of each byte prefix of a pre-token, including the empty prefix."""
        lookup_token = self._vocabulary.get
        may_follow = self._may_follow
        last_tokens, counts, start = [""], [base_count], 0
        for stop in range(1, len(symbols) + 1):
            # Fast path: the last token usually just grows by one byte.
            token = lookup_token(symbols[start:stop])
            if not (token and may_follow(last_tokens[start], token)):
                for start in range(stop - 1, -1, -1):
                    token = lookup_token(symbols[start:stop])
                    if token and may_follow(last_tokens[start], token):
                        break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stays_apart(self, left: str, right: str) -> bool:
        tokens = self._model.tokenize(left + right)
        return len(tokens) == 1 + bool(left) and tokens[-1].value == right


@lru_cache(maxsize=1)
def _get_increment_cache(definition: str) -> WordCache:
    counter = _PrefixCounter(definition)
    return WordCache(
        lambda words: pa.array(map(counter.increments, words), pa.list_(pa.int16()))
    )


def _compute_prefix_counts(texts: pa.Array, definition: str) -> pa.ListArray:
    increments = _get_increment_cache(definition).expand(texts)
    offsets = increments.offsets.to_numpy()
    running_totals = np.zeros(offsets[-1] + 1, np.int32)
    np.cumsum(increments.values.to_numpy(), dtype=np.int32, out=running_totals[1:])
    return pa.ListArray.from_arrays(
        offsets,
        running_totals[1:] - np.repeat(running_totals[offsets[:-1]], np.diff(offsets)),
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = config["model"]["type"] == "BPE" and not any(
        map(config["model"].get, unsupported_options)
    )
    return is_plain and not config["normalizer"] and splits_bytes_by_word(config)
