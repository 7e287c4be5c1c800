"""Dictionary encoding and caching of words, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.workers import lists_from_row_indices, flatten_with_row_indices

MAX_CACHE_BYTES = 64 * 2**20
_MAX_WHITESPACE_CODE_POINT = 0x3000


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """A batch of texts stored as dictionary-encoded words.

    Text `t` is the concatenation of `distinct[i]` for each `i` in `index[bounds[t]:bounds[t + 1]]`.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls,
        texts: pa.Array,
        find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DictionaryEncodedWords:
        """Split texts at the positions `find_boundaries` returns for their concatenated UTF-8 bytes and offsets."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_boundaries(data, offsets)] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    @classmethod
    def at_spaces(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split before each space or line feed that follows non-whitespace. Words keep their leading whitespace."""
        return cls.cut(texts, lambda data, _: _find_space_boundaries(data))

    def places_in(self, vocabulary: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the index of each distinct word in `vocabulary`, or -1 if it is missing.

        The hash table is built on the distinct words only, since the vocabulary is typically much larger.
        """
        distinct_indices = (
            pc.index_in(vocabulary, self.distinct).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(distinct_indices >= 0)
        vocab_indices = np.full(len(self.distinct), -1)
        vocab_indices[distinct_indices[matches]] = matches
        return vocab_indices

    def expand(self, values_per_word: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's words in order. `values_per_word` has one list per distinct word."""
        lists = values_per_word.take(self.index)
        return pa.ListArray.from_arrays(lists.offsets.take(self.bounds), lists.values)

    def expand_distinct(self, values_per_word: pa.ListArray) -> pa.ListArray:
        """Like `expand`, but deduplicate within each text. Values must be nonnegative 32-bit integers."""
        values, row_indices = flatten_with_row_indices(self.expand(values_per_word))
        packed_pairs = np.sort(row_indices << 32 | values.to_numpy())
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
        return lists_from_row_indices(
            packed_pairs.astype(np.int32), packed_pairs >> 32, len(self.bounds) - 1
        )


def extract_distinct_terms(
    texts: pa.Array, terms_of: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the distinct terms that `terms_of` extracts from each text's words."""
    words = DictionaryEncodedWords.at_spaces(texts)
    terms = terms_of(words.distinct)
    encoded_terms = terms.values.dictionary_encode()
    term_indices = words.expand_distinct(
        pa.ListArray.from_arrays(terms.offsets, encoded_terms.indices)
    )
    return pa.ListArray.from_arrays(
        term_indices.offsets, encoded_terms.dictionary.take(term_indices.values)
    )


class WordCache:
    """Caches the list that `compute_fn` returns for each word, using up to roughly `limit` bytes.

    Texts are split as in `DictionaryEncodedWords.at_spaces`, and also between an ASCII letter and
    punctuation such as a comma.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.ListArray],
        limit: int = MAX_CACHE_BYTES,
    ) -> None:
        self._function, self._limit = compute_fn, limit
        self._words = pa.array([], pa.string())
        self._lists = compute_fn([])

    @staticmethod
    def cuts(text: str) -> bool:
        """Check whether the cache would split this text into more than one word."""
        return (
            len(
                DictionaryEncodedWords.cut(
                    pa.array([text]), _find_space_and_punctuation_boundaries
                ).index
            )
            > 1
        )

    def expand(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate the lists of each text's words in order, computing any that are not cached."""
        words = DictionaryEncodedWords.cut(
            texts, _find_space_and_punctuation_boundaries
        )
        cache_indices = words.places_in(self._words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.distinct.take(cache_misses)
        new_lists = self._function(new_words.to_pylist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._lists = pa.concat_arrays([self._lists, new_lists])
        values_per_word = self._lists.take(cache_indices)
        if self._words.nbytes + self._lists.nbytes > self._limit:
            self._words, self._lists = words.distinct, values_per_word
        return words.expand(values_per_word)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _find_space_boundaries(data: np.ndarray) -> np.ndarray:
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    return space_offsets[
        ~_WHITESPACE_SUFFIX_TABLE[
            data.take(space_offsets - 2, mode="clip"),
            data.take(space_offsets - 1, mode="clip"),
        ]
    ]


def _find_space_and_punctuation_boundaries(
    data: np.ndarray, _: np.ndarray
) -> np.ndarray:
    punctuation_offsets = np.flatnonzero((data > ord(" ")) & (data < ord("0")))
    prev_bytes = data.take(punctuation_offsets - 1, mode="clip") | 0x20
    return np.concatenate(
        (
            _find_space_boundaries(data),
            punctuation_offsets[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))],
        )
    )
