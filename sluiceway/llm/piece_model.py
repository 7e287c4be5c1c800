"""A SentencePiece model as a vocabulary table, with its normalization and pre-tokenization rules."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sluiceway.llm.words import DictionaryEncodedWords

ID_BITS = 20
# Measured in characters. This limit lets the positions in a word fit in a single integer bitmask.
MAX_WORD_LENGTH = 62
# SentencePiece's whitespace marker. Words and pieces here use a plain space, which takes fewer bytes.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
# Fixed-point scale for unigram costs (negated scores). Its resolution is finer than that of the scores.
_COST_SCALE = 2**24
_Piece = ModelProto.SentencePiece


class PieceModel:
    """A BPE or unigram model. One with user-defined or unused pieces raises `ValueError`."""

    def __init__(self, content: bytes) -> None:
        proto = ModelProto.FromString(content)
        model_type = proto.trainer_spec.model_type
        self._rules = proto.normalizer_spec
        if (
            model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or proto.trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only BPE and unigram models that mark the starts of words are supported"
            )
        if any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in proto.pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        if proto.denormalizer_spec.precompiled_charsmap:
            raise ValueError("rules that rewrite decoded text are not supported")
        self._processor = SentencePieceProcessor(model_proto=content)
        self._unnormalized = SentencePieceProcessor(
            model_proto=_strip_normalizer(content)
        )
        normal_pieces = [
            (piece_id, piece)
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == _Piece.NORMAL
        ]
        self._ids = [piece_id for piece_id, _ in normal_pieces]
        self._scores = {
            piece.piece.replace(_SPACE, " "): piece.score for _, piece in normal_pieces
        }

        self.is_bpe = model_type == TrainerSpec.BPE
        self.longest_piece = max(map(len, self._scores))
        self.unknown_id = self._processor.unk_id()
        losses = -np.array(
            [*self._scores.values(), min(self._scores.values()) - _UNKNOWN_PENALTY]
        )
        costs = (
            np.unique(losses, return_inverse=True)[1]
            if self.is_bpe
            else np.rint(losses * _COST_SCALE)
        )
        if (
            len(proto.pieces) > 2**ID_BITS
            or self.longest_piece > MAX_WORD_LENGTH
            or (costs % 2**31 != costs).any()
        ):
            raise ValueError(
                "the model has too many pieces, or too long ones, or scores outside -128 to 0"
            )
        *self._costs, self.unknown_cost = costs.astype(int).tolist()
        self.opens_with_space = (
            self._rules.add_dummy_prefix or self._rules.remove_extra_whitespaces
        )
        byte_fallback = proto.trainer_spec.byte_fallback
        self.byte_ids = (
            [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
            if byte_fallback
            else []
        )

        # Never split a byte pair that occurs in a piece, or whose second byte is a UTF-8 continuation byte.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            self._separable[left, right] = False

    def words(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Normalize texts and split them at boundaries no piece can span, so words can be encoded independently.

        Segments still longer than `MAX_WORD_LENGTH` are split again at piece boundaries computed by the
        SentencePiece library. This bounds the lattice size without changing the encoding.
        """
        normalizer_spec = self._rules
        if (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        ):
            texts = pa.array(
                map(self._processor.normalize, texts.to_pylist()), pa.string()
            )
        elif normalizer_spec.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return DictionaryEncodedWords.cut(
            pc.replace_substring(texts, _SPACE, " "), self._cuts
        )

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control ids such as BOS and EOS decode to empty bytes."""
        piece_bytes = [b""] * len(self._processor)
        for piece_id, piece in zip(self._ids, self._scores):
            piece_bytes[piece_id] = piece.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[self.unknown_id] = self._processor.decode(
            [self.unknown_id]
        ).encode()
        return piece_bytes

    def table(self) -> pa.Table:
        """Return each `piece` that can appear in an encoding, with its `id` and `cost` (the merge rank for BPE)."""
        pieces = pa.table(
            {"piece": list(self._scores), "id": self._ids, "cost": self._costs}
        )
        return (
            pieces.filter(list(map(self._is_mergeable, self._scores)))
            if self.is_bpe
            else pieces
        )

    def _is_mergeable(self, piece: str) -> bool:
        """Return whether applying BPE merges to the piece's characters produces the piece."""
        symbols, previous_score = list(piece), np.inf
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -np.inf:
                return False
            if best_score > previous_score:
                raise ValueError(
                    f"the merges of {piece!r} are not in the order of their scores"
                )
            i = scores.index(best_score)
            previous_score = best_score
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return True

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        oversized = np.flatnonzero(np.diff(offsets) > MAX_WORD_LENGTH)
        extra_offsets = [
            offsets[i]
            + self._piece_ends(data[offsets[i] : offsets[i + 1]].tobytes().decode())
            for i in oversized
        ]
        return np.concatenate([offsets, *extra_offsets])

    def _piece_ends(self, segment: str) -> np.ndarray:
        """Return byte offsets of piece boundaries that split the segment into words within `MAX_WORD_LENGTH`."""
        encoded = np.frombuffer(segment.encode(), np.uint8)
        is_char_start = encoded >> 6 != 0b10
        ends = np.cumsum(np.fromiter(self._piece_sizes(segment), np.int64))[:-1]
        ends = ends[is_char_start[ends]]
        char_offsets = np.cumsum(is_char_start)[ends] - 1
        return ends[
            np.diff(
                char_offsets // (MAX_WORD_LENGTH - self.longest_piece + 1), prepend=0
            )
            > 0
        ]

    def _piece_sizes(self, segment: str) -> Iterator[int]:
        for piece in self._unnormalized.encode(segment, out_type=str):
            piece_id, text = self._processor.piece_to_id(piece), piece.replace(
                _SPACE, " "
            )
            if piece_id == self.unknown_id:
                yield from (len(character.encode()) for character in text)
            else:
                yield 1 if self._processor.is_byte(piece_id) else len(text.encode())


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    """Parse a serialized model, caching the most recent one per process."""
    return PieceModel(content)


def _strip_normalizer(content: bytes) -> bytes:
    proto = ModelProto.FromString(content)
    spec = proto.normalizer_spec
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        b"",
        False,
        False,
    )
    return proto.SerializeToString()
