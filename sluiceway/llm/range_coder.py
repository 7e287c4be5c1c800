"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed into the distribution that codes each id: the ids' frequencies so far
(order 0), the id that tends to follow the previous one (order 1), and the id that tends to follow
the previous two (order 2). Their weights are learnt from their past hit rates. The model is
reset for every block, so blocks are written and read independently.

A block is split into *lanes* of consecutive ids. The lanes share the model and advance in lockstep, one
id per step, so each step is a few vectorized NumPy operations. All arithmetic is on integers.

Layout, little-endian: the magic bytes; the CRC-32 of all that follows; the vocabulary size, the
number of ids and the CRC-32 of the ids as 32-bit integers; a 16-bit count of digits per lane; and
each lane's 32-bit digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"SLR1"
MAX_VOCABULARY = 2**20
LANE_IDS = 512

_HEADER = struct.Struct("<III")
_DIGIT_BITS = 32
_DIGIT = 1 << _DIGIT_BITS
_ORDER_2_BITS = 18
_HASH_MULTIPLIER = 0x9E3779B1
# A table entry packs the predicted id in its high bits and a confidence counter in this many low bits.
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
# This keeps the total mass within 31 bits.
_MAX_ODDS = 63
_RECOUNT_STEPS = 128


class CorruptBlockError(ValueError):
    """Raised when a block fails magic-byte or checksum validation."""


class _ProbabilityModel:
    """The mixed distribution of every lane's next id, as integer masses."""

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = [np.zeros(0, np.int64)]
        self._tables = (
            np.zeros(vocab_size, np.int32),
            np.zeros(1 << _ORDER_2_BITS, np.int32),
        )
        self._contexts = (np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64))
        # Hit counts for orders 0, 1 and 2, keyed by the pair of confidences and whether the predictions agree.
        # Where orders 1 and 2 agree, all the weight goes to order 2.
        self._outcomes = np.ones((3, 2 << 2 * _CONFIDENCE_BITS), np.int64)
        self._outcomes[1, 1::2] = 0
        self._steps = 0
        self._recount()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start within `total` and the mass of each lane's id."""
        start = self._starts.take(ids)
        mass = self._masses.take(ids)
        for prediction, weight in zip(self._guesses, self._weights):
            start += weight * (prediction < ids)
            mass += weight * (prediction == ids)
        return start, mass

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._masses), dtype=np.int32), self._masses
            )
        order_0_points = points.copy()
        for current, other in ((0, 1), (1, 0)):
            prediction = self._guesses[current]
            start = self._starts.take(prediction) + self._weights[other] * (
                self._guesses[other] < prediction
            )
            order_0_points -= np.minimum(
                np.maximum(points - start, 0), self._weights[current]
            )
        return self._owners.take(order_0_points, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id and predict the next. Predictions gain or lose confidence, or are replaced."""
        hits = [prediction == ids for prediction in self._guesses]
        outcome = 3 * self._situation + np.maximum(
            hits[0].view(np.int8), 2 * hits[1].view(np.int8)
        )
        self._outcomes += (
            np.bincount(outcome, minlength=self._outcomes.size).reshape(-1, 3).T
        )
        new_entry = ids << _CONFIDENCE_BITS
        for table, context, entry, hit in zip(
            self._tables, self._contexts, self._entries, hits
        ):
            confidence = entry & _MAX_CONFIDENCE
            updated = entry + (hit & (confidence < _MAX_CONFIDENCE)) - ~hit
            table[context] = updated + (~hit & (confidence == 0)) * (
                new_entry - updated
            )
        bigram_hash = (
            self._contexts[0] * _HASH_MULTIPLIER >> _DIGIT_BITS - _ORDER_2_BITS
        ) + ids
        self._contexts = (ids.astype(np.int64), bigram_hash & (1 << _ORDER_2_BITS) - 1)
        self._uncounted.append(self._contexts[0])
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _RECOUNT_STEPS == 0:
            self._recount()
        self._predict()

    def _recount(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._uncounted = []
        self._masses = (
            1 + self._counts * (15 * len(self._counts)) // max(self._counts.sum(), 1)
        ).astype(np.int32)
        self._starts = np.cumsum(self._masses, dtype=np.int32) - self._masses
        self._order_0_total = int(self._masses.sum())
        self._owners = None

    def _predict(self) -> None:
        self._entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> _CONFIDENCE_BITS for entry in self._entries]
        confidences = (
            self._entries[0] & _MAX_CONFIDENCE
        ) << _CONFIDENCE_BITS | self._entries[1] & _MAX_CONFIDENCE
        self._situation = (
            2 * confidences + (self._guesses[0] == self._guesses[1])
        ).astype(np.int64)
        odds = self._order_0_total * self._outcomes[1:] // self._outcomes[0]
        capped_odds = np.minimum(odds, _MAX_ODDS * self._order_0_total).astype(np.int32)
        self._weights = [weights.take(self._situation) for weights in capped_odds]
        self.total = (self._order_0_total + self._weights[0] + self._weights[1]).astype(
            np.uint64
        )


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range [0, `vocab_size`)."""
    if (
        not 0 < vocab_size <= MAX_VOCABULARY
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    )
    model = _ProbabilityModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    digits = np.zeros((num_steps + 1, num_lanes), np.uint32)
    digit_counts = np.zeros(num_lanes, np.int64)

    def add_to_low(amount: np.ndarray | int) -> None:
        np.add(low, amount, out=low)
        carry_lanes = np.flatnonzero(low < amount)
        positions = digit_counts[carry_lanes] - 1
        while len(carry_lanes):
            digits[positions, carry_lanes] += 1
            overflowed = digits[positions, carry_lanes] == 0
            carry_lanes = carry_lanes[overflowed]
            positions = positions[overflowed] - 1

    def emit_digit(lanes: np.ndarray) -> None:
        digits[digit_counts[lanes], lanes] = low[lanes] >> _DIGIT_BITS
        digit_counts[lanes] += 1
        low[lanes] <<= _DIGIT_BITS
        width[lanes] <<= _DIGIT_BITS

    for step_ids in ids_by_step:
        start, mass = model.interval(step_ids)
        unit = width // model.total
        add_to_low(unit * start.astype(np.uint64))
        np.multiply(unit, mass.astype(np.uint64), out=width)
        emit_digit(np.flatnonzero(width < _DIGIT))
        model.learn(step_ids)
    add_to_low(_DIGIT - 1)
    emit_digit(np.arange(num_lanes))

    payload = digits.T[np.arange(num_steps + 1) < digit_counts[:, None]].astype("<u4")
    body = (
        _HEADER.pack(vocab_size, len(ids), _crc32(ids))
        + digit_counts.astype("<u2").tobytes()
        + payload.tobytes()
    )
    return _build_block_prefix(body) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian uint32 token ids. Raise `CorruptBlockError` if it is corrupt."""
    body = block[len(_build_block_prefix(b"")) :]
    if len(body) < _HEADER.size or not block.startswith(_build_block_prefix(body)):
        raise CorruptBlockError("the block's magic bytes or checksum do not match")
    vocab_size, num_ids, checksum = _HEADER.unpack_from(body)
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    digit_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER.size)
    digits = np.zeros((num_lanes, num_steps + 2), np.uint32)
    digits[np.arange(num_steps + 2) < digit_counts[:, None]] = np.frombuffer(
        body, "<u4", offset=_HEADER.size + digit_counts.nbytes
    )

    model = _ProbabilityModel(vocab_size, num_lanes)
    code = digits[:, 0].astype(np.uint64) << _DIGIT_BITS | digits[:, 1]
    width = np.full(num_lanes, 2**64 - 1, np.uint64)
    cursor = np.arange(num_lanes) * (num_steps + 2) + 2
    ids_by_step = np.empty((num_steps, num_lanes), "<u4")
    for row in ids_by_step:
        unit = width // model.total
        row[:] = step_ids = model.find((code // unit).astype(np.int32))
        start, mass = model.interval(step_ids)
        code -= unit * start.astype(np.uint64)
        width = unit * mass.astype(np.uint64)
        renorm_lanes = np.flatnonzero(width < _DIGIT)
        code[renorm_lanes] = code[renorm_lanes] << _DIGIT_BITS | digits.take(
            cursor[renorm_lanes]
        )
        width[renorm_lanes] <<= _DIGIT_BITS
        cursor[renorm_lanes] += 1
        model.learn(step_ids)
    ids = ids_by_step.T.ravel()[:num_ids]
    if _crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // LANE_IDS))
    return num_lanes, -(-num_ids // num_lanes)


def _build_block_prefix(body: bytes) -> bytes:
    return MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
