"""Decode binary Avro records with primitive fields from the Schema Registry wire format.

Spark's optional Avro module takes one schema per query. Here each row identifies its writer schema,
so a topic with mixed schema versions is read in one pass without an extra jar. A field's offset
depends on all preceding fields, which is slow to compute with column expressions. Decoding is
instead vectorized with NumPy across all payloads in an Arrow batch, one field at a time.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Collection, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5

# Not a valid Avro name, so it cannot collide with a record field.
ERROR_FIELD = "fault of record"

# Compatible writer types for each primitive reader type, per Avro's schema resolution rules.
COMPATIBLE_WRITER_TYPES = {
    "null": ("null",),
    "boolean": ("boolean",),
    "int": ("int",),
    "long": ("int", "long"),
    "float": ("int", "long", "float"),
    "double": ("int", "long", "float", "double"),
    "bytes": ("bytes", "string"),
    "string": ("bytes", "string"),
}

_FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_INTEGER_BITS = {"int": 32, "long": 64}
_ARROW_TYPES = {
    "string": pa.string(),
    "text": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
}
_READABLE_TYPES = {
    **COMPATIBLE_WRITER_TYPES,
    "text": (*COMPATIBLE_WRITER_TYPES["string"], *COMPATIBLE_WRITER_TYPES["long"]),
}


def extract_schema_id(payload: Column) -> Column:
    """Return the payload's schema id, or null if it has no valid wire-format header."""
    has_header = (F.length(payload) >= HEADER_BYTES) & (
        F.substring(payload, 1, 1) == F.lit(b"\x00")
    )
    return F.when(
        has_header, F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    )


def get_field_types(field: Mapping[str, Any]) -> tuple[str, ...]:
    """Return a schema field's type names: one per union branch, or a single name for a non-union field."""
    types = field["type"] if isinstance(field["type"], list) else [field["type"]]
    return tuple(entry["type"] if isinstance(entry, dict) else entry for entry in types)


def read_record(
    payload: Column,
    schema_key: Column,
    get_schema: Callable[[Any], str | None],
    reader_types: Mapping[str, str],
    allowed_type_sets: Collection[set[str]] | None = None,
) -> Column:
    """Decode a wire-format record into a struct with the field names and types in `reader_types`.

    `get_schema` maps a `schema_key` to the writer schema as JSON; if it returns None, the struct is
    null. The reader type `text` returns strings unchanged and integers as decimal strings.

    A field is null if the writer schema lacks it. Otherwise it holds `value` and `is_readable`, which
    indicates whether the writer type is null or compatible with the reader type. `ERROR_FIELD` is
    `malformed` for a corrupt record. It is `unsupported_schema` unless every writer field is a primitive
    or a union of primitives and matches one of `allowed_type_sets`, if given. Trailing bytes are ignored.
    """
    fields = [
        (
            name,
            pa.struct(
                [("value", _ARROW_TYPES[reader_type]), ("is_readable", pa.bool_())]
            ),
        )
        for name, reader_type in reader_types.items()
    ]
    record_type = pa.struct([*fields, (ERROR_FIELD, pa.string())])

    def is_supported(field: Mapping[str, Any]) -> bool:
        branches = set(get_field_types(field))
        return branches <= COMPATIBLE_WRITER_TYPES.keys() and (
            allowed_type_sets is None or branches in allowed_type_sets
        )

    def read_group(payloads: pa.Array, schema: str | None) -> pa.Array:
        if schema is None:
            return pa.nulls(len(payloads), record_type)
        writer_fields = json.loads(schema)["fields"]
        if not all(map(is_supported, writer_fields)):
            return pa.repeat(
                pa.scalar({ERROR_FIELD: "unsupported_schema"}, record_type),
                len(payloads),
            )
        cursors = _Cursors(payloads)
        decoded = {
            field["name"]: cursors.read_field(
                field, reader_types.get(field["name"], "long")
            )
            for field in writer_fields
        }
        columns = [
            decoded.get(name, pa.nulls(len(payloads), field_type))
            for name, field_type in fields
        ]
        errors = pc.if_else(cursors.is_sound, None, "malformed")
        return pa.StructArray.from_arrays([*columns, errors], fields=list(record_type))

    def read_avro(payloads: pa.Array, keys: pa.Array) -> pa.Array:
        encoded_keys = keys.dictionary_encode(null_encoding="encode")
        group_indices = [
            np.flatnonzero(encoded_keys.indices.to_numpy() == code)
            for code in range(len(encoded_keys.dictionary))
        ]
        schemas = map(get_schema, encoded_keys.dictionary.to_pylist())
        groups = [
            read_group(payloads.take(indices), schema)
            for indices, schema in zip(group_indices, schemas)
        ]
        return pa.concat_arrays(groups).take(np.argsort(np.concatenate(group_indices)))

    return F.arrow_udf(read_avro, from_arrow_type(record_type))(payload, schema_key)


class _Cursors:
    """Track a read offset for each payload in a batch. Methods advance the offsets selected by `mask`."""

    def __init__(self, payloads: pa.Array) -> None:
        _, offsets, self.buffer = payloads.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(payloads) + 1)
        self.at = bounds[:-1] + HEADER_BYTES
        self.end = bounds[1:]
        self.is_sound = np.ones(len(payloads), bool)

    def read_field(self, field: Mapping[str, Any], reader_type: str) -> pa.Array:
        """Decode the next field of every payload into a struct of `value` and `is_readable`."""
        all_rows = np.ones_like(self.is_sound)
        branch_indices = self.read_integers(
            all_rows & isinstance(field["type"], list), 32
        )
        self.is_sound &= (branch_indices >= 0) & (
            branch_indices < len(get_field_types(field))
        )
        values = pa.nulls(len(branch_indices), _ARROW_TYPES[reader_type])
        is_readable = ~all_rows
        for index, writer_type in enumerate(get_field_types(field)):
            mask = branch_indices == index
            decoded = self.read_primitives(mask, writer_type)
            if writer_type in _READABLE_TYPES[reader_type]:
                values = pc.if_else(
                    mask & self.is_sound, decoded.cast(values.type, safe=False), values
                )
            is_readable |= mask & (writer_type == "null")
        return pa.StructArray.from_arrays(
            [values, pc.or_(is_readable, values.is_valid())], ["value", "is_readable"]
        )

    def read_primitives(self, mask: np.ndarray, writer_type: str) -> pa.Array | None:
        """Decode ints and longs as integers, and strings and bytes as UTF-8. Skip other types and return None."""
        if writer_type in _FIXED_SIZES:
            self.skip(mask * _FIXED_SIZES[writer_type])
            return None
        if writer_type in _INTEGER_BITS:
            return pa.array(self.read_integers(mask, _INTEGER_BITS[writer_type]))
        strings = _decode_utf8(self.read_bytes(mask))
        if writer_type == "string":
            self.is_sound &= strings.is_valid().to_numpy(zero_copy_only=False)
        return strings

    def read_integers(self, mask: np.ndarray, bits: int) -> np.ndarray:
        """Decode zigzag varints, returning 0 where `mask` is false."""
        data = np.frombuffer(self.buffer, np.uint8)
        zigzag = np.zeros(len(mask), np.uint64)
        sizes = np.zeros(len(mask), np.int64)
        active_rows = np.flatnonzero(mask)
        for shift in range(0, bits, 7):
            byte = data.take(self.at[active_rows] + shift // 7, mode="clip").astype(
                np.uint64
            )
            zigzag[active_rows] |= (byte & 127) << shift
            sizes[active_rows] += 1
            if bits - shift < 7:
                self.is_sound[active_rows] &= byte < 2 ** (bits - shift)
            active_rows = active_rows[byte > 127]
        self.skip(sizes)
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def read_bytes(self, mask: np.ndarray) -> pa.Array:
        """Read length-prefixed bytes, returning empty values where `mask` is false."""
        sizes = self.read_integers(mask, 64)
        start = self.at
        self.skip(sizes)
        # Slice the buffer at every start and end offset, then drop the gaps by taking every other slice.
        offsets = np.column_stack([start, self.at]).ravel()
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self.buffer],
        )
        return slices.take(np.arange(0, len(slices), 2))

    def skip(self, sizes: np.ndarray) -> None:
        """Advance by `sizes` bytes, marking a payload as malformed if its size is negative or out of bounds."""
        self.is_sound &= (sizes >= 0) & (sizes <= self.end - self.at)
        self.at = self.at + np.where(self.is_sound, sizes, 0)


def _decode_utf8(values: pa.Array) -> pa.Array:
    """Decode UTF-8, with null for invalid values. Arrow validates whole arrays, so bisect on failure."""
    try:
        return values.cast(pa.large_string())
    except pa.ArrowInvalid:
        if len(values) == 1:
            return pa.nulls(1, pa.large_string())
        middle = len(values) // 2
        return pa.concat_arrays(
            [_decode_utf8(values[:middle]), _decode_utf8(values[middle:])]
        )
