"""Encode binary Avro in the Schema Registry wire format using column expressions, with no extra jar.

A payload is a zero magic byte, a 4-byte big-endian schema id and the record's fields in schema order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def frame_header(schema_id: int) -> Column:
    """Return the wire-format header for `schema_id`."""
    return F.lit(b"\x00" + schema_id.to_bytes(4, "big"))


def write_integer(number: Column) -> Column:
    """Encode an Avro int or long as a zigzag varint."""
    number = number.cast("bigint")
    zigzag = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))

    def append_byte(acc: Column, shift: Column) -> Column:
        remaining = F.call_function("shiftrightunsigned", zigzag, shift)
        byte = F.when(remaining.between(0, 127), remaining).otherwise(
            remaining.bitwiseAND(127) + 128
        )
        return F.when(remaining == 0, acc).otherwise(
            F.concat(acc, F.unhex(F.hex(byte)))
        )

    multibyte_varint = F.aggregate(
        F.sequence(F.lit(0), F.lit(63), F.lit(7)), F.lit(b""), append_byte
    )
    return F.when(zigzag.between(0, 127), F.char(zigzag).cast("binary")).when(
        zigzag.isNotNull(), multibyte_varint
    )


def write_string(text: Column) -> Column:
    """Encode an Avro string as its byte length followed by its UTF-8 bytes."""
    return F.concat(write_integer(F.octet_length(text)), text.cast("binary"))
