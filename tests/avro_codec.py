"""Pure-Python reference Avro codec for flat records, used to verify the column expressions."""

from __future__ import annotations

import io
import json

FIXED_SIZES = {"boolean": 1, "float": 4, "double": 8}


def record_schema(*fields) -> str:
    """Build a record's schema JSON from (name, type) or (name, type, default) tuples."""
    field_defs = [dict(zip(("name", "type", "default"), field)) for field in fields]
    return json.dumps({"type": "record", "name": "User", "fields": field_defs})


def branches(field_type) -> list[str]:
    types = field_type if isinstance(field_type, list) else [field_type]
    return [entry["type"] if isinstance(entry, dict) else entry for entry in types]


def integer(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = b""
    while zigzag > 127:
        encoded += bytes([zigzag % 128 + 128])
        zigzag //= 128
    return encoded + bytes([zigzag])


def string(text: str) -> bytes:
    return integer(len(text.encode())) + text.encode()


def frame_message(schema_id: int, *parts: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(parts)


def decode(
    payload: bytes | None, schemas: dict[int, list[dict]]
) -> tuple[int, dict] | None:
    """The schema id and each field's (type, value), or None for a payload that cannot be decoded."""
    if (
        not payload
        or len(payload) < 5
        or payload[0]
        or int.from_bytes(payload[1:5], "big") not in schemas
    ):
        return None
    schema_id = int.from_bytes(payload[1:5], "big")
    body = io.BytesIO(payload[5:])
    try:
        return schema_id, {
            field["name"]: _read_value(body, field["type"])
            for field in schemas[schema_id]
        }
    except ValueError:
        return None


def _read_bytes(body: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(body.getbuffer()) - body.tell():
        raise ValueError("cut off")
    return body.read(size)


def _read_integer(body: io.BytesIO, bits: int) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_bytes(body, 1)
        zigzag |= byte % 128 << shift
        if byte < 128 and zigzag < 2**bits:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("integer too long")


def _read_value(body: io.BytesIO, field_type) -> tuple[str, object]:
    branch_index = _read_integer(body, 32) if isinstance(field_type, list) else 0
    if not 0 <= branch_index < len(branches(field_type)):
        raise ValueError("no such branch")
    type_name = branches(field_type)[branch_index]
    if type_name == "null":
        return type_name, None
    if type_name in ("int", "long"):
        return type_name, _read_integer(body, 32 if type_name == "int" else 64)
    if type_name in FIXED_SIZES:
        return type_name, _read_bytes(body, FIXED_SIZES[type_name])
    if type_name not in ("string", "bytes"):
        raise ValueError("not a primitive")
    content = _read_bytes(body, _read_integer(body, 64))
    return type_name, content.decode() if type_name == "string" else content
