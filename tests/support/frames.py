"""Pure-Python reference codec for Avro frames, used to verify the library's implementation."""

import io
import struct

from millrace.plans.shop import SCHEMAS


def encode_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def encode(schema_id: int, record: dict) -> bytes:
    frame = struct.pack(">bi", 0, schema_id)
    for field in SCHEMAS[schema_id].fields:
        value = field.default if record[field.name] is None else record[field.name]
        if field.type == "string":
            frame += encode_long(len(value.encode())) + value.encode()
        elif field.type == "long":
            frame += encode_long(value)
        else:
            frame += struct.pack("<d", value)
    return frame


def decode(schema_id: int, body: bytes) -> dict:
    """Decode a frame body. Raise ValueError unless it contains exactly one record."""
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise ValueError("not that many bytes")
        return stream.read(size)

    def read_long() -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
        if len(varint_bytes) > 10 or zigzag >= 2**64:
            raise ValueError("more than 64 bits")
        return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2

    readers = {
        "string": lambda: read_bytes(read_long()).decode(),
        "long": read_long,
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
    }
    record = {field.name: readers[field.type]() for field in SCHEMAS[schema_id].fields}
    if stream.read():
        raise ValueError("bytes left over")
    return record
