"""Codec for framed Avro: a zero magic byte, a 4-byte big-endian schema id and one binary record.

Spark's optional Avro module ignores trailing bytes and invalid UTF-8, so it can't distinguish
corrupt records from valid ones. This codec is vectorized over Arrow batches, one field at a
time, with no per-record Python calls.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from millrace.functions.records import with_defaults
from millrace.functions.scalars import DOUBLE_SIZE
from millrace.schemas import Field, RecordSchema, SchemasById

MAGIC = b"\x00"
HEADER_SIZE = 5

# A varint stores seven bits per byte; the high bit is the continuation flag.
_MAX_LONG_BYTES = 10
_ARROW_TYPES = {"string": pa.binary(), "long": pa.int64(), "double": pa.float64()}


def encode_frame(record: Column, schema_id: int, schema: RecordSchema) -> Column:
    """Encode a record as a frame, applying field defaults.

    Returns null if the record is null or is missing a required field.
    """

    def encode(records: pa.Array) -> pa.Array:
        writers = {
            "string": _write_strings,
            "long": _write_longs,
            "double": _write_doubles,
        }
        parts = (
            writers[f.type](values)
            for f, values in zip(schema.fields, records.flatten())
        )
        return pc.binary_join_element_wise(_build_header(schema_id), *parts, b"")

    return F.arrow_udf(encode, BinaryType())(with_defaults(record, schema))


def frame_schema_id(frame: Column) -> Column:
    """Return the schema id from a frame's header, or null if there is no valid header."""
    has_header = (F.length(frame) >= HEADER_SIZE) & (
        F.substring(frame, 1, 1) == F.lit(MAGIC)
    )
    schema_id_hex = F.hex(F.substring(frame, 2, HEADER_SIZE - 1))
    return F.when(has_header, F.conv(schema_id_hex, 16, 10).cast("long"))


def split_frame(frame: Column, schemas: SchemasById) -> Column:
    """Parse a frame into a struct with the fields of all `schemas`, leaving strings as binary.

    Returns null unless the payload is exactly one record of the schema identified by the header.
    Fields missing from that schema get their defaults. Store the result in a separate column and
    pass that column to `decode_record`.
    """
    schemas = dict(schemas)
    fields = _merge_schema_fields(schemas)
    return_type = StructType()
    for field in fields:
        return_type.add(
            field.name, BinaryType() if field.type == "string" else field.spark_type
        )

    def split(frames: pa.Array) -> pa.Array:
        return _split_batch(frames, schemas, fields)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in a downstream filter.
    return F.arrow_udf(split, return_type).asNondeterministic()(frame)


def decode_record(raw_record: Column, schemas: SchemasById) -> Column:
    """Convert `split_frame` output to a typed record, or null if any string is invalid UTF-8."""
    fields = _merge_schema_fields(schemas)
    is_valid = raw_record.isNotNull()
    for field in fields:
        if field.type == "string":
            text = raw_record[field.name].cast("string")
            is_valid &= text.isNull() | F.is_valid_utf8(text)
    values = (raw_record[f.name].cast(f.spark_type).alias(f.name) for f in fields)
    return F.when(is_valid, F.struct(*values))


def _build_header(schema_id: int) -> bytes:
    return MAGIC + schema_id.to_bytes(HEADER_SIZE - len(MAGIC), "big")


def _write_longs(numbers: pa.Array) -> pa.Array:
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    varints = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _matrix_to_binary_array(
        varints, (shifted > 0) | (shifts == 0), nulls_from=numbers
    )


def _write_doubles(numbers: pa.Array) -> pa.Array:
    data = (
        numbers.fill_null(0.0)
        .to_numpy()
        .astype("<f8")
        .view(np.uint8)
        .reshape(-1, DOUBLE_SIZE)
    )
    return _matrix_to_binary_array(data, np.ones(data.shape, bool), nulls_from=numbers)


def _write_strings(texts: pa.Array) -> pa.Array:
    data = texts.cast(pa.binary())
    return pc.binary_join_element_wise(_write_longs(pc.binary_length(data)), data, b"")


def _matrix_to_binary_array(
    matrix: np.ndarray, mask: np.ndarray, nulls_from: pa.Array
) -> pa.Array:
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix[mask])]
    rows = pa.Array.from_buffers(pa.binary(), len(matrix), buffers)
    return pc.if_else(nulls_from.is_valid(), rows, None)


def _merge_schema_fields(schemas: SchemasById) -> list[Field]:
    """Merge the fields of all schemas. The highest schema id sets a field's order and default."""
    fields: dict[str, Field] = {}
    for schema_id in sorted(schemas, reverse=True):
        for field in schemas[schema_id].fields:
            if fields.setdefault(field.name, field).type != field.type:
                raise ValueError(
                    f"the schemas disagree on the type of field {field.name}"
                )
    return list(fields.values())


def _split_batch(
    frames: pa.Array, schemas: SchemasById, fields: Sequence[Field]
) -> pa.Array:
    struct_type = pa.struct(
        [(field.name, _ARROW_TYPES[field.type]) for field in fields]
    )
    records = [pa.nulls(1, struct_type)]
    record_indices = np.zeros(len(frames), np.int64)
    for schema_id, schema in schemas.items():
        rows = pc.indices_nonzero(
            pc.starts_with(frames, _build_header(schema_id))
        ).to_numpy()
        if not len(rows):
            continue
        reader = _FrameReader(frames.take(rows))
        decoders = {
            "string": reader.strings,
            "long": reader.longs,
            "double": reader.doubles,
        }
        columns = {field.name: decoders[field.type]() for field in schema.fields}
        for field in fields:
            default = pa.scalar(field.default, _ARROW_TYPES[field.type])
            columns.setdefault(field.name, pa.repeat(default, len(rows)))
        positions = sum(map(len, records)) + np.arange(len(rows))
        record_indices[rows] = np.where(reader.ended_exactly(), positions, 0)
        records.append(
            pa.StructArray.from_arrays(
                [columns[f.name] for f in fields], type=struct_type
            )
        )
    return pa.concat_arrays(records).take(record_indices)


class _FrameReader:
    """Vectorized reader with one cursor per frame.

    An out-of-bounds read marks the frame as corrupt and does not advance its cursor.
    """

    def __init__(self, frames: pa.Array) -> None:
        _, offsets, self._buffer = frames.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(frames) + 1)
        self._bytes = np.frombuffer(self._buffer, np.uint8)
        self._at = bounds[:-1] + HEADER_SIZE
        self._end = bounds[1:]
        self._sound = np.ones(len(frames), bool)

    def ended_exactly(self) -> np.ndarray:
        return self._sound & (self._at == self._end)

    def longs(self) -> np.ndarray:
        zigzag = np.zeros(len(self._at), np.uint64)
        has_more = self._sound.copy()
        for index in range(_MAX_LONG_BYTES):
            byte = self._bytes.take(self._advance(has_more), mode="clip") * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            if index == _MAX_LONG_BYTES - 1:
                self._sound &= byte <= 1
            has_more = self._sound & (byte >= 0x80)
            if not has_more.any():
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def doubles(self) -> np.ndarray:
        byte_indices = self._advance(DOUBLE_SIZE)[:, None] + np.arange(DOUBLE_SIZE)
        return self._bytes.take(byte_indices, mode="clip").view("<f8").ravel()

    def strings(self) -> pa.Array:
        starts = self._advance(self.longs())
        # These offsets split the buffer into strings (even indices) and the gaps between (odd).
        offsets = np.column_stack([starts, self._at]).ravel()
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self._buffer],
        )
        return segments.take(np.arange(0, len(segments), 2)).cast(pa.binary())

    def _advance(self, sizes: np.ndarray | int) -> np.ndarray:
        """Advance the cursors by `sizes` bytes and return their previous positions."""
        starts = self._at
        self._sound &= (sizes >= 0) & (sizes <= self._end - starts)
        self._at = starts + np.where(self._sound, sizes, 0)
        return starts
