"""Length-delimited binary records with masked checksums, in the TFRecord format.

A record consists of the payload length (8 bytes), the length checksum (4), the payload, and the
payload checksum (4), all little-endian. Checksums are CRC-32C, masked so that checksums embedded
in the data don't weaken them.
"""

from collections.abc import Sequence

import numpy as np

from millrace.llm import arrays

FRAME_BYTES = 16

# The bit-reversed Castagnoli polynomial, and the constant TFRecord adds to a rotated checksum.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)

_LANE_BYTES = 128


def encode_tfrecords(payloads: Sequence[bytes]) -> bytes:
    """Encode `payloads` as concatenated TFRecords."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    records = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return b"".join(part for record in records for part in record)


def decode_tfrecords(records: Sequence[bytes]) -> list[bytes]:
    """Return the payloads of complete records. Raise `ValueError` on a bad length or checksum."""
    payloads = [record[12:-4] for record in records]
    if encode_tfrecords(payloads) != b"".join(records):
        raise ValueError("a record is damaged: its length or a checksum doesn't match")
    return payloads


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A zero-initialized CRC is linear and ignores leading zeros, so messages are left-padded and
    split into lanes for vectorized processing. Each lane's CRC is then shifted to the end of its
    message, and the results are combined with XOR.
    """
    lengths = np.array([len(message) for message in messages], np.int64)
    n_lanes = lengths // _LANE_BYTES + 1
    sizes = (n_lanes * _LANE_BYTES).tolist()
    padded = b"".join(
        message.rjust(size, b"\0") for message, size in zip(messages, sizes)
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    tables = _build_crc_shift_tables(max(sizes, default=_LANE_BYTES).bit_length())

    registers = np.zeros(len(lanes), np.uint32)
    for words in lanes.T:
        registers = _apply_crc_shift_table(tables[2], registers ^ words)
    trailing_lanes = (n_lanes - 1).repeat(n_lanes) - arrays.concat_ranges(0, n_lanes)
    registers = _shift_crc_registers(registers, trailing_lanes * _LANE_BYTES, tables)
    initial = _shift_crc_registers(
        np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths, tables
    )
    return ~(
        np.bitwise_xor.reduceat(registers, arrays.lengths_to_offsets(n_lanes)[:-1])
        ^ initial
    )


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    masked = (checksums >> 15 | checksums << 17) + _MASK_DELTA
    return [value.to_bytes(4, "little") for value in masked.tolist()]


def _build_crc_shift_tables(n_tables: int) -> list[np.ndarray]:
    """Build 4 x 256 bytewise lookup tables that advance a CRC by 1, 2, 4, ... zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * _POLYNOMIAL
    tables = [table]
    while len(tables) < n_tables:
        tables.append(_apply_crc_shift_table(tables[-1], tables[-1]))
    return tables


def _apply_crc_shift_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    result = table[0].take(registers & 255)
    for byte in range(1, 4):
        result ^= table[byte].take(registers >> 8 * byte & 255)
    return result


def _shift_crc_registers(
    registers: np.ndarray, byte_counts: np.ndarray, tables: list[np.ndarray]
) -> np.ndarray:
    for bit, table in enumerate(tables):
        indices = np.flatnonzero(byte_counts >> bit & 1)
        registers[indices] = _apply_crc_shift_table(table, registers[indices])
    return registers
