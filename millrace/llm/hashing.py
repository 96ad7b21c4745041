"""Vectorized hashing of words and n-grams."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import unpack_binary_array

# Odd 64-bit and 32-bit multipliers derived from the golden ratio, for polynomial hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_MULTIPLIER = np.uint32(0x9E3779B1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad texts with a space on each side and return the flat code points and padded lengths."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    decoded = str(unpack_binary_array(padded)[0], "utf-8")
    return (
        np.frombuffer(decoded.encode("utf-32-le"), np.uint32),
        pc.utf8_length(padded).to_numpy(),
    )


def ngram_hashes(
    symbols: np.ndarray, row_ids: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield 32-bit n-gram hashes and row ids for each length, skipping n-grams that span rows."""
    hashes = np.ones(len(symbols) + 1, np.uint32)
    for length in range(1, max(lengths) + 1):
        hashes = (hashes[:-1] + symbols[length - 1 :]) * _SHORT_MULTIPLIER
        if length in lengths:
            end_row_ids = row_ids[length - 1 :]
            is_same_row = row_ids[: len(hashes)] == end_row_ids
            yield hashes[is_same_row], end_row_ids[is_same_row]
