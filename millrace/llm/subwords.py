"""Encode text as subword token ids using a pretrained vocabulary."""

import json
import os
import re
import string
from base64 import b64decode
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from millrace.llm import arrays

# Memory budget per Python worker for caching the token ids of previously encoded pieces.
_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_BYTES = 130

_PIECES_PER_CALL = 256

# Pre-tokenization regex for byte-level BPE. A `.tiktoken` ranks file does not include it.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SubwordEncoder:
    """A broadcast tokenizer, so its file does not need to exist on the executors.

    The file is a `.json` definition for the `tokenizers` library, or `.tiktoken` ranks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        self._load = _from_ranks if path.endswith(".tiktoken") else _from_definition
        self.vocabulary_size, _ = self._load(content)
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, without truncating or adding special tokens."""
        # Workers reuse broadcast values across tasks, so cache the loaded encoder there.
        worker_state = self._shared.value
        if "encode" not in worker_state:
            _, worker_state["encode"] = self._load(worker_state["content"])
        return worker_state["encode"](texts)


def _from_ranks(content: str) -> tuple[int, _Encode]:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    encoding = Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_pieces(pieces: np.ndarray) -> list[int]:
        return list(
            chain.from_iterable(
                map(encoding.encode_ordinary, map(bytes.decode, pieces))
            )
        )

    return (
        len(ranks),
        _CachedPieceEncoder(
            encode_pieces, list(map(len, sorted(ranks, key=ranks.get)))
        ).encode,
    )


def _from_definition(content: str) -> tuple[int, _Encode]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = tokenizer.get_vocab_size()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoded.ids for encoded in encode(texts.to_pylist())]
        return arrays.unpack_list_array(pa.array(ids, pa.list_(pa.uint32())))

    def encode_pieces(pieces: np.ndarray) -> list[int]:
        # Fewer, longer inputs encode faster, so join pieces wherever the regex will re-split them.
        chunks = re.sub(rb"\xff(?= [A-Za-z0-9])", b"", b"\xff".join(pieces)).split(
            b"\xff"
        )
        return encode([list(map(bytes.decode, chunks))], is_pretokenized=True)[0].ids

    if not _is_plain_byte_level(json.loads(content)):
        return vocab_size, encode_texts
    token_bytes = [
        len(tokenizer.id_to_token(token_id) or "") for token_id in range(vocab_size)
    ]
    return vocab_size, _CachedPieceEncoder(encode_pieces, token_bytes).encode


class _CachedPieceEncoder:
    """Caches a byte-level tokenizer's ids per distinct word without changing its output."""

    def __init__(
        self, encode_pieces: Callable[[np.ndarray], list], token_bytes: list[int]
    ) -> None:
        self._encode_pieces = encode_pieces
        self._token_bytes = np.array(token_bytes)
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.unpack_binary_array(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces, piece_indices = arrays.dictionary_encode(
            arrays.binary_array(data, split_points)
        )
        encoded = pa.array(
            self._packed_ids(pieces.to_numpy(zero_copy_only=False)), pa.binary()
        )
        packed, piece_offsets = arrays.unpack_binary_array(encoded.take(piece_indices))
        return (
            packed.view(np.uint32),
            piece_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _packed_ids(self, pieces: np.ndarray) -> list[bytes]:
        packed = list(map(self._memo.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            for index, ids in zip(indices, self._encode_new(pieces[indices])):
                packed[index] = ids
        return packed

    def _encode_new(self, pieces: np.ndarray) -> list[bytes]:
        ids = np.array(self._encode_pieces(pieces), np.uint32)
        piece_starts = arrays.lengths_to_offsets(list(map(len, pieces)))
        bounds = 4 * np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), piece_starts
        )
        content = ids.tobytes()
        packed = [content[start:end] for start, end in pairwise(bounds.tolist())]
        if self._memo_bytes < _CACHE_BYTES:
            self._memo.update(zip(pieces, packed))
            self._memo_bytes += (
                piece_starts[-1] + len(content) + _CACHE_ENTRY_BYTES * len(pieces)
            )
        return packed


def _is_plain_byte_level(definition: dict) -> bool:
    """Check whether a tokenizer's only preprocessing is the standard byte-level regex split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(map(_is_unsplittable_token, definition["added_tokens"]))
    )


def _is_unsplittable_token(added_token: dict) -> bool:
    is_literal = not any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return is_literal and set(added_token["content"]) <= {
        *string.ascii_letters,
        *"<|/_>",
    }


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex starts a new piece regardless of context."""

    def char_mask(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(content.translate(table), bool)

    content = data.tobytes()
    is_alphanumeric = char_mask(string.ascii_letters + string.digits)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_alphanumeric[:-1] & char_mask(" \n.,;:!?")[1:]
    is_split_point[1:-1] |= char_mask(string.punctuation)[:-1] & char_mask(" \n")[1:]
    is_split_point[:-2] |= char_mask(" ")[:-1] & is_alphanumeric[1:]
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
