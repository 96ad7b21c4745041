"""Greedy string tiling with running Karp-Rabin matching.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
The longest common substring of two sequences becomes a tile, its tokens are marked in both, and the
search repeats on unmarked tokens. Tiles can occur in any order, so reordered passages still match.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_FIRST_SEARCH_LENGTH = 16

# Base and prime modulus of the rolling hash.
_BASE = 1_000_003
_MODULUS = (1 << 61) - 1

# A sequence in which the marked tokens have been replaced by None.
_Unmarked = list[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Return tiles of at least `min_length` tokens, ordered longest first, then by start position.

    The search length is halved whenever no match of that length remains, so long matches are found
    and marked before the many short matches inside them are considered.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(_FIRST_SEARCH_LENGTH, min_length)
    while True:
        queue = list(_maximal_matches(pattern, text, search_length))
        heapq.heapify(queue)
        while queue:
            match = negative_size, p, t = heapq.heappop(queue)
            parts = list(_unmarked_parts(pattern, text, p, t, -negative_size))
            if parts == [match]:
                tiles.append(Tile(p, t, size := -negative_size))
                pattern[p : p + size] = text[t : t + size] = [None] * size
                continue
            for part in parts:
                if -part[0] >= search_length:
                    heapq.heappush(queue, part)
        if search_length == min_length or not any(
            token is not None for token in pattern
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _maximal_matches(
    pattern: _Unmarked, text: _Unmarked, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (-size, pattern start, text start) for maximal unmarked matches >= `min_length`."""

    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    starts_by_hash = defaultdict(list)
    for p, hash_value in _rolling_hashes(pattern, min_length):
        starts_by_hash[hash_value].append(p)
    for t, hash_value in _rolling_hashes(text, min_length):
        for p in starts_by_hash.get(hash_value, ()):
            if tokens_match(p - 1, t - 1):
                continue
            size = 0
            while tokens_match(p + size, t + size):
                size += 1
            if size >= min_length:
                yield -size, p, t


def _rolling_hashes(tokens: _Unmarked, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of each window of `length` unmarked tokens."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    hash_value = 0
    run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        outgoing = tokens[position - length] if run_length > length else 0
        hash_value = (
            hash_value * _BASE + token - outgoing * outgoing_weight
        ) % _MODULUS
        if run_length >= length:
            yield position - length + 1, hash_value


def _unmarked_parts(
    pattern: _Unmarked, text: _Unmarked, p: int, t: int, size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the segments of a match that are still unmarked in both sequences."""
    pairs = zip(pattern[p : p + size], text[t : t + size])
    for is_marked, run in groupby(None in pair for pair in pairs):
        run_length = len(list(run))
        if not is_marked:
            yield -run_length, p, t
        p, t = p + run_length, t + run_length
