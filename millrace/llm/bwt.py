"""Column-wise suffix sorting for large collections of short strings.

This is the BCR construction with LCP values (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
construction for next-generation sequencing datasets", WABI 2012). Each pass sequentially reads the
partial Burrows-Wheeler transform (BWT) and LCP array from a file, inserts one more suffix of
every string, and writes the next file. Suffixes are never compared directly.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np

from millrace.llm.tasks import resolve_filesystem

END = 0


class PassFiles:
    """Temporary file storage for the BWT and LCP array between passes."""

    def __init__(self, shared_uri: str) -> None:
        self._files, base_path = resolve_filesystem(shared_uri)
        self._folder = f"{base_path}/millrace-bwt-{uuid.uuid4().hex}"
        self._path = f"{self._folder}/pass"

    @contextmanager
    def opened(self) -> Iterator["PassFiles"]:
        """Create a directory unique to this task attempt and delete it on exit."""
        self._files.create_dir(self._folder)
        try:
            yield self
        finally:
            self._files.delete_dir(self._folder)

    def put(self, bwt: np.ndarray, lcp: np.ndarray) -> None:
        with self._files.open_output_stream(self._path) as file:
            file.write(bwt)
            file.write(lcp)

    def take(self, lcp_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        with self._files.open_input_file(self._path) as file:
            content = np.frombuffer(file.read_buffer(), np.uint8)
        self._files.delete_file(self._path)
        size = len(content) // (1 + lcp_dtype.itemsize)
        return content[:size], content[size:].view(lcp_dtype)


def sort_suffixes(
    strings: np.ndarray, files: PassFiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse suffix array and LCP array for the rows of a byte matrix.

    Rows are padded with `END`, which must not occur within a string. `ranks[i, j]` is the rank of
    the suffix of string `i` starting at column `j`, and `lcp[r]` is the length of the longest
    common prefix of the suffixes at ranks `r - 1` and `r`. Empty suffixes sort first, and common
    prefixes never extend past the end of a string.
    """
    width = strings.shape[1]
    lengths = np.count_nonzero(strings, axis=1)
    lcp_dtype = np.min_scalar_type(width)
    prev_symbols = np.vstack([np.full(len(strings), END, np.uint8), strings.T])

    # Active strings and the ranks of their most recently inserted suffixes, ordered by rank.
    active = ranks = np.empty(0, np.intp)
    end_ranks = np.empty(len(strings), np.intp)
    files.put(np.empty(0, np.uint8), np.empty(0, lcp_dtype))
    for column in range(width, -1, -1):
        bwt, lcp = files.take(lcp_dtype)
        newly_active = np.flatnonzero(lengths == column)
        n_ends = len(active) + len(newly_active)
        end_ranks[newly_active] = np.arange(len(active), n_ends)

        # A stable sort by symbol gives the order of the suffixes after prepending that symbol.
        symbol_order = np.argsort(bwt, kind="stable")
        is_latest = np.zeros(len(bwt), bool)
        is_latest[ranks] = True
        extended = np.flatnonzero(is_latest.take(symbol_order))
        active = np.concatenate(
            [newly_active, active[np.argsort(bwt[ranks], kind="stable")]]
        )
        ranks = np.concatenate([end_ranks[newly_active], n_ends + extended])

        is_old = np.ones(len(bwt) + n_ends, bool)
        is_old[ranks] = False
        next_bwt = np.empty(len(is_old), np.uint8)
        next_lcp = np.zeros(len(is_old), lcp_dtype)
        next_bwt[is_old], next_lcp[is_old] = bwt, lcp
        next_bwt[ranks] = prev_symbols[column, active]
        for changed in (extended[extended > 0], extended[extended + 1 < len(bwt)] + 1):
            left_ranks = symbol_order[changed - 1]
            right_ranks = symbol_order[changed]
            next_lcp[n_ends + changed] = _extended_lcp(
                bwt, lcp, left_ranks, right_ranks
            )
        files.put(next_bwt, next_lcp)

    bwt, lcp = files.take(lcp_dtype)
    return _compute_suffix_ranks(bwt, end_ranks, lengths, width), lcp


def _extended_lcp(
    bwt: np.ndarray, lcp: np.ndarray, left_ranks: np.ndarray, right_ranks: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair after prepending each suffix's BWT symbol."""
    prefix_lengths = np.zeros(len(left_ranks), lcp.dtype)
    # Use descending order so `reduceat` does no work on the gaps between ranges.
    matches = np.flatnonzero(bwt[left_ranks] == bwt[right_ranks])[::-1]
    bounds = np.column_stack([left_ranks[matches], right_ranks[matches]]).ravel()
    prefix_lengths[matches] = np.minimum.reduceat(np.roll(lcp, -1), bounds)[::2] + 1
    return prefix_lengths


def _compute_suffix_ranks(
    bwt: np.ndarray, end_ranks: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Rank every suffix by following the last-to-first (LF) mapping from each string's end."""
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    ranks = np.empty((width, len(lengths)), np.intp)
    current = end_ranks
    for column in reversed(range(width)):
        ranks[column] = current = np.where(
            lengths > column, lf_mapping[current], current
        )
    return ranks.T
