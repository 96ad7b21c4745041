"""Exact substring deduplication across documents, using generalized suffix arrays.

A window is `min_length` consecutive bytes of a text. A single suffix array over the corpus would
need one pass per byte of its longest text and could not be partitioned, so texts are first split
into short, overlapping segments such that identical windows always go to the same bucket:

1. A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings. Adjacent
   windows with the same anchor form a segment. Anchors are counted across the corpus, and a
   segment whose anchor occurs only once cannot contain a duplicate.
2. The remaining segments are shuffled to their anchor's bucket and deduplicated. `millrace.llm.bwt`
   sorts the suffixes of those that still share an anchor. Identical windows are then adjacent with
   a long common prefix, which identifies the first document containing each.
3. The results are sent back to the texts, and every window seen in an earlier document is removed.

Texts are shuffled once, into shards of a few megabytes. A shard sends each distinct anchor or
segment once, and the windows of a hot anchor are spread across buckets, so neither heavily
duplicated documents nor frequent phrases cause skew. Hashes are used only for partitioning;
matches are determined by comparing bytes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.llm import arrays, bwt
from millrace.llm.hashing import MULTIPLIER, splitmix64_mix
from millrace.operators.skew import num_shuffle_partitions
from millrace.session import get_shared_dir
from millrace.sources.paths import SharedPath

_UNIQUE, _SHARED, _HOT = range(3)

# Each window of a segment takes one bit of a signed 32-bit mask.
_MAX_WINDOWS = 31

# Batch sizes that keep each step's arrays within the CPU cache.
_SEGMENTS_PER_ARRAY = 6000
_HASHED_BYTES = 1 << 16

_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "shard int, bucket int, anchors array<int>, counts array<int>"
_ANCHOR_STATUS_SCHEMA = "shard int, bucket int, verdicts array<tinyint>"
_SEGMENTS_SCHEMA = (
    "shard int, bucket int, doc_ids array<long>, routes array<int>, segments binary"
)
_MASKS_SCHEMA = "shard int, bucket int, masks array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    hot_anchor_count: int = 50_000,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that occur in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (byte offsets,
    end exclusive) and the `kept` bytes. `kept` is binary because a span may end mid-character.
    Matching uses the original texts as UTF-8, not what remains of them after removal.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained; null ids sort last. `shard_bytes` and `hot_anchor_count` only affect partitioning.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    spark = documents.sparkSession
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    shared_dir = SharedPath(spark, get_shared_dir(spark)).uri()
    search = _DuplicateSearch(min_length, n_shards, hot_anchor_count, shared_dir)

    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
    sharded = texts.withColumn("shard", shard).repartition(
        num_shuffle_partitions(texts), "shard"
    )

    def group_by_shard() -> GroupedData:
        # New column ids avoid ambiguous references between the three uses, which share one shuffle.
        return sharded.toDF(*sharded.columns).groupBy("shard")

    anchor_statuses = (
        group_by_shard()
        .applyInArrow(lambda rows: search.list_anchors(rows), _ANCHORS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: search.judge_anchors(requests), _ANCHOR_STATUS_SCHEMA
        )
    )
    masks = (
        group_by_shard()
        .cogroup(anchor_statuses.groupBy("shard"))
        .applyInArrow(
            lambda rows, responses: search.list_segments(rows, responses),
            _SEGMENTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(lambda requests: search.match_segments(requests), _MASKS_SCHEMA)
    )
    return (
        group_by_shard()
        .cogroup(
            anchor_statuses.unionByName(masks, allowMissingColumns=True).groupBy(
                "shard"
            )
        )
        .applyInArrow(
            lambda rows, responses: search.cut(rows, responses), _RESULT_SCHEMA
        )
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Executor-side steps, which alternate between text shards and anchor buckets.

    Each (shard, bucket) pair exchanges one row of arrays. A response lists its values in request
    order, which the shard can recompute, so no positions are shuffled.
    """

    min_length: int
    n_buckets: int
    hot_anchor_count: int
    folder: str

    @property
    def anchor_length(self) -> int:
        return max(8, self.min_length // 16 * 8)

    @property
    def max_windows(self) -> int:
        return min(self.min_length - self.anchor_length + 1, _MAX_WINDOWS)

    @property
    def width(self) -> int:
        return self.min_length + self.max_windows - 1

    def route(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to routing keys whose upper 32 bits are the bucket id."""
        return splitmix64_mix(hashes) % np.uint64(self.n_buckets << 32)

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        anchors, counts = np.unique(_Shard(rows, self).anchors, return_counts=True)
        return _build_requests(
            rows,
            anchors,
            anchors=anchors.astype(np.int32),
            counts=counts.astype(np.int32),
        )

    def judge_anchors(self, requests: pa.Table) -> pa.Table:
        anchors, offsets = arrays.unpack_list_array(requests["anchors"])
        _, inverse = arrays.dictionary_encode(pa.array(anchors))
        totals = np.bincount(inverse, arrays.unpack_list_array(requests["counts"])[0])
        statuses = np.select(
            [totals < 2, totals < self.hot_anchor_count], [_UNIQUE, _SHARED], _HOT
        )
        return _build_responses(
            requests, "verdicts", statuses.astype(np.int8)[inverse], offsets
        )

    def list_segments(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        candidates = _Candidates(
            _Shard(rows, self), _read_responses(responses, "verdicts"), self
        )
        table = _build_requests(
            rows,
            candidates.routes,
            doc_ids=candidates.doc_ids,
            routes=candidates.routes.astype(np.int32),
        )
        compressor = zstandard.ZstdCompressor(1)
        offsets = arrays.run_offsets(candidates.routes >> 32)
        compressed = [
            compressor.compress(candidates.strings[a:b].tobytes())
            for a, b in pairwise(offsets)
        ]
        return table.append_column("segments", pa.array(compressed, pa.binary()))

    def match_segments(self, requests: pa.Table) -> pa.Table:
        decompressed = map(
            zstandard.ZstdDecompressor().decompress, requests["segments"].to_pylist()
        )
        strings = np.frombuffer(b"".join(decompressed), np.uint8).reshape(
            -1, self.width
        )
        doc_ids, offsets = arrays.unpack_list_array(requests["doc_ids"])
        distinct = _DistinctStrings(strings, doc_ids)

        # Identical windows have the same routing key, so a string with a unique key has no match.
        # The rest can be batched by key into several small suffix arrays.
        routes = arrays.unpack_list_array(requests["routes"])[0][distinct.samples]
        _, group_ids, sizes = np.unique(routes, return_inverse=True, return_counts=True)
        candidate_indices = np.flatnonzero(sizes[group_ids] > 1)
        batch_ids = (
            np.cumsum(sizes * (sizes > 1))[group_ids[candidate_indices]]
            // _SEGMENTS_PER_ARRAY
        )
        masks = np.zeros(len(routes), np.int32)
        with bwt.PassFiles(self.folder).opened() as files:
            for batch_id in np.unique(batch_ids):
                indices = candidate_indices[batch_ids == batch_id]
                batch = strings[distinct.samples[indices]]
                masks[indices] = self._repeated_windows(
                    batch, distinct.doc_ids[indices], files
                )
        return _build_responses(requests, "masks", distinct.spread(masks), offsets)

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(rows, self)
        candidates = _Candidates(shard, _read_responses(responses, "verdicts"), self)
        return shard.without(
            candidates.repeated_starts(_read_responses(responses, "masks")),
            self.min_length,
        )

    def _repeated_windows(
        self, strings: np.ndarray, doc_ids: np.ndarray, files: bwt.PassFiles
    ) -> np.ndarray:
        """Return each string's bitmask of windows that also occur in a string with a smaller id."""
        ranks, lcp = bwt.sort_suffixes(strings, files)
        intervals = np.cumsum(lcp < self.min_length)[ranks[:, : self.max_windows]]
        min_doc_ids = np.full(len(lcp) + 1, _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, intervals.ravel(), doc_ids.repeat(self.max_windows))
        return (min_doc_ids[intervals] < doc_ids[:, None]) @ (
            1 << np.arange(self.max_windows)
        )


class _Shard:
    """A shard's texts, concatenated in a deterministic order and split into segments."""

    def __init__(self, rows: pa.Table, search: _DuplicateSearch) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = arrays.unpack_binary_array(
            rows["text"].combine_chunks()
        )
        slices = arrays.slices_by_size(np.diff(self.offsets), _HASHED_BYTES)
        runs = [
            self._anchor_runs(self.offsets[s.start : s.stop + 1], search)
            for s in slices
        ]
        starts, lengths, hashes = map(np.concatenate, zip(*runs))

        # Split runs that exceed the maximum segment length, which only happens for periodic text.
        n_segments = -(-lengths // search.max_windows)
        shifts = arrays.concat_ranges(0, n_segments) * search.max_windows
        self.starts = starts.repeat(n_segments) + shifts
        self.n_windows = np.minimum(
            lengths.repeat(n_segments) - shifts, search.max_windows
        )
        self.anchors = search.route(hashes).repeat(n_segments)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def without(self, window_starts: np.ndarray, length: int) -> pa.Table:
        """Remove the windows at `window_starts` (sorted ascending) and return the result rows."""
        is_boundary = np.ones(len(window_starts) + 1, bool)
        is_boundary[1:-1] = np.diff(window_starts) > length
        is_boundary[np.searchsorted(window_starts, self.offsets)] = True
        starts = window_starts[is_boundary[:-1]]
        ends = window_starts[is_boundary[1:]] + length

        boundaries = np.column_stack([starts, ends]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        retained_bytes = self.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(starts, self.offsets)
        removed_before = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        text_starts = self.offsets[self.texts_at(starts)]
        spans = arrays.struct_array(start=starts - text_starts, end=ends - text_starts)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "spans": arrays.list_array(spans, span_offsets),
                "kept": arrays.binary_array(
                    retained_bytes, self.offsets - removed_before
                ),
            }
        )

    def _anchor_runs(
        self, offsets: np.ndarray, search: _DuplicateSearch
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor of each same-anchor window run in the given texts."""
        min_hashes = _substring_hashes(
            self.data[offsets[0] : offsets[-1]], search.anchor_length
        )
        n_covered = 1
        hashes_per_window = search.min_length - search.anchor_length + 1
        while n_covered < hashes_per_window:
            step = min(n_covered, hashes_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step

        boundaries = np.sort(
            np.concatenate([arrays.run_offsets(min_hashes) + offsets[0], offsets])
        )
        starts = boundaries[boundaries < offsets[-1]]
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        ends = np.minimum(
            boundaries[1 : len(starts) + 1], text_ends - search.min_length + 1
        )
        starts, lengths = starts[ends > starts], (ends - starts)[ends > starts]
        return starts, lengths, min_hashes[starts - offsets[0]]


class _DistinctStrings:
    """Deduplicated strings, each with the smallest document id among its occurrences."""

    def __init__(self, strings: np.ndarray, doc_ids: np.ndarray) -> None:
        offsets = np.arange(len(strings) + 1) * strings.shape[1]
        values, self._which = arrays.dictionary_encode(
            arrays.binary_array(strings.ravel(), offsets)
        )
        self.samples = np.empty(len(values), np.intp)
        self.samples[self._which] = np.arange(len(strings))
        self.doc_ids = np.full(len(values), _MAX_DOC_ID)
        np.minimum.at(self.doc_ids, self._which, doc_ids)
        self._is_later = doc_ids > self.doc_ids[self._which]

    def spread(self, masks: np.ndarray) -> np.ndarray:
        """Map `masks` back to the original strings. Copies in later documents get all bits set."""
        return np.where(self._is_later, np.int32(-1), masks[self._which])


class _Candidates:
    """The candidate `strings` and `doc_ids` a shard sends to the buckets, sorted by `routes`."""

    def __init__(
        self, shard: _Shard, statuses: np.ndarray, search: _DuplicateSearch
    ) -> None:
        statuses = statuses[np.unique(shard.anchors, return_inverse=True)[1]]
        shared_indices = np.flatnonzero(statuses != _UNIQUE)
        self._starts = shard.starts[shared_indices]
        self._n_windows = shard.n_windows[shared_indices]

        # UTF-8 never contains byte 255, so adding one frees zero for use as the string terminator.
        symbols = np.concatenate(
            [shard.data + 1, np.full(search.width, bwt.END, np.uint8)]
        )
        padding_masks = np.tri(
            search.max_windows, search.width, search.min_length - 1, np.uint8
        )

        def extract_strings(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
            return (
                sliding_window_view(symbols, search.width)[starts]
                * padding_masks[n_windows - 1]
            )

        doc_ids = shard.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
            shard.texts_at(self._starts)
        ]
        self._segments = _DistinctStrings(
            extract_strings(self._starts, self._n_windows), doc_ids
        )
        indices = shared_indices[self._segments.samples]

        # Route each segment whole, unless its anchor is hot: then route each window separately.
        is_hot = statuses[indices] == _HOT
        self._pieces = np.where(is_hot, shard.n_windows[indices], 1)
        self._shifts = arrays.concat_ranges(0, self._pieces)
        indices = indices.repeat(self._pieces)
        is_hot = is_hot.repeat(self._pieces)
        n_windows = np.where(is_hot, 1, shard.n_windows[indices])
        strings = extract_strings(shard.starts[indices] + self._shifts, n_windows)
        routes = shard.anchors[indices]
        routes[is_hot] = search.route(_string_hashes(strings[is_hot]))
        self._own_bits = (1 << n_windows) - 1

        self._asked = _DistinctStrings(
            strings, self._segments.doc_ids.repeat(self._pieces)
        )
        self._order = np.argsort(routes[self._asked.samples], kind="stable")
        request_indices = self._asked.samples[self._order]
        self.strings = strings[request_indices]
        self.routes = routes[request_indices]
        self.doc_ids = self._asked.doc_ids[self._order]

    def repeated_starts(self, response_masks: np.ndarray) -> np.ndarray:
        """Return the shard offsets of duplicate windows, given a bitmask for each of `strings`."""
        masks = np.empty_like(response_masks)
        masks[self._order] = response_masks
        piece_masks = (self._asked.spread(masks) & self._own_bits) << self._shifts
        segment_masks = arrays.row_sums(
            piece_masks, arrays.lengths_to_offsets(self._pieces), np.int64
        )
        masks = self._segments.spread(segment_masks)
        n_windows = np.where(masks == 0, 0, self._n_windows)
        window_offsets = arrays.concat_ranges(0, n_windows)
        is_duplicate = masks.repeat(n_windows) >> window_offsets & 1 == 1
        return (self._starts.repeat(n_windows) + window_offsets)[is_duplicate]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each position, reading eight bytes at a time."""
    count = len(data) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(count, np.uint64)
    for start in range(0, length, 8):
        hashes += words[start : start + count]
        hashes *= MULTIPLIER
    return hashes


def _string_hashes(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for column in strings.T:
        hashes = (hashes + column) * MULTIPLIER
    return hashes


def _build_requests(
    rows: pa.Table, routes: np.ndarray, /, **columns: np.ndarray
) -> pa.Table:
    """Build one row per bucket in the sorted `routes`, with that bucket's slice of each column."""
    buckets = (routes >> 32).astype(np.int32)
    offsets = arrays.run_offsets(buckets)
    list_columns = {
        name: arrays.list_array(values, offsets) for name, values in columns.items()
    }
    shards = pa.repeat(rows["shard"][0], len(offsets) - 1)
    return pa.table({"shard": shards, "bucket": buckets[offsets[:-1]], **list_columns})


def _build_responses(
    requests: pa.Table, name: str, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    keys = requests.select(["shard", "bucket"])
    return keys.append_column(name, arrays.list_array(values, offsets))


def _read_responses(responses: pa.Table, name: str) -> np.ndarray:
    return arrays.unpack_list_array(
        responses.select(["bucket", name]).sort_by("bucket")[name]
    )[0]
