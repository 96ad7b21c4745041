"""Detect documents that contain benchmark items, even when passages are reordered.

A seed is a word n-gram of the minimum tile length. Documents are joined to items on shared seeds,
and `millrace.llm.tiling` then measures how much of the item each document covers.

Two optimizations keep the join small without losing matches. A Bloom filter of the items' seeds
reduces each document to the excerpt that could be part of a tile, so full texts are never shuffled.
Prefix filtering drops an item's most frequent seeds from the join if those alone could not reach
the coverage threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.documents import KEY, keyed_rows, row_key
from millrace.llm.hashing import MULTIPLIER, word_hashes
from millrace.llm.tasks import Batches, apply_text_udf, reduce_arrays
from millrace.llm.tiling import greedy_tiles
from millrace.operators.skew import (
    SizedLookupTable,
    skew_aware_join,
    salted_lookup_join,
)
from millrace.session import save_temporary

# Bloom filter size limit. Beyond a million seeds, the false positive rate rises instead.
MAX_FILTER_BYTES = 32 << 20

_FILTER_BYTES_PER_SEED = 32

# Sentinel that replaces each span of omitted words in an excerpt.
_GAP = 0

_EXCERPT = "words array<long>, positions array<int>, seeds array<long>"
_TILES = pa.list_(
    pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a document to a benchmark item.

    A document matches if tiles of at least `min_tile` words cover at least `min_coverage` of the
    item. Words are lowercased runs of letters, marks and digits; each Chinese or Japanese character
    counts as one word. Empty items and items with fewer than `min_tile` words never match.
    """

    min_tile: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_tile must be positive, and min_coverage above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per document-item match: `KEY`, `doc_id`, `item_id`, `coverage` and `tiles`.

    `benchmark` must have `item_id` and `text` columns. Each tile has an `item_start`, `doc_start`
    and `length`, measured in words. Null and empty texts never match. Null ids are preserved, and
    both inputs are deduplicated by id and text.
    """
    parsed = apply_text_udf(
        lambda texts: _extract_candidate_excerpts(texts, rule, None), _EXCERPT
    )
    items = save_temporary(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .distinct()
        .select(
            F.xxhash64("item_id", "text").alias("item_key"),
            "item_id",
            parsed.alias("whole"),
        )
        .select(
            "item_key",
            "item_id",
            F.col("whole.words").alias("item_words"),
            "whole.seeds",
        )
    )
    filter_bc = documents.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(items)
    )
    excerpt = apply_text_udf(
        lambda texts: _extract_candidate_excerpts(texts, rule, filter_bc.value),
        _EXCERPT,
    )
    excerpts = save_temporary(
        documents.select(
            *row_key(), F.col("doc_id").cast("long"), F.inline(F.array(excerpt))
        )
        .filter(F.size("seeds") > 0)
        .dropDuplicates(KEY)
    )

    seeds = excerpts.select(*KEY, F.explode(F.array_distinct("seeds")).alias("seed"))
    seed_matches = skew_aware_join(
        seeds, _build_probe_seeds(items, seeds, rule), ["seed"]
    )
    candidate_pairs = save_temporary(seed_matches.select(*KEY, "item_key").distinct())
    with_items = salted_lookup_join(candidate_pairs, items.drop("seeds"), ["item_key"])
    return with_items.join(excerpts.drop("seeds"), KEY).mapInArrow(
        lambda batches: _compute_tilings(batches, rule),
        "key_id long, key_hash long, doc_id long, item_id long, coverage double,"
        " tiles array<struct<item_start: int, doc_start: int, length: int>>",
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the match count `n_items` for each input row.

    `item_id` and `coverage` describe the item with the highest coverage, with ties broken by the
    smallest id. For uncontaminated documents they are null and 0.
    """
    joined = _summarize_contamination(documents, benchmark, rule).attach(
        documents.select("doc_id", *row_key()), KEY
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    flagged = joined.select("doc_id", contaminated, "n_items", "item_id", "coverage")
    return flagged.fillna({"n_items": 0, "coverage": 0.0})


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all input columns."""
    joined = _summarize_contamination(documents, benchmark, rule).attach(
        keyed_rows(documents), KEY
    )
    return joined.filter(F.col("n_items").isNull()).select("row.*")


def _summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> SizedLookupTable:
    return SizedLookupTable.of(
        find_contamination(documents, benchmark, rule)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
                "item_id"
            ),
            F.max("coverage").alias("coverage"),
        )
    )


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    n_seeds = items.agg(F.sum(F.size("seeds"))).first()[0] or 1
    n_bytes = min(
        1 << math.ceil(math.log2(n_seeds * _FILTER_BYTES_PER_SEED)), MAX_FILTER_BYTES
    )
    n_blocks = max(n_bytes // 8, 1)

    def build_filter(batches: Batches) -> np.ndarray:
        blocks = np.zeros(n_blocks, np.uint64)
        for batch in batches:
            seeds = arrays.unpack_list_array(batch["seeds"])[0].view(np.uint64)
            np.bitwise_or.at(blocks, *_bloom_filter_bits(seeds, n_blocks))
        return blocks

    return reduce_arrays(
        items.select("seeds"),
        build_filter,
        np.bitwise_or,
        np.zeros(n_blocks, np.uint64),
    )


def _bloom_filter_bits(
    seeds: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each seed's 64-bit filter block and a mask of its four probe bits."""
    masks = np.bitwise_or.reduce(
        [1 << (seeds >> shift & 63) for shift in (40, 46, 52, 58)]
    )
    return (seeds >> 16 & n_blocks - 1).view(np.int64), masks


def _build_probe_seeds(
    items: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select probe seeds for each item so that every matching document contains at least one."""
    frequencies = SizedLookupTable.of(
        seeds.groupBy("seed").agg(F.count("*").alias("frequency"))
    )
    n_words = F.size("item_words").alias("n_words")
    item_seeds = items.select(
        "item_key", n_words, F.posexplode("seeds").alias("start", "seed")
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("frequency", "seed", "start")), False
    )
    return save_temporary(
        frequencies.attach(item_seeds, ["seed"])
        .filter(F.col("frequency").isNotNull())
        .groupBy("item_key", "n_words")
        .agg(by_frequency_desc.alias("places"))
        .mapInArrow(
            lambda batches: _select_required_seeds(batches, rule),
            "item_key long, seed long",
        )
    )


def _select_required_seeds(
    batches: Batches, rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes = set()
        for item in batch.to_pylist():
            covered = set()
            for occurrence in item["places"]:
                covered.update(
                    range(occurrence["start"], occurrence["start"] + rule.min_tile)
                )
                if len(covered) / item["n_words"] >= rule.min_coverage:
                    probes.add((item["item_key"], occurrence["seed"]))
        keys, seeds = np.array(list(probes), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"item_key": keys, "seed": seeds})


def _compute_tilings(
    batches: Batches, rule: ContaminationRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = np.empty(len(batch)), []
        for row, cells in enumerate(
            zip(batch["item_words"], batch["words"], batch["positions"])
        ):
            item, excerpt, positions = (
                cell.values.to_numpy().tolist() for cell in cells
            )
            tiles = greedy_tiles(item, excerpt, rule.min_tile)
            coverages[row] = sum(tile.length for tile in tiles) / len(item)
            tilings.append(
                [(start, positions[offset], length) for start, offset, length in tiles]
            )
        yield (
            batch.select([*KEY, "doc_id", "item_id"])
            .append_column("coverage", pa.array(coverages))
            .append_column("tiles", pa.array(tilings, _TILES))
            .filter(coverages >= rule.min_coverage)
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    tokens, token_offsets = arrays.split_words(texts)
    distinct, indices = arrays.dictionary_encode(tokens)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(distinct),
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN]+",
        r" \1 ",
    )
    words, offsets = arrays.split_words(normalized)
    hashes, offsets = arrays.take_rows(word_hashes(words), offsets, indices)
    return hashes, offsets[token_offsets]


def _extract_candidate_excerpts(
    texts: pa.Array, rule: ContaminationRule, seed_filter: np.ndarray | None
) -> pa.Array:
    """Return each text's filtered `seeds`, the `words` they cover, and the word `positions`."""
    words, offsets = _hash_words(texts)
    seeds = np.zeros(len(words), np.uint64)
    for shift in range(min(rule.min_tile, len(words))):
        seeds[: len(words) - shift] += words[shift:]
        seeds *= MULTIPLIER
    starts = np.arange(len(words))
    if seed_filter is not None:
        block_indices, masks = _bloom_filter_bits(seeds, len(seed_filter))
        starts = starts[seed_filter[block_indices] & masks == masks]
    starts = starts[
        starts + rule.min_tile <= offsets[np.searchsorted(offsets, starts, "right")]
    ]

    covered = np.unique(np.add.outer(starts, np.arange(rule.min_tile)))
    indices = np.union1d(covered, np.setdiff1d(covered + 1, offsets))
    positions = indices - offsets[np.searchsorted(offsets, indices, "right") - 1]
    excerpt_offsets = np.searchsorted(indices, offsets)
    excerpt_words = np.where(
        np.isin(indices, covered), words[indices].view(np.int64), _GAP
    )
    return arrays.struct_array(
        words=arrays.list_array(excerpt_words, excerpt_offsets),
        positions=arrays.list_array(positions.astype(np.int32), excerpt_offsets),
        seeds=arrays.list_array(
            seeds[starts].view(np.int64), np.searchsorted(starts, offsets)
        ),
    )
