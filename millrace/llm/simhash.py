"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing (LSH).

A covering family (Pagh, "Locality-sensitive hashing without false negatives", SODA 2016) is a set
of bit masks such that, for any two fingerprints within a given Hamming distance, some mask clears
all differing bits. Grouping by masked value therefore puts every such pair in a common bucket.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.documents import KEY, keyed_rows, row_key
from millrace.llm.tasks import Batches, apply_text_udf
from millrace.operators.components import connected_components
from millrace.operators.skew import SizedLookupTable, salted_lookup_join
from millrace.session import save_temporary

SHINGLE_SEED = 42

_BUCKET_KEYS = ["mask", "masked"]


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each input row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Each connected
    component is labeled with its smallest id, which is null only if all its ids are. Shingles are
    n-grams of `shingle_words` words with A-Z lowercased, or the full text if it is shorter. A
    fingerprint bit is set if it is set in over half of the shingle hashes. Null and blank texts
    have fingerprint zero and are linked as usual. Rows that share an id are separate documents.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id and all columns."""
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    canonical_keys = grouped.filter(F.col("key_hash") == F.col("first_hash")).select(
        *KEY
    )
    return (
        keyed_rows(documents)
        .join(canonical_keys, KEY, "semi")
        .dropDuplicates(KEY)
        .select("row.*")
    )


def covering_masks(radius: int, base_mask: int = 0) -> np.ndarray:
    """Build masks such that any `radius` bits outside `base_mask` are all cleared by some mask.

    Each such bit is labeled with a non-zero vector of `radius + 1` bits. Any `radius` labels are
    orthogonal to some non-zero vector, whose mask keeps only the bits with non-orthogonal labels.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = [
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64) | base_mask


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int = 2048
) -> DataFrame:
    """Return edges (`a`, `b`) connecting distinct fingerprints within Hamming distance `radius`.

    Each bucket emits a spanning forest rather than all pairs. Buckets larger than `max_bucket` are
    split by a covering family over their masked-out bits, which introduces no false negatives.
    """
    max_bucket = max(max_bucket, 1 << radius)
    masks = F.explode(F.lit(covering_masks(radius)))
    entries = fingerprints.select("fingerprint", masks.alias("mask"))
    forests = []
    while True:
        entries = entries.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        sizes = entries.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("size"))
        candidates = save_temporary(
            salted_lookup_join(entries, sizes, _BUCKET_KEYS).filter(F.col("size") > 1)
        )
        forests.append(
            candidates.filter(F.col("size") <= max_bucket)
            .groupBy(*_BUCKET_KEYS)
            .agg(F.collect_list("fingerprint").alias("members"))
            .mapInArrow(
                lambda buckets: _spanning_edges(buckets, radius), "a long, b long"
            )
        )
        oversized = candidates.filter(F.col("size") > max_bucket).select(
            "fingerprint", "mask"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, forests)
        entries = oversized.mapInArrow(
            lambda batches: _refine_buckets(batches, radius), oversized.schema
        ).distinct()


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus its group's canonical id and key hash."""
    fingerprint = apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    fingerprinted = save_temporary(
        documents.select("doc_id", *row_key(), fingerprint.alias("fingerprint"))
    )

    # Collapse any number of exact duplicates into a single graph node.
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "key_hash"
    )
    nodes = save_temporary(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(link_fingerprints(nodes, max_distance))
    duplicate_nodes = (
        SizedLookupTable.of(components.withColumnRenamed("node", "fingerprint"))
        .attach(nodes, ["fingerprint"])
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical = F.min("first")
    canonical_keys = duplicate_nodes.groupBy("component").agg(
        canonical["doc_id"].alias("component_id"),
        canonical["key_hash"].alias("first_hash"),
    )
    labeled_nodes = SizedLookupTable.of(canonical_keys).attach(
        duplicate_nodes, ["component"]
    )
    return (
        SizedLookupTable.of(
            labeled_nodes.select("fingerprint", "component_id", "first_hash")
        )
        .attach(fingerprinted, ["fingerprint"])
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("first_hash", F.coalesce("first_hash", "key_hash"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = arrays.unpack_binary_array(
        pc.binary_join_element_wise(words, "", " ")
    )
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = arrays.concat_ranges(offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths.repeat(n_shingles)] - 1

    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(data[a:b], SHINGLE_SEED) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    doc_indices = arrays.row_indices(n_shingles)
    bit_counts = np.hstack(
        [arrays.bit_counts(octet, doc_indices, len(texts)) for octet in octets.T]
    )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())


def _refine_buckets(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks):
            members = fingerprints[masks == mask]
            for refined_mask in covering_masks(radius, int(mask)):
                yield pa.record_batch(
                    [members, np.full_like(members, refined_mask)], batch.column_names
                )


def _spanning_edges(buckets: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges, comparing members at increasing gaps in all buckets at once."""
    for batch in buckets:
        members, offsets = arrays.unpack_list_array(batch["members"])
        nodes, node_indices = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        roots = np.arange(len(nodes))
        bucket_ends = offsets[1:].repeat(np.diff(offsets))
        left, gap = np.arange(len(members)), 1
        while len(left := left[left + gap < bucket_ends[left]]):
            matches = left[np.bitwise_count(bits[left] ^ bits[left + gap]) <= radius]
            roots = _union_roots(
                roots, node_indices[matches], node_indices[matches + gap]
            )
            gap += 1
        is_linked = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_linked], "b": nodes[roots[is_linked]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (`left`, `right`) pair with union-find and return every node's root."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
