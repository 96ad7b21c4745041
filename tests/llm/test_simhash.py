"""Test SimHash clusters against brute force and verify the covering mask guarantee."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import queries
from millrace.llm.documents import read_table
from millrace.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    collect_row_multiset,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    for doc_id, value in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


@pytest.mark.parametrize("agreed", [0, int(covering_masks(3)[4])])
def test_masks_cover_every_three_bit_difference(agreed):
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, 3)], np.uint64
    )
    masks = covering_masks(3, agreed)
    assert (differences[:, None] & masks.view(np.uint64) == 0).any(axis=1).all()
    assert len(masks) == 15 and (masks != agreed).all()


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(63), -rng.getrandbits(63)]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(40), n_flips))
        for n_flips in rng.choices(range(6), k=300)
    }
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert (
        find_connected_components(
            fingerprints, link_fingerprints(nodes_df, 3, max_bucket=12).collect()
        )
        == expected
    )
    assert 2 < len(set(expected.values())) < len(fingerprints)


def test_query_matches_brute_force(spark, small_sample):
    rows = (
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in brute_force_clusters(rows)
    )
    assert (
        collect_row_multiset(queries.near_duplicates(spark, small_sample)) == expected
    )


def test_edge_case_rows(spark):
    near_duplicates = [
        (n, f"{make_random_text(0, 600)} {make_random_text(n, n)}") for n in range(12)
    ]
    rows = [
        *near_duplicates,
        (20, "ONE"),
        (21, "Two  words"),
        (22, "two\nWORDS"),
        *make_edge_case_rows(5000),
    ]
    clusters = near_duplicate_groups(documents(spark, rows)).collect()
    actual = Counter(
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in clusters
    )
    assert actual == Counter(brute_force_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_random_text(1, 2000)
    expected_rows = [(2, text), (5, None), (7, "x"), (7, "y"), (None, "z")]
    duplicates = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (6, ""),
        (None, "z"),
    ]
    result_df = drop_near_duplicates(documents(spark, duplicates + expected_rows))
    assert collect_row_multiset(result_df) == collect_row_multiset(
        documents(spark, expected_rows)
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
