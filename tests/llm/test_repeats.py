"""Test suffix sorting and substring deduplication against brute force."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from millrace.llm import bwt, queries
from millrace.llm.documents import read_table
from millrace.llm.repeats import deduplicate_substrings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
    collect_row_multiset,
)


def brute_force_remove_repeats(rows, length):
    """Yield the document ID, size in bytes, removed spans and retained bytes for each row."""
    texts = [(math.inf if n is None else n, (text or "").encode()) for n, text in rows]
    min_rank_by_substring = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - length + 1):
            min_rank_by_substring.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_substring[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, length, **partition_options):
    result = deduplicate_substrings(
        documents(spark, rows), length, **partition_options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


@pytest.mark.parametrize("n_symbols, width", [(1, 5), (2, 12), (255, 30), (2, 300)])
def test_sort_suffixes_returns_ranks_and_lcp_array(tmp_path, n_symbols, width):
    rng = np.random.default_rng(width)
    lengths = rng.integers(0, width + 1, 40)
    strings = rng.integers(1, n_symbols + 1, (40, width)) * (
        np.arange(width) < lengths[:, None]
    )
    strings = strings.astype(np.uint8)
    with bwt.PassFiles(tmp_path.as_uri()).opened() as files:
        ranks, lcp = bwt.sort_suffixes(strings, files)

    suffixes = [b""] * (lengths.sum() + len(strings))
    for row, length in enumerate(lengths):
        for column in range(length):
            suffixes[ranks[row, column]] = strings[row, column:length].tobytes()
    assert suffixes == sorted(suffixes) and suffixes.count(b"") == len(strings)
    assert lcp.tolist() == [
        len(os.path.commonprefix(p)) for p in zip([b"", *suffixes], suffixes)
    ]
    assert not list(tmp_path.iterdir())


def test_query_matches_brute_force(spark, small_sample):
    rows = (
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_remove_repeats(rows, 50)
    )
    assert (
        collect_row_multiset(queries.repeated_passages(spark, small_sample)) == expected
    )


def test_edge_case_rows_and_boundaries(spark):
    passage = make_random_text(1, 60)
    rows = [
        (1, passage),
        (2, f"#{passage[:49]}#"),
        (3, f"#{passage[100:150]}#"),
        (4, passage[-30:]),
        (5, passage[-30:] + passage[:30]),
        (6, passage[200:250] + passage[:50]),
        (7, make_random_text(7, 30) * 3),
        (8, "é" * 40 + "ä"),
        (9, "é" * 40 + "ö"),
        (10, "la " * 900),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), 50)


@pytest.mark.parametrize(
    "length, hot_anchor_count", [(8, 30), (20, 2), (50, 5), (100, 10_000)]
)
def test_result_is_independent_of_partitioning(spark, length, hot_anchor_count):
    rng = random.Random(length)
    phrases = [make_random_text(n, 12, "ab") for n in range(12)]
    fragments_per_doc = (
        [p[rng.randrange(3) :] for p in rng.sample(phrases, 6)] for _ in range(200)
    )
    rows = [(rng.randrange(150), "".join(fragments)) for fragments in fragments_per_doc]
    assert_matches_brute_force(
        spark, rows, length, shard_bytes=5000, hot_anchor_count=hot_anchor_count
    )


def test_no_duplicate_substrings(spark):
    assert_matches_brute_force(spark, [(1, make_random_text(1, 50)), (2, "short")], 50)
    assert_matches_brute_force(spark, [], 50)


def test_texts_are_shuffled_once(spark, small_sample):
    result_df = queries.repeated_passages(spark, small_sample)
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1
