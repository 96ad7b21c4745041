"""Test greedy string tiling and benchmark contamination detection against brute force."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa

from millrace.llm import contamination, queries
from millrace.llm.contamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from millrace.llm.documents import read_table
from millrace.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    collect_row_multiset,
    table,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_tiles(pattern, text, min_length):
    pattern = [*pattern, "pattern's end"]
    text = [*text, "text's end"]
    while True:
        size, p, t = 0, 0, 0
        for i, j in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[i + length] == text[j + length]:
                length += 1
            if length > size:
                size, p, t = length, i, j
        if size < min_length:
            return
        yield p, t, size
        pattern[p : p + size], text[t : t + size] = ["used in pattern"] * size, [
            "used"
        ] * size


def test_tiles_match_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices(range(rng.randint(1, 4)), k=rng.randrange(50))
        starts = [rng.randrange(50) for _ in range(3)]
        text = [
            token
            for start in starts
            for token in pattern[start : start + rng.randrange(40)]
        ]
        min_length = rng.choice([1, 3, 5, 20])
        assert greedy_tiles(pattern, text, min_length) == list(
            brute_force_tiles(pattern, text, min_length)
        )


def test_finds_all_contamination_with_frequent_seeds(spark, monkeypatch):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randrange(16)) for _ in range(20)]
    texts = [rng.choices("abcdx", k=rng.randrange(60)) for _ in range(40)]
    expected = set()
    for (item_id, item), (doc_id, text) in product(enumerate(items), enumerate(texts)):
        tiles = tuple(brute_force_tiles(item, text, 3))
        if tiles and (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.6:
            expected.add((doc_id, item_id, coverage, tiles))

    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    for filter_bytes in (contamination.MAX_FILTER_BYTES, 1):
        monkeypatch.setattr(contamination, "MAX_FILTER_BYTES", filter_bytes)
        matches = find_contamination(
            corpus_df, benchmark_df, ContaminationRule(3, 0.6)
        ).collect()
        actual = [
            (r.doc_id, r.item_id, r.coverage, tuple(map(tuple, r.tiles)))
            for r in matches
        ]
        assert expected and sorted(actual) == sorted(expected)


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_sample):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_table(spark, medium_sample, "benchmark").collect()
    ]
    rows = read_table(spark, medium_sample, "documents").collect()
    expected = {
        row.doc_id: any(map(normalize(row.text).__contains__, items)) for row in rows
    }
    actual_df = queries.benchmark_leaks(spark, medium_sample).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(actual_df.collect()) == expected


def test_reordered_passages_and_edge_case_rows(spark):
    words = make_random_text(1, 40).split()
    chinese = "天地玄黄宇宙洪荒"
    item = " ".join(words)
    reordered = ", ".join(words[30:] + words[10:30] + words[:10]).upper()
    items = [
        (2, item),
        (1, item),
        (1, item),
        (None, chinese),
        (3, None),
        (4, ""),
        (5, "One"),
    ]
    contaminated = {
        (1, f"{make_random_text(2, 30_000)} {reordered}"): (2, 1, 1.0),
        (None, " ".join(words[:20])): (2, 1, 0.5),
        (906, f"曰{chinese}也"): (1, None, 1.0),
    }
    clean = [(2, " ".join(words[:19] * 3)), *make_edge_case_rows(100)]
    corpus_df = documents(spark, [*contaminated, *contaminated, *clean])
    benchmark_df = benchmark(spark, items)
    expected = Counter(
        {(row[0], True, *match_stats): 2 for row, match_stats in contaminated.items()}
    )
    expected.update((doc_id, False, 0, None, 0.0) for doc_id, _ in clean)
    assert collect_row_multiset(flag_contaminated(corpus_df, benchmark_df)) == expected
    assert collect_row_multiset(
        drop_contaminated(corpus_df, benchmark_df)
    ) == collect_row_multiset(documents(spark, clean))


def test_empty_tables(spark):
    rows = [(1, make_random_text(1, 20))]
    assert flag_contaminated(documents(spark, []), benchmark(spark, rows)).count() == 0
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
