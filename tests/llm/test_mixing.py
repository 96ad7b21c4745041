"""Test that source mixing targets match iterative reallocation and are met within tolerance."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from millrace.llm import mixing, queries
from millrace.llm.documents import read_table
from millrace.llm.mixing import MixConfig, mix_documents, mix_report
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    collect_row_multiset,
    uses_python_worker,
)


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes, config):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle(config.weights))), {}
    while True:
        remaining_budget = config.budget * sum(sizes.values()) - sum(capped.values())
        uncapped = [name for name in names if name not in capped]
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_cap = [
            name for name in uncapped if shares[name] > config.max_repeats * sizes[name]
        ]
        if not over_cap:
            return capped | shares
        capped |= {name: config.max_repeats * sizes[name] for name in over_cap}


def assert_matches_recipe(report_df, rows, config):
    rows_by_source = defaultdict(list)
    report_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text, _, source in rows:
        assert report_by_id[doc_id].size == size(text)
        rows_by_source[source].append(report_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in targets(sizes, config).items():
        source_rows = rows_by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(
            r.taken == r.size * r.copies and r.copies <= config.max_repeats
            for r in source_rows
        )
        assert (
            abs(sum(r.taken for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 0.5
        )


def skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 40 + ["", "Z", "a", "é", "￿", "😀", None]
    rows = [
        (n, "w " * rng.randrange(9), None, rng.choice(sources)) for n in range(20_000)
    ]
    return [*rows, (-1, None, None, "blank"), (-2, "one word", None, "tiny")]


def test_query_meets_targets_without_python_workers(spark, medium_sample):
    rows = read_table(spark, medium_sample, "documents").drop("n_chars").collect()
    report_df = queries.source_mix(spark, medium_sample)
    assert_matches_recipe(report_df, rows, queries.MIX_CONFIG)
    assert not uses_python_worker(report_df)


@pytest.mark.parametrize("budget", [1.0, 4.0])
def test_skewed_and_capped_sources(spark, budget):
    rows = skewed_rows()
    config = MixConfig((5, 2, 1), budget)
    assert_matches_recipe(mix_report(documents(spark, rows), config), rows, config)


def test_copy_counts_are_monotonic_in_budget(spark):
    corpus_df = documents(spark, skewed_rows()[:2000])
    small_mix, large_mix = (
        dict(
            mix_report(corpus_df, MixConfig((5, 2, 1), budget))
            .select("doc_id", "copies")
            .collect()
        )
        for budget in (0.2, 0.5)
    )
    assert small_mix != large_mix and all(
        small_mix[doc_id] <= large_mix[doc_id] for doc_id in small_mix
    )


def test_mix_matches_report_for_edge_case_rows_without_broadcast(spark, monkeypatch):
    corpus_df = documents(spark, make_edge_case_rows() + skewed_rows()[:300])
    expected = Counter()
    for row in mix_report(corpus_df, queries.MIX_CONFIG).collect():
        expected[row.doc_id, row.size] += row.copies
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    mixed_df = mix_documents(corpus_df.repartition(5), queries.MIX_CONFIG)
    assert mixed_df.columns == corpus_df.columns
    assert (
        Counter((row.doc_id, size(row.text)) for row in mixed_df.collect()) == expected
    )


def test_empty_table(spark):
    assert mix_report(documents(spark, []), queries.MIX_CONFIG).count() == 0
