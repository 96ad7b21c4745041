"""Skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import skew
from millrace.operators.blocks import BLOCK, split_hot_groups
from millrace.operators.components import connected_components
from millrace.operators.scan import (
    last_seen,
    running_max,
    running_min,
    running_sum,
    scan,
)
from tests.support.brute_force import merge_overlapping
from tests.support.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key.

    The first 4,000 rows share one timestamp, and the remaining timestamps are widely spaced.
    """
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "IF(id < 4000, 7, id * id * id) AS time",
        "IF(id % 700 < 300, NULL, hash(id) % 1000) AS value",
    )


def max_task_row_fraction(df):
    row_counts = Counter(
        partition for (partition,) in df.select(F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def test_hot_groups_are_split_into_small_contiguous_blocks(skewed):
    rows = (
        split_hot_groups(skewed, ["key"], ["time", "id"])
        .orderBy("time", "id")
        .collect()
    )
    for hot_key in (0, None):
        blocks = [row[BLOCK] for row in rows if row.key == hot_key]
        assert blocks == sorted(blocks)
        assert max(Counter(blocks).values()) < len(rows) / 50
    assert {row[BLOCK] for row in rows if row.key} == {None}


def test_balanced_groups_are_not_split(skewed):
    assert split_hot_groups(skewed.filter("key > 0"), ["key"], ["id"]) is None


def test_split_scan_matches_window_functions(skewed):
    aggs = [
        fn(F.col("value")) for fn in (running_sum, running_max, running_min, last_seen)
    ]
    aggs += [agg.backward() for agg in aggs]
    aggs += [agg.exclusive() for agg in aggs]
    columns = {f"column_{index}": agg for index, agg in enumerate(aggs)}

    expected_df = skewed.select(
        "*", *(agg.over(["key"], ["time", "id"]) for agg in aggs)
    )
    assert_rows_equal(
        scan(skewed, ["key"], ["time", "id"], **columns), expected_df.collect()
    )


def test_skew_aware_join_distributes_hot_key_across_tasks(skewed):
    left_df = skewed.select("key", "id")
    right_df = skewed.filter("id < 60").select("key", F.col("id").alias("other"))
    for join_inputs in [(left_df, right_df), (right_df, left_df)]:
        joined_df = skew.skew_aware_join(*join_inputs, ["key"])
        assert max_task_row_fraction(joined_df) < 0.3
        assert_rows_equal(
            joined_df.select("key", "id", "other"),
            left_df.join(right_df, "key").collect(),
        )


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    joined_df = skew.SizedLookupTable.of(lookup_df).attach(skewed, ["key"])
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left").collect())


def test_sized_lookup_table_rejects_non_numeric_columns(spark):
    with pytest.raises(TypeError, match="numeric columns only"):
        skew.SizedLookupTable.of(spark.range(1).selectExpr("string(id)"))


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (5000, 5000)], "a long, b long"
    )

    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert {
        frozenset(nodes) for _, nodes in components_df.collect()
    } == merge_overlapping(edges)
