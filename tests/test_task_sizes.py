"""Task count scales with input size, keeping tasks small without changing results."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.blocks import SORT_ROWS_SETTING
from millrace.operators.scan import (
    OrderedGroups,
    with_row_number,
    running_max,
    running_sum,
)
from millrace.operators.skew import HOT_ROWS_SETTING
from millrace.plans.pairing import reports
from millrace.plans.pairing.queries import join_window_sizing
from millrace.plans.windows.queries import trailing_hour_totals
from tests.support.compare import assert_rows_equal
from tests.support.expected import QUERIES, assert_result, expected_rows
from tests.support.logs import SECOND, appliance, log, order

TASK_ROWS = 300


@pytest.fixture
def small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session where a few thousand rows require additional shuffle partitions."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "8")
    session.conf.set(SORT_ROWS_SETTING, str(TASK_ROWS))
    return session


def max_task_row_count(df: DataFrame) -> int:
    row_counts = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(row_counts.values())


@pytest.mark.parametrize(
    "n_orders, n_products", [(4000, 500), (12_000, 1500), (12_000, 1)]
)
def test_trailing_totals_have_bounded_task_size(
    small_tasks, tables, n_orders, n_products
):
    entries = (
        (n // 2 * SECOND, f"tv-{n % n_products}", order(n % 97))
        for n in range(n_orders)
    )
    data_dir = tables(electronic_orders=log(entries))

    totals_df = trailing_hour_totals(small_tasks, data_dir)
    assert max_task_row_count(totals_df) <= TASK_ROWS
    assert_rows_equal(totals_df, expected_rows("trailing_hour_totals", data_dir))


def test_keys_near_task_size_limit_are_distributed_across_tasks(small_tasks, tables):
    # Each order expands to three events for sorting, two of which fall in the order's own hour.
    seconds = range(TASK_ROWS // 2 - 10)
    entries = (
        (n * SECOND, f"tv-{product}", order(n))
        for n in seconds
        for product in range(80)
    )
    data_dir = tables(electronic_orders=log(entries))

    totals_df = trailing_hour_totals(small_tasks, data_dir)
    assert max_task_row_count(totals_df) <= TASK_ROWS
    assert_rows_equal(totals_df, expected_rows("trailing_hour_totals", data_dir))


@pytest.mark.parametrize("gap_seconds, n_windows", [(60, 6), (7200, 1)])
def test_window_sizing_expands_only_matched_orders_with_bounded_task_size(
    small_tasks, tables, monkeypatch, gap_seconds, n_windows
):
    users = [f"user-{n}" for n in range(3000)]
    data_dir = tables(
        appliance_orders=log((0, user, appliance()) for user in users),
        user_electronic_orders=log(
            (gap_seconds * SECOND, user, order()) for user in users
        ),
    )
    scan_spy = Mock(wraps=reports.scan)
    monkeypatch.setattr(reports, "scan", scan_spy)

    assert_result(
        "join_window_sizing", join_window_sizing(small_tasks, data_dir), data_dir
    )
    timeline_df = scan_spy.call_args.args[0]
    rows_per_user = 2 * n_windows + 1
    assert max_task_row_count(timeline_df) <= rows_per_user * TASK_ROWS
    assert timeline_df.count() == rows_per_user * len(users)


def test_row_numbering_has_bounded_task_size(small_tasks):
    numbered_df = with_row_number(small_tasks.range(12_000), ["id"], "number")
    assert max_task_row_count(numbered_df) <= 2 * TASK_ROWS
    assert_rows_equal(numbered_df, [(n, n) for n in range(12_000)])


def test_chained_scans_share_one_shuffle(small_tasks, capsys):
    df = small_tasks.range(6000).selectExpr("id", "id DIV 3 AS key")
    numbered_groups = OrderedGroups.of(df, ["key"], ["id"]).scan(
        place=running_sum(F.lit(1))
    )
    result_df = numbered_groups.scan(size=running_max(F.col("place")).backward()).rows

    result_df.explain()
    assert re.findall(r"Exchange .*, (\d+)\)", capsys.readouterr().out) == [
        str(6000 // TASK_ROWS)
    ]
    assert_rows_equal(result_df, [(n, n // 3, n % 3 + 1, 3) for n in range(6000)])


@pytest.mark.parametrize(
    "name",
    [
        "trailing_hour_totals",
        "linked_order_groups",
        "stream_table_left_join",
        "join_window_sizing",
    ],
)
def test_results_are_independent_of_task_count(small_tasks, awkward, name):
    small_tasks.conf.set(SORT_ROWS_SETTING, "20")
    assert_result(name, QUERIES[name](small_tasks, awkward), awkward)
