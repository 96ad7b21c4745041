"""Tests for column pruning, shuffles and join strategies in physical plans."""

import re

import pytest
from pyspark.sql import DataFrame

from millrace.operators import skew
from millrace.operators.records import empty_dataframe
from tests.support.compare import assert_rows_equal
from tests.support.expected import QUERIES, expected_rows

JOIN_REPORTS = [
    "interval_join",
    "unmatched_orders",
    "appliance_attach_rates",
    "products_bought_together",
    "join_window_sizing",
    "stream_table_left_join",
    "hourly_closing_totals",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", JOIN_REPORTS)
def test_uses_equi_joins_without_python_udfs(spark, awkward, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "name", ["keyed_aggregate", "record_time", "stream_table_left_join"]
)
def test_prunes_unused_payload_fields(spark, awkward, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert "payload:struct<price:double>" in plan
    assert "order_id:string" not in plan


@pytest.mark.parametrize(
    "name", ["emit_on_close", "totals_reconciliation", "periodic_snapshot"]
)
def test_only_aggregates_are_shuffled(spark, awkward, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward))
    shuffle_inputs = re.findall(r"- Exchange \(\d+\)\n[\s:+-]*(\w+)", plan)
    assert shuffle_inputs and all(
        operator.endswith("HashAggregate") for operator in shuffle_inputs
    )


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize(
    "name", ["emit_on_close", "periodic_snapshot", "shared_address_groups"]
)
def test_results_are_unchanged_above_broadcast_threshold(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_rows_equal(QUERIES[name](spark, awkward), expected_rows(name, awkward))


def test_join_with_empty_state_is_optimized_away(spark, plan_of):
    df = spark.range(5)
    assert "Join" not in plan_of(
        df.join(empty_dataframe(spark, df.schema), "id", "left_anti")
    )
