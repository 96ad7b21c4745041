"""Every deterministic query matches its SQL or brute-force reference implementation."""

import pytest

from millrace.operators.skew import HOT_ROWS_SETTING
from tests.support.expected import (
    QUERIES_WITH_REFERENCE,
    QUERIES,
    RESUMABLE_QUERIES,
    assert_result,
    expected_rows,
)
from tests.support.together import run_checks_concurrently

# The other streaming jobs run against the edge-case tables in the restart tests, and split hot
# keys only through operators that a batch query covers here.
MULTI_BATCH_QUERIES = [
    "hourly_total_updates",
    "idle_product_alerts",
    "custom_processor",
    "combined_hourly_totals",
    "user_change_feed",
]


@pytest.fixture(scope="module")
def on_sample(request, spark, small_sample):
    def check_query(name):
        assert_result(name, QUERIES[name](spark, small_sample), small_sample)

    return run_checks_concurrently(request, check_query)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_ROWS_SETTING, "8")

    def check_query(name):
        assert expected_rows(name, awkward)
        assert_result(name, QUERIES[name](hot_key_session, awkward), awkward)

    return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_matches_reference_on_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_REFERENCE if name not in RESUMABLE_QUERIES]
    + MULTI_BATCH_QUERIES,
)
def test_matches_reference_on_edge_case_tables_with_hot_keys_split(on_awkward, name):
    on_awkward[name].result()
