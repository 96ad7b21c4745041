"""All-time totals, and the jobs that publish or store them."""

import time
from dataclasses import replace
from datetime import date, timedelta

from millrace.plans.totals import jobs, queries
from millrace.sources.stored import StoredTable
from millrace.streaming.runner import await_termination
from tests.support.compare import assert_rows_equal, sum_job_counters
from tests.support.expected import expected_rows, run_sql
from tests.support.logs import DAY, START_TIME_MS, log, order


def test_each_order_updates_running_total(spark, tables):
    data_dir = tables(
        electronic_orders=log((0, "one", order(price)) for price in (5.0, 15.0, 25.0))
    )
    assert_rows_equal(queries.price_totals(spark, data_dir), [("one", 45.0, 3)])
    updates = [(1, "one", 5.0), (2, "one", 20.0), (3, "one", 45.0)]
    assert_rows_equal(queries.running_price_totals(spark, data_dir), updates)


def test_long_running_job_publishes_only_changed_totals(spark, deliver, work):
    prices = 2000.00, 1999.23, 4500.00
    source = deliver("electronic_orders", log([(0, "tv", order(p)) for p in prices]))
    deliver("electronic_orders", log([(0, "fan", order(7.0))], first_seq=4))
    started_ms = time.time() * 1000
    processing_time_run = replace(work.run, every=timedelta(milliseconds=100))
    query = jobs.total_prices(spark, source, work.output, processing_time_run)
    try:
        query.processAllAvailable()
        deliver("electronic_orders", log([(0, "tv", order(1333.98))], first_seq=5))
        # The first call may return on a trigger that listed files just before the new one arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    expected = [("tv", 8499.23), ("fan", 7.0), ("tv", 9833.21)]
    assert_rows_equal(work.rows().select("record_key", "total"), expected)
    assert all(row.published_ms >= started_ms for row in work.rows().collect())
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    assert [progress.observedMetrics["input"].records_in for progress in batches] == [
        4,
        1,
    ]
    assert sum_job_counters(spark, work.run) == dict(records_in=5, records_out=3)


def test_live_updates_converge_to_all_time_totals(spark, awkward):
    updates_df = queries.live_total_updates(spark, awkward).drop("published_ms")
    assert_rows_equal(updates_df, expected_rows("price_totals", awkward))


def test_daily_merge_is_order_independent_and_idempotent(spark, deliver, work):
    orders = [
        (0, "tv", order(1.0)),
        (DAY - 1, "fan", order(2.0)),
        (DAY, "tv", order(4.0)),
    ]
    source = deliver("electronic_orders", log(orders))
    for day in (5, 4, 5, 4):
        jobs.merge_daily_totals(spark, source, work.output, date(2024, 3, day))

    assert_rows_equal(
        work.table(),
        [("tv", 2, 5.0, 2, START_TIME_MS + DAY), ("fan", 1, 2.0, 1, START_TIME_MS)],
    )
    assert StoredTable.open(spark, work.output).labels() == ["2024-03-05", "2024-03-04"]


def test_approx_distinct_buyers_is_within_tolerance(spark, medium_sample, awkward):
    sql = f"""
        SELECT record_key, epoch_ms(ts) // {DAY} * {DAY}, count(*), count(DISTINCT payload.user_id)
        FROM electronic_orders
        WHERE record_key IS NOT NULL AND payload.user_id IS NOT NULL
        GROUP BY ALL
    """
    for data_dir in (medium_sample, awkward):
        estimates = sorted(queries.approx_distinct_buyers(spark, data_dir).collect())
        for estimate, exact in zip(
            estimates, sorted(run_sql(sql, data_dir)), strict=True
        ):
            assert estimate[:3] == exact[:3]
            assert abs(estimate.approx_buyers - exact[3]) <= 0.05 * exact[3]


def test_buyers_are_not_double_counted_after_restart(spark, deliver, work):
    for first_seq, buyers in [(1, "ab"), (3, "bc")]:
        orders = log([(0, "tv", order(user_id=buyer)) for buyer in buyers], first_seq)
        source = deliver("electronic_orders", orders)
        await_termination(
            query := jobs.estimate_daily_buyers(spark, source, work.output, work.run)
        )
    assert (query.lastProgress.batchId, query.lastProgress.numInputRows) == (1, 2)
    assert_rows_equal(work.table(), [("tv", START_TIME_MS, 4, 3)])
