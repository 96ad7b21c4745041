"""Tests for joining orders and for enriching and repairing the joined pairs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millrace.functions.times import period_start
from millrace.operators.joins import interval_join
from millrace.plans.pairing import jobs, pairs, queries, reports
from millrace.plans.shop import FIXED_CLOCK_MS
from millrace.sources.batches import BatchDirectory
from millrace.streaming.runner import await_termination
from millrace.streaming.tables import read_store
from tests.support.compare import assert_rows_equal, sum_job_counters
from tests.support.logs import DAY, MINUTE, START_TIME_MS, appliance, log, order, user


def make_log_at_minutes(
    payload: dict | None, *minutes: int, first_seq: int = 1
) -> list[dict]:
    return log([(minute * MINUTE, "u", payload) for minute in minutes], first_seq)


def test_combined_orders_are_enriched_with_user_name(spark, tables):
    data_dir = tables(
        appliance_orders=log(
            (0, key, appliance(order_id=f"a-{key}", appliance_id=product))
            for key, product in [("1", "dishwasher"), ("2", "stove"), ("3", "kettle")]
        ),
        user_electronic_orders=log(
            (0, key, order(None, order_id=f"e-{key}")) for key in "123"
        ),
        user_updates=log([(0, "1", user("Ada")), (0, "2", user("Bo"))]),
    )
    expected = [
        (
            1,
            1,
            "1",
            START_TIME_MS,
            True,
            "e-1",
            "a-1",
            "dishwasher",
            "Ada",
            FIXED_CLOCK_MS,
        ),
        (2, 2, "2", START_TIME_MS, True, "e-2", "a-2", "stove", "Bo", FIXED_CLOCK_MS),
        (3, 3, "3", START_TIME_MS, False, None, None, None, None, None),
    ]
    assert_rows_equal(queries.combined_orders(spark, data_dir), expected)


def test_join_window_bounds_are_inclusive(spark, tables):
    data_dir = tables(
        appliance_orders=make_log_at_minutes(appliance(), 60, 60),
        user_electronic_orders=make_log_at_minutes(order(), 29, 30, 90, 91),
    )
    expected = [
        (a, e, START_TIME_MS + minute * MINUTE)
        for a in (1, 2)
        for e, minute in [(2, 60), (3, 90)]
    ]
    assert_rows_equal(
        queries.interval_join(spark, data_dir).select(*pairs.PAIR_KEY, "ts_ms"),
        expected,
    )


def test_late_user_update_republishes_only_affected_pairs(spark, deliver, work):
    sources = (
        deliver("appliance_orders", make_log_at_minutes(appliance(), 0, 200, 400)),
        deliver("user_electronic_orders", make_log_at_minutes(order(), 10, 210, 410)),
        deliver("user_updates", make_log_at_minutes(user("Ada"), 300)),
    )
    await_termination(jobs.combine_orders(spark, *sources, work.output, work.run))
    deliver("user_updates", make_log_at_minutes(user("Bo"), 205, first_seq=2))
    await_termination(jobs.combine_orders(spark, *sources, work.output, work.run))

    changelog_df = work.rows().select("appliance_seq", "payload.user_name")
    assert_rows_equal(changelog_df, [(1, None), (2, None), (3, "Ada"), (2, "Bo")])
    expected_counters = dict(
        records_in=6, pairs_made=3, pairs_revised=1, pairs_enriched=2
    )
    assert sum_job_counters(spark, work.run) == expected_counters


def test_user_update_republishes_pair_only_when_output_changes(spark, deliver, work):
    appliances = deliver("appliance_orders", make_log_at_minutes(appliance(), 10))
    electronics = deliver("user_electronic_orders", make_log_at_minutes(order(), 10))
    versions = [user("Ada"), user("Ada", "elsewhere"), user(None), user(""), None]
    for seq, version in enumerate(versions):
        users = deliver("user_updates", make_log_at_minutes(version, 0, first_seq=seq))
    run = replace(work.run, max_files=1)
    await_termination(
        jobs.combine_orders(spark, appliances, electronics, users, work.output, run)
    )

    assert_rows_equal(
        work.rows().select("payload.user_name"), [("Ada",), ("",), (None,)]
    )
    expected_counters = dict(
        records_in=2, pairs_made=1, pairs_revised=2, pairs_enriched=0
    )
    assert sum_job_counters(spark, run) == expected_counters


def run_join_in_daily_batches(spark, deliver, work, days):
    """Run the bounded join with one batch per entry in `days`, each with an order on both sides."""
    for seq, day in enumerate(days):
        appliances = deliver(
            "appliance_orders", log([(day * DAY, "u", appliance())], seq)
        )
        electronics = deliver(
            "user_electronic_orders", log([(day * DAY, "u", order())], seq)
        )
    paths = appliances, electronics, work.output, work.quarantine
    await_termination(
        jobs.pair_recent_orders(spark, *paths, replace(work.run, max_files=1))
    )
    return work.rows().select(*pairs.PAIR_KEY)


def test_bounded_join_keeps_on_time_orders_despite_future_timestamps(
    spark, deliver, work
):
    pairs_df = run_join_in_daily_batches(spark, deliver, work, [400, 0, 1, 500, 1])
    assert_rows_equal(pairs_df, [*((seq, seq) for seq in range(5)), (2, 4), (4, 2)])


def test_bounded_join_evicts_expired_state_and_quarantines_late_orders(
    spark, deliver, work
):
    assert_rows_equal(
        run_join_in_daily_batches(spark, deliver, work, [0, 7, 8, 9, 0]),
        zip(range(4), range(4)),
    )
    quarantined_df = spark.read.parquet(work.quarantine).select("side", "seq")
    assert_rows_equal(quarantined_df, [("left", 4), ("right", 4)])
    assert sum_job_counters(spark, work.run) == dict(pairs_made=4, records_late=2)
    state_df = read_store(spark, work.run.checkpoint, "recent").select("seq")
    assert_rows_equal(state_df, [(1,), (2,), (3,)] * 2)


@pytest.mark.parametrize(("seconds", "minutes"), [(0, 60), (1801, 60), (2700, 25)])
def test_pair_totals_match_aggregated_interval_join(spark, awkward, seconds, minutes):
    max_gap = timedelta(seconds=seconds)
    size = timedelta(minutes=minutes)
    inputs = pairs.load_join_inputs(spark, awkward)
    window = period_start(F.col("ts_ms"), size)
    grouped = interval_join(*inputs, max_gap).groupBy("left.label", window)
    expected = grouped.agg(F.count("*"), F.sum("right.amount")).collect()
    assert_rows_equal(reports.aggregate_pair_totals(*inputs, max_gap, size), expected)


def test_repair_fills_only_missing_names_and_is_idempotent(spark, deliver, work):
    deliver("user_updates", make_log_at_minutes(user("Ada"), 100))
    users = deliver("user_updates", make_log_at_minutes(None, 300, first_seq=2))
    appliances = deliver(
        "appliance_orders", make_log_at_minutes(appliance(), 0, 200, 400, 600)
    )
    electronics = deliver(
        "user_electronic_orders", make_log_at_minutes(order(), 0, 200, 400, 600)
    )
    jobs.backfill_combined_orders(spark, appliances, electronics, users, work.output)
    deliver("user_updates", make_log_at_minutes(user("Bo"), 500, first_seq=3))
    for _ in range(2):
        jobs.repair_combined_orders(spark, users, work.output)

    expected = [
        ("not_yet", "Ada"),
        (None, "Ada"),
        ("deleted", "Bo"),
        ("late_update", "Bo"),
    ]
    assert_rows_equal(work.table().select("cause", "user_name"), expected)
    assert spark.read.parquet(
        str(BatchDirectory(spark, work.output).folder(2))
    ).isEmpty()
