"""Tests for the user table and user enrichment joins."""

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from millrace.operators.records import apply_callbacks, scalar_callback
from millrace.plans.users import jobs, queries
from millrace.plans.users.changelog import tidy_name
from millrace.streaming.runner import await_termination
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows_equal
from tests.support.expected import expected_rows
from tests.support.logs import DAY, appliance, log, order, read_rows, user


def test_stream_table_join_matches_user_as_of_order_time(spark, tables):
    data_dir = tables(
        user_updates=log([(10, "u", user("A")), (20, "u", user("B")), (30, "u", None)]),
        user_electronic_orders=log(
            (time_ms, "u", order()) for time_ms in (5, 10, 25, 35)
        ),
    )
    names_df = queries.stream_table_left_join(spark, data_dir).select(
        "seq", "user_name"
    )
    assert_rows_equal(names_df, [(1, None), (2, "A"), (3, "B"), (4, None)])


def test_upsert_handles_out_of_order_and_duplicate_updates(
    spark, awkward, deliver, work
):
    rows = generate_edge_case_tables()["user_updates"]
    for batch in (rows[100:], rows[:50] * 2, rows[40:]):
        source = deliver("user_updates", batch)
    await_termination(
        jobs.upsert_users(spark, source, work.output, replace(work.run, max_files=1))
    )
    assert_rows_equal(work.table(), expected_rows("user_table_upsert", awkward))


def test_user_snapshot_is_unchanged_across_restarts(spark, deliver, work):
    for seq, name in enumerate(["Ada", "Bo"]):
        users_dir = deliver("user_updates", log([(0, "u", user(name))], seq))
        orders_dir = deliver("appliance_orders", log([(0, "u", appliance())], seq))
        await_termination(
            jobs.enrich_from_snapshot(
                spark, orders_dir, users_dir, work.output, work.run
            )
        )
    assert_rows_equal(work.rows().select("seq", "user_name"), [(0, "Ada"), (1, "Ada")])


def test_live_enrichment_uses_received_updates_regardless_of_event_time(
    spark, deliver, work
):
    for seq, updates in enumerate(
        [[], [(DAY, "u", user("Ada"))], [], [(0, "u", None)]]
    ):
        users_dir = deliver("user_updates", log(updates, seq))
        orders_dir = deliver("user_electronic_orders", log([(5, "u", order())], seq))
    await_termination(
        jobs.enrich_live(
            spark, orders_dir, users_dir, work.output, replace(work.run, max_files=1)
        )
    )

    expected = [(0, False, None), (1, True, "Ada"), (2, True, "Ada"), (3, False, None)]
    assert_rows_equal(work.rows().select("seq", "has_user", "user_name"), expected)


def test_live_enrichment_of_backlog_uses_current_users(spark, awkward, hot_keys):
    current_users = {
        key: contact for key, _, _, *contact in expected_rows("table_source", awkward)
    }
    expected = [
        (
            row["seq"],
            row["record_key"] in current_users,
            *current_users.get(row["record_key"], (None, None)),
        )
        for row in read_rows(awkward, "user_electronic_orders")
        if row["record_key"] is not None and row["payload"]
    ]
    enriched_df = queries.live_user_enrichment(spark, awkward)
    assert_rows_equal(
        enriched_df.select("seq", "has_user", "user_name", "address"), expected
    )


def test_snapshot_backfill_overwrites_only_target_day_even_if_result_is_empty(
    spark, deliver, work
):
    updates = [
        (0, "u", user("Ada")),
        (DAY, "u", user("Bo")),
        (2 * DAY, "u", user("Cy")),
    ]
    source = deliver("user_updates", log(updates))
    jobs.backfill_user_snapshots(spark, source, work.output)
    corrections = [
        (1, "u", user("Dee")),
        (DAY + 1, "u", user("Eve")),
        (2 * DAY + 1, "u", None),
    ]
    deliver("user_updates", log(corrections, first_seq=4))
    for day in (5, 6):
        jobs.backfill_user_snapshots(spark, source, work.output, day=date(2024, 3, day))

    expected = [(date(2024, 3, 4), "Ada"), (date(2024, 3, 5), "Eve")]
    assert_rows_equal(work.rows().select("day", "user_name"), expected)


def test_name_normalization_is_idempotent(spark):
    normalized = tidy_name(
        F.lit(" Zoe\N{COMBINING DIAERESIS}\t\r\n van\N{NO-BREAK SPACE}Dam  ")
    )
    result_df = spark.range(1).select(normalized, tidy_name(normalized))
    assert_rows_equal(result_df, [["Zoë van\N{NO-BREAK SPACE}Dam"] * 2])


def test_python_callbacks_skip_null_payloads(spark):
    records_df = spark.createDataFrame([("ab",), (None,), ("abc",)], "payload string")
    is_odd = scalar_callback(lambda length: length % 2 == 1, BooleanType())
    assert_rows_equal(
        apply_callbacks(records_df, scalar_callback(len, LongType()), is_odd), [(3,)]
    )
