"""The order filter on streams and on tables."""

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.separation import jobs, queries
from millrace.streaming.runner import await_termination
from tests.support.compare import assert_rows_equal, sum_job_counters
from tests.support.logs import log


def make_message_log(
    *payloads: str | None, key: str | None = "desk", first_seq: int = 1
) -> list[dict]:
    return log([(0, key, payload) for payload in payloads], first_seq)


def test_filter_keeps_only_prefixed_numbers_above_cutoff(spark, deliver, work):
    payloads = [
        f"orderNumber-{suffix}"
        for suffix in (1001, 5000, 3330, 8400, 999, 1000, "01001", "x")
    ]
    source = deliver(
        "order_messages",
        make_message_log(*payloads, "other-1", "other-2", None, key=None),
    )
    await_termination(
        jobs.separate_orders(spark, source, work.output, work.quarantine, work.run)
    )

    expected = ["1001", "5000", "3330", "8400", "01001"]
    assert_rows_equal(work.rows().select("payload"), zip(expected))
    assert_rows_equal(
        spark.read.parquet(work.quarantine).select("payload"), [("orderNumber-x",)]
    )
    counts = sum_job_counters(spark, work.run)
    assert (counts["records_read"], counts["records_passed"]) == (11, 5)


def test_prefix_and_cutoff_are_configurable(spark, deliver, work):
    source = deliver(
        "order_messages", make_message_log("n.%-4", "n.%-5", "nx%9", "orderNumber-5000")
    )
    paths = source, work.output, work.quarantine
    await_termination(
        jobs.separate_orders(spark, *paths, work.run, prefix="n.%", cutoff=-5)
    )
    assert_rows_equal(work.rows().select("payload"), [("-4",)])


@pytest.mark.parametrize("job", [jobs.separate_orders, jobs.separate_latest_orders])
def test_strict_mode_fails_only_on_prefixed_non_numeric_values(
    spark, deliver, work, job
):
    source = deliver(
        "order_messages", make_message_log("other-x", None, "orderNumber-5000")
    )
    paths = source, work.output, work.quarantine
    await_termination(job(spark, *paths, work.run, strict=True))

    deliver(
        "order_messages",
        make_message_log("orderNumber-12x", "orderNumber-6000", first_seq=4),
    )
    with pytest.raises(StreamingQueryException, match="not a 64-bit whole number: 12x"):
        await_termination(job(spark, *paths, work.run, strict=True))
    assert_rows_equal(work.rows().select("payload"), [("5000",)])


def test_table_keeps_latest_value_and_changelog_keeps_every_update(spark, tables):
    payloads = ["orderNumber-999", "other-1", "1001", "orderNumber-5000", "other-2"]
    data_dir = tables(
        order_messages=make_message_log(
            *payloads, "orderNumber-3330", "orderNumber-8400"
        )
    )

    assert_rows_equal(
        queries.latest_order_separation(spark, data_dir).select("order_number"),
        [("8400",)],
    )
    changelog_df = queries.table_to_stream(spark, data_dir).select(
        "seq", "order_number"
    )
    assert_rows_equal(
        changelog_df, enumerate([None, None, None, "5000", None, "3330", "8400"], 1)
    )


def test_filtered_update_emits_tombstone_and_stale_update_is_ignored(
    spark, deliver, work
):
    for seq, suffix in [(10, "5000"), (30, "999"), (20, "7000")]:
        source = deliver(
            "order_messages", make_message_log(f"orderNumber-{suffix}", first_seq=seq)
        )
        await_termination(
            jobs.separate_latest_orders(
                spark, source, work.output, work.quarantine, work.run
            )
        )
    assert_rows_equal(work.rows().select("seq", "payload"), [(10, "5000"), (30, None)])
