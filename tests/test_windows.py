"""Tests for windowed totals: window closing, late records and backfills."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.times import TumblingWindows
from millrace.operators.stream_time import late_records
from millrace.plans.lateness import jobs as lateness
from millrace.plans.lateness.queries import approx_lateness_quantiles
from millrace.plans.windows import jobs, queries
from millrace.streaming.runner import await_termination
from millrace.streaming.tables import read_store
from tests.support.compare import assert_rows_equal, sum_job_counters
from tests.support.expected import expected_rows
from tests.support.logs import DAY, HOUR, MINUTE, START_TIME_MS, log, order

# Sample orders as (minute offset, product, price).
EVENING_SALES = [
    (0, "tv", 2000.00),
    (15, "tv", 1999.23),
    (30, "tv", 4500.00),
    (45, "tv", 1333.98),
    (63, "tv", 1333.98),
    (63, "wide-tv", 5333.98),
    (108, "wide-tv", 4333.98),
    (130, "wide-tv", 4333.98),
]


def orders(entries: list[tuple], **log_kwargs: int) -> list[dict]:
    events = ((minute * MINUTE, key, price) for minute, key, price in entries)
    return log(
        [(ms, key, order(price, time=START_TIME_MS + ms)) for ms, key, price in events],
        **log_kwargs,
    )


def read_published_totals(work):
    return work.rows().select("record_key", "window_start_ms", "total")


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (jobs.total_by_window, {}),
        (jobs.total_by_window, {"time_field": "time"}),
        (jobs.total_by_watermark, {}),
    ],
)
def test_window_is_emitted_when_any_key_closes_it(spark, deliver, work, job, settings):
    source = deliver("electronic_orders", orders(EVENING_SALES[:7]))
    await_termination(job(spark, source, work.output, work.run, **settings))
    first_hour = [("tv", START_TIME_MS, 9833.21)]
    assert_rows_equal(read_published_totals(work), first_hour)

    deliver("electronic_orders", orders(EVENING_SALES[7:], first_seq=8))
    await_termination(job(spark, source, work.output, work.run, **settings))
    second_hour = [
        ("tv", START_TIME_MS + HOUR, 1333.98),
        ("wide-tv", START_TIME_MS + HOUR, 9667.96),
    ]
    assert_rows_equal(read_published_totals(work), first_hour + second_hour)


def test_record_is_late_only_after_its_window_closes(spark, deliver, work):
    entries = [
        (minute, "tv", 2.0**index) for index, minute in enumerate([0, 64, 10, 65, 20])
    ]
    other_partition_rows = orders([(20, "tv", 100.0)], first_seq=9, partition_no=1)
    invalid_time_rows = log(
        [(0, "tv", order(time=-1)), (0, "tv", order(time=None)), (0, "tv", None)], 10
    )
    source = deliver(
        "electronic_orders", orders(entries) + other_partition_rows + invalid_time_rows
    )
    await_termination(
        jobs.total_by_window(spark, source, work.output, work.run, time_field="time")
    )

    assert_rows_equal(read_published_totals(work), [("tv", START_TIME_MS, 1.0 + 4.0)])
    expected_counters = dict(
        records_in=9, records_untimed=2, records_late=1, records_out=1
    )
    assert sum_job_counters(spark, work.run) == expected_counters
    open_windows_df = read_store(spark, work.run.checkpoint, "open_windows")
    assert_rows_equal(
        open_windows_df.select("partition_no", "amount"), [(0, 2.0 + 8.0), (1, 100.0)]
    )


@pytest.mark.parametrize(
    ("last_ms", "n_windows"), [(65 * MINUTE, 1), (65 * MINUTE - 1, 0)]
)
def test_window_closes_exactly_at_end_plus_grace_period(
    spark, tables, last_ms, n_windows
):
    data_dir = tables(
        electronic_orders=log([(0, "tv", order()), (last_ms, "fan", order())])
    )
    assert queries.emit_on_close(spark, data_dir).count() == n_windows


def test_grace_period_can_exceed_window_size(spark, deliver, work):
    entries = [
        (minute, "tv", 2.0**index) for index, minute in enumerate([0, 34, 9, 35, 1, 12])
    ]
    source = deliver("electronic_orders", orders(entries))
    settings = dict(size=timedelta(minutes=10), grace=timedelta(minutes=25))
    await_termination(
        jobs.total_by_window(spark, source, work.output, work.run, **settings)
    )
    assert_rows_equal(
        work.rows(), [(0, "tv", START_TIME_MS, START_TIME_MS + 10 * MINUTE, 1.0 + 4.0)]
    )


def test_job_fails_on_out_of_order_files(spark, deliver, work):
    source = deliver("electronic_orders", orders(EVENING_SALES[4:], first_seq=5))
    await_termination(jobs.total_by_window(spark, source, work.output, work.run))
    deliver("electronic_orders", orders(EVENING_SALES[:4]))
    with pytest.raises(
        StreamingQueryException, match="had reached seq 8 when 1 arrived"
    ):
        await_termination(jobs.total_by_window(spark, source, work.output, work.run))


def test_watermark_job_drops_no_late_records_within_single_batch(spark, awkward):
    max_ts_ms = max(ts_ms for _, _, ts_ms, _ in expected_rows("record_time", awkward))
    all_windows = expected_rows("windowed_aggregate", awkward)
    closed_windows = [row for row in all_windows if row[2] + 5 * MINUTE <= max_ts_ms]
    assert 0 < len(closed_windows) < len(all_windows)
    assert_rows_equal(queries.hourly_totals_lenient(spark, awkward), closed_windows)


def test_watermark_job_keeps_orders_before_unix_epoch(spark, tables):
    data_dir = tables(
        electronic_orders=log(
            [(-START_TIME_MS - 1, "tv", order(2.0)), (0, "tv", order())]
        )
    )
    assert_rows_equal(
        queries.hourly_totals_lenient(spark, data_dir), [("tv", -HOUR, 0, 1, 2.0)]
    )


def test_approx_quantiles_are_observed_lags_within_rank_tolerance(
    spark, medium_sample, awkward
):
    for data_dir in (medium_sample, awkward):
        lags = defaultdict(list)
        for _, partition, ts_ms, stream_time_ms in expected_rows(
            "record_time", data_dir
        ):
            if stream_time_ms > ts_ms:
                lags[partition].append(stream_time_ms - ts_ms)

        quantiles = approx_lateness_quantiles(spark, data_dir).collect()
        assert len(quantiles) == 3 * len(lags)
        for partition, percentile, n_lagging, lag_ms in quantiles:
            assert n_lagging == len(lags[partition]) and lag_ms in lags[partition]
            assert (
                100 * sum(lag < lag_ms for lag in lags[partition])
                <= (percentile + 0.5) * n_lagging
            )
            assert (
                100 * sum(lag <= lag_ms for lag in lags[partition])
                >= (percentile - 0.5) * n_lagging
            )


def test_hourly_totals_backfill_overwrites_only_target_day(spark, deliver, work):
    daily_orders = [(0, "tv", order(1.0)), (DAY, "tv", order(2.0))]
    source = deliver("electronic_orders", log(daily_orders))
    jobs.backfill_hourly_totals(spark, source, work.output)
    deliver("electronic_orders", log(daily_orders, first_seq=3))
    jobs.backfill_hourly_totals(spark, source, work.output, day=date(2024, 3, 5))

    expected = [(date(2024, 3, 4), 1.0), (date(2024, 3, 5), 4.0)]
    assert_rows_equal(work.rows().select("day", "total"), expected)


def test_merge_late_orders_is_idempotent(spark, deliver, work, tmp_path):
    source = deliver(
        "electronic_orders", orders([(0, "tv", 1.0), (70, "tv", 2.0), (5, "tv", 4.0)])
    )
    first_dir, second_dir, ledger_dir = (
        str(tmp_path / name) for name in ("first", "second", "ledger")
    )
    lateness.store_on_time_totals(spark, source, work.output)
    lateness.set_late_orders_aside(spark, source, first_dir)
    deliver(
        "electronic_orders", orders([(6, "tv", 8.0), (7, "fan", 16.0)], first_seq=4)
    )
    lateness.set_late_orders_aside(spark, source, second_dir)
    for late_orders_dir in (first_dir, second_dir, first_dir):
        lateness.merge_late_orders(spark, late_orders_dir, work.output, ledger_dir)

    corrected_totals = [
        ("tv", START_TIME_MS, 2, 1.0, 13.0),
        ("fan", START_TIME_MS, 1, None, 16.0),
    ]
    assert_rows_equal(
        work.table(), [*corrected_totals, ("tv", START_TIME_MS + HOUR, 0, 2.0, 2.0)]
    )


@pytest.mark.parametrize(
    ("size", "grace"), [(7001, 0), (MINUTE, 1), (150_000, 100_000)]
)
def test_late_records_handles_windows_not_aligned_to_minutes(spark, size, grace):
    rng = random.Random(0)
    rows = [
        (seq % 3, seq, 1000 * (seq - 300 - rng.randrange(400))) for seq in range(900)
    ]
    expected, stream_times = [], {}
    for partition, seq, ts_ms in rows:
        stream_times[partition], start_ms = (
            max(stream_times.get(partition, ts_ms), ts_ms),
            ts_ms - ts_ms % size,
        )
        if start_ms + size + grace <= stream_times[partition]:
            expected.append((partition, seq, ts_ms, start_ms, stream_times[partition]))

    records_df = spark.createDataFrame(rows, "partition_no int, seq long, ts_ms long")
    windows = TumblingWindows(
        timedelta(milliseconds=size), timedelta(milliseconds=grace)
    )
    assert expected
    assert_rows_equal(late_records(records_df, windows), expected)
