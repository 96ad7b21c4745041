"""Stream-time ticks, timers, ordered folds and stateful processors."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from millrace.operators import ticks
from millrace.operators.folds import Fold, fold_by_key, split_into_legs
from millrace.operators.idle import idle_timeouts
from millrace.operators.records import union_by_name
from millrace.plans.processors import jobs, queries
from millrace.plans.processors.logic import PRICE_TREND
from millrace.plans.shop import load_sales
from millrace.sources.paths import SharedPath
from millrace.streaming.processor import KeyContext, Processor, Record
from millrace.streaming.runner import await_termination
from millrace.streaming.tables import read_store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_rows_equal
from tests.support.expected import expected_rows
from tests.support.logs import MINUTE, SECOND, START_TIME_MS, log, order

# (time offset in seconds, price) for the orders of a single product.
SAMPLE_SALES = [
    (0, 2000.00),
    (10, 1999.23),
    (20, 4500.00),
    (32, 1333.98),
    (62, 1333.98),
]


def edge_case_orders() -> list[dict]:
    rows = generate_edge_case_tables()["electronic_orders"]
    return [row for row in rows if row["record_key"] is not None and row["payload"]]


def test_ticks_fire_on_first_record_and_on_each_new_interval(spark, deliver, work):
    sales = [(second * SECOND, "tv", order(price)) for second, price in SAMPLE_SALES]
    source = deliver(
        "electronic_orders", log([*sales, (200 * SECOND, "fan", order(5.0))])
    )
    await_termination(
        jobs.publish_periodic_totals(spark, source, work.output, work.run)
    )

    snapshots = [
        (1, "tv", 0, START_TIME_MS, 2000.0),
        (4, "tv", 0, START_TIME_MS + 32 * SECOND, 9833.21),
        (5, "tv", 0, START_TIME_MS + 62 * SECOND, 11167.19),
        (6, "tv", 0, START_TIME_MS + 200 * SECOND, 11167.19),
        (6, "fan", 0, START_TIME_MS + 200 * SECOND, 5.0),
    ]
    assert_rows_equal(work.rows(), snapshots)
    state_df = read_store(spark, work.run.checkpoint, "totals").select(
        "record_key", "amount"
    )
    assert_rows_equal(state_df, [("tv", 11167.19), ("fan", 5.0)])


@pytest.mark.parametrize("page_size", [1, 4, 7])
def test_totals_are_independent_of_tick_page_size(
    spark, awkward, monkeypatch, page_size
):
    monkeypatch.setattr(ticks, "TICKS_PER_PAGE", page_size)
    snapshots_df = queries.periodic_snapshot(spark, awkward)
    assert_rows_equal(snapshots_df, expected_rows("periodic_snapshot", awkward))


@pytest.mark.parametrize("timeout_ms", [0, 1, 5 * MINUTE, 47 * MINUTE + 1])
def test_idle_timeouts_match_reference_for_any_duration(spark, awkward, timeout_ms):
    expected = []
    stream_times = defaultdict(int)
    latest_ts = defaultdict(int)
    timers = defaultdict(dict)
    for row in edge_case_orders():
        partition = row["partition_no"]
        key = row["record_key"]
        stream_times[partition] = max(stream_times[partition], row["ts"])
        if row["ts"] > latest_ts[partition, key]:
            latest_ts[partition, key], timers[partition][key] = (
                row["ts"],
                row["ts"] + timeout_ms,
            )
        for timer_key, due_ms in list(timers[partition].items()):
            if due_ms <= stream_times[partition]:
                expected.append(
                    (partition, timer_key, timers[partition].pop(timer_key), row["seq"])
                )

    timeout = timedelta(milliseconds=timeout_ms)
    assert_rows_equal(idle_timeouts(load_sales(spark, awkward), timeout), expected)


def test_fold_sum_is_bit_exact_in_arrival_order(spark, tables):
    data_dir = tables(
        electronic_orders=log((0, "tv", order(p)) for _, p in SAMPLE_SALES)[::-1]
    )
    assert queries.custom_fold(spark, data_dir).first().total == 11167.189999999999


@pytest.mark.usefixtures("hot_keys")
def test_fold_is_bit_exact_when_hot_keys_are_split(spark, awkward):
    actual = queries.custom_fold(spark, awkward).collect()
    assert sorted(map(tuple, actual)) == sorted(expected_rows("custom_fold", awkward))


@pytest.mark.parametrize("extreme", [0.0, 1e22, -1e300, 5e-324])
def test_vectorized_fold_exactly_matches_row_by_row_fold(extreme):
    rng = random.Random(0)
    prices = [rng.randrange(-100, 10**5) / 100 for _ in range(1500)]
    for tail in ([extreme, *prices[:100]], [0.0] * 1070):
        total = smoothed = 0.0
        for price in prices + tail:
            total = total + price
            smoothed = (smoothed + price) / 2
        actual = PRICE_TREND.step(PRICE_TREND.start, pa.array(prices + tail))
        assert actual == (len(prices + tail), total, smoothed)


@pytest.mark.usefixtures("hot_keys")
def test_only_hot_keys_are_staged_and_temp_files_are_removed(spark):
    df = spark.range(300).selectExpr(
        "IF(id < 200, 'long', string(id)) AS key", "id AS seq"
    )
    with split_into_legs(df, df.select("key").limit(0), ["key"]) as segments:
        assert len(segments.stretches) > 1
        assert_rows_equal(
            union_by_name(*segments.stretches), df.filter("seq < 200").collect()
        )
        temp_file = SharedPath(spark, segments.stretches[0].inputFiles()[0])
    assert not temp_file.exists()
    assert_rows_equal(segments.short, df.filter("seq >= 200").collect())


def test_fold_can_mutate_state_in_place(spark):
    def append_letter(state, letter):
        state[0].append(letter)
        return state

    rows = [("a", 2, "y"), (None, 5, "z"), ("a", 1, "x"), ("a", 3, None)]
    df = spark.createDataFrame(rows, "record_key string, seq long, payload string")
    fold = Fold(
        ([],), append_letter, StructType().add("letters", ArrayType(StringType()))
    )
    assert_rows_equal(fold_by_key(df, fold), [("a", ["x", "y", None]), (None, ["z"])])


def test_streaming_fold_resumes_from_checkpoint(spark, deliver, work):
    state_schema = StructType().add("digits", DoubleType())
    fold = Fold((9.0,), lambda state, price: (10 * state[0] + price,), state_schema)
    for first_seq, prices in [(1, [1.0, 2.0]), (3, [3.0])]:
        source = deliver(
            "electronic_orders", log([(0, "tv", order(p)) for p in prices], first_seq)
        )
        await_termination(
            jobs.fold_prices(spark, source, work.output, work.run, fold=fold)
        )
    assert_rows_equal(work.rows(), [("tv", 912.0), ("tv", 9123.0)])


def test_processor_supports_multiple_overdue_and_chained_timers(spark, deliver, work):
    class ReminderProcessor(Processor):
        state_type = StructType().add("reminders_left", LongType())
        output_type = StructType().add("event", StringType()).add("at_ms", LongType())

        def on_record(self, record: Record, context: KeyContext) -> None:
            context.emit("record", record.stream_time_ms)
            context.state = (3,)
            context.timers.add(record.ts_ms + 20 * MINUTE)

        def on_timer(self, due_ms: int, context: KeyContext) -> None:
            context.emit("timer", due_ms)
            if context.state:
                (remaining,) = context.state
                context.timers.add(due_ms + (50 if remaining % 2 else -30) * MINUTE)
                context.state = (remaining - 1,) if remaining > 1 else None

    rows = edge_case_orders()
    processor = ReminderProcessor()
    expected = []
    stream_times = defaultdict(int)
    contexts = defaultdict(dict)
    for row in rows:
        partition, key = row["partition_no"], row["record_key"]
        stream_time_ms = stream_times[partition] = max(
            stream_times[partition], row["ts"]
        )
        key_context = contexts[partition].setdefault(key, KeyContext(key))
        processor.on_record(
            Record(row["seq"], row["ts"], stream_time_ms, None), key_context
        )
        for context_key, context in contexts[partition].items():
            while context.timers and (due_ms := min(context.timers)) <= stream_time_ms:
                context.timers.remove(due_ms)
                processor.on_timer(due_ms, context)
            expected += [
                (partition, context_key, *values, row["seq"])
                for values in context.emitted
            ]
            context.emitted.clear()

    for start in range(0, len(rows), 150):
        source = deliver("electronic_orders", rows[start : start + 150])
    per_file_run = replace(work.run, max_files=1)
    await_termination(
        jobs.process_orders(spark, source, work.output, per_file_run, logic=processor)
    )
    assert_rows_equal(work.rows(), expected)
