"""Exporting results to topics, filtering encoded messages, and replaying dead letters."""

import struct
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.plans.pairing.pairs import PAIR_KEY
from millrace.plans.shop import SCHEMAS, table_path
from millrace.plans.totals.jobs import total_prices
from millrace.plans.wire import jobs
from millrace.plans.workspace import Workspace
from millrace.schemas import CAPTURE_SCHEMA
from millrace.sources import broker
from millrace.sources.batches import BatchDirectory
from millrace.sources.paths import SharedPath
from millrace.sources.stored import StoredTable, read_table
from millrace.streaming.runner import await_termination
from tests.support import frames
from tests.support.compare import assert_rows_equal
from tests.support.logs import START_TIME_MS, log, order

TIME_MS_EXPR = "unix_millis(ts)"


def make_captured_records(
    topic: str, *values: bytes | None, first_seq: int = 1
) -> list[dict]:
    records = log([(0, None, None)] * len(values), first_seq)
    return [
        r | dict(topic=topic, key_bytes=b"k", value_bytes=v)
        for r, v in zip(records, values)
    ]


def test_exports_every_row_in_order_with_its_timestamp(spark, deliver, work):
    for first_seq, entries in [
        (1, [(9, "a", "x"), (5, "a", None)]),
        (7, [(2, None, "y")]),
    ]:
        source = deliver("order_messages", log(entries, first_seq)[::-1])
        await_termination(
            jobs.export_results(spark, source, work.output, work.run, topic="out")
        )
    assert work.rows().schema == CAPTURE_SCHEMA
    expected = [
        (0, START_TIME_MS + 9, b"a", b"x"),
        (1, START_TIME_MS + 5, b"a", None),
        (2, START_TIME_MS + 2, None, b"y"),
    ]
    assert_rows_equal(
        work.rows().selectExpr("seq", TIME_MS_EXPR, "key_bytes", "value_bytes"),
        expected,
    )


def test_exported_changelog_ends_with_latest_value_per_key(spark, deliver, work):
    totals_work = Workspace(spark)
    relay_work = Workspace(spark)
    for seq, price in enumerate([2.0, 0.5]):
        source = deliver("electronic_orders", log([(0, "tv", order(price))], seq))
        await_termination(
            total_prices(spark, source, totals_work.output, totals_work.run)
        )
    columns = dict(
        value_column="total", time_column="published_ms", order_columns=["last_seq"]
    )
    settings = dict(topic="out", changelog_key=["record_key"], **columns)
    await_termination(
        jobs.export_results(
            spark, totals_work.output, work.output, work.run, **settings
        )
    )
    relay_settings = dict(
        topic="relayed", key_column="key_bytes", value_column="value_bytes"
    )
    await_termination(
        jobs.export_results(
            spark, work.output, relay_work.output, relay_work.run, **relay_settings
        )
    )
    exported_df = relay_work.rows().select("key_bytes", "value_bytes")
    assert_rows_equal(exported_df, [(b"tv", struct.pack(">d", 2.5))])


def test_changelog_keyed_by_pair_keeps_all_pairs_per_user(spark, awkward, work):
    join_work = Workspace(spark)
    source = table_path(awkward, "wire_records")
    await_termination(
        jobs.combine_encoded_orders(
            spark, source, join_work.output, join_work.quarantine, join_work.run
        )
    )
    columns = dict(
        key_column="key_bytes", value_column="value_bytes", time_column="ts_ms"
    )
    settings = dict(
        topic="out", order_columns=PAIR_KEY, changelog_key=PAIR_KEY, **columns
    )
    await_termination(
        jobs.export_results(spark, join_work.output, work.output, work.run, **settings)
    )
    exported_df = work.rows().selectExpr("key_bytes", "value_bytes", TIME_MS_EXPR)
    assert_rows_equal(exported_df, join_work.rows().select(*columns.values()).collect())


@pytest.mark.parametrize(
    ("column", "fault"), [("totl", "has no column totl"), ("payload", "can be sent")]
)
def test_invalid_export_column_fails_before_writing_output(
    spark, deliver, work, column, fault
):
    source = deliver("electronic_orders", log([(0, "tv", order())]))
    with pytest.raises(ValueError, match=fault):
        jobs.export_results(
            spark, source, work.output, work.run, topic="out", value_column=column
        )
    assert not SharedPath(spark, work.output).exists()
    valid_settings = dict(topic="out", value_column="record_key")
    await_termination(
        jobs.export_results(spark, source, work.output, work.run, **valid_settings)
    )


def test_kafka_messages_round_trip_through_capture_schema_in_order(spark):
    metadata_ddl = "topic string, partition int, offset long, timestamp timestamp"
    midnight = datetime(2024, 3, 4, tzinfo=UTC)
    rows = [
        (b"k", bytes(position), "in", *position, midnight)
        for position in [(0, 5), (1, 5), (0, 6)]
    ]
    capture_df = broker.from_kafka_messages(
        spark.createDataFrame(rows, f"key binary, value binary, {metadata_ddl}")
    )

    assert capture_df.schema == CAPTURE_SCHEMA
    seqs = [row.seq for row in capture_df.collect()]
    assert seqs == sorted(set(seqs))
    messages = broker.to_kafka_messages(
        capture_df.orderBy(F.desc("seq")), ["seq"]
    ).collect()
    assert [message.value for message in messages if message.partition == 0] == [
        b"\0\5",
        b"\0\6",
    ]
    assert [message.headers for message in messages] == [
        [("ts_ms", b"%d" % START_TIME_MS)]
    ] * 3


def test_corrupt_and_malformed_messages_are_quarantined_once(spark, deliver, work):
    # The third value is deliberately not UTF-8.
    records = make_captured_records(
        "order_message", b"orderNumber-x", b"orderNumber-5000", b"\xff"
    )
    for _ in range(2):
        paths = deliver("wire_records", records), work.output, work.quarantine
        await_termination(jobs.separate_latest_encoded_orders(spark, *paths, work.run))
    assert_rows_equal(work.rows().select("value_bytes"), [(b"5000",)])
    quarantined_df = spark.read.parquet(work.quarantine).select("seq", "reason")
    assert_rows_equal(quarantined_df, [(1, "bad_number"), (3, "bad_text")])

    deliver(
        "wire_records",
        make_captured_records("order_message", b"orderNumber-y", first_seq=4),
    )
    with pytest.raises(StreamingQueryException, match="not a 64-bit whole number: y"):
        await_termination(
            jobs.separate_latest_encoded_orders(spark, *paths, work.run, strict=True)
        )


def test_interrupted_dead_letter_replay_resumes_idempotently(
    spark, deliver, work, monkeypatch
):
    values = frames.encode(4, order(2.0)), frames.encode(3, order()), b"made-up damage"
    source = deliver("wire_records", make_captured_records("electronic_order", *values))
    settings = dict(topics=["electronic_order"], schemas={4: SCHEMAS[4]})
    jobs.store_topics(spark, source, work.output, work.quarantine, **settings)
    original_upsert = StoredTable.upsert

    def upsert_then_interrupt(table, changes):
        original_upsert(table, changes)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", upsert_then_interrupt)
        jobs.replay_dead_letters(spark, work.quarantine, work.output)
    for _ in range(2):
        jobs.replay_dead_letters(spark, work.quarantine, work.output)
    assert_rows_equal(work.table().select("seq", "payload.price"), [(1, 2.0), (2, 0.0)])
    quarantined_df = read_table(spark, work.quarantine).select("value_bytes", "reason")
    assert_rows_equal(quarantined_df, [(values[2], "bad_header")])
    assert BatchDirectory(spark, work.quarantine).numbers() == [0, 1]
