"""Pruning of state reads, and rejection of out-of-order input and incompatible job settings."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.pairing.jobs import combine_orders
from millrace.plans.processors.jobs import fold_prices, process_orders
from millrace.plans.processors.logic import OrderBundler
from millrace.plans.separation.jobs import separate_latest_orders
from millrace.plans.totals.jobs import total_prices_per_order
from millrace.plans.upkeep.jobs import remove_resent_orders
from millrace.plans.users.jobs import feed_user_changes
from millrace.plans.windows.jobs import total_by_window, total_by_window_early
from millrace.sources.stored import StoredTable
from millrace.streaming.history import HistoryStore
from millrace.streaming.runner import await_termination
from tests.support.compare import assert_rows_equal
from tests.support.logs import DAY, HOUR, appliance, log, order, user


@pytest.mark.parametrize(
    ("job", "table", "payload"),
    [
        (total_prices_per_order, "electronic_orders", order()),
        (fold_prices, "electronic_orders", order()),
        (remove_resent_orders, "electronic_orders", order()),
        (feed_user_changes, "user_updates", None),
    ],
)
def test_job_fails_when_key_has_lower_seq_in_another_partition(
    spark, deliver, work, job, table, payload
):
    deliver(table, log([(0, "k", payload)], first_seq=5, partition_no=0))
    deliver(table, log([(0, "other", payload)], first_seq=1, partition_no=1))
    source = deliver(table, log([(0, "k", payload)], first_seq=2, partition_no=1))
    with pytest.raises(
        StreamingQueryException, match="had reached seq 5 when 2 arrived"
    ):
        await_termination(
            job(spark, source, work.output, replace(work.run, max_files=1))
        )


def test_checkpoint_rejects_different_settings_or_job(spark, deliver, work):
    args = spark, deliver("electronic_orders", []), work.output, work.run
    await_termination(total_by_window(*args))
    with pytest.raises(ValueError, match="size was '1:00:00' and is now '0:10:00'"):
        total_by_window(*args, size=timedelta(minutes=10))
    with pytest.raises(ValueError, match="job was 'total_by_window'"):
        total_by_window_early(*args)
    await_termination(total_by_window(*args, size=timedelta(minutes=60)))


def test_checkpoint_rejects_different_processor_parameters(spark, deliver, work):
    args = spark, deliver("electronic_orders", []), work.output, work.run
    await_termination(process_orders(*args))
    with pytest.raises(ValueError, match="logic was"):
        process_orders(*args, logic=OrderBundler(max_orders=5))


def test_join_batch_reads_only_relevant_history_partitions(
    spark, deliver, work, monkeypatch
):
    def write_batch(batch_id, appliances=(), electronics=(), users=()):
        logs = dict(
            appliance_orders=appliances,
            user_electronic_orders=electronics,
            user_updates=users,
        )
        return [
            deliver(table, log(entries, 10 * batch_id))
            for table, entries in logs.items()
        ]

    def make_entries(day, payload):
        return [(day * DAY + HOUR, f"user-{day}", payload)]

    for day in range(9):
        write_batch(
            day,
            make_entries(day, appliance()),
            make_entries(day, order()),
            make_entries(day, user("Ada")),
        )
    sources = write_batch(
        9,
        make_entries(9, appliance()),
        make_entries(1, order()),
        make_entries(4, user("Bo")),
    )

    batches_read = []
    original_earlier = HistoryStore.earlier

    def track_history_reads(history, spans):
        df = original_earlier(history, spans)
        batches_read.append({path.split("/")[-2] for path in df.inputFiles()})
        return df

    monkeypatch.setattr(HistoryStore, "earlier", track_history_reads)
    await_termination(
        combine_orders(spark, *sources, work.output, replace(work.run, max_files=1))
    )
    assert batches_read == [set()] * 9 + [{"batch=1", "batch=4"}]
    last_batch_df = spark.read.parquet(f"{work.output}/batch=9").select(
        "record_key", "payload.user_name"
    )
    assert_rows_equal(last_batch_df, [("user-1", "Ada"), ("user-4", "Bo")])


def test_batch_is_reprocessed_after_state_write_failure(
    spark, deliver, work, monkeypatch
):
    def raise_disk_full(history, df):
        raise OSError("the disk is full")

    deliver("appliance_orders", log([(0, "u", appliance())]))
    deliver("user_electronic_orders", log([(0, "u", order())]))
    tables = "appliance_orders", "user_electronic_orders", "user_updates"
    args = spark, *(deliver(table, []) for table in tables), work.output, work.run
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is full"
    ):
        patch.setattr(HistoryStore, "add", raise_disk_full)
        await_termination(combine_orders(*args))

    deliver("user_electronic_orders", log([(0, "u", order())], first_seq=2))
    await_termination(combine_orders(*args))
    assert_rows_equal(
        work.rows().select("appliance_seq", "electronic_seq"), [(1, 1), (1, 2)]
    )


def test_table_filter_updates_state_only_for_keys_in_batch(spark, deliver, work):
    deliver(
        "order_messages", log((0, f"desk-{n}", "orderNumber-2000") for n in range(5000))
    )
    duplicate = (0, "desk-4999", "orderNumber-2000")
    update = (0, "desk-7", "orderNumber-3000")
    paths = (
        deliver("order_messages", log([duplicate, update], 5000)),
        work.output,
        work.quarantine,
    )
    await_termination(
        query := separate_latest_orders(spark, *paths, replace(work.run, max_files=1))
    )

    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (5000, 2)
    published_df = spark.read.parquet(f"{work.output}/batch=1").select(
        "record_key", "payload"
    )
    assert_rows_equal(published_df, [("desk-7", "3000")])


def test_key_lookup_scans_small_fraction_of_stored_table(spark, work):
    df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "id"
    )
    table = StoredTable(spark, work.output, df.schema, ["key"])
    table.replace(df)
    matched_df = table.read(among=df.filter("id < 3").select("key"))
    assert_rows_equal(matched_df, df.filter("id < 3").collect())

    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 60_000
