"""Batch output directories, stored tables, Kafka topics and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from millrace.plans.shop import table_path
from millrace.plans.totals.jobs import total_prices
from millrace.plans.upkeep.jobs import remove_resent_orders
from millrace.plans.wire.jobs import ingest_topic
from millrace.plans.workspace import Workspace
from millrace.session import get_shared_dir
from millrace.sources import broker, stored
from millrace.sources.batches import BatchDirectory
from millrace.sources.stored import DELETED, StoredTable, read_table
from millrace.streaming.runner import await_termination
from tests.support.compare import assert_rows_equal
from tests.support.expected import expected_rows
from tests.support.logs import log, order


def test_partially_written_batch_is_not_visible(spark, work):
    batch_dir = BatchDirectory(spark, work.output)
    batch_dir.publish(spark.range(2), 0)
    with pytest.raises(Exception, match="gave up"):
        batch_dir.publish(
            spark.range(80).selectExpr("IF(id < 79, id, raise_error('gave up')) id"), 1
        )
    assert batch_dir.numbers() == [0]
    batch_dir.publish(spark.range(2, 3), 1)
    assert_rows_equal(batch_dir.read(), [(0,), (1,), (2,)])


def test_published_batch_cannot_be_overwritten(spark, work):
    batch_dir = BatchDirectory(spark, work.output)
    batch_dir.publish(spark.range(1), 0)
    with pytest.raises(FileExistsError):
        batch_dir.publish(spark.range(5), 0)


def test_stored_table_compacts_and_drops_only_its_own_old_versions(
    spark, work, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_EVERY", 3)
    initial_df = spark.range(3).selectExpr("nullif(id, 0) AS key", "0 AS value")
    StoredTable(spark, work.output, initial_df.schema, ["key"]).replace(initial_df)

    table = StoredTable.open(spark, work.output)
    expected = {None: 0, 1: 0, 2: 0}
    for version in range(1, 8):
        upsert_key = version % 4
        delete_key = (version + 2) % 4
        columns = (
            "nullif(id, 0) AS key",
            f"{version} AS value",
            f"id = {delete_key} AS {DELETED}",
        )
        table.upsert(
            spark.range(4)
            .filter(f"id IN ({upsert_key}, {delete_key})")
            .selectExpr(*columns)
        )
        expected[upsert_key or None] = version
        expected.pop(delete_key or None, None)
        assert_rows_equal(read_table(spark, work.output), expected.items())
    assert table.versions.numbers() == [0, 3, 4, 5, 6, 7]


def test_new_checkpoint_cannot_write_to_existing_output(spark, deliver, work):
    source = deliver("electronic_orders", log([(0, "tv", order())]))
    await_termination(total_prices(spark, source, work.output, work.run))
    new_run = Workspace(spark).run
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="belongs to another checkpoint"
        ):
            await_termination(total_prices(spark, source, work.output, new_run))


def test_job_output_can_feed_downstream_job(spark, deliver, work):
    source = deliver("electronic_orders", log([(0, "tv", order(2.0))] * 3))
    dedup_work = Workspace(spark)
    await_termination(
        remove_resent_orders(spark, source, dedup_work.output, dedup_work.run)
    )
    await_termination(total_prices(spark, dedup_work.output, work.output, work.run))
    assert_rows_equal(work.rows().select("record_key", "total"), [("tv", 2.0)])


def test_ingested_topic_can_feed_typed_jobs(spark, awkward, work):
    ingest_work = Workspace(spark)
    source = table_path(awkward, "wire_records")
    paths = ingest_work.output, ingest_work.quarantine
    await_termination(
        ingest_topic(spark, source, "electronic_order", *paths, ingest_work.run)
    )
    await_termination(total_prices(spark, ingest_work.output, work.output, work.run))
    totals_df = work.rows().select("record_key", "total")
    assert_rows_equal(totals_df, expected_rows("wire_price_totals", awkward))


def test_parses_connector_options_from_broker_url():
    options = broker.parse_connector_options(
        "kafka://one:9092,two:9092?maxOffsetsPerTrigger=5"
    )
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "5",
    }


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
