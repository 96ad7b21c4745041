"""Tests for log publishing, validation, compaction and profiling."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from millrace.plans import shop
from millrace.plans.upkeep import jobs, queries, reports
from millrace.sources.batches import BatchDirectory
from millrace.sources.logs import check_schema
from millrace.streaming.runner import await_termination
from tests.support.compare import assert_rows_equal
from tests.support.expected import run_sql
from tests.support.logs import log, order, read_rows


def make_submission(submission_no: int, **overrides: object) -> dict:
    return order(submission_no=submission_no, time_ms=5) | overrides


def test_publish_preserves_order_and_assigns_each_key_to_one_partition(spark, awkward):
    records_df = queries.keyed_publish(spark, awkward)
    expected_sql = """
        SELECT DISTINCT submission_no, electronic_id, time_ms, order_id, user_id, coalesce(price, 0)
        FROM order_submissions
        WHERE order_id || electronic_id || user_id IS NOT NULL AND time_ms >= 0
    """
    assert_rows_equal(
        records_df.drop("partition_no", "seq"), run_sql(expected_sql, awkward)
    )

    rows = sorted(records_df.collect())
    key_partitions = {(row.record_key, row.partition_no) for row in rows}
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for _, partition in key_partitions} <= set(range(12))
    assert [row.seq for row in rows] == sorted({row.seq for row in rows})


def test_publish_uses_configured_key_and_quarantines_invalid_records(
    spark, deliver, work
):
    invalid = [
        make_submission(2, order_id=None),
        make_submission(3, time_ms=-1),
        make_submission(4, time_ms=2**62),
    ]
    paths = (
        deliver("order_submissions", [make_submission(1), *invalid]),
        work.output,
        work.quarantine,
    )
    jobs.publish_submissions(spark, *paths, key_field="user_id", partitions=1)

    records_df = work.rows().select("partition_no", "record_key", "payload.*")
    assert_rows_equal(records_df, [(0, "u", "o", "tv", "u", 1.0, 5)])
    quarantined_df = spark.read.parquet(work.quarantine).select(
        "submission_no", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(2, "missing_field"), (3, "bad_time"), (4, "bad_time")]
    )


def test_strict_schema_enforcement_fails_on_missing_required_field(
    spark, deliver, work
):
    source = deliver(
        "order_submissions",
        [make_submission(1, price=None), make_submission(2, user_id=None)],
    )
    with pytest.raises(
        SparkRuntimeException, match="required field user_id is not set"
    ):
        jobs.fit_submissions(spark, source, work.output, work.quarantine, strict=True)


def test_validation_routes_each_record_to_either_output_or_quarantine(
    spark, awkward, work
):
    jobs.validate_orders(spark, awkward, work.output, work.quarantine)
    invalid_df = spark.read.parquet(work.quarantine)
    for table in ("electronic_orders", "user_electronic_orders", "appliance_orders"):
        valid_df = shop.load(spark, work.output, table).select("seq")
        combined_df = valid_df.union(
            invalid_df.filter(invalid_df.source_table == table).select("seq")
        )
        assert_rows_equal(
            combined_df, [(row["seq"],) for row in read_rows(awkward, table)]
        )


def test_check_schema_rejects_mismatched_log_schema(spark, awkward):
    with pytest.raises(
        ValueError, match="payload.price should be double but is missing"
    ):
        check_schema(
            spark,
            shop.table_path(awkward, "appliance_orders"),
            shop.ELECTRONIC_LOG_SCHEMA,
        )


def test_failed_compaction_preserves_previous_output(spark, deliver, work):
    source = deliver("order_messages", log([(0, "desk", "old"), (1, "desk", "new")]))
    jobs.compact_messages(spark, source, work.output)
    with pytest.raises(AnalysisException):
        jobs.compact_messages(spark, f"{source}-missing", work.output)
    assert_rows_equal(work.table().select("record_key", "payload"), [("desk", "new")])


@pytest.mark.parametrize("tables_fixture", ["medium_sample", "awkward"])
def test_approx_hot_keys_finds_all_hot_keys_with_counts_within_tolerance(
    spark, request, tables_fixture
):
    data_dir = request.getfixturevalue(tables_fixture)
    hot_key_rows = queries.approx_hot_keys(spark, data_dir).collect()
    for table in shop.LOG_SCHEMAS:
        counts = Counter(row["record_key"] for row in read_rows(data_dir, table))
        del counts[None]
        rows_by_key = {
            row.record_key: row for row in hot_key_rows if row.source_table == table
        }
        assert rows_by_key.keys() >= {
            key for key, n in counts.items() if 100 * n >= counts.total()
        }
        for key, row in rows_by_key.items():
            assert row.n_records == counts.total() <= 200 * counts[key]
            assert abs(row.approx_records - counts[key]) <= 0.002 * counts.total()


def test_hot_keys_detects_key_at_threshold_in_high_cardinality_data(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    records_df = spark.range(400_000).selectExpr(f"{key_expr} AS record_key")
    (hot_key_row,) = reports.hot_keys({"log": records_df}, one_in=100).collect()
    assert hot_key_row.record_key == ""
    assert 4000 <= hot_key_row.approx_records <= 4000 + 0.002 * 400_000


def test_replay_delivers_each_segment_exactly_once_after_restart(
    spark, deliver, work, tmp_path, monkeypatch
):
    source = deliver(
        "order_messages", log([(0, None, "a"), (0, "desk", None), (0, "desk", "c")])
    )
    segments_dir = str(tmp_path / "segments")
    original_publish = BatchDirectory.publish
    jobs.cut_log(spark, source, segments_dir, segments=5)

    def publish_then_fail(batch_dir, df, batch_id, *args):
        original_publish(batch_dir, df, batch_id, *args)
        assert batch_id < 1, "stopped"

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(BatchDirectory, "publish", publish_then_fail)
        await_termination(jobs.replay_log(spark, segments_dir, work.output, work.run))
    await_termination(jobs.replay_log(spark, segments_dir, work.output, work.run))
    assert_rows_equal(
        spark.read.parquet(work.output).select("seq", "batch"), [(1, 0), (2, 1), (3, 3)]
    )
    assert_rows_equal(work.rows(), spark.read.parquet(source).collect())
