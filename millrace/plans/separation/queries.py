"""Queries for the order filter and its individual stages over the shop's data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.aggregates import build_aggregate_report, sum_if
from millrace.operators.records import drop_null_keys, with_record_time
from millrace.operators.tables import materialize_table, filter_table, map_table
from millrace.plans.separation import jobs
from millrace.plans.separation.rule import OrderNumberRule
from millrace.plans.shop import MESSAGE_LOG_SCHEMA, load, table_path
from millrace.plans.workspace import Workspace
from millrace.streaming.runner import read_reports, await_termination

_MESSAGES = "order_messages"
_RULE = OrderNumberRule()


def order_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages with an order number above the cutoff."""
    return _select_order_numbers(_run_filter(spark, data_dir).rows())


def stream_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage record counts from the order filter's runtime metrics."""
    reports = read_reports(spark, _run_filter(spark, data_dir).run.checkpoint)
    stage_metrics = (
        {
            "stage": F.lit(stage),
            "n_records": sum_if(F.col("counter") == f"records_{stage}", "value"),
            "n_null_keys": sum_if(F.col("counter") == f"null_keys_{stage}", "value"),
        }
        for stage in _RULE.stages()
    )
    return build_aggregate_report(reports, stage_metrics)


def latest_order_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the job's changelog and return keys whose latest order number exceeds the cutoff."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _MESSAGES)
    await_termination(
        jobs.separate_latest_orders(
            spark, source, workspace.output, workspace.quarantine, workspace.run
        )
    )
    active_records = workspace.latest("record_key").filter(F.col("payload").isNotNull())
    return _select_order_numbers(active_records).select(
        "record_key", "seq", "ts_ms", "order_number"
    )


def qualifying_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying key count and max order number, by hour of each key's latest message."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _MESSAGES)
    await_termination(
        jobs.count_qualifying_keys(spark, source, workspace.output, workspace.run)
    )
    return workspace.table()


def table_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered table's full changelog, with an order number or tombstone per update."""
    return _select_order_numbers(
        _RULE.on_table(drop_null_keys(load(spark, data_dir, _MESSAGES)))
    )


def stream_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stream to messages that start with the order prefix."""
    workspace = Workspace(spark)
    messages = workspace.run.read(
        spark, table_path(data_dir, _MESSAGES), MESSAGE_LOG_SCHEMA
    )
    await_termination(
        workspace.run.to_files(messages.filter(_RULE.is_prefixed()), workspace.output)
    )
    return workspace.rows().select("seq", "record_key", "payload")


def stream_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each payload in the stream to the substring after the order prefix."""
    workspace = Workspace(spark)
    messages = workspace.run.read(
        spark, table_path(data_dir, _MESSAGES), MESSAGE_LOG_SCHEMA
    )
    await_termination(
        workspace.run.to_files(
            messages.withColumn("payload", _RULE.rest()), workspace.output
        )
    )
    return workspace.rows().select("seq", "record_key", "payload")


def table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose latest message starts with the order prefix."""
    changelog = filter_table(load(spark, data_dir, _MESSAGES), _RULE.is_prefixed())
    return materialize_table(changelog.select("record_key", "seq", "payload"))


def table_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each key's latest payload to the substring after the order prefix."""
    changelog = map_table(load(spark, data_dir, _MESSAGES), _RULE.rest())
    return materialize_table(changelog.select("record_key", "seq", "payload"))


def starts_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message starts with the order prefix."""
    return load(spark, data_dir, _MESSAGES).select(
        "seq", _RULE.is_prefixed().alias("is_prefixed")
    )


def substring_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the substring after the first occurrence of the order prefix in each message."""
    return load(spark, data_dir, _MESSAGES).select("seq", _RULE.rest().alias("rest"))


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order number from each prefixed message, returning null if malformed."""
    prefixed_messages = load(spark, data_dir, _MESSAGES).filter(_RULE.is_prefixed())
    return prefixed_messages.select("seq", _RULE.number().alias("order_number"))


def above_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid order number exceeds the cutoff."""
    valid_messages = load(spark, data_dir, _MESSAGES).filter(_RULE.number().isNotNull())
    return valid_messages.select("seq", _RULE.passes().alias("is_above"))


def _run_filter(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark)
    source = table_path(data_dir, _MESSAGES)
    await_termination(
        jobs.separate_orders(
            spark, source, workspace.output, workspace.quarantine, workspace.run
        )
    )
    return workspace


def _select_order_numbers(records: DataFrame) -> DataFrame:
    order_number = F.col("payload").alias("order_number")
    return with_record_time(records).select("seq", "record_key", "ts_ms", order_number)
