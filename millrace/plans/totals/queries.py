"""Queries for all-time totals over the shop's data directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.operators.records import union_with_label
from millrace.operators.scan import running_sum, scan
from millrace.operators.totals import count_and_total, running_totals
from millrace.plans.shop import PUBLISH_INTERVAL, load_sales, table_path
from millrace.plans.totals import jobs
from millrace.plans.workspace import Workspace
from millrace.streaming.runner import stop_when_caught_up, await_termination
from millrace.streaming.tables import read_aggregate_state

_ORDERS = "electronic_orders"


def price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published all-time total for each product."""
    workspace = Workspace(spark)
    await_termination(
        jobs.total_prices(
            spark, table_path(data_dir, _ORDERS), workspace.output, workspace.run
        )
    )
    return workspace.latest("record_key").select("record_key", "total", "last_seq")


def live_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals job on a two-second trigger until it catches up, and return its updates."""
    workspace = Workspace(spark)
    periodic_run = replace(workspace.run, every=PUBLISH_INTERVAL)
    source = table_path(data_dir, _ORDERS)
    stop_when_caught_up(
        jobs.total_prices(spark, source, workspace.output, periodic_run)
    )
    return workspace.rows()


def running_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's running total after each order, as published by the streaming job."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.total_prices_per_order(spark, source, workspace.output, workspace.run)
    )
    return workspace.rows().drop("ts_ms")


def stream_map_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the order stream by buyer and return each buyer's order count and total."""
    rekey_workspace = Workspace(spark)
    totals_workspace = Workspace(spark)
    await_termination(
        jobs.rekey_by_buyer(
            spark,
            table_path(data_dir, _ORDERS),
            rekey_workspace.output,
            rekey_workspace.run,
        )
    )
    await_termination(
        jobs.total_by_buyer(
            spark, rekey_workspace.output, totals_workspace.output, totals_workspace.run
        )
    )
    return totals_workspace.table()


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and approximate distinct buyer count per product and day."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.estimate_daily_buyers(spark, source, workspace.output, workspace.run)
    )
    return workspace.table()


def keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each product's total from the checkpointed state of a job that writes no output."""
    run = Workspace(spark).run
    await_termination(jobs.keep_price_totals(spark, table_path(data_dir, _ORDERS), run))
    return read_aggregate_state(spark, run.checkpoint, "total")


def state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `totals` and `latest` state stores after their jobs terminate."""
    totals_run = Workspace(spark).run
    latest_run = Workspace(spark).run
    queries = [
        jobs.keep_price_totals(spark, table_path(data_dir, _ORDERS), totals_run),
        jobs.keep_latest_messages(
            spark, table_path(data_dir, "order_messages"), latest_run
        ),
    ]
    for query in queries:
        await_termination(query)

    messages = read_aggregate_state(spark, latest_run.checkpoint, "last")
    entries_by_store = {
        "totals": read_aggregate_state(spark, totals_run.checkpoint, "total"),
        "latest": messages.select(
            "record_key", F.col("last.payload").alias("text_value")
        ).dropna(),
    }
    return union_with_label(entries_by_store, "store_name")


def incremental_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders incrementally, one day at a time, and return the stored totals."""
    workspace = Workspace(spark)
    # Simulate a daily schedule. Only one date per run is collected, regardless of order volume.
    days = (
        load_sales(spark, data_dir)
        .agg(F.collect_set(utc_date(F.col("ts_ms"))))
        .first()[0]
    )
    # If there are no orders, merge an arbitrary day to create the empty table.
    for day in sorted(days) or [date.today()]:
        jobs.merge_daily_totals(
            spark, table_path(data_dir, _ORDERS), workspace.output, day
        )
    return workspace.table()


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's order count and its first and last sequence numbers."""
    return (
        load_sales(spark, data_dir)
        .groupBy("record_key")
        .agg(
            F.count("*").alias("n_orders"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def keyed_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each product's order count and all-time total in a single pass."""
    return count_and_total(load_sales(spark, data_dir))


def running_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product's running total after each order in a single pass."""
    return running_totals(load_sales(spark, data_dir)).select(
        "seq", "record_key", "total"
    )


def add_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price with the product's running total before and after it."""
    preceding_sum = running_sum(F.col("amount")).exclusive()
    orders = scan(
        load_sales(spark, data_dir), ["record_key"], ["seq"], earlier=preceding_sum
    )
    total_before = F.zeroifnull("earlier")
    price = F.col("amount")
    return orders.select(
        "seq",
        "record_key",
        total_before.alias("total_before"),
        price.alias("price"),
        (total_before + price).alias("total_after"),
    )


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price, with nulls replaced by the default."""
    return load_sales(spark, data_dir).select(
        "seq", "record_key", F.col("amount").alias("price")
    )
