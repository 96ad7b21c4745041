"""Windowed aggregation queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR
from millrace.operators import totals
from millrace.operators.records import with_payload_time
from millrace.operators.stream_time import assign_windows, with_stream_time
from millrace.plans.shop import (
    HOURLY,
    TIME,
    load,
    load_sales,
    select_order_amounts,
    table_path,
    filter_valid_orders,
)
from millrace.plans.windows import jobs
from millrace.plans.workspace import Workspace
from millrace.streaming.runner import await_termination

_ORDERS = "electronic_orders"


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's final hourly totals per product, using record timestamps."""
    workspace = Workspace(spark)
    await_termination(
        jobs.total_by_window(
            spark, table_path(data_dir, _ORDERS), workspace.output, workspace.run
        )
    )
    return workspace.rows()


def hourly_totals_payload_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final hourly totals, using the payload timestamp as event time."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.total_by_window(
            spark, source, workspace.output, workspace.run, time_field=TIME.name
        )
    )
    return workspace.rows()


def hourly_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hourly total after each on-time order."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.total_by_window_early(spark, source, workspace.output, workspace.run)
    )
    return workspace.rows()


def hourly_totals_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final hourly totals using Spark's watermark, which may or may not drop late orders."""
    workspace = Workspace(spark)
    await_termination(
        jobs.total_by_watermark(
            spark, table_path(data_dir, _ORDERS), workspace.output, workspace.run
        )
    )
    return workspace.rows()


def daily_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per product, rolled up from final hourly totals by a downstream job."""
    hourly, daily = Workspace(spark), Workspace(spark)
    await_termination(
        jobs.total_by_window(
            spark, table_path(data_dir, _ORDERS), hourly.output, hourly.run
        )
    )
    await_termination(jobs.roll_up_days(spark, hourly.output, daily.output, daily.run))
    return daily.table()


def hopping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per product over 60-minute windows that advance every 15 minutes."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.total_by_hopping_window(spark, source, workspace.output, workspace.run)
    )
    return workspace.table()


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by total for each hour."""
    workspace = Workspace(spark)
    await_termination(
        jobs.rank_products(
            spark, table_path(data_dir, _ORDERS), workspace.output, workspace.run
        )
    )
    return workspace.table()


def windowed_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals backfilled by day, including late orders and open windows."""
    output = Workspace(spark).output
    jobs.backfill_hourly_totals(spark, table_path(data_dir, _ORDERS), output)
    return (
        spark.read.schema(
            "record_key string, window_start_ms long, window_end_ms long, n_orders long, total double"
        )
        .parquet(output)
        .drop("day")
    )


def trailing_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, return its product's order count and total over the trailing hour."""
    return totals.trailing_totals(load_sales(spark, data_dir), HOUR)


def hourly_closing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative totals for all products seen so far at the end of each hour with sales."""
    return totals.period_end_totals(load_sales(spark, data_dir), HOUR)


def emit_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly streaming job's output for the whole log as a batch query."""
    windowed = assign_windows(load_sales(spark, data_dir), HOURLY)
    return totals.final_totals(totals.on_time_totals(windowed), HOURLY)


def record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's event time (producer timestamp) and the resulting stream time."""
    return _select_stream_times(load_sales(spark, data_dir))


def payload_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's event time (ordering device timestamp) and the resulting stream time."""
    return _select_stream_times(
        filter_valid_orders(
            select_order_amounts(
                with_payload_time(load(spark, data_dir, _ORDERS), TIME.name)
            )
        )
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to its hourly window and flag late arrivals."""
    windowed = assign_windows(load_sales(spark, data_dir), HOURLY)
    return windowed.select("seq", "record_key", "window_start_ms", "is_late")


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and close times of each product's hourly windows."""
    start = HOURLY.start(F.col("ts_ms"))
    return (
        load_sales(spark, data_dir)
        .select(
            "record_key",
            start.alias("window_start_ms"),
            HOURLY.end(start).alias("window_end_ms"),
            HOURLY.closes_at(start).alias("closes_at_ms"),
        )
        .distinct()
    )


def _select_stream_times(orders: DataFrame) -> DataFrame:
    return with_stream_time(orders).select(
        "seq", "partition_no", "ts_ms", "stream_time_ms"
    )
