"""Stateful processing queries over the shop's data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.folds import fold_by_key
from millrace.operators.ticks import totals_at_ticks
from millrace.plans.processors import jobs
from millrace.plans.processors.logic import PRICE_TREND
from millrace.plans.shop import TICK_INTERVAL, load_sales, table_path
from millrace.plans.workspace import Workspace
from millrace.streaming.runner import await_termination

_ORDERS = "electronic_orders"


def periodic_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's total at every 30-second tick of its partition's stream time."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.publish_periodic_totals(spark, source, workspace.output, workspace.run)
    )
    return workspace.rows()


def periodic_changed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tick totals for products with new orders since the previous tick."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.publish_periodic_totals(
            spark, source, workspace.output, workspace.run, changed_only=True
        )
    )
    return workspace.rows()


def periodic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the output of `periodic_price_totals` in batch mode."""
    return totals_at_ticks(load_sales(spark, data_dir), TICK_INTERVAL).snapshots()


def idle_product_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a product had no orders for an hour of stream time."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.alert_on_idle_products(spark, source, workspace.output, workspace.run)
    )
    return workspace.rows()


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's order count, total and smoothed price with an ordered fold."""
    prices = load_sales(spark, data_dir).withColumnRenamed("amount", "payload")
    return fold_by_key(prices, PRICE_TREND)


def custom_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's order bundles, closed at three orders or after a one-hour timeout."""
    workspace = Workspace(spark)
    source = table_path(data_dir, "user_electronic_orders")
    await_termination(
        jobs.process_orders(spark, source, workspace.output, workspace.run)
    )
    closed_seq = F.col("emitted_seq").alias("closed_seq")
    return workspace.rows().select(
        "first_seq", "record_key", "n_orders", "total", "reason", closed_seq
    )
