"""Lateness queries that run on a directory of the shop's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.lateness import jobs, reports
from millrace.plans.shop import (
    HOURLY,
    WINDOW_SIZE,
    load,
    load_sales,
    price_or_default,
    table_path,
)
from millrace.plans.workspace import Workspace
from millrace.session import new_work_folder

_ORDERS = "electronic_orders"
_GRACE_MINUTES = (0, 1, 5, 15, 60, 240, 1440)
_PERCENTILES = (50, 90, 99)


def grace_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that arrived after their hourly window closed, and how late each was."""
    workspace = Workspace(spark)
    jobs.set_late_orders_aside(spark, table_path(data_dir, _ORDERS), workspace.output)
    return (
        workspace.rows()
        .withColumn("price", price_or_default(F.col("payload")))
        .drop("ts", "payload")
    )


def late_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly totals affected by late orders, before and after the merge."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _ORDERS)
    jobs.store_on_time_totals(spark, source, workspace.output)
    jobs.set_late_orders_aside(spark, source, workspace.quarantine)
    jobs.merge_late_orders(
        spark, workspace.quarantine, workspace.output, ledger=new_work_folder(spark)
    )
    corrected = workspace.table().filter(F.col("n_late") > 0)
    return corrected.withColumnsRenamed(
        {"on_time_total": "total_before", "total": "total_after"}
    )


def grace_period_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data dropped from hourly totals for grace periods from zero to one day."""
    return reports.compute_losses_by_grace_period(
        load_sales(spark, data_dir), WINDOW_SIZE, _GRACE_MINUTES
    )


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's published hourly totals with its all-time total."""
    return reports.reconcile_totals(load_sales(spark, data_dir), HOURLY)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lag of out-of-order records per partition."""
    return reports.estimate_lag_quantiles(load_sales(spark, data_dir), _PERCENTILES)


def time_basis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly totals by record timestamp and by payload timestamp."""
    return reports.compare_time_bases(load(spark, data_dir, _ORDERS), WINDOW_SIZE)
