"""Queries that run the models on a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.models import jobs
from millrace.plans.shop import table_path
from millrace.plans.workspace import Workspace
from millrace.session import new_work_folder


def hourly_totals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's hourly totals for the last day, with a forecast from earlier days."""
    workspace = Workspace(spark)
    source = table_path(data_dir, "electronic_orders")
    jobs.forecast_totals(
        spark, source, model=new_work_folder(spark), output=workspace.output
    )
    return workspace.rows().select(
        "record_key", "window_start_ms", "actual_total", "forecast_total"
    )


def pairing_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairing outcome and predicted probability of the last day's appliance orders."""
    workspace = Workspace(spark)
    sources = table_path(data_dir, "appliance_orders"), table_path(
        data_dir, "user_electronic_orders"
    )
    jobs.learn_pairing(
        spark, *sources, model=new_work_folder(spark), output=workspace.output
    )
    return workspace.rows().select(
        "seq", F.col("label").alias("appliance_id"), "paired", "probability"
    )


def hourly_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed hourly windows in which a product's sales were unusually high or low."""
    workspace = Workspace(spark)
    jobs.flag_unusual_hours(
        spark, table_path(data_dir, "electronic_orders"), workspace.output
    )
    return workspace.rows()
