"""User table and order enrichment queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import as_of_join
from millrace.operators.records import apply_callbacks
from millrace.operators.tables import materialize_table
from millrace.plans.shop import load, sales, table_path
from millrace.plans.users import jobs
from millrace.plans.users.addresses import group_accounts_by_address
from millrace.plans.users.changelog import contact_columns, tidy_name, user_updates
from millrace.plans.workspace import Workspace
from millrace.streaming.runner import await_termination

_USERS = "user_updates"
_ORDERS = "user_electronic_orders"


def table_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user, excluding deleted users."""
    users = materialize_table(
        user_updates(load(spark, data_dir, _USERS)).drop("partition_no")
    )
    return users.select("record_key", "seq", "ts_ms", *contact_columns())


def user_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full changelog and return the stored user table, including deleted users."""
    workspace = Workspace(spark)
    await_termination(
        jobs.upsert_users(
            spark, table_path(data_dir, _USERS), workspace.output, workspace.run
        )
    )
    return workspace.table()


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user insert, update and delete, with old and new values."""
    workspace = Workspace(spark)
    await_termination(
        jobs.feed_user_changes(
            spark, table_path(data_dir, _USERS), workspace.output, workspace.run
        )
    )
    return workspace.rows()


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's versions with their validity ranges (SCD Type 2)."""
    workspace = Workspace(spark)
    jobs.write_user_history(spark, table_path(data_dir, _USERS), workspace.output)
    return workspace.rows()


def user_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the user table."""
    output = Workspace(spark).output
    jobs.backfill_user_snapshots(spark, table_path(data_dir, _USERS), output)
    schema = "day_start_ms long, record_key string, seq long, user_name string, address string"
    return spark.read.schema(schema).parquet(output).drop("day")


def user_spend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current users with their electronic order count and total spend."""
    workspace = Workspace(spark)
    users_path = table_path(data_dir, _USERS)
    orders_path = table_path(data_dir, _ORDERS)
    await_termination(
        jobs.total_user_spend(
            spark, users_path, orders_path, workspace.output, workspace.run
        )
    )
    return workspace.table()


def stream_table_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each electronic order with its user's name and address as of the order time."""
    orders = sales(load(spark, data_dir, _ORDERS)).select("seq", "record_key", "ts_ms")
    joined = as_of_join(
        orders, user_updates(load(spark, data_dir, _USERS)).drop("partition_no")
    )
    user_seq = F.when(F.col("version.payload").isNotNull(), F.col("version.seq")).alias(
        "user_seq"
    )
    return joined.select(*orders.columns, user_seq, *contact_columns("version.payload"))


def snapshot_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each appliance order from a static snapshot of the current users."""
    workspace = Workspace(spark)
    orders_path = table_path(data_dir, "appliance_orders")
    users_path = table_path(data_dir, _USERS)
    await_termination(
        jobs.enrich_from_snapshot(
            spark, orders_path, users_path, workspace.output, workspace.run
        )
    )
    return workspace.rows()


def live_user_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each electronic order with the latest user record available at processing time."""
    workspace = Workspace(spark)
    orders_path = table_path(data_dir, _ORDERS)
    users_path = table_path(data_dir, _USERS)
    await_termination(
        jobs.enrich_live(
            spark, orders_path, users_path, workspace.output, workspace.run
        )
    )
    return workspace.rows()


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively connected by shared current or past addresses."""
    return group_accounts_by_address(load(spark, data_dir, _USERS))


def scalar_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the name in each user update with a callback, dropping null or empty results."""
    names = load(spark, data_dir, _USERS).select(
        "seq", "record_key", F.col("payload.name").alias("payload")
    )
    normalized = apply_callbacks(
        names, mapper=tidy_name, predicate=lambda name: name != ""
    )
    return normalized.withColumnRenamed("payload", "user_name")
