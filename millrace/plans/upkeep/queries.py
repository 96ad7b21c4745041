"""Log maintenance queries over a directory of shop tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import times
from millrace.functions.records import cast_with_default, with_defaults
from millrace.operators.records import (
    drop_incomplete_records,
    with_record_time,
    union_with_label,
)
from millrace.operators.tables import coalesce_updates
from millrace.plans import shop
from millrace.plans.shop import load, table_path
from millrace.plans.upkeep import jobs, reports
from millrace.plans.workspace import Workspace
from millrace.sources.batches import BATCH_COLUMN
from millrace.sources.logs import check_schema
from millrace.streaming.runner import await_termination


def schema_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submission conforms to the order schema and had its price defaulted."""
    workspace = Workspace(spark)
    source = table_path(data_dir, "order_submissions")
    jobs.fit_submissions(spark, source, workspace.output, workspace.quarantine)
    accepted = workspace.rows().select(
        "submission_no", "price", "price_defaulted", F.lit("").alias("missing_fields")
    )
    price = F.col("price")
    rejected = spark.read.parquet(workspace.quarantine).select(
        "submission_no",
        cast_with_default(price, shop.PRICE),
        price.isNull(),
        "missing_fields",
    )
    return accepted.union(rejected).withColumn(
        "accepted", F.col("missing_fields") == ""
    )


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the submitted orders as a log keyed by product and return its records."""
    workspace = Workspace(spark)
    source = table_path(data_dir, "order_submissions")
    jobs.publish_submissions(spark, source, workspace.output, workspace.quarantine)
    return with_record_time(workspace.rows()).select(
        F.col("seq").alias("submission_no"),
        "record_key",
        "ts_ms",
        "payload.order_id",
        "payload.user_id",
        "payload.price",
        "partition_no",
        "seq",
    )


def log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each of the five logs in eight segments and return per-batch statistics."""
    workspaces = {table: Workspace(spark) for table in shop.LOG_SCHEMAS}
    queries = []
    for table, workspace in workspaces.items():
        segments_path = Workspace(spark).output
        jobs.cut_log(spark, table_path(data_dir, table), segments_path, segments=8)
        queries.append(
            jobs.replay_log(spark, segments_path, workspace.output, workspace.run)
        )
    for query in queries:
        await_termination(query)

    replayed_logs = {
        table: spark.read.parquet(workspace.output).select(
            F.col(BATCH_COLUMN).alias("segment_no"), "seq", "ts"
        )
        for table, workspace in workspaces.items()
    }
    batches = union_with_label(replayed_logs, "source_table").groupBy(
        "source_table", "segment_no"
    )
    cumulative_window = Window.partitionBy("source_table").orderBy("segment_no")
    return batches.agg(
        F.count("*").alias("n_records"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.max(F.max(F.unix_millis("ts")))
        .over(cumulative_window)
        .alias("stream_time_ms"),
    )


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and failed validation check in the three order logs."""
    workspace = Workspace(spark)
    jobs.validate_orders(spark, data_dir, workspace.output, workspace.quarantine)
    invalid_records = spark.read.parquet(workspace.quarantine)
    return invalid_records.select(
        "source_table", "seq", F.explode("problems").alias("problem")
    )


def resent_order_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order log, keeping the first occurrence of each record."""
    workspace = Workspace(spark)
    source = table_path(data_dir, "electronic_orders")
    await_termination(
        jobs.remove_resent_orders(spark, source, workspace.output, workspace.run)
    )
    deduplicated = with_record_time(workspace.rows())
    return deduplicated.select(
        "seq", "record_key", "ts_ms", "payload.order_id", "payload.price"
    )


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the message changelog to the latest record per key, retaining tombstones for a day."""
    workspace = Workspace(spark)
    jobs.compact_messages(
        spark, table_path(data_dir, "order_messages"), workspace.output
    )
    compacted = with_record_time(workspace.table())
    return compacted.select("record_key", "seq", "partition_no", "ts_ms", "payload")


def coalesced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the message changelog to the latest update per key in each two-second interval."""
    messages = with_record_time(load(spark, data_dir, "order_messages"))
    return coalesce_updates(messages, shop.PUBLISH_INTERVAL)


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, key skew, stream time and out-of-order count for each partition of every log."""
    return reports.profile_partitions(
        {table: load(spark, data_dir, table) for table in shop.LOG_SCHEMAS}
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for at least 1% of a log, with approximate record counts."""
    logs = {table: load(spark, data_dir, table) for table in shop.LOG_SCHEMAS}
    return reports.hot_keys(logs, one_in=100)


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose records span multiple partitions across the three join inputs."""
    tables = "appliance_orders", "user_electronic_orders", "user_updates"
    return reports.find_copartition_violations(
        load(spark, data_dir, table) for table in tables
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the appliance log's schema and return flattened, keyed, timestamped records."""
    check_schema(
        spark, table_path(data_dir, "appliance_orders"), shop.APPLIANCE_LOG_SCHEMA
    )
    records = with_record_time(load(spark, data_dir, "appliance_orders"))
    return records.select("seq", "partition_no", "record_key", "ts_ms", "payload.*")


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log to a file sink and read it back."""
    workspace = Workspace(spark)
    table = "order_messages"
    await_termination(
        jobs.copy_log(
            spark, table_path(data_dir, table), workspace.output, table, workspace.run
        )
    )
    copied = with_record_time(workspace.rows())
    return copied.select("seq", "partition_no", "record_key", "ts_ms", "payload")


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order log partition's lag behind a fixed processing-time clock."""
    clock_ms = times.processing_time(shop.FIXED_CLOCK_MS)
    return (
        with_record_time(load(spark, data_dir, "electronic_orders"))
        .groupBy("partition_no")
        .agg(clock_ms.alias("clock_ms"), (clock_ms - F.max("ts_ms")).alias("behind_ms"))
    )


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-keyed orders with defaults applied and `user_id` set to the record key."""
    order = with_defaults(F.col("payload"), shop.ELECTRONIC_ORDER)
    orders = drop_incomplete_records(load(spark, data_dir, "user_electronic_orders"))
    normalized = orders.withColumn(
        "payload", order.withField("user_id", F.col("record_key"))
    )
    return normalized.select("seq", "payload.*")
