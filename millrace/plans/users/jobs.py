"""Streaming and batch jobs that process the user changelog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import DAY, before_day, day_start_ms
from millrace.operators.records import (
    drop_incomplete_records,
    drop_null_keys,
    union_by_name,
)
from millrace.operators.tables import materialize_table, validity_ranges
from millrace.plans.shop import (
    APPLIANCE_LOG_SCHEMA,
    ELECTRONIC_LOG_SCHEMA,
    USER_LOG_SCHEMA,
    price_or_default,
    sales,
)
from millrace.plans.users.changelog import (
    contact_columns,
    build_daily_snapshots,
    describe_changes,
    user_updates,
    with_user,
)
from millrace.sources.logs import read_log, write_by_day
from millrace.sources.stored import DELETED
from millrace.streaming.batch import MicroBatch
from millrace.streaming.history import deduplicate_across_batches
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.tables import (
    get_or_create_static_store,
    aggregate_latest_by_key,
    with_previous_payload,
)


@keeps_settings
def upsert_users(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Upsert the changelog into a stored table with one row per key, including deleted users.

    Batches may arrive in any order, and redelivered records are deduplicated.
    """
    value_cols = ("is_deleted", "user_name", "address")

    def process_batch(batch: MicroBatch) -> None:
        updates = deduplicate_across_batches(
            batch, batch.rows.distinct(), ["seq"]
        ).select(
            "record_key",
            F.col("seq").alias("last_seq"),
            F.lit(1).cast("long").alias("n_updates"),
            F.col("payload").isNull().alias("is_deleted"),
            *contact_columns(),
        )
        table = batch.table(output, updates.schema, ["record_key"])
        merged = table.combined_with(
            updates,
            F.max("last_seq").alias("last_seq"),
            F.sum("n_updates").alias("n_updates"),
            *(F.max_by(name, "last_seq").alias(name) for name in value_cols),
        )
        table.upsert(
            batch.counted(merged, records_out=True, deletions=F.col("is_deleted"))
        )

    return run.in_batches(
        drop_null_keys(run.read(spark, source, USER_LOG_SCHEMA)).drop("partition_no"),
        process_batch,
    )


@keeps_settings
def feed_user_changes(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Write a change data feed of user inserts, updates and deletes, with old and new values."""

    def compute_changes(batch: MicroBatch) -> DataFrame:
        return describe_changes(with_previous_payload(batch, batch.rows))

    return run.in_log_order(
        user_updates(run.read(spark, source, USER_LOG_SCHEMA)), compute_changes, output
    )


@keeps_settings
def total_user_spend(
    spark: SparkSession, users: str, orders: str, output: str, run: Run
) -> StreamingQuery:
    """Maintain a stored table of current users with their order count and total spend.

    Both streams feed one aggregate per key, so a change on either side updates the row without a
    join. Orders are counted even while their user is unknown or deleted.
    """
    updates = user_updates(run.read(spark, users, USER_LOG_SCHEMA)).select(
        "record_key", "seq", "payload"
    )
    amounts = sales(run.read(spark, orders, ELECTRONIC_LOG_SCHEMA)).select(
        "record_key", "amount"
    )
    spend = (
        union_by_name(updates, amounts)
        .groupBy("record_key")
        .agg(
            F.max_by("payload.name", "seq").alias("user_name"),
            F.count("amount").alias("n_orders"),
            F.zeroifnull(F.sum("amount")).alias("total"),
            F.coalesce(F.max_by(F.col("payload").isNull(), "seq"), F.lit(True)).alias(
                DELETED
            ),
        )
    )
    return run.to_table(spend, output, ["record_key"])


@keeps_settings
def enrich_from_snapshot(
    spark: SparkSession, orders: str, users: str, output: str, run: Run
) -> StreamingQuery:
    """Append appliance orders enriched from a user snapshot taken when the job first starts.

    The snapshot is persisted in the `users` store and reused after a restart.
    """
    updates = user_updates(read_log(spark, users, USER_LOG_SCHEMA)).select(
        "record_key", "seq", "payload"
    )
    snapshot = get_or_create_static_store(
        run.checkpoint, "users", materialize_table(updates)
    )
    stream = drop_incomplete_records(run.read(spark, orders, APPLIANCE_LOG_SCHEMA))

    def process_batch(batch: MicroBatch) -> None:
        enriched = with_user(batch.rows, snapshot)
        batch.append(
            output,
            batch.counted(enriched, records_out=True, enriched=F.col("has_user")),
        )

    return run.in_batches(
        stream.select("seq", "record_key", "payload.appliance_id"), process_batch
    )


@keeps_settings
def enrich_live(
    spark: SparkSession, orders: str, users: str, output: str, run: Run
) -> StreamingQuery:
    """Append electronic orders on arrival, enriched with the latest user record received so far.

    Each batch applies its user updates before its orders. Orders are never buffered or revised
    for later updates, so the result depends on how the two streams interleave.
    """
    updates = user_updates(run.read(spark, users, USER_LOG_SCHEMA)).select(
        "record_key", "seq", "payload"
    )
    order_stream = drop_incomplete_records(
        run.read(spark, orders, ELECTRONIC_LOG_SCHEMA)
    ).select(
        "seq",
        "record_key",
        "payload.order_id",
        price_or_default(F.col("payload")).alias("price"),
    )
    # Include each order's key with a null `seq` so the aggregate emits that user's current value.
    latest_users = aggregate_latest_by_key(
        union_by_name(updates, order_stream.select("record_key"))
    )
    is_order = F.col("price").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        rows = batch.cache(batch.rows)
        enriched = with_user(
            rows.filter(is_order).select(*order_stream.columns), rows.filter(~is_order)
        )
        batch.append(
            output,
            batch.counted(enriched, records_out=True, enriched=F.col("has_user")),
        )

    return run.in_batches(
        union_by_name(latest_users, order_stream), process_batch, mode="update"
    )


def write_user_history(spark: SparkSession, source: str, output: str) -> None:
    """Write each user's versions with their validity ranges (SCD Type 2)."""
    versions = validity_ranges(user_updates(read_log(spark, source, USER_LOG_SCHEMA)))
    columns = "record_key", "valid_from_ms", "valid_to_ms", "seq", *contact_columns()
    versions.select(*columns).write.parquet(output)


def backfill_user_snapshots(
    spark: SparkSession, source: str, output: str, *, day: date | None = None
) -> None:
    """Write end-of-day user snapshots, partitioned by UTC day.

    If `day` is set, only that day's snapshot is built and overwritten.
    """
    changelog = read_log(spark, source, USER_LOG_SCHEMA)
    first_day_ms = None
    if day is not None:
        changelog = changelog.filter(before_day(F.col("ts"), day + DAY))
        first_day_ms = day_start_ms(day)
    snapshots = build_daily_snapshots(user_updates(changelog), first_day_ms)
    write_by_day(snapshots, output, F.col("day_start_ms"), day)
