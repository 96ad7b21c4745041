"""Streaming jobs that consume the order message log."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR, period_start
from millrace.operators.records import drop_null_keys, union_with_label
from millrace.plans.separation.rule import OrderNumberRule
from millrace.plans.shop import MESSAGE_LOG_SCHEMA, ORDER_CUTOFF, ORDER_PREFIX
from millrace.sources.stored import DELETED
from millrace.streaming.batch import MicroBatch
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.tables import aggregate_latest_by_key, upsert_with_retractions


@keeps_settings
def separate_orders(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    prefix: str = ORDER_PREFIX,
    cutoff: int = ORDER_CUTOFF,
    strict: bool = False,
) -> StreamingQuery:
    """Emit order numbers above the cutoff and quarantine malformed messages.

    Each batch reports record and null-key counts for every filter stage. With `strict`, a
    malformed message fails the job before its batch writes any output.
    """
    rule = OrderNumberRule(prefix, cutoff, strict)
    counters = {}
    for stage, predicate in rule.stages().items():
        counters[f"records_{stage}"] = predicate
        counters[f"null_keys_{stage}"] = predicate & F.col("record_key").isNull()

    def process_batch(batch: MicroBatch) -> None:
        batch.append(output, rule.on_stream(batch.counted(batch.rows, **counters)))
        batch.append(quarantine, batch.rows.filter(rule.is_malformed()))

    return run.in_batches(run.read(spark, source, MESSAGE_LOG_SCHEMA), process_batch)


@keeps_settings
def separate_latest_orders(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    prefix: str = ORDER_PREFIX,
    cutoff: int = ORDER_CUTOFF,
    strict: bool = False,
) -> StreamingQuery:
    """Publish each key's latest order number if it exceeds the cutoff, otherwise a tombstone.

    The output is a changelog with at most one update per key per batch; a tombstone has a null
    payload. Malformed messages are also quarantined, or fail the job if `strict` is set.
    """
    rule = OrderNumberRule(prefix, cutoff, strict)
    messages = drop_null_keys(run.read(spark, source, MESSAGE_LOG_SCHEMA))
    kind = F.col("kind")
    streams_by_kind = {
        "change": aggregate_latest_by_key(rule.on_table(messages))
        .filter("is_new")
        .drop("is_new"),
        "malformed": messages.filter(rule.is_malformed()),
        "read": messages.select(),
    }

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cache(batch.rows)
        is_change = kind == "change"
        observed_df = batch.counted(
            batch_df,
            records_in=kind == "read",
            records_out=is_change,
            deletions=is_change & F.col("payload").isNull(),
            malformed=kind == "malformed",
        )
        batch.append(output, observed_df.filter(is_change).drop("kind"))
        batch.append(quarantine, batch_df.filter(kind == "malformed").drop("kind"))

    return run.in_batches(
        union_with_label(streams_by_kind, "kind"), process_batch, mode="update"
    )


@keeps_settings
def count_qualifying_keys(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    prefix: str = ORDER_PREFIX,
    cutoff: int = ORDER_CUTOFF,
) -> StreamingQuery:
    """Maintain a table counting keys whose latest message passes the filter, by message hour.

    A maximum does not support retractions, so the `numbers` state store counts keys by hour and
    order number. Only the hours affected by an insertion or retraction are read from it.
    """
    rule = OrderNumberRule(prefix, cutoff)
    hour_col = "hour_start_ms"
    n_keys = F.sum("n_keys").alias("n_keys")
    updates = drop_null_keys(run.read(spark, source, MESSAGE_LOG_SCHEMA)).select(
        "record_key",
        "seq",
        F.when(rule.passes(), period_start(F.unix_millis("ts"), HOUR)).alias(hour_col),
        rule.number().alias("number"),
    )

    def process_batch(batch: MicroBatch) -> None:
        latest_store = batch.store("latest", updates.schema, ["record_key"])
        deltas = upsert_with_retractions(batch, latest_store, batch.rows).dropna(
            subset=hour_col
        )
        deltas = deltas.select(
            hour_col, "number", F.col("sign").cast("long").alias("n_keys")
        )
        numbers_store = batch.store("numbers", deltas.schema, [hour_col, "number"])
        merged_counts = batch.cache(numbers_store.combined_with(deltas, n_keys))
        numbers_store.upsert(merged_counts.withColumn(DELETED, F.col("n_keys") == 0))
        affected_hours = merged_counts.select(hour_col).distinct()
        max_order_number = F.max("number").alias("max_order_number")
        hourly_counts = (
            numbers_store.after(among=affected_hours)
            .groupBy(hour_col)
            .agg(n_keys, max_order_number)
        )
        changes = affected_hours.join(hourly_counts, hour_col, "left").withColumn(
            DELETED, F.col("n_keys").isNull()
        )
        batch.table(output, hourly_counts.schema, [hour_col]).upsert(changes)

    return run.in_batches(updates, process_batch)
