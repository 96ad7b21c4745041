"""Jobs that join the appliance and electronic orders of each user."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import DAY
from millrace.operators.records import union_with_label
from millrace.operators.sessions import as_spans
from millrace.plans.pairing import pairs
from millrace.plans.pairing.repair import explain_missing_users
from millrace.plans.pairing.reports import aggregate_pair_totals
from millrace.plans.shop import (
    APPLIANCE_LOG_SCHEMA,
    ELECTRONIC_LOG_SCHEMA,
    JOIN_WINDOW,
    USER_LOG_SCHEMA,
    WINDOW_SIZE,
)
from millrace.sources.logs import read_log
from millrace.sources.stored import StoredTable
from millrace.streaming import joins
from millrace.streaming.batch import MicroBatch
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.tables import update_sessions


@keeps_settings
def combine_orders(
    spark: SparkSession,
    appliances: str,
    electronics: str,
    users: str,
    output: str,
    run: Run,
    *,
    within: timedelta = JOIN_WINDOW,
    clock_ms: int | None = None,
) -> StreamingQuery:
    """Join each user's appliance and electronic orders and add the user's name as of that time.

    The output is a changelog keyed by both orders' `seq`, with a null payload if no user existed.
    Late data is never dropped: a late user update re-emits the pairs whose user name it changes.
    Metrics count each pair once, in its current state, and track revisions separately.
    """
    inputs_df = pairs.union_join_inputs(
        run.read(spark, appliances, APPLIANCE_LOG_SCHEMA),
        run.read(spark, electronics, ELECTRONIC_LOG_SCHEMA),
        run.read(spark, users, USER_LOG_SCHEMA),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            output, pairs.enrich_micro_batch(batch, batch.rows, within, clock_ms)
        )

    return run.in_batches(inputs_df, process_batch)


@keeps_settings
def pair_recent_orders(
    spark: SparkSession,
    appliances: str,
    electronics: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    within: timedelta = JOIN_WINDOW,
    max_delay: timedelta = DAY,
) -> StreamingQuery:
    """Append order pairs using bounded state, and quarantine orders more than `max_delay` late.

    Lateness is measured against the event time that most orders have reached in each of the last
    three batches, so one producer's clock skew cannot make other orders late. Each batch reports
    the number of quarantined orders.
    """
    left_df, right_df = _read_order_streams(spark, appliances, electronics, run)

    def process_batch(batch: MicroBatch) -> None:
        pairs_df, late_df = joins.join_with_bounded_state(
            batch, batch.rows, within, max_delay
        )
        batch.append(
            output, batch.counted(pairs.select_pair_details(pairs_df), pairs_made=True)
        )
        batch.append(quarantine, batch.counted(late_df, records_late=True))

    return run.in_batches(
        union_with_label({joins.LEFT: left_df, joins.RIGHT: right_df}, "side"),
        process_batch,
    )


@keeps_settings
def total_combined_orders(
    spark: SparkSession,
    appliances: str,
    electronics: str,
    output: str,
    run: Run,
    *,
    within: timedelta = JOIN_WINDOW,
    size: timedelta = WINDOW_SIZE,
) -> StreamingQuery:
    """Maintain a stored table of pair counts and electronics totals per appliance and window."""
    left_df, right_df = _read_order_streams(spark, appliances, electronics, run)
    inputs_df = union_with_label(
        {joins.LEFT: left_df, joins.RIGHT: right_df.drop("label")}, "side"
    )

    def process_batch(batch: MicroBatch) -> None:
        orders_df = joins.with_buffered_candidates(batch, batch.rows, within)
        join_inputs = joins.build_delta_join_inputs(batch, orders_df, F.col("is_new"))
        increments_df = batch.cache(aggregate_pair_totals(*join_inputs, within, size))
        table = batch.table(
            output, increments_df.schema, ["appliance_id", "window_start_ms"]
        )
        sums = (F.sum(name).alias(name) for name in ("n_pairs", "total"))
        table.upsert(table.combined_with(increments_df, *sums))

    return run.in_batches(inputs_df.drop("order_id"), process_batch)


@keeps_settings
def sessionize_orders(
    spark: SparkSession,
    appliances: str,
    electronics: str,
    output: str,
    run: Run,
    *,
    gap: timedelta = JOIN_WINDOW,
) -> StreamingQuery:
    """Maintain a stored table of shopping sessions per user. Late orders may merge sessions."""
    left_df, right_df = _read_order_streams(spark, appliances, electronics, run)
    orders_df = union_with_label({joins.LEFT: left_df, joins.RIGHT: right_df}, "side")
    measures = {
        "n_appliance": (F.col("side") == joins.LEFT).cast("long"),
        "n_electronic": (F.col("side") == joins.RIGHT).cast("long"),
        "total": F.zeroifnull("amount"),
    }
    spans_df = (
        as_spans(orders_df)
        .withColumns(measures)
        .select("record_key", "start_ms", "end_ms", *measures)
    )
    return run.in_batches(
        spans_df, lambda batch: update_sessions(batch, output, gap, list(measures))
    )


def backfill_combined_orders(
    spark: SparkSession,
    appliances: str,
    electronics: str,
    users: str,
    output: str,
    *,
    within: timedelta = JOIN_WINDOW,
) -> None:
    """Backfill all order pairs and their user names into a table that can be repaired later."""
    pairs_df = pairs.pairs_with_users(
        read_log(spark, appliances, APPLIANCE_LOG_SCHEMA),
        read_log(spark, electronics, ELECTRONIC_LOG_SCHEMA),
        read_log(spark, users, USER_LOG_SCHEMA),
        within,
    )
    orders_df = pairs_df.select(
        *pairs.pair_columns(),
        F.col("right.order_id").alias("electronic_order_id"),
        F.col("left.order_id").alias("appliance_order_id"),
        F.col("left.label").alias("appliance_id"),
        pairs.has_user().alias("has_user"),
        F.lit(None).cast("string").alias("cause"),
        F.lit(None).cast("long").alias("repair_seq"),
        F.col("version.name").alias("user_name"),
    )
    StoredTable(spark, output, orders_df.schema, pairs.PAIR_KEY).replace(orders_df)


def repair_combined_orders(spark: SparkSession, users: str, output: str) -> None:
    """Record why stored combined orders have no user, and backfill the name when available.

    Only changed rows are upserted, so the job is idempotent.
    """
    table = StoredTable.open(spark, output)
    unmatched_df = table.read().filter(~F.col("has_user"))
    repairs_df = explain_missing_users(
        unmatched_df,
        pairs.prepare_user_updates(read_log(spark, users, USER_LOG_SCHEMA)),
    )
    repair_fields = repairs_df.schema["repair"].dataType.names
    changed_df = repairs_df.filter(F.col("repair") != F.struct(*repair_fields))
    table.upsert(changed_df.drop(*repair_fields).select("*", "repair.*"))


def _read_order_streams(
    spark: SparkSession, appliances: str, electronics: str, run: Run
) -> tuple[DataFrame, DataFrame]:
    return (
        pairs.prepare_appliance_orders(
            run.read(spark, appliances, APPLIANCE_LOG_SCHEMA)
        ),
        pairs.prepare_electronic_orders(
            run.read(spark, electronics, ELECTRONIC_LOG_SCHEMA)
        ),
    )
