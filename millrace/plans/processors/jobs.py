"""Streaming jobs with keyed state and stream-time timers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR
from millrace.operators.folds import Fold
from millrace.plans.processors.logic import PRICE_TREND, OrderBundler
from millrace.plans.shop import ELECTRONIC_LOG_SCHEMA, TICK_INTERVAL, sales
from millrace.streaming.batch import MicroBatch
from millrace.streaming.processor import Processor, run_processor
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.totals import (
    update_fold_states,
    emit_idle_alerts,
    emit_tick_totals,
)


@keeps_settings
def publish_periodic_totals(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    interval: timedelta = TICK_INTERVAL,
    changed_only: bool = False,
) -> StreamingQuery:
    """Publish the totals of all products in a partition once per `interval` of stream time.

    With `changed_only`, each tick emits only the products with new orders since the previous tick.
    The totals are kept in the `totals` state store.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        totals = emit_tick_totals(batch, batch.rows, interval)
        return totals.changed() if changed_only else totals.snapshots()

    return run.in_log_order(
        sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA)), process_batch, output
    )


@keeps_settings
def alert_on_idle_products(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    timeout: timedelta = HOUR,
) -> StreamingQuery:
    """Emit an alert whenever a product has had no orders for `timeout` of stream time."""
    orders_df = sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA))
    return run.in_log_order(
        orders_df, lambda batch: emit_idle_alerts(batch, batch.rows, timeout), output
    )


@keeps_settings
def fold_prices(
    spark: SparkSession, source: str, output: str, run: Run, *, fold: Fold = PRICE_TREND
) -> StreamingQuery:
    """Fold each key's prices in arrival order, and publish state updates as a changelog."""
    prices_df = sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA)).withColumnRenamed(
        "amount", "payload"
    )
    return run.in_log_order(
        prices_df, lambda batch: update_fold_states(batch, batch.rows, fold), output
    )


@keeps_settings
def process_orders(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    logic: Processor = OrderBundler(),
) -> StreamingQuery:
    """Run a processor over each key's prices and append its output (order bundles by default)."""
    prices_df = sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA)).withColumnRenamed(
        "amount", "payload"
    )
    return run.in_log_order(
        prices_df, lambda batch: run_processor(batch, batch.rows, logic), output
    )
