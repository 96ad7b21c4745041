"""Jobs that maintain all-time totals over the order log."""

import logging
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    DAY,
    day_start_ms,
    on_day,
    period_start,
    processing_time,
)
from millrace.operators.records import (
    drop_null_keys,
    with_record_time,
    observe_counts,
    rekey,
)
from millrace.operators.totals import count_and_total
from millrace.plans.shop import (
    ELECTRONIC_LOG_SCHEMA,
    LOG_PARTITIONS,
    MESSAGE_LOG_SCHEMA,
    price_or_default,
    select_order_amounts,
    sales,
    filter_valid_orders,
)
from millrace.schemas import log_schema
from millrace.session import cached
from millrace.sources.logs import read_log
from millrace.sources.stored import StoredTable
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.totals import update_running_totals

logger = logging.getLogger(__name__)

SPEND_LOG_SCHEMA = log_schema(DoubleType())

# 2^12 registers: about 2 kB per sketch, with a standard error of 1.6%.
_SKETCH_BITS = 12


@keeps_settings
def total_prices(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Publish the all-time total of each product with new orders, once per batch.

    The output is a changelog. `run.every` sets the trigger interval; updates to a product within
    an interval are coalesced into one.
    """
    orders = select_order_amounts(
        with_record_time(run.read(spark, source, ELECTRONIC_LOG_SCHEMA))
    )
    totals = (
        filter_valid_orders(observe_counts(orders, "input", records_in=F.lit(True)))
        .groupBy("record_key")
        .agg(F.sum("amount").alias("total"), F.max("seq").alias("last_seq"))
    )
    return run.to_changelog(
        orders, totals.withColumn("published_ms", processing_time()), output
    )


@keeps_settings
def total_prices_per_order(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Publish the product's running total after each order."""
    orders = sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA))
    return run.in_log_order(
        orders, lambda batch: update_running_totals(batch, batch.rows), output
    )


@keeps_settings
def rekey_by_buyer(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    partitions: int = LOG_PARTITIONS
) -> StreamingQuery:
    """Rekey orders from product to buyer and write their prices to a log."""
    order = F.col("payload")
    orders = run.read(spark, source, ELECTRONIC_LOG_SCHEMA)
    return run.to_files(
        drop_null_keys(
            rekey(orders, order["user_id"], price_or_default(order), partitions)
        ),
        output,
    )


@keeps_settings
def total_by_buyer(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Maintain a table of order counts and totals per buyer from `rekey_by_buyer` output."""
    spend = run.read(spark, source, SPEND_LOG_SCHEMA).withColumnRenamed(
        "payload", "amount"
    )
    return run.to_table(count_and_total(spend), output, ["record_key"])


@keeps_settings
def estimate_daily_buyers(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Maintain a table of order counts and approximate distinct buyers per product and UTC day.

    The state is one HyperLogLog sketch per product and day, regardless of buyer cardinality.
    """
    buyer_id = F.col("payload.user_id")
    day_start = period_start(F.unix_millis("ts"), DAY).alias("day_start_ms")
    # Hash the ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(buyer_id), _SKETCH_BITS)
    estimates = (
        drop_null_keys(run.read(spark, source, ELECTRONIC_LOG_SCHEMA))
        .filter(buyer_id.isNotNull())
        .groupBy("record_key", day_start)
        .agg(
            F.count("*").alias("n_orders"),
            F.hll_sketch_estimate(sketch).alias("approx_buyers"),
        )
    )
    return run.to_table(estimates, output, ["record_key", "day_start_ms"])


@keeps_settings
def keep_price_totals(spark: SparkSession, source: str, run: Run) -> StreamingQuery:
    """Maintain each product's total in state only. Read it with `read_aggregate_state`."""
    totals = (
        sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA))
        .groupBy("record_key")
        .sum("amount")
    )
    return run.to_state(totals)


@keeps_settings
def keep_latest_messages(spark: SparkSession, source: str, run: Run) -> StreamingQuery:
    """Maintain each key's latest message in state only. Read it with `read_aggregate_state`."""
    messages = drop_null_keys(run.read(spark, source, MESSAGE_LOG_SCHEMA))
    return run.to_state(
        messages.groupBy("record_key").agg(F.max(F.struct("seq", "payload")))
    )


def merge_daily_totals(
    spark: SparkSession, source: str, output: str, day: date
) -> None:
    """Merge one UTC day's orders into the totals table, skipping days already merged.

    Only that day's orders are read. The totals and the day's label are committed atomically, so
    the job is idempotent and safe to retry at any point. Days can be merged in any order.
    """
    orders = read_log(spark, source, ELECTRONIC_LOG_SCHEMA).filter(
        on_day(F.col("ts"), day)
    )
    daily_totals = count_and_total(sales(orders)).withColumns(
        {
            "n_days": F.lit(1).cast("long"),
            "last_day_ms": F.lit(day_start_ms(day)).cast("long"),
        }
    )
    table = StoredTable(spark, output, daily_totals.schema, ["record_key"])
    if day.isoformat() in table.labels():
        logger.info("%s is already merged into %s", day, output)
        return
    aggregates = [F.sum(name).alias(name) for name in ("n_orders", "total", "n_days")]
    aggregates.append(F.max("last_day_ms").alias("last_day_ms"))
    with cached(daily_totals):
        table.upsert(
            table.combined_with(daily_totals, aggregates), label=day.isoformat()
        )
