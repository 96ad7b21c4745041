"""Batch jobs that quarantine late orders and merge them into stored totals."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import TumblingWindows
from millrace.operators.records import drop_incomplete_records, with_record_time
from millrace.operators.stream_time import assign_windows, late_records
from millrace.plans.shop import (
    ELECTRONIC_LOG_SCHEMA,
    WINDOW_GRACE,
    WINDOW_SIZE,
    price_or_default,
    sales,
)
from millrace.sources.batches import BatchDirectory
from millrace.sources.logs import read_log
from millrace.sources.stored import StoredTable

_WINDOW_KEYS = ["record_key", "window_start_ms"]


def set_late_orders_aside(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = WINDOW_SIZE,
    grace: timedelta = WINDOW_GRACE,
) -> None:
    """Write orders that arrived after their window closed to a quarantine directory.

    Keeps the original columns and adds `window_start_ms`, `stream_time_ms` and `overdue_ms`.
    """
    windows = TumblingWindows(size, grace)
    orders = with_record_time(
        drop_incomplete_records(read_log(spark, source, ELECTRONIC_LOG_SCHEMA))
    )
    late_orders = late_records(orders, windows).drop("ts_ms")
    overdue_ms = F.col("stream_time_ms") - windows.closes_at(F.col("window_start_ms"))
    late_orders.withColumn("overdue_ms", overdue_ms).write.parquet(output)


def store_on_time_totals(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: timedelta = WINDOW_SIZE,
    grace: timedelta = WINDOW_GRACE,
) -> None:
    """Store the totals of on-time orders per product and window, across all partitions."""
    orders = sales(read_log(spark, source, ELECTRONIC_LOG_SCHEMA))
    on_time_orders = assign_windows(orders, TumblingWindows(size, grace)).filter(
        ~F.col("is_late")
    )
    totals = on_time_orders.groupBy(*_WINDOW_KEYS).agg(
        F.lit(0).cast("long").alias("n_late"),
        F.sum("amount").alias("on_time_total"),
        F.sum("amount").alias("total"),
    )
    StoredTable(spark, output, totals.schema, _WINDOW_KEYS).replace(totals)


def merge_late_orders(
    spark: SparkSession, source: str, output: str, ledger: str
) -> None:
    """Merge the output of `set_late_orders_aside` into the totals from `store_on_time_totals`.

    `ledger` is a directory of deduplicated late orders. Corrected totals are recomputed from the
    ledger rather than incremented, so the merge is idempotent and never double-counts an order.
    """
    amount = price_or_default(F.col("payload")).alias("amount")
    late_orders = spark.read.parquet(source).select("seq", *_WINDOW_KEYS, amount)
    ledger_dir = BatchDirectory(spark, ledger)
    existing_orders = ledger_dir.read_batches(ledger_dir.numbers(), late_orders.schema)
    ledger_dir.publish(
        late_orders.join(existing_orders, "seq", "left_anti"), ledger_dir.next_number()
    )

    corrections = (
        ledger_dir.read_batches(ledger_dir.numbers(), late_orders.schema)
        .groupBy(*_WINDOW_KEYS)
        .agg(F.count("*").alias("n_listed"), F.sum("amount").alias("late_total"))
        .join(late_orders.select(*_WINDOW_KEYS).distinct(), _WINDOW_KEYS, "left_semi")
    )
    table = StoredTable.open(spark, output)
    corrected_total = F.zeroifnull("on_time_total") + F.col("late_total")
    table.upsert(
        corrections.join(table.read(), _WINDOW_KEYS, "left")
        .filter(~F.col("n_late").eqNullSafe(F.col("n_listed")))
        .withColumns({"n_late": F.col("n_listed"), "total": corrected_total})
    )
