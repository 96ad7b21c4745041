"""Windowed aggregation jobs over the order log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    DAY,
    HOUR,
    TumblingWindows,
    millis,
    on_day,
    period_start,
)
from millrace.operators.records import (
    drop_incomplete_records,
    with_payload_time,
    with_record_time,
)
from millrace.operators.totals import hopping_totals, top_n_per_group, tumbling_totals
from millrace.plans.shop import (
    ELECTRONIC_LOG_SCHEMA,
    WINDOW_GRACE,
    WINDOW_SIZE,
    price_or_default,
    select_order_amounts,
    sales,
    filter_valid_orders,
)
from millrace.sources.logs import read_log, write_by_day
from millrace.streaming.batch import MicroBatch
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.totals import (
    CLOSED_WINDOWS_SCHEMA,
    emit_closed_windows,
    aggregate_with_watermark,
    emit_window_updates,
)


@keeps_settings
def total_by_window(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    grace: timedelta = WINDOW_GRACE,
    time_field: str | None = None,
) -> StreamingQuery:
    """Emit each product's window total once, when its partition's stream time closes the window.

    Event time is the record timestamp, or the payload's `time_field` if given. Records with a null
    or negative event time are skipped, and late records for closed windows are dropped. Each
    micro-batch reports both counts.
    """
    windows = TumblingWindows(size, grace)
    orders = run.read(spark, source, ELECTRONIC_LOG_SCHEMA)
    timestamped = (
        with_payload_time(orders, time_field)
        if time_field
        else with_record_time(orders)
    )
    is_order = F.col("record_key").isNotNull() & F.col("amount").isNotNull()

    def process_batch(batch: MicroBatch) -> None:
        batch.require_log_order(
            batch.rows, records_untimed=is_order & F.col("ts_ms").isNull()
        )
        closed_windows = emit_closed_windows(
            batch, filter_valid_orders(batch.rows), windows
        )
        batch.append(output, batch.counted(closed_windows, records_out=True))

    return run.in_batches(select_order_amounts(timestamped), process_batch)


@keeps_settings
def total_by_window_early(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    grace: timedelta = WINDOW_GRACE,
) -> StreamingQuery:
    """Emit the window's running total after every on-time order."""

    def compute_updates(batch: MicroBatch) -> DataFrame:
        return emit_window_updates(batch, batch.rows, TumblingWindows(size, grace))

    return run.in_log_order(
        sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA)), compute_updates, output
    )


@keeps_settings
def total_by_watermark(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    grace: timedelta = WINDOW_GRACE,
) -> StreamingQuery:
    """Emit final window totals using a global watermark. Late orders may still be included."""
    orders = drop_incomplete_records(run.read(spark, source, ELECTRONIC_LOG_SCHEMA))
    amounts = orders.select(
        "record_key", "ts", price_or_default(F.col("payload")).alias("amount")
    )
    return run.to_files(
        aggregate_with_watermark(amounts, TumblingWindows(size, grace)), output
    )


@keeps_settings
def roll_up_days(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Maintain a stored table of daily totals per product from the output of `total_by_window`."""
    day_start = period_start(F.col("window_start_ms"), DAY).alias("day_start_ms")
    daily_totals = (
        run.read(spark, source, CLOSED_WINDOWS_SCHEMA)
        .groupBy("record_key", day_start)
        .agg(
            F.count("*").alias("n_windows"),
            F.sum("total").alias("total"),
            F.max("total").alias("peak_total"),
        )
    )
    return run.to_table(daily_totals, output, ["record_key", "day_start_ms"])


@keeps_settings
def total_by_hopping_window(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    advance: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain a stored table of hopping window totals, including late orders."""
    totals = hopping_totals(
        sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA)), size, advance
    )
    return run.to_table(totals, output, ["record_key", "window_start_ms"])


@keeps_settings
def rank_products(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    size: timedelta = WINDOW_SIZE,
    places: int = 10,
) -> StreamingQuery:
    """Maintain a stored table of the top `places` products by total in each window.

    A late order or a refund can move any product into the top N, so all totals are kept in state
    and each micro-batch re-ranks the windows it updated.
    """
    window_col = "window_start_ms"
    totals = tumbling_totals(
        sales(run.read(spark, source, ELECTRONIC_LOG_SCHEMA)), size
    )
    totals = totals.select(window_col, "record_key", F.round("total", 2).alias("total"))

    def process_batch(batch: MicroBatch) -> None:
        changes = batch.cache(batch.rows)
        store = batch.store("totals", totals.schema, [window_col, "record_key"])
        store.upsert(changes)
        candidates = store.after(among=changes.select(window_col))
        ranked = top_n_per_group(
            candidates, window_col, [F.desc("total"), F.asc("record_key")], places
        )
        leaderboard = ranked.select(window_col, "place", "record_key", "total")
        batch.table(output, leaderboard.schema, [window_col, "place"]).upsert(
            leaderboard
        )

    return run.in_batches(totals, process_batch, mode="update")


def backfill_hourly_totals(
    spark: SparkSession, source: str, output: str, *, day: date | None = None
) -> None:
    """Write complete hourly totals, including late orders, partitioned by UTC day.

    If `day` is given, only that day is read and overwritten.
    """
    orders = read_log(spark, source, ELECTRONIC_LOG_SCHEMA)
    if day is not None:
        orders = orders.filter(on_day(F.col("ts"), day))
    start = F.col("window_start_ms")
    totals = tumbling_totals(sales(orders), HOUR).select(
        "record_key",
        start,
        (start + millis(HOUR)).alias("window_end_ms"),
        "n_orders",
        "total",
    )
    write_by_day(totals, output, start, day)
