"""Streaming totals and timers that match the batch operators regardless of micro-batch boundaries.

Each function takes a micro-batch's records in log order, prepends the saved state, runs the batch
operator and saves the new state.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from millrace.functions.times import DAY, TumblingWindows, millis
from millrace.operators import ticks, totals
from millrace.operators.folds import Fold, fold_by_key
from millrace.operators.idle import idle_timeouts
from millrace.operators.records import union_by_name
from millrace.operators.stream_time import CARRIED_SEQ, assign_windows
from millrace.operators.totals import PARTITION_KEY, PARTITION_WINDOW
from millrace.streaming.batch import MicroBatch
from millrace.streaming.runner import format_interval

_WATERMARK_SHIFT = 100_000 * 365 * DAY

# Output schema of `emit_closed_windows`.
CLOSED_WINDOWS_SCHEMA = (
    StructType()
    .add("partition_no", IntegerType())
    .add("record_key", StringType())
    .add("window_start_ms", LongType())
    .add("window_end_ms", LongType())
    .add("total", DoubleType())
)


def update_running_totals(batch: MicroBatch, records: DataFrame) -> DataFrame:
    """Return each record with its key's running `total`. The `totals` store has one row per key."""
    schema = records.select("record_key", "seq", "amount").schema
    store = batch.store("totals", schema, ["record_key"])
    combined = union_by_name(records, store.carried_for(records))
    agg_exprs = F.max("seq").alias("seq"), F.sum("amount").alias("amount")
    batch.meanwhile(store.upsert, combined.groupBy("record_key").agg(*agg_exprs))
    updates = totals.running_totals(combined).filter(F.col("seq") != CARRIED_SEQ)
    return updates.select("seq", "record_key", "ts_ms", "total")


def emit_closed_windows(
    batch: MicroBatch, records: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Return the final totals of the windows closed by this batch."""
    _, window_totals = _advance_windows(batch, records, windows)
    return totals.final_totals(window_totals, windows)


def emit_window_updates(
    batch: MicroBatch, records: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Return each on-time record with its window's running `total`."""
    windowed, _ = _advance_windows(batch, records, windows)
    updates = totals.running_totals(
        windowed.filter(~F.col("is_late")), PARTITION_WINDOW
    )
    return updates.filter(F.col("seq") != CARRIED_SEQ).select(
        "seq", *PARTITION_WINDOW, "total"
    )


def aggregate_with_watermark(stream: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Compute final window totals for a stream with `ts` and `amount`, using Spark's watermark.

    The watermark is global across partitions and only advances between micro-batches, so a record
    past its grace period may still be counted. In exchange, the input may arrive in any order.
    """
    # The watermark starts at 1970 and would drop earlier records, so shift times by whole windows.
    shift_ms = millis(_WATERMARK_SHIFT // windows.size * windows.size)
    shifted = stream.withColumn(
        "ts", F.timestamp_millis(F.unix_millis("ts") + shift_ms)
    )
    watermarked = shifted.withWatermark("ts", format_interval(windows.grace))
    return totals.count_and_total(
        watermarked, F.window("ts", format_interval(windows.size))
    ).select(
        "record_key",
        (F.unix_millis("window.start") - shift_ms).alias("window_start_ms"),
        (F.unix_millis("window.end") - shift_ms).alias("window_end_ms"),
        "n_orders",
        "total",
    )


def emit_tick_totals(
    batch: MicroBatch, records: DataFrame, interval: timedelta
) -> ticks.TickTotals:
    """Return totals at this batch's ticks. The `totals` store has one row per partition and key."""
    records = records.withColumn("is_unpublished", F.lit(True))
    schema = records.select(*PARTITION_KEY, "ts_ms", "amount", "is_unpublished").schema
    store = batch.store("totals", schema)
    tick_totals = ticks.totals_at_ticks(
        union_by_name(records, store.carried()), interval
    )
    tick_totals = replace(tick_totals, steps=batch.cache(tick_totals.steps))
    batch.meanwhile(store.replace, tick_totals.at_end())
    return tick_totals


def emit_idle_alerts(
    batch: MicroBatch, records: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return this batch's idle timeouts. The `last_seen` store has each key's latest event time."""
    store = batch.store("last_seen", records.select(*PARTITION_KEY, "ts_ms").schema)
    combined = union_by_name(records, store.carried())
    last_seen = combined.groupBy(*PARTITION_KEY).agg(F.max("ts_ms").alias("ts_ms"))
    batch.meanwhile(store.replace, last_seen)
    return idle_timeouts(combined, timeout)


def update_fold_states(batch: MicroBatch, records: DataFrame, fold: Fold) -> DataFrame:
    """Update the `folds` store and return the new state of each key in this batch."""
    last_seqs = records.groupBy("record_key").agg(F.max("seq").alias("seq"))
    schema = StructType([*last_seqs.schema, *fold.state_type])
    store = batch.store("folds", schema, ["record_key"])
    states = batch.cache(
        fold_by_key(records, fold, resume_from=store.carried_for(records))
    )
    store.upsert(states.join(last_seqs, "record_key"))
    return states


def _advance_windows(
    batch: MicroBatch, records: DataFrame, windows: TumblingWindows
) -> tuple[DataFrame, DataFrame]:
    """Assign records to windows and aggregate them, keeping only open windows as state.

    A partition's latest record is always in an open window, so this state also tracks stream time.
    """
    store = batch.store(
        "open_windows", records.select(*PARTITION_KEY, "ts_ms", "amount").schema
    )
    windowed = assign_windows(union_by_name(records, store.carried()), windows)
    window_totals = batch.cache(totals.on_time_totals(windowed))
    open_windows = batch.summed(window_totals, records_late="n_late").filter(
        ~F.col("is_closed")
    )
    batch.meanwhile(store.replace, open_windows.withColumnRenamed("total", "amount"))
    return windowed, window_totals
