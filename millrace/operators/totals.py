"""Overall, running and windowed totals of `amount` per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import (
    TumblingWindows,
    hopping_window_starts,
    millis,
    period_start,
)
from millrace.operators.scan import running_sum, scan
from millrace.operators.tables import forward_fill_snapshots

PARTITION_KEY = ("partition_no", "record_key")
PARTITION_WINDOW = (*PARTITION_KEY, "window_start_ms")

# Trailing window event types (expiry, entry, query), in tie-break order for equal timestamps.
_EXPIRES, _ENTERS, _ASKS = range(3)


def count_and_total(records: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute `n_orders` and `total` per key and `group_cols`, for batch or streaming input."""
    return records.groupBy("record_key", *group_cols).agg(
        F.count("*").alias("n_orders"), F.sum("amount").alias("total")
    )


def running_totals(
    records: DataFrame, keys: Sequence[str] = ("record_key",)
) -> DataFrame:
    """Add `total`, the cumulative sum of `amount` per group, including the current record."""
    return scan(records, keys, ["seq"], total=running_sum(F.col("amount")))


def tumbling_totals(records: DataFrame, size: timedelta) -> DataFrame:
    """Compute the count and total per key and tumbling window, including late records."""
    return count_and_total(
        records, period_start(F.col("ts_ms"), size).alias("window_start_ms")
    )


def hopping_totals(
    records: DataFrame, size: timedelta, advance: timedelta
) -> DataFrame:
    """Compute the count and total per key and hopping window, including late records."""
    window_starts = F.explode(hopping_window_starts(F.col("ts_ms"), size, advance))
    return count_and_total(
        records.withColumn("window_start_ms", window_starts), "window_start_ms"
    )


def on_time_totals(windowed: DataFrame) -> DataFrame:
    """Sum the on-time records from `assign_windows` per partition, key and window.

    `total` is null if all records were late. `n_late` counts the late records and `ts_ms` is the
    maximum event time.
    """
    return windowed.groupBy(*PARTITION_WINDOW, "is_closed").agg(
        F.sum(F.when(~F.col("is_late"), F.col("amount"))).alias("total"),
        F.count_if("is_late").alias("n_late"),
        F.max("ts_ms").alias("ts_ms"),
    )


def final_totals(window_totals: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Return the non-null totals from `on_time_totals` whose windows have closed."""
    window_end = windows.end(F.col("window_start_ms")).alias("window_end_ms")
    is_final = F.col("is_closed") & F.col("total").isNotNull()
    return window_totals.filter(is_final).select(*PARTITION_WINDOW, window_end, "total")


def trailing_totals(records: DataFrame, size: timedelta) -> DataFrame:
    """Compute the per-key count and total over a trailing window ending at each record, inclusive.

    The window covers a prefix of the record's aligned period and a suffix of the previous one.
    Both are running sums, so the cost is linear and no large total is subtracted from another.
    """
    event_type = F.col("event")
    time_ms = F.col("ts_ms") + F.when(event_type == _EXPIRES, millis(size)).otherwise(0)
    events = records.withColumn(
        "event", F.explode(F.lit([_EXPIRES, _ENTERS, _ASKS]))
    ).withColumns({"ts_ms": time_ms, "period": period_start(time_ms, size)})
    running_sums = scan(
        events,
        ["record_key", "period"],
        ["ts_ms", "event", "seq"],
        n_entered=running_sum(F.when(event_type == _ENTERS, 1)),
        entered=running_sum(F.when(event_type == _ENTERS, F.col("amount"))),
        n_unexpired=running_sum(F.when(event_type == _EXPIRES, 1)).backward(),
        unexpired=running_sum(
            F.when(event_type == _EXPIRES, F.col("amount"))
        ).backward(),
    )
    return running_sums.filter(event_type == _ASKS).select(
        "seq",
        "record_key",
        (F.col("n_entered") + F.zeroifnull("n_unexpired")).alias("n_orders"),
        (F.col("entered") + F.zeroifnull("unexpired")).alias("total"),
    )


def period_end_totals(records: DataFrame, size: timedelta) -> DataFrame:
    """Return every known key's cumulative count and total at the end of each non-empty period."""
    snapshot_ms = (period_start(F.col("ts_ms"), size) + millis(size)).alias(
        "snapshot_ms"
    )
    cumulative_window = Window.partitionBy("record_key").orderBy("snapshot_ms")
    changes = count_and_total(records, snapshot_ms).select(
        "snapshot_ms",
        "record_key",
        F.sum("n_orders").over(cumulative_window).alias("n_orders"),
        F.sum("total").over(cumulative_window).alias("total"),
    )
    return forward_fill_snapshots(
        changes, ["record_key"], records.select(snapshot_ms), "snapshot_ms"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a group may be of any size.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
