"""Reports on how out-of-order records in the order log affect windowed totals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import build_aggregate_report, sum_if
from millrace.functions.times import TumblingWindows, millis, period_start
from millrace.operators.records import drop_null_keys, with_payload_time
from millrace.operators.stream_time import assign_windows, with_stream_time
from millrace.plans.shop import TIME, price_or_default

# Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_losses_by_grace_period(
    sales: DataFrame, size: timedelta, grace_minutes: Sequence[int]
) -> DataFrame:
    """Return the dropped order count, dropped total and affected window count per grace period."""
    windows = TumblingWindows(size)
    window_start = windows.start(F.col("ts_ms"))
    overdue_ms = F.col("stream_time_ms") - windows.end(window_start)
    loss_aggs = []
    for index, minutes in enumerate(grace_minutes):
        is_late = overdue_ms >= millis(timedelta(minutes=minutes))
        loss_aggs.append(F.count_if(is_late).alias(f"n_{index}"))
        loss_aggs.append(sum_if(is_late, "amount").alias(f"total_{index}"))
    overdue_sales = with_stream_time(sales).filter(overdue_ms >= 0)
    report_rows = [
        {
            "grace_minutes": F.lit(minutes),
            "n_late": F.zeroifnull(F.sum(f"n_{index}")),
            "late_total": F.zeroifnull(F.sum(f"total_{index}")),
            "n_windows": F.count_if(F.col(f"n_{index}") > 0),
        }
        for index, minutes in enumerate(grace_minutes)
    ]
    return build_aggregate_report(
        overdue_sales.groupBy("record_key", window_start).agg(*loss_aggs), report_rows
    )


def reconcile_totals(sales: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Break down each key's all-time total into published, pending and late (dropped) amounts."""
    is_late = F.col("is_late")
    is_closed = F.col("is_closed")
    return (
        assign_windows(sales, windows)
        .groupBy("record_key")
        .agg(
            F.sum("amount").alias("total"),
            sum_if(~is_late & is_closed, "amount").alias("published_total"),
            sum_if(~is_closed, "amount").alias("pending_total"),
            sum_if(is_late, "amount").alias("late_total"),
        )
    )


def estimate_lag_quantiles(sales: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate per-partition quantiles of how far out-of-order records lag behind stream time."""
    lag_ms = F.col("stream_time_ms") - F.col("ts_ms")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        with_stream_time(sales)
        .filter(lag_ms > 0)
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("n_lagging"),
            F.percentile_approx(lag_ms, fractions, _QUANTILE_ACCURACY).alias("lags"),
        )
    )
    percentile_lags = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "lags"))
    exploded = quantiles.select(
        "partition_no", "n_lagging", percentile_lags.alias("percent_point", "lag_ms")
    )
    return exploded.select("partition_no", "percent_point", "n_lagging", "lag_ms")


def compare_time_bases(orders: DataFrame, size: timedelta) -> DataFrame:
    """Compare window totals by record and payload timestamp, counting orders that change window."""
    record_window = period_start(F.unix_millis("ts"), size)
    payload_window = period_start(F.col("ts_ms"), size)
    windows_differ = record_window != payload_window
    both_windows = F.when(windows_differ, F.array(record_window, payload_window))
    window_start = F.col("window_start_ms")
    is_record_window = window_start == record_window
    is_payload_window = window_start == payload_window
    return (
        with_payload_time(drop_null_keys(orders), TIME.name)
        .filter(F.col("ts_ms").isNotNull())
        .select(
            "record_key",
            "ts",
            "ts_ms",
            price_or_default(F.col("payload")).alias("amount"),
        )
        .withColumn(
            "window_start_ms", F.explode(both_windows.otherwise(F.array(record_window)))
        )
        .groupBy("record_key", "window_start_ms")
        .agg(
            sum_if(is_record_window, "amount").alias("record_time_total"),
            sum_if(is_payload_window, "amount").alias("payload_time_total"),
            F.count_if(~is_payload_window).alias("n_moved_out"),
            F.count_if(~is_record_window).alias("n_moved_in"),
        )
    )
