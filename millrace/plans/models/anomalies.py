"""Anomaly detection for hourly product sales.

A product's expected total is its baseline times the shop's median order count for that hour of
the day. Order arrivals are roughly random, so totals are scored as Poisson counts in units of the
product's typical price. A score of 4 is then about equally rare for high- and low-volume products.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, TumblingWindows, hour_of_day
from millrace.operators.skew import broadcast_left_join
from millrace.operators.tables import forward_fill_snapshots
from millrace.session import truncate_lineage

_MEASURES = ("n_orders", "total", "squares")


def detect_hourly_anomalies(
    sales: DataFrame, grace: timedelta, threshold: float
) -> DataFrame:
    """Return each product's closed hourly windows whose absolute `score` is at least `threshold`.

    `kind` is 'surge' or 'slump'. Hours with no sales for a known product are also scored.
    """
    is_anomaly = F.abs("score") >= threshold
    # Hours after a product's last sale would bias its baseline down, so both fits exclude them.
    # Flash sales would bias it up, so the second fit also excludes anomalies found by the first.
    is_active = F.col("window_start_ms") <= F.max("sold_ms").over(
        Window.partitionBy("record_key")
    )
    hourly = _fill_missing_hours(_aggregate_closed_hours(sales, grace)).withColumn(
        "is_on_sale", is_active
    )
    scored = _score_hours(
        _score_hours(hourly, F.col("is_on_sale")), F.col("is_on_sale") & ~is_anomaly
    )
    anomaly_type = F.when(F.col("score") > 0, "surge").otherwise("slump").alias("kind")
    return scored.filter(is_anomaly).select(
        "record_key",
        "window_start_ms",
        "n_orders",
        "total",
        "usual_total",
        "score",
        anomaly_type,
    )


def _aggregate_closed_hours(sales: DataFrame, grace: timedelta) -> DataFrame:
    """Aggregate sales per product and hour, for windows closed as of the maximum event time."""
    windows = TumblingWindows(HOUR, grace)
    amount = F.col("amount")
    window_start = windows.start(F.col("ts_ms"))
    closed_window_sales = sales.filter(
        windows.closes_at(window_start) <= sales.agg(F.max("ts_ms")).scalar()
    )
    return truncate_lineage(
        closed_window_sales.groupBy(
            "record_key", window_start.alias("window_start_ms")
        ).agg(
            F.count("*").alias("n_orders"),
            F.sum(amount).alias("total"),
            F.sum(amount * amount).alias("squares"),
        )
    )


def _fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Zero-fill missing trading hours after each product's first sale and add shop `traffic`."""
    window_start = F.col("window_start_ms")
    filled = forward_fill_snapshots(
        hourly.withColumn("sold_ms", window_start),
        ["record_key"],
        hourly,
        "window_start_ms",
    )
    has_sales = window_start == F.col("sold_ms")
    filled = filled.withColumns(
        {
            "hour": hour_of_day(window_start),
            **{name: F.when(has_sales, F.col(name)).otherwise(0) for name in _MEASURES},
        }
    )
    shop_order_counts = hourly.groupBy(window_start).agg(
        F.sum("n_orders").alias("n_orders")
    )
    traffic_by_hour = shop_order_counts.groupBy(
        hour_of_day(window_start).alias("hour")
    ).agg(F.median("n_orders").alias("traffic"))
    return broadcast_left_join(filled, traffic_by_hour, ["hour"])


def _score_hours(hourly: DataFrame, is_training_row: Column) -> DataFrame:
    """Fit each product's baseline on its training rows; add `usual_total` and `score` to all rows."""

    def training_sum(value: Column) -> Column:
        product_window = Window.partitionBy("record_key")
        filtered_sum = F.sum(F.when(is_training_row, value)).over(product_window)
        return F.coalesce(filtered_sum, F.sum(value).over(product_window))

    actual = F.greatest("total", F.lit(0.0))
    fitted = hourly.withColumns(
        {
            "usual_total": F.col("traffic")
            * training_sum(actual)
            / training_sum(F.col("traffic")),
            "unit": F.try_divide(training_sum(F.col("squares")), training_sum(actual)),
        }
    )
    expected = F.col("usual_total")
    deviance = 2 * (
        F.zeroifnull(actual * F.log(F.try_divide(actual, expected)))
        - (actual - expected)
    )
    score = F.signum(actual - expected) * F.sqrt(F.try_divide(F.abs(deviance), "unit"))
    return fitted.withColumn("score", F.nanvl(score, F.lit(None)))
