"""Day-ahead forecast of hourly sales totals per product.

A product's hourly order count is estimated as its recent daily demand times the share of all
orders placed in that hour of the day. Pooling the daily seasonality across products stabilizes
estimates for low-volume products. A product with no orders for a full day is treated as sold out.
The model is a table with a `forecast_total` per key and `hour` of the day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.aggregates import sum_if
from millrace.functions.times import DAY, HOUR, hour_of_day, millis

# Half-life of the exponential decay that weights orders when estimating recent demand.
HALF_LIFE = timedelta(hours=8)

# Cap hourly order counts at this multiple of the product's median, since a flash sale won't recur.
MAX_SURGE = 4

_HOURS = range(24)
_METHODS = ("seasonal", "previous_day")


def fit(hourly_df: DataFrame, day_ms: int) -> DataFrame:
    """Fit the model for the day starting at `day_ms` on the preceding `tumbling_totals`.

    The seasonal method is backtested on the last training day. The model falls back to the
    previous-day baseline if that has a lower error.
    """
    backtest_day_ms = day_ms - millis(DAY)
    backtest_df = with_actuals(
        _build_candidate_forecasts(hourly_df, backtest_day_ms),
        hourly_df,
        backtest_day_ms,
    )
    errors = sum_absolute_errors(backtest_df, *_METHODS)
    best_forecast = F.col(min(_METHODS, key=errors.get)).alias("forecast_total")
    return _build_candidate_forecasts(hourly_df, day_ms).select(
        "record_key", "hour", best_forecast, "previous_day"
    )


def with_actuals(model_df: DataFrame, hourly_df: DataFrame, day_ms: int) -> DataFrame:
    """Add `window_start_ms` and `actual_total` to the model for the day starting at `day_ms`."""
    forecast_df = model_df.withColumn(
        "window_start_ms", F.col("hour").cast("long") * millis(HOUR) + day_ms
    )
    joined_df = forecast_df.join(hourly_df, ["record_key", "window_start_ms"], "left")
    return joined_df.select(
        *forecast_df.columns, F.zeroifnull("total").alias("actual_total")
    )


def sum_absolute_errors(
    scored_df: DataFrame, *forecast_columns: str
) -> dict[str, float]:
    """Return the sum of absolute errors for each forecast column."""
    errors = (
        F.zeroifnull(F.sum(F.abs(F.col(name) - F.col("actual_total"))))
        for name in forecast_columns
    )
    return dict(zip(forecast_columns, scored_df.agg(*errors).first(), strict=True))


def _build_candidate_forecasts(hourly_df: DataFrame, day_ms: int) -> DataFrame:
    """Build each method's forecast per key and hour for the day starting at `day_ms`."""
    window_start = F.col("window_start_ms")
    order_cap = MAX_SURGE * F.median("n_orders").over(Window.partitionBy("record_key"))
    history_df = hourly_df.filter(window_start < day_ms).withColumns(
        {
            "hour": hour_of_day(window_start),
            "price": F.col("total") / F.col("n_orders"),
            "n_orders": F.least("n_orders", order_cap),
        }
    )
    decay_weight = F.pow(F.lit(0.5), (day_ms - window_start) / millis(HALF_LIFE))
    previous_day_totals = (
        sum_if(window_start == day_ms - millis(DAY - hour * HOUR), "total")
        for hour in _HOURS
    )
    products_df = history_df.groupBy("record_key").agg(
        F.sum(F.col("n_orders") * decay_weight).alias("recent_orders"),
        F.median("price").alias("price"),
        (F.max(window_start) >= day_ms - millis(DAY)).alias("is_on_sale"),
        F.array(*previous_day_totals).alias("yesterday"),
    )
    product_hours_df = products_df.select(
        "*", F.posexplode("yesterday").alias("hour", "previous_day")
    )
    expected_orders = (
        F.col("recent_orders")
        * F.lit(_compute_seasonal_factors(history_df, day_ms))[F.col("hour")]
    )
    # The median minimizes absolute error, and the Poisson median is about floor(mean + 1/3).
    seasonal_forecast = F.when(
        F.col("is_on_sale"), F.floor(expected_orders + 1 / 3) * F.col("price")
    )
    return product_hours_df.select(
        "record_key",
        "hour",
        _sanitize_total(seasonal_forecast).alias("seasonal"),
        _sanitize_total(F.col("previous_day")).alias("previous_day"),
    )


def _compute_seasonal_factors(history_df: DataFrame, day_ms: int) -> list[float]:
    """Compute the hourly factors that convert a decayed order count into expected orders."""
    hourly_sums = (sum_if(F.col("hour") == hour, "n_orders") for hour in _HOURS)
    first_ms, *order_counts = history_df.agg(
        F.min("window_start_ms"), *hourly_sums
    ).first()
    if first_ms is None:
        return [0.0 for _ in _HOURS]
    # Limit the lookback to 40 half-lives, beyond which the weights are negligible.
    n_hours = min((day_ms - first_ms) // millis(HOUR), 40 * HALF_LIFE // HOUR)
    lags = range(1, n_hours + 1)
    exposure = sum(
        order_counts[-lag % len(_HOURS)] * 0.5 ** (lag * HOUR / HALF_LIFE)
        for lag in lags
    )
    return [count / exposure for count in order_counts]


def _sanitize_total(total: Column) -> Column:
    return F.when((total > 0) & (total < float("inf")), total).otherwise(0.0)
