"""Jobs that fit and save a model, then evaluate it on a holdout day."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import DAY, HOUR, day_start_ms, millis, period_start
from millrace.operators.totals import tumbling_totals
from millrace.plans import shop
from millrace.plans.models import forecast
from millrace.plans.models.anomalies import detect_hourly_anomalies
from millrace.plans.models.propensity import PairingModel, compute_mean_squared_errors
from millrace.plans.pairing.pairs import (
    prepare_appliance_orders,
    prepare_electronic_orders,
)
from millrace.plans.pairing.reports import with_paired_flag
from millrace.session import cached
from millrace.sources.logs import read_log

logger = logging.getLogger(__name__)


def forecast_totals(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    *,
    day: date | None = None,
) -> None:
    """Fit an hourly totals model on the orders before `day`, save it and forecast that day.

    `day` defaults to the last day with an order. The output contains both actual and forecast
    totals. The model's error is logged alongside that of the previous-day baseline.
    """
    orders_df = shop.sales(read_log(spark, source, shop.ELECTRONIC_LOG_SCHEMA))
    with cached(tumbling_totals(orders_df, HOUR)) as hourly_df:
        day_ms = (
            day_start_ms(day) if day else _last_day_ms(hourly_df, "window_start_ms")
        )
        forecast.fit(hourly_df, day_ms).write.parquet(model)
        scored_df = forecast.with_actuals(spark.read.parquet(model), hourly_df, day_ms)
        scored_df.write.parquet(output)
    output_df = read_log(spark, output, scored_df.schema)
    errors = forecast.sum_absolute_errors(output_df, "forecast_total", "previous_day")
    logger.info("summed absolute error: %s", errors)


def learn_pairing(
    spark: SparkSession,
    appliances: str,
    electronics: str,
    model: str,
    output: str,
    *,
    day: date | None = None,
    within: timedelta = shop.JOIN_WINDOW,
) -> None:
    """Fit the pairing model on the orders before `day` and score the remaining appliance orders.

    `day` defaults to the last day with an appliance order. The model's error is logged alongside
    that of a baseline that predicts each appliance's pairing rate.
    """
    left_df = prepare_appliance_orders(
        read_log(spark, appliances, shop.APPLIANCE_LOG_SCHEMA)
    ).drop("order_id")
    right_df = prepare_electronic_orders(
        read_log(spark, electronics, shop.ELECTRONIC_LOG_SCHEMA)
    )
    day_ms = day_start_ms(day) if day else _last_day_ms(left_df, "ts_ms")
    is_train = F.col("ts_ms") < day_ms
    is_holdout_candidate = F.col("ts_ms") >= day_ms - millis(within)
    pairing_model = PairingModel(spark, model)
    with cached(
        with_paired_flag(left_df.filter(is_train), right_df.filter(is_train), within)
    ) as train_df:
        pairing_model.fit(train_df)
        holdout_df = with_paired_flag(
            left_df.filter(~is_train), right_df.filter(is_holdout_candidate), within
        )
        scored_df = pairing_model.score(holdout_df)
        scored_df.write.parquet(output)
        errors = compute_mean_squared_errors(
            read_log(spark, output, scored_df.schema), train_df
        )
    logger.info("mean squared error: %s", errors)


def score_pairing(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Predict pairing probabilities for new appliance orders using a model from `learn_pairing`."""
    orders_df = prepare_appliance_orders(
        read_log(spark, source, shop.APPLIANCE_LOG_SCHEMA)
    )
    PairingModel(spark, model).score(orders_df).write.parquet(output)


def flag_unusual_hours(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    grace: timedelta = shop.WINDOW_GRACE,
    threshold: float = 4.0,
) -> None:
    """Write the closed hourly windows in which a product's total is anomalous."""
    orders_df = shop.sales(read_log(spark, source, shop.ELECTRONIC_LOG_SCHEMA))
    detect_hourly_anomalies(orders_df, grace, threshold).write.parquet(output)


def _last_day_ms(df: DataFrame, time_column: str) -> int:
    return df.agg(F.zeroifnull(period_start(F.max(time_column), DAY))).first()[0]
