"""Tests that evaluate the models on held-out data."""

import random
from collections import Counter

from millrace.plans.models import jobs, queries
from tests.support.compare import assert_rows_equal
from tests.support.expected import expected_rows
from tests.support.logs import (
    DAY,
    HOUR,
    MINUTE,
    START_TIME_MS,
    appliance,
    log,
    order,
    read_rows,
)


def test_forecast_outperforms_previous_day_baseline(spark, medium_sample):
    hourly_rows = expected_rows("windowed_aggregate", medium_sample)
    totals = Counter({(key, start): total for key, start, _, _, total in hourly_rows})
    cutoff_ms = max(start for _, start in totals) // DAY * DAY
    train_keys = {key for key, start in totals if start < cutoff_ms}
    windows = [
        (key, cutoff_ms + hour * HOUR) for key in train_keys for hour in range(24)
    ]

    forecast_df = queries.hourly_totals_forecast(spark, medium_sample)
    assert_rows_equal(
        forecast_df.drop("forecast_total"), [(*w, float(totals[w])) for w in windows]
    )
    error = sum(
        abs(row.forecast_total - row.actual_total) for row in forecast_df.collect()
    )
    assert error < 0.9 * sum(
        abs(totals[key, ts] - totals[key, ts - DAY]) for key, ts in windows
    )


def test_forecast_reproduces_daily_pattern_regardless_of_holdout_data(spark, tables):
    pattern = [
        ("early", 2, 5.0),
        ("late", 20, 7.0),
        ("refunded", 9, -3.0),
        ("", 9, None),
    ]
    train = [
        (d * DAY + h * HOUR, key, order(p)) for d in range(2) for key, h, p in pattern
    ]
    holdout = [
        (2 * DAY, "early", order(1e9)),
        (2 * DAY, "new", order()),
        (9 * DAY, None, None),
    ]
    forecast_df = queries.hourly_totals_forecast(
        spark, tables(electronic_orders=log(train + holdout))
    )

    assert forecast_df.count() == len(pattern) * 24
    expected = [
        (key, START_TIME_MS + 2 * DAY + hour * HOUR, 0.0, price)
        for key, hour, price in pattern[:2]
    ]
    assert_rows_equal(forecast_df.filter("forecast_total <> 0"), expected)


def test_pairing_model_outperforms_per_appliance_base_rate(spark, medium_sample):
    rows = read_rows(medium_sample, "appliance_orders")
    orders = [row for row in rows if row["record_key"] is not None and row["payload"]]
    cutoff_ms = max(row["ts"] for row in orders) // DAY * DAY
    pairs = expected_rows("interval_join", medium_sample)
    paired = {p[0] for p in pairs}
    train_paired = {p[0] for p in pairs if p[3] < cutoff_ms}
    train = [
        (row["payload"]["appliance_id"], row["seq"])
        for row in orders
        if row["ts"] < cutoff_ms
    ]
    n_orders = Counter(product for product, _ in train)
    n_paired = Counter(product for product, seq in train if seq in train_paired)

    scored_df = queries.pairing_propensity(spark, medium_sample)
    holdout = [
        (row["seq"], row["seq"] in paired) for row in orders if row["ts"] >= cutoff_ms
    ]
    assert_rows_equal(scored_df.select("seq", "paired"), holdout)
    model_error = baseline_error = 0.0
    for _, product, label, probability in scored_df.collect():
        model_error += (probability - label) ** 2
        baseline_error += (
            (n_paired[product] + 1) / (n_orders[product] + 2) - label
        ) ** 2
    assert model_error < baseline_error


def test_saved_pairing_model_has_no_holdout_leakage(spark, deliver, tmp_path):
    orders = [
        (DAY - MINUTE, "u", appliance()),
        (DAY, "v", appliance(appliance_id=None)),
    ]
    appliances = deliver("appliance_orders", log(orders))
    electronics = deliver(
        "user_electronic_orders", log((DAY, key, order()) for key in "uv")
    )
    model_path, holdout_path, scored_path = (
        str(tmp_path / name) for name in ("model", "tried", "scored")
    )
    jobs.learn_pairing(spark, appliances, electronics, model_path, holdout_path)
    jobs.score_pairing(spark, appliances, model_path, scored_path)

    # The only training order is labeled unpaired because its match falls in the holdout day.
    holdout_df = spark.read.parquet(holdout_path).select("seq", "paired", "probability")
    assert_rows_equal(holdout_df, [(2, True, 1 / 3)])
    probabilities = dict(
        spark.read.parquet(scored_path).select("seq", "probability").collect()
    )
    assert probabilities[1] < probabilities[2] == 1 / 3


def test_anomaly_detection_flags_only_flash_sale_and_stockout(spark, tables):
    rng = random.Random(3)
    n_orders = {
        (key, hour): rng.randint(16, 24) for key in "abcdef" for hour in range(73)
    }
    n_orders["a", 30] = 200
    n_orders |= {("b", hour): 0 for hour in range(60, 73)}
    sales = [
        (hour * HOUR + 10 * MINUTE, key, order(rng.uniform(90, 110)))
        for (key, hour), count in n_orders.items()
        for _ in range(count)
    ]
    null_cases = [(0, "free", order(None)), (0, None, order()), (HOUR, "a", None)]
    anomalies_df = queries.hourly_total_anomalies(
        spark, tables(electronic_orders=log(sales + null_cases))
    )

    stockout_rows = [
        ("b", START_TIME_MS + hour * HOUR, "slump") for hour in range(60, 72)
    ]
    expected = [("a", START_TIME_MS + 30 * HOUR, "surge"), *stockout_rows]
    assert_rows_equal(
        anomalies_df.select("record_key", "window_start_ms", "kind"), expected
    )
