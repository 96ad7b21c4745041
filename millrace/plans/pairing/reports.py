"""Order join reports that avoid materializing the pairs, which can far outnumber the orders.

Inputs come from `pairs.prepare_appliance_orders` and `pairs.prepare_electronic_orders`.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import build_aggregate_report, sum_if
from millrace.functions.times import millis, period_start
from millrace.operators.joins import (
    count_keys_per_label_pair,
    range_totals,
    slice_width,
    with_nearest_gap,
)
from millrace.operators.records import union_by_name
from millrace.operators.scan import running_sum, scan
from millrace.operators.sessions import as_spans, merge_sessions
from millrace.operators.totals import top_n_per_group
from millrace.plans.pairing.pairs import side_name
from millrace.session import truncate_lineage

_POSITION = ("record_key", "seq", "ts_ms")


def find_unmatched_orders(
    appliances: DataFrame, electronics: DataFrame, within: timedelta
) -> DataFrame:
    """Return unmatched orders from both sides, with the time gap to the nearest candidate."""
    gap = F.col("nearest_gap_ms")
    unmatched_df = with_nearest_gap(appliances, electronics).filter(
        gap.isNull() | (gap > millis(within))
    )
    return unmatched_df.select(side_name(), "seq", "record_key", "order_id", gap)


def with_paired_flag(
    appliances: DataFrame, electronics: DataFrame, within: timedelta
) -> DataFrame:
    """Add a `paired` flag indicating whether each appliance order has at least one match."""
    is_paired = (
        (F.col("nearest_gap_ms") <= millis(within)).eqNullSafe(True).alias("paired")
    )
    orders_df = with_nearest_gap(appliances, electronics.select(*_POSITION))
    return orders_df.filter("is_left").select(*appliances.columns, is_paired)


def compute_attach_rates(
    appliances: DataFrame, electronics: DataFrame, within: timedelta
) -> DataFrame:
    """Compute each appliance's share of orders with a match and the matched electronics' total."""
    # Merge overlapping join windows first to avoid double-counting a shared electronic order.
    spans_df = merge_sessions(
        as_spans(appliances), ["record_key", "label"], slice_width(within)
    )
    join_windows_df = spans_df.select(
        "record_key",
        "label",
        (F.col("start_ms") - millis(within)).alias("first_ms"),
        (F.col("end_ms") + millis(within)).alias("last_ms"),
    )
    attached_totals_df = range_totals(
        join_windows_df, electronics, slice_width(within)
    ).select("label", "total")
    orders_df = with_paired_flag(appliances, electronics, within).select(
        "label", "paired"
    )
    n_orders = F.count("paired")
    n_paired = F.count_if("paired")
    return (
        union_by_name(orders_df, attached_totals_df)
        .groupBy(F.col("label").alias("appliance_id"))
        .agg(
            n_orders.alias("n_orders"),
            n_paired.alias("n_paired"),
            (n_paired / n_orders).alias("attach_rate"),
            F.sum("total").alias("attached_total"),
        )
    )


def rank_bought_together(
    appliances: DataFrame, electronics: DataFrame, within: timedelta, places: int
) -> DataFrame:
    """Return the top `places` electronics bought with each appliance, ranked by distinct users."""
    labeled_dfs = (
        df.filter(F.col("label").isNotNull()) for df in (appliances, electronics)
    )
    counts_df = count_keys_per_label_pair(*labeled_dfs, within).toDF(
        "appliance_id", "electronic_id", "n_users"
    )
    sort_order = [F.desc("n_users"), F.asc("electronic_id")]
    ranked_df = top_n_per_group(counts_df, "appliance_id", sort_order, places)
    return ranked_df.select("appliance_id", "place", "electronic_id", "n_users")


def count_pairs_by_join_window(
    appliances: DataFrame, electronics: DataFrame, window_seconds: Sequence[int]
) -> DataFrame:
    """Count the pairs and the matched orders on each side for each join window size."""
    appliances = appliances.select(*_POSITION)
    electronics = electronics.select(*_POSITION)
    is_appliance = F.col("is_left")
    gap = F.col("nearest_gap_ms")
    # This scan returns the orders in small partitions. Exploding those rather than whole input
    # files bounds the number of rows that each task has to shuffle.
    gaps_df = with_nearest_gap(appliances, electronics)
    matched_df = truncate_lineage(gaps_df.filter(gap <= 1000 * max(window_seconds)))

    # An order's match count is the running count of electronics at its window end minus that at
    # its start. On timestamp ties, `sign` also sorts starts before electronics and ends after.
    # Windows too narrow to include the nearest candidate have no matches and need no boundary rows.
    sign = F.col("sign")
    window_ms = F.col("seconds").cast("long") * 1000
    boundaries_df = (
        matched_df.filter(is_appliance)
        .withColumn("seconds", F.explode(F.lit(sorted(set(window_seconds)))))
        .filter(gap <= window_ms)
        .withColumn("sign", F.explode(F.lit([-1, 1])))
        .withColumn("ts_ms", F.col("ts_ms") + sign * window_ms)
    )
    timeline_df = union_by_name(
        boundaries_df, matched_df.filter(~is_appliance).withColumn("sign", F.lit(0))
    )
    running_count = running_sum(F.when(sign == 0, 1))
    running_counts_df = scan(
        timeline_df, ["record_key"], ["ts_ms", "sign", "seq"], n_so_far=running_count
    )
    signed_counts_df = running_counts_df.select(
        "seconds", (sign * F.col("n_so_far")).alias("n_partners")
    )

    report_rows = (
        {
            "window_seconds": F.lit(seconds),
            "n_pairs": sum_if(F.col("seconds") == seconds, "n_partners"),
            "n_appliance_matched": F.count_if(is_appliance & (gap <= 1000 * seconds)),
            "n_electronic_matched": F.count_if(~is_appliance & (gap <= 1000 * seconds)),
        }
        for seconds in window_seconds
    )
    return build_aggregate_report(
        union_by_name(signed_counts_df, matched_df.select(is_appliance, gap)),
        report_rows,
    )


def aggregate_pair_totals(
    appliances: DataFrame, electronics: DataFrame, within: timedelta, size: timedelta
) -> DataFrame:
    """Aggregate pair counts and electronics totals by appliance and the later order's window."""
    # Slices must divide the window size evenly so all pairs of an order and a slice share a window.
    min_slices = math.ceil(size / slice_width(within))
    width = next(
        size / n_slices
        for n_slices in count(min_slices)
        if millis(size) % n_slices == 0
    )
    time_ms = F.col("ts_ms")
    join_windows_df = appliances.select(
        *_POSITION,
        "label",
        (time_ms - millis(within)).alias("first_ms"),
        (time_ms + millis(within)).alias("last_ms"),
    )
    window_start = period_start(F.greatest(time_ms, "slice"), size).alias(
        "window_start_ms"
    )
    return (
        range_totals(join_windows_df, electronics, width)
        .filter(F.col("n_points") > 0)
        .groupBy(F.col("label").alias("appliance_id"), window_start)
        .agg(F.sum("n_points").alias("n_pairs"), F.sum("total").alias("total"))
    )
