"""Sessionization: group each key's records into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millrace.functions.times import millis, period_start


def as_spans(records: DataFrame) -> DataFrame:
    """Convert each record to a session that starts and ends at its event time."""
    return records.withColumns({"start_ms": F.col("ts_ms"), "end_ms": F.col("ts_ms")})


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans (`start_ms` to `end_ms`) at most `gap` apart, summing `sum_cols`.

    Spans may be single records or existing sessions, so the result can be merged again.
    """

    def aggregate_spans(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )

    # Spans that start in the same gap-sized time bucket always merge. Pre-aggregating them map-side
    # reduces even the hottest key to one row per bucket before the window sort.
    partial_sessions = aggregate_spans(
        spans.groupBy(*keys, period_start(F.col("start_ms"), gap).alias("session"))
    )
    window = Window.partitionBy(*keys).orderBy("start_ms")
    prev_max_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_id = partial_sessions.withColumn(
        "pause_ms", F.col("start_ms") - prev_max_end_ms
    ).withColumn("session", F.count_if(F.col("pause_ms") > millis(gap)).over(window))
    return aggregate_spans(with_session_id.groupBy(*keys, "session")).drop("session")
