"""Detect keys that stay idle while their partition's stream time advances."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import MILLISECOND, millis, period_start
from millrace.operators.records import union_by_name
from millrace.operators.scan import running_max, scan
from millrace.operators.skew import salted_lookup_join
from millrace.operators.stream_time import CARRIED_SEQ, with_firing_seq
from millrace.operators.totals import PARTITION_KEY
from millrace.session import cached, truncate_lineage


def idle_timeouts(records: DataFrame, timeout: timedelta) -> DataFrame:
    """Return a row each time stream time advances `timeout` past a key's latest event time.

    Every record that advances its key's maximum event time resets the key's timer. The result lists
    the timers that fired before being reset: `partition_no`, `record_key`, `due_ms`, `fired_seq`.
    """
    records = records.select(*PARTITION_KEY, "seq", "ts_ms")
    timers = truncate_lineage(
        _build_timers(_prune_timeout_candidates(records, timeout), timeout)
    )
    fired_seq = F.col("fired_seq")
    replaced_seq = F.col("replaced_seq")
    return (
        with_firing_seq(timers, records)
        .filter(
            (fired_seq != CARRIED_SEQ)
            & (replaced_seq.isNull() | (fired_seq < replaced_seq))
        )
        .select(*PARTITION_KEY, "due_ms", "fired_seq")
    )


def _build_timers(records: DataFrame, timeout: timedelta) -> DataFrame:
    """Return every registered timer, with the `replaced_seq` of the record that resets it."""
    # Highest for the latest event time, with ties broken by earliest arrival.
    timer_priority = F.struct("ts_ms", F.bitwise_not("seq").alias("inverted_seq"))
    replaced_timers = (
        scan(
            records,
            PARTITION_KEY,
            ["seq"],
            armed=running_max(timer_priority).exclusive(),
        )
        .filter(F.col("ts_ms") > F.col("armed.ts_ms"))
        .select(*PARTITION_KEY, "armed", F.col("seq").alias("replaced_seq"))
    )
    latest_timers = records.groupBy(*PARTITION_KEY).agg(
        F.max(timer_priority).alias("armed")
    )
    return union_by_name(replaced_timers, latest_timers).select(
        *PARTITION_KEY,
        (F.col("armed.ts_ms") + millis(timeout)).alias("due_ms"),
        F.bitwise_not("armed.inverted_seq").alias("armed_seq"),
        "replaced_seq",
    )


def _prune_timeout_candidates(records: DataFrame, timeout: timedelta) -> DataFrame:
    """Drop records that cannot affect a timeout, which is most records for an active key.

    Records are bucketed into time slots. If a key has a record in a later slot before any timer
    from the current slot can fire, only its first arrival in the current slot matters, because that
    record resets an older timer.
    """
    slot = period_start(F.col("ts_ms"), max(millis(timeout) // 2, 1) * MILLISECOND)
    bucketed = records.withColumn("slot", slot)
    key_slots = bucketed.groupBy(*PARTITION_KEY, "slot").agg(
        F.min("seq").alias("first_seq")
    )
    slot_deadlines = (
        key_slots.groupBy("partition_no", "slot")
        .agg(F.min("first_seq").alias("first_seq"))
        .withColumn("due", _first_arrival_ahead(millis(timeout), "partition_no"))
        .drop("first_seq")
    )
    with_later_arrival = key_slots.withColumn(
        "moved_on", _first_arrival_ahead(1, *PARTITION_KEY)
    )
    prunable = with_later_arrival.join(slot_deadlines, ["partition_no", "slot"]).filter(
        F.col("moved_on") <= F.col("due")
    )
    is_candidate = F.coalesce("first_seq", "seq") == F.col("seq")
    with cached(prunable.select(*key_slots.columns)) as prunable_slots:
        # Materialize the cache so that Spark knows whether it is small enough to broadcast.
        prunable_slots.count()
        joined = salted_lookup_join(bucketed, prunable_slots, [*PARTITION_KEY, "slot"])
        return truncate_lineage(joined.filter(is_candidate).select(*records.columns))


def _first_arrival_ahead(offset_ms: int, *keys: str) -> Column:
    """Return the minimum `first_seq` of the group's slots that start at least `offset_ms` later."""
    window = Window.partitionBy(*keys).orderBy(F.desc("slot"))
    frame = window.rangeBetween(Window.unboundedPreceding, -offset_ms)
    return F.min("first_seq").over(frame)
