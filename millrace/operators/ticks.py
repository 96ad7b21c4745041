"""Stream-time ticks and per-key running totals at each tick.

A tick fires on a partition's first record, and on each record that advances its stream time into
a later interval. Ticks are numbered in reverse in `ticks_left`, so every partition's last tick
is 0 and no separate count is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import period_start
from millrace.operators.blocks import count_below
from millrace.operators.records import union_by_name
from millrace.operators.scan import running_max, scan
from millrace.operators.skew import (
    SizedLookupTable,
    broadcast_left_join,
    num_shuffle_partitions,
)
from millrace.operators.stream_time import CARRIED_SEQ
from millrace.operators.totals import PARTITION_KEY

# Roughly the square root of the broadcast row limit, so it also bounds the number of pages.
TICKS_PER_PAGE = 1023

_AFTER_LAST_TICK = -1


@dataclass(frozen=True, eq=False)
class TickTotals:
    """Running totals per partition and key at each tick.

    `steps` has one row per key and tick at which new records are added to the total.
    """

    ticks: SizedLookupTable
    steps: DataFrame

    def changed(self) -> DataFrame:
        """Return the totals at each tick for keys that received a record since the previous tick."""
        should_emit = F.col("is_unpublished") & (
            F.col("ticks_left") != _AFTER_LAST_TICK
        )
        return self._stamped(self.steps.filter(should_emit))

    def snapshots(self) -> DataFrame:
        """Return the totals at each tick for all keys seen so far."""
        last_tick = F.coalesce(F.col("next_step") + 1, F.lit(0))
        steps_with_tick = self.steps.filter(F.col("ticks_left") != _AFTER_LAST_TICK)
        exploded_ticks = F.explode(F.sequence("ticks_left", last_tick))
        return self._stamped(steps_with_tick.withColumn("ticks_left", exploded_ticks))

    def at_end(self) -> DataFrame:
        """Return one aggregated state row per partition and key, to pass into a later call."""
        is_unpublished = F.col("is_unpublished") & (
            F.col("ticks_left") == _AFTER_LAST_TICK
        )
        return self.steps.filter(F.col("next_step").isNull()).select(
            *PARTITION_KEY,
            "ts_ms",
            F.col("total").alias("amount"),
            is_unpublished.alias("is_unpublished"),
        )

    def _stamped(self, totals: DataFrame) -> DataFrame:
        joined = self.ticks.attach(totals, ["partition_no", "ticks_left"])
        return joined.select(
            "tick_seq", "record_key", "partition_no", "tick_ms", "total"
        )


def totals_at_ticks(records: DataFrame, interval: timedelta) -> TickTotals:
    """Compute each key's running total of `amount` at each tick, including late records."""
    if "is_unpublished" not in records.columns:
        records = records.withColumn("is_unpublished", F.lit(True))
    ticks = SizedLookupTable.of(find_ticks(records, interval))
    increments = (
        _with_next_tick(records, ticks)
        .fillna({"ticks_left": _AFTER_LAST_TICK})
        .groupBy(*PARTITION_KEY, "ticks_left")
        .agg(
            F.sum("amount").alias("amount"),
            F.max("ts_ms").alias("ts_ms"),
            F.bool_or("is_unpublished").alias("is_unpublished"),
        )
    )
    # Even a hot key now has at most one row per tick. Set the partition count explicitly because
    # snapshots explode these rows, and Spark would choose it from their size before the explode.
    n_partitions = min(num_shuffle_partitions(records), ticks.n_rows + 1)
    key_window = Window.partitionBy(*PARTITION_KEY).orderBy(F.desc("ticks_left"))
    steps = increments.repartition(n_partitions, *PARTITION_KEY).withColumns(
        {
            "total": F.sum("amount").over(key_window),
            "ts_ms": F.max("ts_ms").over(key_window),
            "next_step": F.lead("ticks_left").over(key_window),
        }
    )
    return TickTotals(ticks, steps.drop("amount"))


def find_ticks(records: DataFrame, interval: timedelta) -> DataFrame:
    """Return each tick's `partition_no`, `tick_seq`, `tick_ms` (stream time) and `ticks_left`."""
    # An interval's first record fires a tick unless a record from a later interval preceded it.
    interval_start = period_start(F.col("ts_ms"), interval).alias("slot")
    first_arrivals = records.groupBy("partition_no", interval_start).agg(
        F.min("seq").alias("tick_seq"), F.min_by("ts_ms", "seq").alias("tick_ms")
    )
    newest_first = Window.partitionBy("partition_no").orderBy(F.desc("slot"))
    return (
        first_arrivals.withColumn("earliest", F.min("tick_seq").over(newest_first))
        .filter(
            (F.col("tick_seq") == F.col("earliest"))
            & (F.col("tick_seq") != CARRIED_SEQ)
        )
        .withColumn("ticks_left", F.row_number().over(newest_first) - 1)
        .drop("slot", "earliest")
    )


def _with_next_tick(records: DataFrame, ticks: SizedLookupTable) -> DataFrame:
    """Add the `ticks_left` of the first tick at or after each record."""
    if ticks.is_small:
        # Avoid shuffling records with a two-level broadcast lookup: first the page, then the tick.
        paged = ticks.rows.withColumn(
            "page", F.floor(F.col("ticks_left") / TICKS_PER_PAGE)
        )
        page_ends = paged.filter(F.col("ticks_left") % TICKS_PER_PAGE == 0)
        n_pages = ticks.n_rows // TICKS_PER_PAGE + 1
        with_page = _with_next_tick_by_keys(
            records, page_ends, ["partition_no"], "page", n_pages
        )
        return _with_next_tick_by_keys(
            with_page, paged, ["partition_no", "page"], "ticks_left", TICKS_PER_PAGE
        )
    tick_markers = ticks.rows.select(
        "partition_no", F.col("tick_seq").alias("seq"), "ticks_left"
    )
    timeline = union_by_name(records, tick_markers).withColumn(
        "is_tick", F.col("ticks_left").isNotNull()
    )
    next_tick = running_max(F.col("ticks_left")).backward()
    backfilled = scan(
        timeline, ["partition_no"], ["seq", "is_tick"], ticks_left=next_tick
    )
    return backfilled.filter(~F.col("is_tick"))


def _with_next_tick_by_keys(
    records: DataFrame,
    ticks: DataFrame,
    keys: Sequence[str],
    index_col: str,
    max_ticks: int,
) -> DataFrame:
    """Add the `index_col` value of the next tick that matches each record on `keys`.

    Each group must have at most `max_ticks` ticks, with `index_col` decreasing by one per tick.
    """
    tick_arrays = ticks.groupBy(*keys).agg(
        F.sort_array(F.collect_list("tick_seq")).alias("tick_seqs"),
        F.max(index_col).alias("first"),
    )
    indexed = count_below(
        broadcast_left_join(records, tick_arrays, keys),
        "seq",
        "tick_seqs",
        max_ticks,
        "past",
    )
    return indexed.withColumn(index_col, F.col("first") - F.col("past")).drop(
        "first", "past"
    )
