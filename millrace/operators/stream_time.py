"""Stream time tracking, used to close windows and fire timers.

A partition's stream time is the running maximum of its event times, in `seq` order.
Unlike a Spark watermark, it advances per record and per partition, so the events it triggers
depend only on the log and not on batch boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import TumblingWindows, period_start
from millrace.operators.records import union_by_name
from millrace.operators.scan import running_max, running_min, scan
from millrace.operators.skew import SizedLookupTable

# Sentinel `seq` for the state rows that a streaming job prepends to new records when it resumes.
# They advance stream time like the records they represent, but do not fire ticks or timers.
CARRIED_SEQ = -(2**63)

# Time bucket size for `late_records`. Smaller buckets sort fewer rows but need a larger lookup.
_STEP = timedelta(minutes=1)


def with_stream_time(
    records: DataFrame, by: Sequence[str] = ("partition_no",)
) -> DataFrame:
    """Add `prior_time_ms` and `stream_time_ms`: stream time just before and after each record."""
    with_prior_time = scan(
        records, by, ["seq"], prior_time_ms=running_max(F.col("ts_ms")).exclusive()
    )
    return with_prior_time.withColumn(
        "stream_time_ms", F.greatest("prior_time_ms", "ts_ms")
    )


def assign_windows(records: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Add `window_start_ms`, `is_late` and `is_closed` to each record.

    `is_late` means the window closed before the record arrived. `is_closed` means it closed by
    the end of the input.

    The records are neither sorted nor shuffled. Each window closes at a single `seq` in its
    partition, which is derived from an aggregate with one row per partition and window.
    """
    windowed = records.withColumn("window_start_ms", windows.start(F.col("ts_ms")))
    first_arrivals = _first_arrivals(windowed, windows)
    closing_seqs = SizedLookupTable.of(first_arrivals.drop("first_seq").distinct())
    return closing_seqs.attach(windowed, ["partition_no", "window_start_ms"]).select(
        *windowed.columns,
        F.coalesce(F.col("closing_seq") < F.col("seq"), F.lit(False)).alias("is_late"),
        F.col("closing_seq").isNotNull().alias("is_closed"),
    )


def late_records(records: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Return the records that arrived after their window closed.

    Adds `window_start_ms` and `stream_time_ms`.

    A record that arrives after one from a later time bucket cannot advance stream time, so it is
    excluded from the sort unless it is late. Only late records keep all columns during the sort.
    """
    time_ms = F.col("ts_ms")
    join_keys = ["partition_no", "window_start_ms", "step"]
    windowed = records.withColumns(
        {
            "window_start_ms": windows.start(time_ms),
            "step": period_start(time_ms, _STEP),
        }
    )
    newest_first = Window.partitionBy("partition_no").orderBy(F.desc("step"))
    later_bucket_seq = F.min("first_seq").over(
        newest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    seq_lookup = SizedLookupTable.of(
        _first_arrivals(windowed, windows, "step")
        .select(*join_keys, "closing_seq", later_bucket_seq.alias("overtaking_seq"))
        .distinct()
    )
    is_late = F.col("closing_seq") < F.col("seq")
    may_advance_time = F.coalesce(F.col("seq") < F.col("overtaking_seq"), F.lit(True))
    late_record = F.when(is_late, F.struct(*records.columns, "window_start_ms"))
    timeline = (
        seq_lookup.attach(windowed, join_keys)
        .filter(is_late | may_advance_time)
        .select("partition_no", "seq", "ts_ms", late_record.alias("late"))
    )
    return (
        with_stream_time(timeline)
        .dropna(subset="late")
        .select("late.*", "stream_time_ms")
    )


def with_firing_seq(timers: DataFrame, records: DataFrame) -> DataFrame:
    """Add `fired_seq`, the first `seq` at or after `armed_seq` where stream time is >= `due_ms`.

    It is null for a timer that is still pending after its partition's last record.
    """
    # Timers sort before records with the same timestamp so that the lookahead includes them.
    timeline = union_by_name(
        timers.select(
            "partition_no",
            F.col("due_ms").alias("ts_ms"),
            F.lit(False).alias("is_record"),
            F.col("armed_seq").alias("seq"),
            F.struct(*timers.columns).alias("timer"),
        ),
        records.select("partition_no", "ts_ms", F.lit(True).alias("is_record"), "seq"),
    )
    first_due_seq = running_min(F.when(F.col("is_record"), F.col("seq"))).backward()
    order_cols = ["ts_ms", "is_record", "seq"]
    scanned = scan(timeline, ["partition_no"], order_cols, reached_seq=first_due_seq)
    fired_seq = F.when(
        F.col("reached_seq").isNotNull(), F.greatest("reached_seq", "seq")
    )
    return scanned.filter(~F.col("is_record")).select(
        "timer.*", fired_seq.alias("fired_seq")
    )


def _first_arrivals(
    windowed: DataFrame, windows: TumblingWindows, *extra_keys: str
) -> DataFrame:
    """Return each group's `first_seq` and its window's `closing_seq` (null if still open).

    Records are grouped by partition, window, the latest window they close and `extra_keys`.
    """
    closes_up_to = windows.newest_closed(F.col("ts_ms")).alias("closes_up_to")
    first_seqs = windowed.groupBy(
        "partition_no", "window_start_ms", closes_up_to, *extra_keys
    ).agg(F.min("seq").alias("first_seq"))
    own_and_closed_windows = F.array(
        F.struct("window_start_ms", F.lit(True).alias("is_own")),
        F.struct(
            F.col("closes_up_to").alias("window_start_ms"), F.lit(False).alias("is_own")
        ),
    )
    # A record that closes a window also closes all earlier windows.
    newest_first = Window.partitionBy("partition_no").orderBy(F.desc("window_start_ms"))
    closing_seq = F.min(F.when(~F.col("is_own"), F.col("first_seq"))).over(newest_first)
    return (
        first_seqs.select(
            "partition_no", *extra_keys, "first_seq", F.inline(own_and_closed_windows)
        )
        .withColumn("closing_seq", closing_seq)
        .filter("is_own")
        .drop("is_own")
    )
