"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    if duration < timedelta(0) or duration % MILLISECOND:
        raise ValueError(
            f"a duration must be zero or more whole milliseconds, not {duration}"
        )
    return duration // MILLISECOND


def period_start(time_ms: Column, length: timedelta) -> Column:
    """Return the start of the epoch-aligned, end-exclusive period containing `time_ms`."""
    if not length:
        raise ValueError("a period must be longer than zero")
    return time_ms - F.pmod(time_ms, F.lit(millis(length)))


def hopping_window_starts(
    time_ms: Column, size: timedelta, advance: timedelta
) -> Column:
    """Return the starts of all hopping windows containing `time_ms`, spaced `advance` apart."""
    if advance > size:
        raise ValueError(
            "windows that advance by more than their size would skip records"
        )
    first_start = period_start(time_ms - millis(size), advance) + millis(advance)
    return F.sequence(first_start, time_ms, F.lit(millis(advance)))


def utc_date(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date((period_start(time_ms, DAY) / millis(DAY)).cast("int"))


def hour_of_day(time_ms: Column) -> Column:
    """Extract the UTC hour (0-23) from epoch milliseconds."""
    return ((time_ms - period_start(time_ms, DAY)) / millis(HOUR)).cast("int")


def day_start_ms(day: date) -> int:
    """Return the start of `day` (midnight UTC) in epoch milliseconds."""
    return (day - date(1970, 1, 1)) // MILLISECOND


def before_day(ts: Column, day: date) -> Column:
    """Check whether `ts` is before `day` (UTC). The predicate supports Parquet data skipping."""
    return ts < F.timestamp_millis(F.lit(day_start_ms(day)))


def on_day(ts: Column, day: date) -> Column:
    """Check whether `ts` falls on `day` (UTC)."""
    return ~before_day(ts, day) & before_day(ts, day + DAY)


def processing_time(clock_ms: int | None = None) -> Column:
    """Return the wall-clock time in epoch milliseconds, fixed per query or micro-batch.

    Pass `clock_ms` to override it for reproducible runs.
    """
    if clock_ms is None:
        return F.unix_millis(F.current_timestamp())
    return F.lit(clock_ms).cast("long")


@dataclass(frozen=True)
class TumblingWindows:
    """Epoch-aligned tumbling windows that accept late records for a `grace` period."""

    size: timedelta
    grace: timedelta = timedelta(0)

    def start(self, time_ms: Column) -> Column:
        """Return the start of the window containing the given event time."""
        return period_start(time_ms, self.size)

    def end(self, start_ms: Column) -> Column:
        """Return the exclusive end of the window."""
        return start_ms + millis(self.size)

    def closes_at(self, start_ms: Column) -> Column:
        """Return the stream time at which the window stops accepting records."""
        return self.end(start_ms) + millis(self.grace)

    def newest_closed(self, stream_time_ms: Column) -> Column:
        """Return the start of the latest closed window as of the given stream time."""
        return self.start(stream_time_ms - millis(self.grace)) - millis(self.size)
