"""Table operations on changelogs: last write wins per key, and a null payload is a tombstone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import millis, period_start
from millrace.operators.records import drop_null_keys
from millrace.operators.scan import last_seen, with_row_number, running_min, scan
from millrace.operators.skew import SizedLookupTable


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str] = ("record_key",), order: str | Column = "seq"
) -> DataFrame:
    """Return the row with the greatest `order` per key, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order).alias("_winner")
    )
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def materialize_table(changelog: DataFrame) -> DataFrame:
    """Return the latest record per key, excluding deleted keys."""
    return get_latest_per_key(drop_null_keys(changelog)).filter(
        F.col("payload").isNotNull()
    )


def filter_table(changelog: DataFrame, predicate: Column) -> DataFrame:
    """Return the changelog of the table filtered by `predicate`.

    Non-matching updates become tombstones, since dropping them would leave stale values in place.
    """
    return changelog.withColumn("payload", F.when(predicate, F.col("payload")))


def map_table(changelog: DataFrame, value: Column) -> DataFrame:
    """Replace each payload in the changelog with `value`, preserving tombstones."""
    return changelog.withColumn("payload", F.when(F.col("payload").isNotNull(), value))


def coalesce_updates(changelog: DataFrame, interval: timedelta) -> DataFrame:
    """Return the latest update and the update count per key and event-time interval."""
    interval_start = period_start(F.col("ts_ms"), interval).alias("interval_start_ms")
    return (
        drop_null_keys(changelog)
        .groupBy("record_key", interval_start)
        .agg(
            F.count("*").alias("n_updates"),
            F.max("seq").alias("seq"),
            F.max_by("payload", "seq").alias("payload"),
        )
    )


def compact_changelog(
    changelog: DataFrame, tombstone_retention: timedelta
) -> DataFrame:
    """Return the latest record per key, dropping expired tombstones.

    A tombstone expires when it is more than `tombstone_retention` older than the newest record.
    """
    records = drop_null_keys(changelog)
    max_ts_ms = records.agg(F.max(F.unix_millis("ts"))).scalar()
    is_within_retention = F.unix_millis("ts") >= max_ts_ms - millis(tombstone_retention)
    return get_latest_per_key(records).filter(
        F.col("payload").isNotNull() | is_within_retention
    )


def with_previous_payload(changelog: DataFrame) -> DataFrame:
    """Add `previous`, the value that each update replaces; null if the key was absent."""
    # Wrap the payload in a struct so that tombstones are not skipped as nulls.
    previous_payload = last_seen(F.struct("payload")).exclusive()
    updates = scan(changelog, ["record_key"], ["seq"], previous=previous_payload)
    return updates.withColumn("previous", F.col("previous.payload"))


def validity_ranges(changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with event-time ranges [`valid_from_ms`, `valid_to_ms`).

    The highest `seq` breaks timestamp ties. Current values have a null `valid_to_ms`.
    """
    next_ts_ms = running_min(F.col("ts_ms")).backward().exclusive()
    updates = scan(
        drop_null_keys(changelog),
        ["record_key"],
        ["ts_ms", "seq"],
        valid_to_ms=next_ts_ms,
    )
    was_effective = F.col("payload").isNotNull() & ~F.col("valid_to_ms").eqNullSafe(
        F.col("ts_ms")
    )
    return updates.filter(was_effective).withColumnRenamed("ts_ms", "valid_from_ms")


def forward_fill_snapshots(
    changes: DataFrame, keys: Sequence[str], calendar: DataFrame, period_col: str
) -> DataFrame:
    """Forward-fill `changes` to produce a snapshot for each period in `calendar`.

    `changes` has one row per key and period in which it changed, and `calendar` must include those
    periods. The output size per key depends only on the time span, not on the number of records.
    """
    periods = SizedLookupTable.of(
        with_row_number(calendar.select(period_col).distinct(), [period_col], "_number")
    )
    key_window = Window.partitionBy(*keys).orderBy(period_col)
    next_change_index = F.lead("_number", default=periods.n_rows).over(key_window)
    filled = (
        periods.attach(changes, [period_col])
        .withColumn("_last", next_change_index - 1)
        .withColumn("_number", F.explode(F.sequence("_number", "_last")))
    )
    return periods.attach(filled.drop(period_col), ["_number"]).select(*changes.columns)
