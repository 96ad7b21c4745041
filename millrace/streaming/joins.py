"""Stream-stream interval joins, and as-of joins of the resulting pairs to a versioned table."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import millis, period_start
from millrace.operators.joins import (
    as_of_join,
    interval_join,
    slices_between,
    with_pair_version,
)
from millrace.operators.records import union_by_name
from millrace.operators.skew import salted_lookup_join
from millrace.sources.stored import DELETED
from millrace.streaming.batch import MicroBatch
from millrace.streaming.history import SLICE_DURATION, HistoryStore

# Values of the `side` column, which identifies the source of each row in a unioned stream.
LEFT, RIGHT, TABLE = "left", "right", "table"

# Number of consecutive batches whose median must reach a time before the event-time clock does.
CLOCK_BATCHES = 3

_NO_HORIZON = -(2**62)


def join_with_bounded_state(
    batch: MicroBatch, df: DataFrame, join_window: timedelta, max_delay: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Run an interval join with bounded state, returning the batch's new pairs and late records.

    A record is late if it is more than `max_delay` behind the event-time clock. Rows that only late
    records could match are evicted from the `recent` store. The clock tracks each batch's median
    event time, so unlike a watermark it is robust to a few records with future timestamps.
    """
    time_ms, df = F.col("ts_ms"), batch.cache(df)
    horizon_ms, next_horizon_ms = _advance_horizon(batch, df, max_delay)
    on_time = df.filter(time_ms >= horizon_ms)
    store = batch.store("recent", df.schema, ["ts_ms", "side", "seq"])
    is_expired = time_ms < next_horizon_ms - millis(join_window)
    changes = union_by_name(on_time, store.before().filter(is_expired))
    batch.meanwhile(store.upsert, changes.withColumn(DELETED, is_expired))

    records = _union_join_candidates(
        batch, on_time, store.before(), _get_join_ranges(on_time, join_window)
    )
    pairs = _join_affected_pairs(batch, records, F.col("is_new"), join_window)
    return pairs, df.filter(time_ms < horizon_ms)


def with_buffered_candidates(
    batch: MicroBatch,
    records: DataFrame,
    join_window: timedelta,
    *extra_ranges: DataFrame,
) -> DataFrame:
    """Union the batch's left and right records with the buffered records they could match.

    `is_new` marks the batch's own records. Late records are never dropped: the `records` history
    store retains everything, and only slices near the new records or in `extra_ranges` are read.
    """
    history = HistoryStore(batch, "records", records.schema)
    records = batch.cache(records)
    ranges = union_by_name(_get_join_ranges(records, join_window), *extra_ranges)
    buffered = history.earlier(ranges.select("from_ms", "to_ms"))
    batch.meanwhile(history.add, batch.counted(records, records_in=True))
    return _union_join_candidates(batch, records, buffered, ranges)


def compute_changed_pairs(
    batch: MicroBatch,
    df: DataFrame,
    join_window: timedelta,
    project: Callable[[Column], Column],
) -> DataFrame:
    """Return the pairs that are new in this batch (`is_new`) or whose table value has changed.

    Each pair has the table `version` as of its event time; existing pairs also have the `former`
    one. `project` maps a version to its output value. Updates that leave that value unchanged
    do not affect any pair.
    """
    new_records = df.filter(F.col("side") != TABLE)
    updates = df.filter(F.col("side") == TABLE)
    key_index = _update_key_index(batch, df)
    version_store = batch.store(
        "versions", updates.schema, ["record_key", "ts_ms", "seq"]
    )
    batch.meanwhile(version_store.upsert, updates)
    versions = updates.withColumn("is_new", F.lit(True))
    extra_ranges = []
    if batch.number:
        # Version history is only needed for keys with a row older than their latest version.
        is_late = F.col("first_ms") < F.col("newest.ts_ms")
        history = version_store.before(
            among=key_index.filter(is_late).select("record_key")
        )
        existing = union_by_name(
            key_index.filter(~is_late).select("record_key", "newest.*"), history
        )
        versions = union_by_name(versions, existing.withColumn("is_new", F.lit(False)))
        extra_ranges = [_get_affected_ranges(key_index, join_window)]
    records = with_buffered_candidates(batch, new_records, join_window, *extra_ranges)
    records = batch.save(as_of_join(records, versions, former=~F.col("version.is_new")))

    is_affected = F.col("is_new") | ~project(F.col("version")).eqNullSafe(
        project(F.col("former"))
    )
    pairs = with_pair_version(
        _join_affected_pairs(batch, records, is_affected, join_window)
    )
    pairs = pairs.withColumn("is_new", F.col("left.is_new") | F.col("right.is_new"))
    return with_pair_version(pairs, "former").filter(is_affected)


def build_delta_join_inputs(
    batch: MicroBatch, records: DataFrame, is_affected: Column
) -> tuple[DataFrame, DataFrame]:
    """Build left and right inputs whose join yields each pair with an affected record exactly once.

    The join key `record_key` becomes a struct of `key` and `flag`. Affected left records join all
    right records under a true flag; the rest join only affected right records under a false flag.
    """
    left, right = (records.filter(F.col("side") == side) for side in (LEFT, RIGHT))
    if batch.number:
        flags = F.when(is_affected, F.lit([True, False])).otherwise(F.lit([True]))
        sides = left.withColumn("flag", is_affected), right.withColumn(
            "flag", F.explode(flags)
        )
    else:
        sides = (side.withColumn("flag", F.lit(True)) for side in (left, right))
    join_key = F.struct(F.col("record_key").alias("key"), "flag")
    return tuple(side.withColumn("record_key", join_key).drop("flag") for side in sides)


def _join_affected_pairs(
    batch: MicroBatch, records: DataFrame, is_affected: Column, join_window: timedelta
) -> DataFrame:
    pairs = interval_join(
        *build_delta_join_inputs(batch, records, is_affected), join_window
    )
    return pairs.withColumn("record_key", F.col("record_key.key"))


def _advance_horizon(
    batch: MicroBatch, df: DataFrame, max_delay: timedelta
) -> tuple[int, int]:
    """Advance the late-data cutoff and return its value for this batch and the next."""
    prev_marks = batch.marks_after(batch.number - 1)
    medians = prev_marks.get("medians_ms", [])
    horizon_ms = prev_marks.get("horizon_ms", _NO_HORIZON)
    if (median := df.agg(F.percentile_approx("ts_ms", 0.5)).first()[0]) is not None:
        medians = [*medians, median][-CLOCK_BATCHES:]
    candidate_ms = (
        min(medians) - millis(max_delay)
        if len(medians) == CLOCK_BATCHES
        else horizon_ms
    )
    batch.marks |= {"medians_ms": medians, "horizon_ms": max(horizon_ms, candidate_ms)}
    return horizon_ms, batch.marks["horizon_ms"]


def _update_key_index(batch: MicroBatch, df: DataFrame) -> DataFrame:
    """Update the `keys` store with each key's `newest` version and the `slices` of its records.

    Returns the previous values of both columns for each key in the batch, along with the timestamps
    of the key's earliest row and its earliest and latest table updates in the batch.
    """
    time_ms = F.col("ts_ms")
    is_update = F.col("side") == TABLE
    value_cols = [
        name for name in df.columns if name not in ("record_key", "ts_ms", "seq")
    ]
    key_stats = df.groupBy("record_key").agg(
        F.max(F.when(is_update, F.struct("ts_ms", "seq", *value_cols))).alias("newest"),
        F.collect_set(F.when(~is_update, period_start(time_ms, SLICE_DURATION))).alias(
            "slices"
        ),
        F.min(time_ms).alias("first_ms"),
        F.min(F.when(is_update, time_ms)).alias("first_update_ms"),
        F.max(F.when(is_update, time_ms)).alias("last_update_ms"),
    )
    schema = key_stats.select("record_key", "newest", "slices").schema
    store = batch.store("keys", schema, ["record_key"])
    key_stats = key_stats.withColumnsRenamed(
        {"newest": "new_version", "slices": "new_slices"}
    )
    key_index = key_stats.join(store.before(among=df), "record_key", "left")
    key_index = batch.save(key_index) if batch.number else key_index
    slices = F.coalesce(F.array_union("slices", "new_slices"), "new_slices")
    newest = F.greatest("newest", "new_version")
    batch.meanwhile(
        store.upsert, key_index.withColumns({"newest": newest, "slices": slices})
    )
    return key_index


def _get_join_ranges(records: DataFrame, join_window: timedelta) -> DataFrame:
    """Return the time ranges that can contain join matches for `records`."""
    first_ms = F.col("ts_ms") - millis(join_window)
    last_ms = F.col("ts_ms") + millis(join_window)
    return _clip_ranges_to_slices(
        records, slices_between(first_ms, last_ms, SLICE_DURATION), first_ms, last_ms
    )


def _get_affected_ranges(key_index: DataFrame, join_window: timedelta) -> DataFrame:
    """Return the time ranges where table updates can change pairs, up to a known later version."""
    newest_ms = F.col("newest.ts_ms")
    until_ms = F.when(newest_ms > F.col("last_update_ms"), newest_ms)
    updated_keys = key_index.dropna(subset="first_update_ms")
    return _clip_ranges_to_slices(
        updated_keys,
        F.col("slices"),
        F.col("first_update_ms") - millis(join_window),
        until_ms,
    )


def _clip_ranges_to_slices(
    df: DataFrame, slices: Column, first_ms: Column, last_ms: Column
) -> DataFrame:
    """Intersect each row's time range with its `slices`. A null `last_ms` means no upper bound."""
    slice_start = F.col("slice")
    return (
        df.withColumn("slice", F.explode(slices))
        .select(
            "record_key",
            "slice",
            F.greatest(first_ms, slice_start).alias("from_ms"),
            F.least(last_ms, slice_start + millis(SLICE_DURATION) - 1).alias("to_ms"),
        )
        .filter(F.col("from_ms") <= F.col("to_ms"))
    )


def _union_join_candidates(
    batch: MicroBatch, records: DataFrame, buffered: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Union `records`, flagged `is_new`, with the `buffered` records in their key's `ranges`."""
    new_records = records.withColumn("is_new", F.lit(True))
    if not batch.number:
        return new_records
    join_keys = ["record_key", "slice"]
    bounds = F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms")
    sliced = buffered.withColumn("slice", period_start(F.col("ts_ms"), SLICE_DURATION))
    candidates = salted_lookup_join(
        sliced, ranges.groupBy(*join_keys).agg(*bounds), join_keys
    )
    candidates = candidates.filter(
        F.col("ts_ms").between(F.col("from_ms"), F.col("to_ms"))
    )
    return union_by_name(
        new_records,
        batch.save(candidates.select(*records.columns, F.lit(False).alias("is_new"))),
    )
