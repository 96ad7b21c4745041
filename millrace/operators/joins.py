"""Joins on key and event time, and join aggregates that avoid materializing the matched pairs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import MILLISECOND, millis, period_start
from millrace.operators.records import union_by_name
from millrace.operators.scan import (
    OrderedGroups,
    last_seen,
    running_max,
    running_min,
    running_sum,
    scan,
)
from millrace.operators.skew import skew_aware_join, salted_lookup_join
from millrace.session import truncate_lineage

# Tie-break order for range bounds and points with equal timestamps; both bounds are inclusive.
_RANGE_START, _POINT, _RANGE_END = range(3)


def interval_join(left: DataFrame, right: DataFrame, tolerance: timedelta) -> DataFrame:
    """Join records with the same key whose event times differ by at most `tolerance`.

    Returns `record_key`, the later timestamp as `ts_ms`, and each record's other columns in the
    `left` and `right` structs. The join key includes a time slice to avoid a cross join over a
    key's full history, and skewed slices are split further.
    """
    candidates = skew_aware_join(
        *_assign_time_slices(left, right, tolerance), ["record_key", "slice"]
    )
    gap_ms = F.abs(F.col("left.ts_ms") - F.col("right.ts_ms"))
    return _as_pairs(candidates.filter(gap_ms <= millis(tolerance)))


def _assign_time_slices(
    left: DataFrame, right: DataFrame, tolerance: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Assign left records their time `slice` and replicate right records to each slice in range."""
    width = slice_width(tolerance)
    time_ms = F.col("ts_ms")
    candidate_slices = slices_between(
        time_ms - millis(tolerance), time_ms + millis(tolerance), width
    )
    return (
        left.select(
            "record_key",
            period_start(time_ms, width).alias("slice"),
            _pack_join_side(left, "left"),
        ),
        right.select(
            "record_key",
            F.explode(candidate_slices).alias("slice"),
            _pack_join_side(right, "right"),
        ),
    )


def _as_pairs(matches: DataFrame) -> DataFrame:
    """Project the joined outputs of `_assign_time_slices` to the `interval_join` output schema."""
    later_ms = F.greatest("left.ts_ms", "right.ts_ms").alias("ts_ms")
    return matches.select("record_key", later_ms, "left", "right")


def slice_width(tolerance: timedelta) -> timedelta:
    """Return a slice width that keeps each record's matches within at most two slices."""
    return max(2 * tolerance, MILLISECOND)


def slices_between(first_ms: Column, last_ms: Column, width: timedelta) -> Column:
    """Return the start times of the aligned slices that overlap a time range."""
    return F.sequence(period_start(first_ms, width), last_ms, F.lit(millis(width)))


def as_of_join(
    records: DataFrame, changelog: DataFrame, **version_filters: Column
) -> DataFrame:
    """Add `version`: the key's latest update at or before each record's time, or null if none.

    Ties go to the last update to arrive, and the update may be a tombstone. Records and updates are
    unioned into one timeline per key, so the cost doesn't depend on how many versions a key has.
    Each entry in `version_filters` is a predicate on `version` and adds a similar column that only
    considers matching updates.
    """
    position_cols = ["record_key", "ts_ms", "seq"]
    timeline = union_by_name(
        records.withColumn("is_record", F.lit(True)),
        changelog.select(
            *position_cols,
            F.lit(False).alias("is_record"),
            _pack_join_side(changelog, "version"),
        ),
    )
    order = ["ts_ms", "is_record", "seq"]
    version = F.col("version")
    filtered_versions = {
        name: last_seen(F.when(predicate, version))
        for name, predicate in version_filters.items()
    }
    joined = scan(
        timeline, ["record_key"], order, version=last_seen(version), **filtered_versions
    )
    return joined.filter("is_record").drop("is_record")


def with_pair_version(pairs: DataFrame, version_col: str = "version") -> DataFrame:
    """Add the version in effect at each pair's time. Both sides must come from `as_of_join`.

    A pair takes the timestamp of its later record, and therefore that record's version. Looking up
    versions before the join avoids shuffling the pairs, which can far outnumber the records.
    """
    is_left_later = F.col("left.ts_ms") == F.col("ts_ms")
    version = F.when(is_left_later, F.col(f"left.{version_col}")).otherwise(
        F.col(f"right.{version_col}")
    )
    return pairs.withColumn(version_col, version)


def with_nearest_gap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both sides and add `is_left` and `nearest_gap_ms`.

    The gap is the time to the nearest record with the same key on the other side, or null if there
    is none.
    """
    time_ms = F.col("ts_ms")

    def gap_to(side: str) -> Column:
        return F.least(
            time_ms - F.col(f"_last_{side}"), F.col(f"_next_{side}") - time_ms
        )

    combined = _union_sides(left, right)
    gap_ms = F.when(F.col("is_left"), gap_to("right")).otherwise(gap_to("left"))
    return _with_neighbours(combined).rows.select(
        *combined.columns, gap_ms.alias("nearest_gap_ms")
    )


def linked_groups(left: DataFrame, right: DataFrame, tolerance: timedelta) -> DataFrame:
    """Find the connected components of `interval_join` matches without materializing the pairs.

    Returns `is_left`, `seq`, `record_key`, `group_id` (the minimum left `seq`) and `group_size` for
    every matched record. Any record between the two records of a pair also matches one of them, so
    each group is a contiguous range of the timeline that ends where no pair spans the next gap.
    """

    def spans_gap(earlier_side: str, later_side: str) -> Column:
        gap_ms = F.col(f"_next_{later_side}") - F.col(f"_last_{earlier_side}")
        return F.coalesce(gap_ms <= millis(tolerance), F.lit(False))

    columns = ["record_key", "ts_ms", "seq"]
    timeline = _with_neighbours(
        _union_sides(left.select(*columns), right.select(*columns))
    )
    is_group_start = ~spans_gap("left", "right") & ~spans_gap("right", "left")
    group_start = last_seen(F.when(is_group_start, F.struct("is_left", "seq")))
    members = truncate_lineage(
        timeline.scan(opener=group_start).rows.select(
            "is_left", "seq", "record_key", "opener"
        )
    )
    groups = members.groupBy("opener").agg(
        F.min(F.when(F.col("is_left"), F.col("seq"))).alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return (
        salted_lookup_join(members, groups, ["opener"])
        .filter(F.col("group_size") > 1)
        .drop("opener")
    )


def count_keys_per_label_pair(
    left: DataFrame, right: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Count the distinct keys with a match for each `left_label` and `right_label`, as `n_keys`.

    Each side is pre-aggregated to its first and last timestamp per key, `label` and slice. These
    bounds cover every match of the records in between, so repeated labels add no cost to the join.
    """
    width = slice_width(tolerance)

    def aggregate_time_bounds(records: DataFrame, side: str) -> DataFrame:
        label = F.col("label").alias(f"{side}_label")
        return records.groupBy(
            "record_key", label, period_start(F.col("ts_ms"), width).alias("slice")
        ).agg(
            F.min("ts_ms").alias(f"{side}_first"), F.max("ts_ms").alias(f"{side}_last")
        )

    lower_bound = F.col("right_first") - millis(tolerance)
    upper_bound = F.col("right_last") + millis(tolerance)
    candidate_slice = F.explode(slices_between(lower_bound, upper_bound, width))
    sides = aggregate_time_bounds(left, "left"), aggregate_time_bounds(
        right, "right"
    ).withColumn("slice", candidate_slice)
    return (
        skew_aware_join(*sides, ["record_key", "slice"])
        .filter(
            (F.col("left_first") <= upper_bound) & (F.col("left_last") >= lower_bound)
        )
        .groupBy("left_label", "right_label")
        .agg(F.count_distinct("record_key").alias("n_keys"))
    )


def range_totals(ranges: DataFrame, points: DataFrame, width: timedelta) -> DataFrame:
    """Count a key's points and sum their `amount` between each range's `first_ms` and `last_ms`.

    Returns one row per range and overlapping aligned slice of `width`, with `slice`, `n_points` and
    `total`. Ranges must be at least `width` long. Each subrange then starts or ends on a slice
    boundary, so its totals are running sums from that boundary, however many points it covers.
    """
    kind = F.col("kind")
    covers_slice_start = F.col("first_ms") <= F.col("slice")
    subranges = ranges.withColumn(
        "slice", F.explode(slices_between(F.col("first_ms"), F.col("last_ms"), width))
    ).withColumns(
        {
            "kind": F.when(covers_slice_start, _RANGE_END).otherwise(_RANGE_START),
            "at_ms": F.when(covers_slice_start, F.col("last_ms")).otherwise(
                F.col("first_ms")
            ),
            "tie": F.xxhash64(*ranges.columns),
        }
    )
    point_events = points.select(
        "record_key",
        period_start(F.col("ts_ms"), width).alias("slice"),
        F.lit(_POINT).alias("kind"),
        F.col("ts_ms").alias("at_ms"),
        F.col("seq").alias("tie"),
        "amount",
    )
    running_count = running_sum(F.when(kind == _POINT, 1))
    running_amount = running_sum(F.col("amount"))
    running_totals = scan(
        union_by_name(subranges, point_events),
        ["record_key", "slice"],
        ["at_ms", "kind", "tie"],
        n_before=running_count,
        n_after=running_count.backward(),
        before=running_amount,
        after=running_amount.backward(),
    )

    def get_subrange_total(before_col: str, after_col: str) -> Column:
        return F.zeroifnull(
            F.when(kind == _RANGE_END, F.col(before_col)).otherwise(F.col(after_col))
        )

    return running_totals.filter(kind != _POINT).select(
        *ranges.columns,
        "slice",
        get_subrange_total("n_before", "n_after").alias("n_points"),
        get_subrange_total("before", "after").alias("total"),
    )


def _pack_join_side(records: DataFrame, name: str) -> Column:
    return F.struct(
        *(column for column in records.columns if column != "record_key")
    ).alias(name)


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_by_name(
        left.withColumn("is_left", F.lit(True)),
        right.withColumn("is_left", F.lit(False)),
    )


def _with_neighbours(combined: DataFrame) -> OrderedGroups:
    """Add each side's previous timestamp (excluding the current row) and next (including it)."""
    left_ms = F.when(F.col("is_left"), F.col("ts_ms"))
    right_ms = F.when(~F.col("is_left"), F.col("ts_ms"))
    return OrderedGroups.of(combined, ["record_key"], ["ts_ms", "is_left", "seq"]).scan(
        _last_left=running_max(left_ms).exclusive(),
        _last_right=running_max(right_ms).exclusive(),
        _next_left=running_min(left_ms).backward(),
        _next_right=running_min(right_ms).backward(),
    )
