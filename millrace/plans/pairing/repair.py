"""Diagnose combined orders with no matching user and find a user update to backfill from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.records import union_by_name
from millrace.operators.scan import OrderedGroups, last_seen, running_min
from millrace.plans.pairing.pairs import PAIR_KEY


def explain_missing_users(unmatched_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add a `repair` struct (`cause`, `repair_seq`, `user_name`) to pairs without a user.

    The cause is 'deleted', 'not_yet' (the user has only later updates) or 'unknown' (no updates).
    The repair uses the user's first live version after the pair's timestamp. If a late update has
    since added a version valid at that timestamp, it is used and the cause is 'late_update'.
    """
    is_pair = F.col("is_pair")
    timeline_df = union_by_name(
        unmatched_df.withColumn("is_pair", F.lit(True)),
        users_df.withColumn("is_pair", F.lit(False)),
    )
    # When updates share a timestamp, only the last takes effect; the others are superseded.
    next_update_ms = (
        running_min(F.when(~is_pair, F.col("ts_ms"))).backward().exclusive()
    )
    is_effective = F.col("is_live") & ~F.col("next_update_ms").eqNullSafe(
        F.col("ts_ms")
    )
    user_update = F.struct("seq", "name", "is_live")
    scanned_groups = (
        OrderedGroups.of(
            timeline_df, ["record_key"], ["ts_ms", "is_pair", "seq", *PAIR_KEY]
        )
        .scan(
            current=last_seen(F.when(~is_pair, user_update)),
            next_update_ms=next_update_ms,
        )
        .scan(upcoming=last_seen(F.when(is_effective, user_update)).backward())
    )
    current_version = F.col("current")
    cause = (
        F.when(current_version["is_live"], "late_update")
        .when(current_version.isNotNull(), "deleted")
        .when(F.col("next_update_ms").isNotNull(), "not_yet")
        .otherwise("unknown")
    )
    repair_version = F.when(current_version["is_live"], current_version).otherwise(
        F.col("upcoming")
    )
    repair = F.struct(
        cause.alias("cause"),
        repair_version["seq"].alias("repair_seq"),
        repair_version["name"].alias("user_name"),
    )
    return scanned_groups.rows.filter(is_pair).select(
        *unmatched_df.columns, repair.alias("repair")
    )
