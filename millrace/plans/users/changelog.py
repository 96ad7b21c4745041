"""User changelog transformations shared by the jobs and queries."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.times import DAY, period_start
from millrace.operators.records import (
    vectorized_callback,
    drop_null_keys,
    with_record_time,
)
from millrace.operators.skew import salted_lookup_join
from millrace.operators.tables import get_latest_per_key, forward_fill_snapshots


def user_updates(changelog: DataFrame) -> DataFrame:
    """Drop null keys, add the record time and project each payload to name and address."""
    contact = F.when(
        F.col("payload").isNotNull(), F.struct("payload.name", "payload.address")
    )
    updates = with_record_time(drop_null_keys(changelog))
    return updates.select(
        "record_key", "seq", "partition_no", "ts_ms", contact.alias("payload")
    )


def contact_columns(user_col: str = "payload") -> tuple[Column, Column]:
    """Return the `user_name` and `address` columns from a user struct."""
    return F.col(f"{user_col}.name").alias("user_name"), F.col(
        f"{user_col}.address"
    ).alias("address")


def with_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add `has_user`, `user_name` and `address` from a lookup table with one record per key."""
    joined = salted_lookup_join(
        orders, users.select("record_key", users.payload.alias("user")), ["record_key"]
    )
    has_user = F.col("user").isNotNull().alias("has_user")
    return joined.select(*orders.columns, has_user, *contact_columns("user"))


def describe_changes(updates: DataFrame) -> DataFrame:
    """Derive inserts, updates and deletes with old and new values. Requires a `previous` column."""
    old, new = F.col("previous"), F.col("payload")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return updates.filter(~old.eqNullSafe(new)).select(
        "seq",
        "record_key",
        change_type.alias("change_type"),
        old["name"].alias("old_name"),
        old["address"].alias("old_address"),
        new["name"].alias("new_name"),
        new["address"].alias("new_address"),
    )


def build_daily_snapshots(
    updates: DataFrame, first_day_ms: int | None = None
) -> DataFrame:
    """Snapshot the non-deleted users at the end of each UTC day that has an update, by event time.

    If `first_day_ms` is set, earlier updates are assigned to that day and no earlier days are output.
    """
    day = F.greatest(period_start(F.col("ts_ms"), DAY), F.lit(first_day_ms))
    dated_updates = updates.select(
        day.alias("day_start_ms"), "record_key", "seq", "ts_ms", "payload"
    )
    latest_per_day = get_latest_per_key(
        dated_updates, ["record_key", "day_start_ms"], F.struct("ts_ms", "seq")
    )
    snapshots = forward_fill_snapshots(
        latest_per_day, ["record_key"], dated_updates, "day_start_ms"
    )
    active_users = snapshots.filter(F.col("payload").isNotNull())
    return active_users.select("day_start_ms", "record_key", "seq", *contact_columns())


def tidy_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, collapse whitespace to single spaces and trim it."""
    return F.trim(
        F.regexp_replace(
            vectorized_callback(_normalize_nfc, StringType())(name), r"[ \t\r\n]+", " "
        )
    )


def _normalize_nfc(names: pa.Array) -> pa.Array:
    """Normalize names to NFC, converting only non-ASCII values from Arrow to Python."""
    is_non_ascii = pc.invert(pc.string_is_ascii(names))
    normalized = [
        unicodedata.normalize("NFC", name)
        for name in names.filter(is_non_ascii).to_pylist()
    ]
    return pc.replace_with_mask(names, is_non_ascii, pa.array(normalized, names.type))
