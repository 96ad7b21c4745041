"""Prepare the order join's inputs and build combined orders from the joined pairs.

Appliance orders are the left side, electronic orders the right, and users the lookup table. Unused
columns are pruned from each input before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.records import build_record
from millrace.functions.times import processing_time
from millrace.operators.joins import as_of_join, interval_join, with_pair_version
from millrace.operators.records import (
    drop_incomplete_records,
    drop_null_keys,
    with_record_time,
    union_with_label,
)
from millrace.plans.shop import COMBINED_ORDER, load, price_or_default
from millrace.session import truncate_lineage
from millrace.streaming.batch import MicroBatch
from millrace.streaming.joins import LEFT, RIGHT, TABLE, compute_changed_pairs

PAIR_KEY = ("appliance_seq", "electronic_seq")

_METADATA_COLUMNS = ("record_key", "seq", "ts_ms")


def prepare_appliance_orders(log_df: DataFrame) -> DataFrame:
    """Return joinable appliance orders, with the appliance id as `label`."""
    label = F.col("payload.appliance_id").alias("label")
    return with_record_time(drop_incomplete_records(log_df)).select(
        *_METADATA_COLUMNS, "payload.order_id", label
    )


def prepare_electronic_orders(log_df: DataFrame) -> DataFrame:
    """Return joinable electronic orders, with the product id as `label` and price as `amount`."""
    label = F.col("payload.electronic_id").alias("label")
    amount = price_or_default(F.col("payload")).alias("amount")
    return with_record_time(drop_incomplete_records(log_df)).select(
        *_METADATA_COLUMNS, "payload.order_id", label, amount
    )


def prepare_user_updates(changelog_df: DataFrame) -> DataFrame:
    """Return user updates with their `name`; `is_live` is false for tombstones."""
    is_live = F.col("payload").isNotNull().alias("is_live")
    return with_record_time(drop_null_keys(changelog_df)).select(
        *_METADATA_COLUMNS, "payload.name", is_live
    )


def load_join_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load and prepare the appliance and electronic orders from a directory of shop tables."""
    return (
        prepare_appliance_orders(load(spark, data_dir, "appliance_orders")),
        prepare_electronic_orders(load(spark, data_dir, "user_electronic_orders")),
    )


def side_name() -> Column:
    """Return a `side` column with the order type, derived from `is_left`."""
    return F.when(F.col("is_left"), "appliance").otherwise("electronic").alias("side")


def union_join_inputs(
    appliances_df: DataFrame, electronics_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Union the three logs, keeping only the columns needed for combined orders."""
    inputs_by_side = {
        LEFT: prepare_appliance_orders(appliances_df),
        RIGHT: prepare_electronic_orders(electronics_df).drop("label", "amount"),
        TABLE: prepare_user_updates(users_df),
    }
    return union_with_label(inputs_by_side, "side")


def pair_columns() -> list[Column]:
    """Return a pair's identifying columns: both sequence numbers, user key and later timestamp."""
    seq_columns = [
        F.col("left.seq").alias(PAIR_KEY[0]),
        F.col("right.seq").alias(PAIR_KEY[1]),
    ]
    return [*seq_columns, F.col("record_key"), F.col("ts_ms")]


def select_pair_details(pairs_df: DataFrame) -> DataFrame:
    """Select each pair with the time gap between its orders, both product ids and the price."""
    return pairs_df.select(
        *pair_columns(),
        (F.col("right.ts_ms") - F.col("left.ts_ms")).alias("gap_ms"),
        F.col("left.label").alias("appliance_id"),
        F.col("right.label").alias("electronic_id"),
        F.col("right.amount").alias("price"),
    )


def has_user() -> Column:
    """Return whether the user existed at the pair's timestamp, based on its `version` column."""
    return F.col("version.is_live").eqNullSafe(True)


def build_combined_order(clock_ms: int | None, **extra_fields: Column) -> Column:
    """Build a pair's combined order struct, timestamped with the processing time."""
    return build_record(
        COMBINED_ORDER,
        electronic_order_id=F.col("right.order_id"),
        appliance_order_id=F.col("left.order_id"),
        appliance_id=F.col("left.label"),
        time=processing_time(clock_ms),
        **extra_fields,
    )


def build_enriched_orders(pairs_df: DataFrame, clock_ms: int | None) -> DataFrame:
    """Build combined order records with the user name. The payload is null if there is no user."""
    enriched_order = build_combined_order(clock_ms, user_name=F.col("version.name"))
    return pairs_df.select(
        *pair_columns(), F.when(has_user(), enriched_order).alias("payload")
    )


def pairs_with_users(
    appliances_df: DataFrame,
    electronics_df: DataFrame,
    users_df: DataFrame,
    within: timedelta,
) -> DataFrame:
    """Join two complete order logs and attach the user `version` as of each pair's timestamp."""
    inputs_df = union_join_inputs(appliances_df, electronics_df, users_df)
    side = F.col("side")
    orders_df = truncate_lineage(
        as_of_join(inputs_df.filter(side != TABLE), inputs_df.filter(side == TABLE))
    )
    left_df = orders_df.filter(side == LEFT)
    right_df = orders_df.filter(side == RIGHT)
    return with_pair_version(interval_join(left_df, right_df, within))


def enrich_micro_batch(
    batch: MicroBatch, inputs_df: DataFrame, within: timedelta, clock_ms: int | None
) -> DataFrame:
    """Return the enriched orders added or updated by a micro-batch of `union_join_inputs` rows."""
    is_new = F.col("is_new")
    was_enriched = ~is_new & _display_name(F.col("former")).isNotNull()
    changed_df = batch.summed(
        compute_changed_pairs(batch, inputs_df, within, _display_name),
        pairs_made=is_new.cast("long"),
        pairs_revised=(~is_new).cast("long"),
        pairs_enriched=has_user().cast("long") - was_enriched.cast("long"),
    )
    return build_enriched_orders(changed_df, clock_ms)


def _display_name(version: Column) -> Column:
    """Return the name, or null for no user. Combined orders expose no other user fields."""
    return F.when(version["is_live"], F.coalesce(version["name"], F.lit("")))
