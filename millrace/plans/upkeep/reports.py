"""Log profiling reports: partition statistics, hot keys and co-partitioning violations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.records import (
    drop_null_keys,
    with_record_time,
    union_by_name,
    union_with_label,
)
from millrace.operators.stream_time import with_stream_time

# Capacity of the frequent-items sketch, as a multiple of the maximum possible number of hot keys.
# This keeps the estimation error below one seventh of the hot-key threshold.
_SKETCH_HEADROOM = 20

# Per-task sketches are merged in two stages. This is the number of groups in the first stage.
_MERGE_GROUPS = 256


def profile_partitions(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute size, key skew, stream time and out-of-order count for each partition of `logs`."""
    partition_cols = ["source_table", "partition_no"]
    headers = {
        name: with_record_time(log).drop("ts", "payload") for name, log in logs.items()
    }
    records = with_stream_time(
        union_with_label(headers, "source_table"), by=partition_cols
    )
    key_stats = records.groupBy(*partition_cols, "record_key").agg(
        F.count("*").alias("n_records"),
        F.count("record_key").alias("n_keyed"),
        F.max("seq").alias("seq"),
        F.max("ts_ms").alias("ts_ms"),
        F.count_if(F.col("ts_ms") < F.col("stream_time_ms")).alias("n_out_of_order"),
    )
    stream_time_ms = F.max("ts_ms")
    max_stream_time_ms = F.max(stream_time_ms).over(Window.partitionBy("source_table"))
    return key_stats.groupBy(*partition_cols).agg(
        F.sum("n_records").alias("n_records"),
        F.count("record_key").alias("n_keys"),
        F.max("n_keyed").alias("top_key_records"),
        F.max("seq").alias("last_seq"),
        stream_time_ms.alias("stream_time_ms"),
        (max_stream_time_ms - stream_time_ms).alias("behind_ms"),
        F.sum("n_out_of_order").alias("n_out_of_order"),
    )


def hot_keys(logs: Mapping[str, DataFrame], one_in: int) -> DataFrame:
    """Return the keys estimated to account for at least 1/`one_in` of their log's keyed records.

    Each task emits one fixed-size sketch per log, regardless of key cardinality. The sketch never
    undercounts, so there are no false negatives.
    """
    keys = {
        name: drop_null_keys(log).select("record_key") for name, log in logs.items()
    }
    max_items_tracked = _SKETCH_HEADROOM * one_in
    candidates = (
        union_with_label(keys, "source_table")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("source_table", "merge_group")
        .agg(
            F.count("*").alias("n_records"),
            F.expr(f"approx_top_k_accumulate(record_key, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("source_table")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    )
    return (
        candidates.select("*", F.inline("top").alias("record_key", "approx_records"))
        .filter(F.col("approx_records") * one_in >= F.col("n_records"))
        .select("source_table", "record_key", "n_records", "approx_records")
    )


def find_copartition_violations(logs: Iterable[DataFrame]) -> DataFrame:
    """Return the keys that appear in multiple partitions of logs that should be co-partitioned."""
    key_partitions = union_by_name(
        *(drop_null_keys(log).select("record_key", "partition_no") for log in logs)
    )
    by_count_desc = F.struct(-F.col("count"), "partition_no")
    return (
        key_partitions.groupBy("record_key", "partition_no")
        .count()
        .groupBy("record_key")
        .agg(
            F.count("*").alias("n_partitions"),
            F.min_by("partition_no", by_count_desc).alias("main_partition"),
            (F.sum("count") - F.max("count")).alias("n_stray"),
        )
        .filter(F.col("n_partitions") > 1)
    )
