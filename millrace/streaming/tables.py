"""Helpers for maintaining tables in a streaming job and reading them after it stops."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import millis
from millrace.operators import tables
from millrace.operators.records import union_by_name
from millrace.operators.sessions import merge_sessions
from millrace.operators.stream_time import CARRIED_SEQ
from millrace.sources.stored import DELETED, StoredTable, read_table
from millrace.streaming.batch import STORES_DIR, BatchTable, MicroBatch


def aggregate_latest_by_key(updates: DataFrame) -> DataFrame:
    """Build an update-mode streaming aggregate that keeps the row with the highest `seq` per key.

    Rows are partially aggregated before the shuffle, and Spark's state store is accessed by key.
    Each batch emits the latest row for every key it contains, with `is_new` indicating whether that
    row arrived in the batch. Tombstones are retained, so batches may arrive in any order. A row
    with a null `seq` only looks up its key's current value.
    """
    # Spark fixes this timestamp per micro-batch, even on replay. Negating it keeps the first
    # delivery of a duplicate record.
    arrival = -F.unix_micros(F.current_timestamp())
    value_cols = [name for name in updates.columns if name not in ("record_key", "seq")]
    latest = (
        updates.withColumn("arrival", arrival)
        .groupBy("record_key")
        .agg(F.max(F.struct("seq", "arrival", *value_cols)).alias("winner"))
        .select("record_key", "winner.*")
    )
    return latest.select(
        *updates.columns, (F.col("arrival") == arrival).alias("is_new")
    )


def upsert_with_retractions(
    batch: MicroBatch, table: BatchTable, updates: DataFrame
) -> DataFrame:
    """Upsert the row with the highest `seq` per key and return the resulting changelog.

    Applied updates have `sign` 1, and the rows they replace are retracted with `sign` -1, which
    `aggregate_latest_by_key` cannot do. Tombstones are retained, so batches may arrive in any order.
    """
    existing = batch.cache(table.before(among=updates).withColumn("sign", F.lit(-1)))
    candidates = union_by_name(updates.withColumn("sign", F.lit(1)), existing)
    latest = tables.get_latest_per_key(
        candidates, order=F.struct("seq", -F.col("sign"))
    )
    applied = batch.cache(latest.filter(F.col("sign") == 1))
    table.upsert(applied)
    return union_by_name(
        applied, existing.join(applied.select("record_key"), "record_key", "left_semi")
    )


def with_previous_payload(batch: MicroBatch, updates: DataFrame) -> DataFrame:
    """Add the previous payload to each update. The `values` store holds each key's last update."""
    schema = updates.select("record_key", "seq", "payload").schema
    store = batch.store("values", schema, ["record_key"])
    combined = union_by_name(updates, store.carried_for(updates))
    store.upsert(tables.get_latest_per_key(updates))
    return tables.with_previous_payload(combined).filter(F.col("seq") != CARRIED_SEQ)


def update_sessions(
    batch: MicroBatch, path: str, gap: timedelta, sum_cols: Sequence[str]
) -> None:
    """Merge a batch of intervals into a session table, deleting sessions merged into others."""
    key_cols = ["record_key", "start_ms"]
    intervals = batch.rows
    table = batch.table(path, intervals.schema, key_cols)
    is_candidate = F.col("end_ms") >= intervals.agg(
        F.min("start_ms")
    ).scalar() - millis(gap)
    existing = batch.cache(
        table.before(among=intervals.select("record_key")).filter(is_candidate)
    )
    combined = union_by_name(intervals.withColumn("n_new", F.lit(1)), existing)
    merged = batch.cache(
        merge_sessions(combined, ["record_key"], gap, [*sum_cols, "n_new"])
    )
    upserts = merged.filter(F.col("n_new") > 0).withColumn(DELETED, F.lit(False))
    deletes = existing.join(merged, key_cols, "left_anti").withColumn(
        DELETED, F.lit(True)
    )
    table.upsert(union_by_name(upserts, deletes))


def get_or_create_static_store(checkpoint: str, name: str, df: DataFrame) -> DataFrame:
    """Return the named snapshot of `df`, creating it when the job first starts."""
    table = StoredTable(df.sparkSession, f"{checkpoint}/{STORES_DIR}/{name}", df.schema)
    if not table.versions.numbers():
        table.replace(df)
    return table.read()


def read_store(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """Read a job's named store without affecting the job's ability to resume."""
    return read_table(spark, f"{checkpoint}/{STORES_DIR}/{name}")


def read_aggregate_state(
    spark: SparkSession, checkpoint: str, *aliases: str
) -> DataFrame:
    """Read a streaming aggregate's state: its keys, and its buffer columns renamed to `aliases`."""
    state = spark.read.format("statestore").load(checkpoint)
    buffers = zip(state.schema["value"].dataType.names, aliases, strict=True)
    return state.select(
        "key.*", *(state["value"][field].alias(name) for field, name in buffers)
    )
