"""Append-only state for jobs that accept arbitrarily late records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.logic import any_of
from millrace.functions.times import millis, period_start
from millrace.operators.records import empty_dataframe
from millrace.sources.batches import BATCH_COLUMN
from millrace.sources.paths import SharedPath
from millrace.streaming.batch import MicroBatch, require_in_order

SLICE_DURATION = timedelta(hours=6)

# Time slices years apart share a partition, so bad timestamps can't create unbounded partitions.
MAX_HISTORY_PARTITIONS = 4096

_PARTITION_COLUMN = "slot"


class HistoryStore:
    """A named store in a job's checkpoint, partitioned by `SLICE_DURATION` slices of `ts_ms`.

    A batch lists and reads only the time slices it requests, regardless of how long the job has
    run or how far apart the slices are.
    """

    def __init__(self, batch: MicroBatch, name: str, schema: StructType) -> None:
        self._batch = batch
        self._root = SharedPath(batch.spark, batch.store_path(name))
        self._schema = schema

    def add(self, df: DataFrame) -> None:
        """Write this batch's rows, overwriting any written by an interrupted attempt."""
        partition_columns = {
            _PARTITION_COLUMN: _partition_for_time(F.col("ts_ms")),
            BATCH_COLUMN: F.lit(self._batch.number),
        }
        writer = (
            df.select(*self._schema.names)
            .withColumns(partition_columns)
            .write.partitionBy(*partition_columns)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            str(self._root), "overwrite"
        )

    def earlier(self, time_ranges_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches within the time ranges, possibly with extra rows.

        `time_ranges_df` has two columns, an inclusive start and end time, both within one slice.
        """
        spark, partition_ranges = self._batch.spark, []
        if self._batch.number:
            by_partition = time_ranges_df.toDF("first", "last").groupBy(
                _partition_for_time(F.col("first"))
            )
            partition_ranges = by_partition.agg(F.min("first"), F.max("last")).collect()
        partition_dirs = (
            self._root / f"{_PARTITION_COLUMN}={partition_id}"
            for partition_id, _, _ in partition_ranges
        )
        paths = [str(directory) for directory in partition_dirs if directory.exists()]
        if not paths:
            return empty_dataframe(spark, self._schema)
        read_schema = (
            StructType([*self._schema])
            .add(_PARTITION_COLUMN, "integer")
            .add(BATCH_COLUMN, "long")
        )
        history_df = (
            spark.read.schema(read_schema)
            .option("basePath", str(self._root))
            .parquet(*paths)
        )
        time_filter = any_of(
            [
                F.col("ts_ms").between(start_ms, end_ms)
                for _, start_ms, end_ms in partition_ranges
            ]
        )
        return history_df.filter(
            time_filter & (F.col(BATCH_COLUMN) < self._batch.number)
        ).drop(_PARTITION_COLUMN, BATCH_COLUMN)


def deduplicate_across_batches(
    batch: MicroBatch, df: DataFrame, dedup_columns: Sequence[str]
) -> DataFrame:
    """Drop rows seen in earlier batches. `df` must already be unique on `dedup_columns`.

    Duplicates must have the same `ts`, which is used to look them up in the `seen` history store.
    Raises if a duplicate has a lower `seq` than the retained record. Spark's streaming
    `dropDuplicates` would send all duplicates of a record to one task, risking skew.
    """
    # Join on a struct for null-safe equality; a join on the plain columns would not match nulls.
    time_ms = F.unix_millis("ts")
    dedup_key = F.struct(*dedup_columns)
    history_columns = (
        time_ms.alias("ts_ms"),
        dedup_key.alias("seen"),
        F.col("seq").alias("reached_seq"),
    )
    history = HistoryStore(batch, "seen", df.select(*history_columns).schema)
    df = batch.cache(df)
    if batch.number:
        seen_df = history.earlier(df.select(time_ms, time_ms)).drop("ts_ms")
        joined_df = batch.cache(df.join(seen_df, dedup_key == F.col("seen"), "left"))
        require_in_order(joined_df, "a set of copies")
        df = joined_df.filter(F.col("reached_seq").isNull()).select(*df.columns)
    history.add(df.select(*history_columns))
    return df


def _partition_for_time(time_ms: Column) -> Column:
    cycle_offset_ms = F.pmod(
        period_start(time_ms, SLICE_DURATION),
        F.lit(MAX_HISTORY_PARTITIONS * millis(SLICE_DURATION)),
    )
    return (cycle_offset_ms / millis(SLICE_DURATION)).cast("int")
