"""Micro-batch context: input rows, outputs, persisted state and metrics report.

Spark's stateful operators assign each key to a single task. Jobs that depend on record order
therefore keep their state in tables instead, and process each micro-batch with regular batch
operators. Batch n reads the state written by batch n - 1 and publishes everything under its own
number, so a retry after a failure completes the batch without duplicating output.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.stream_time import CARRIED_SEQ
from millrace.session import cached, temporary
from millrace.sources.batches import BatchDirectory
from millrace.sources.paths import SharedPath
from millrace.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# Subdirectories of a job's checkpoint directory.
STORES_DIR = "stores"
REPORTS_DIR = "reports"


def require_in_order(df: DataFrame, subject: str) -> None:
    """Raise if any row's `seq` is below `reached_seq`, its high-water mark from earlier batches."""
    if (
        violation := df.filter(F.col("seq") < F.col("reached_seq"))
        .select("reached_seq", "seq")
        .first()
    ):
        raise _out_of_order_error(subject, *violation)


def _out_of_order_error(subject: str, last_seq: int, incoming_seq: int) -> ValueError:
    return ValueError(
        f"input is out of order: {subject} had reached seq {last_seq} when {incoming_seq} arrived"
    )


class MicroBatch:
    """The per-batch context that `Run.in_batches` passes to a job's step function.

    `marks` holds progress markers that are saved in the batch report for later batches to read.
    `tables` holds the stored tables that this run of the job has opened so far.
    """

    def __init__(
        self,
        df: DataFrame,
        number: int,
        checkpoint: str,
        tables: dict[str, StoredTable],
    ) -> None:
        self.rows = df
        self.number = number
        self.spark = df.sparkSession
        self.marks: dict[str, Any] = {}
        self._checkpoint = SharedPath(self.spark, checkpoint)
        self._tables = tables
        self._kept = ExitStack()
        self._writers = ThreadPoolExecutor()
        self._writes: list[Future] = []
        self._observations: list[Observation] = []
        self._counts: dict[str, int] = {}

    def __enter__(self) -> MicroBatch:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        with self._kept:
            self._writers.shutdown()
        if exc_type is None:
            for future in self._writes:
                future.result()
            self._write_report()

    def meanwhile(self, write_fn: Callable[[DataFrame], None], df: DataFrame) -> None:
        """Run `write_fn(df)` asynchronously, for state that only later batches read.

        The batch waits for the write on exit, and fails if the write fails.
        """
        write_in_job_group = inheritable_thread_target(self.spark)(write_fn)
        self._writes.append(self._writers.submit(write_in_job_group, df))

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache `df` until this batch ends."""
        return self._kept.enter_context(cached(df))

    def save(self, df: DataFrame) -> DataFrame:
        """Like `cache`, but materialize `df` as Parquet to truncate its lineage in later plans."""
        return self._kept.enter_context(temporary(df))

    def counted(self, df: DataFrame, **conditions: Column | bool) -> DataFrame:
        """Report how many rows meet each condition. The result must be written exactly once."""
        indicators = {
            name: F.lit(condition).cast("long")
            for name, condition in conditions.items()
        }
        return self.summed(df, **indicators)

    def summed(self, df: DataFrame, **counts: Column | str) -> DataFrame:
        """Report the sum of each count column. The result must be written exactly once."""
        self._counts |= dict.fromkeys(counts, 0)
        self._observations.append(Observation())
        sums = (
            F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()
        )
        return df.observe(self._observations[-1], *sums)

    def require_log_order(self, df: DataFrame, **conditions: Column) -> None:
        """Raise unless every `seq` in `df` exceeds its partition's last `seq` from earlier batches.

        Out-of-order input would otherwise silently produce incorrect results. The
        same pass reports `records_in` and how many rows meet each condition.
        """
        conditions = {"records_in": F.lit(True), **conditions}
        last_seqs = self.marks["last_seqs"] = self.marks_after(self.number - 1).get(
            "last_seqs", {}
        )
        seq_bounds = F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
        counts = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        # Collects only one row per log partition, like the offsets Spark tracks for a source.
        partition_stats = df.groupBy("partition_no").agg(*seq_bounds, *counts).collect()
        for stats in partition_stats:
            last_seq = last_seqs.get(str(stats.partition_no), CARRIED_SEQ)
            if stats.first_seq <= last_seq:
                subject = f"partition {stats.partition_no}"
                raise _out_of_order_error(subject, last_seq, stats.first_seq)
            last_seqs[str(stats.partition_no)] = stats.last_seq
        self._counts |= {
            name: sum(row[name] for row in partition_stats) for name in conditions
        }

    def append(
        self, path: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Publish `df` as this batch's partition of an output directory."""
        output_dir = BatchDirectory(self.spark, path)
        if self.needs_writing(output_dir, df):
            output_dir.publish(df, self.number, partition_by)

    def table(
        self, path: str, schema: StructType, keys: Sequence[str] = ()
    ) -> BatchTable:
        """Return a stored table, which every batch of the job must write exactly once."""
        if path not in self._tables:
            self._tables[path] = StoredTable(self.spark, path, schema, keys)
        return BatchTable(self, self._tables[path])

    def store(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> BatchTable:
        """Return the named state table in the job's checkpoint directory."""
        return self.table(self.store_path(name), schema, keys)

    def store_path(self, name: str) -> str:
        """Return the path of the named state store in the job's checkpoint directory."""
        return str(self._checkpoint / STORES_DIR / name)

    def marks_after(self, number: int) -> dict[str, Any]:
        """Return the `marks` saved by batch `number`, or an empty dict if `number` is negative."""
        return (
            json.loads(self._report(number).read_text())["marks"] if number >= 0 else {}
        )

    def needs_writing(self, output_dir: BatchDirectory, df: DataFrame) -> bool:
        """Return False if an interrupted attempt at this batch has already published `df`."""
        if not output_dir.folder(self.number).exists():
            if self.number == 0:
                self._claim_on(output_dir).write_text("")
            return True
        if not self._claim_on(output_dir).exists():
            raise FileExistsError(f"{output_dir.root} belongs to another checkpoint")
        # Evaluate the rows anyway to populate observed metrics and update Spark's upstream state.
        df.write.format("noop").mode("append").save()
        return False

    def _claim_on(self, output_dir: BatchDirectory) -> SharedPath:
        """Return the path of this job's ownership marker. Spark keeps the ID across restarts."""
        job_id = json.loads((self._checkpoint / "metadata").read_text())["id"]
        return output_dir.root / f"_job-{job_id}"

    def _report(self, number: int) -> SharedPath:
        return self._checkpoint / REPORTS_DIR / f"{number}.json"

    def _write_report(self) -> None:
        for observation in self._observations:
            self._counts |= observation.get
        report = {"batch": self.number, "counts": self._counts, "marks": self.marks}
        self._report(self.number).write_text(json.dumps(report))
        logger.info("batch %d: %s", self.number, json.dumps(self._counts))


@dataclass(frozen=True)
class BatchTable:
    """A view of a stored table scoped to one micro-batch."""

    _batch: MicroBatch
    _table: StoredTable

    def before(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table as of the previous batch."""
        return self._table.read(self._batch.number - 1, among)

    def after(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table as of this batch, which must already have written it."""
        return self._table.read(self._batch.number, among)

    def carried(self) -> DataFrame:
        """Return the previous state with a `seq` that sorts before every record in this batch."""
        state_df = self.before().withColumn("seq", F.lit(CARRIED_SEQ))
        return self._batch.cache(state_df) if self._batch.number else state_df

    def carried_for(self, records_df: DataFrame) -> DataFrame:
        """Like `carried`, for the keys in `records_df`. The table must store each key's last `seq`.

        A key can appear in multiple partitions, so partition order doesn't guarantee per-key order.
        Raises if a record's `seq` is lower than the last `seq` stored for its key.
        """
        state_df = self.before(among=records_df)
        if self._batch.number:
            state_df = self._batch.cache(state_df)
            keys = self._table.keys
            min_seq_df = records_df.groupBy(*keys).agg(F.min("seq").alias("seq"))
            last_seq_df = state_df.withColumnRenamed("seq", "reached_seq")
            require_in_order(min_seq_df.join(last_seq_df, keys), "a key")
        return state_df.withColumn("seq", F.lit(CARRIED_SEQ))

    def combined_with(self, increments_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate `increments_df` with each key's stored row as of the previous batch."""
        return self._table.combined_with(
            increments_df, aggregates, self._batch.number - 1
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        if self._batch.needs_writing(self._table.versions, df):
            self._table.replace(df, self._batch.number)

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert or delete one row per key."""
        if self._batch.needs_writing(self._table.versions, changes_df):
            self._table.upsert(changes_df, self._batch.number)
