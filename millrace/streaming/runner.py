"""Helpers for starting streaming queries and awaiting their termination."""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.times import millis
from millrace.operators.records import union_by_name
from millrace.sources.logs import stream_log
from millrace.sources.stored import DELETED, StoredTable
from millrace.streaming.batch import REPORTS_DIR, MicroBatch

logger = logging.getLogger(__name__)

# Default streaming query configuration. Values set on the session take precedence.
QUERY_DEFAULTS = {
    # Keep the state of Spark's built-in stateful operators off-heap and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce shuffle partitions when small batches are cached and written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_PROGRESS_POLL_SECONDS = 5

# Serializes query startup, because the defaults are temporarily set on a session shared by threads.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    `checkpoint` is a job-specific directory on shared storage; reusing it resumes the job.
    If `every` is set, it is the trigger interval and the job runs until stopped. Otherwise the job
    processes the available data and exits. `max_files` limits the files per input per micro-batch.
    """

    checkpoint: str
    every: timedelta | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read one of the job's input logs as a stream."""
        return stream_log(spark, path, schema, self.max_files)

    def to_files(self, stream: DataFrame, output_path: str) -> StreamingQuery:
        """Append a stream to a Parquet directory exactly once, using Spark's file sink."""
        writer = stream.writeStream.format("parquet").option("path", output_path)
        return self.start(stream.sparkSession, writer)

    def to_changelog(
        self, records: DataFrame, aggregate: DataFrame, output_path: str
    ) -> StreamingQuery:
        """Append the rows that each batch changes in a streaming aggregate of `records`."""
        is_change = F.col("is_change")

        def append_changes(batch: MicroBatch) -> None:
            counted = batch.counted(
                batch.rows, records_in=~is_change, records_out=is_change
            )
            batch.append(output_path, counted.filter(is_change).drop("is_change"))

        # One placeholder row per record bypasses the aggregation so the input can be counted.
        placeholders = records.select(F.lit(False).alias("is_change"))
        combined = union_by_name(
            aggregate.withColumn("is_change", F.lit(True)), placeholders
        )
        return self.in_batches(combined, append_changes, mode="update")

    def to_table(
        self, aggregate: DataFrame, output_path: str, key_cols: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a stored table, removing rows marked `DELETED`."""
        schema = aggregate.drop(DELETED).schema

        def upsert_changes(batch: MicroBatch) -> None:
            changes = batch.counted(batch.rows, records_out=True)
            batch.table(output_path, schema, key_cols).upsert(changes)

        return self.in_batches(aggregate, upsert_changes, mode="update")

    def to_state(self, aggregate: DataFrame) -> StreamingQuery:
        """Maintain a streaming aggregate's state in the checkpoint without writing any output."""
        writer = aggregate.writeStream.outputMode("update").format("noop")
        return self.start(aggregate.sparkSession, writer)

    def in_log_order(
        self,
        stream: DataFrame,
        transform: Callable[[MicroBatch], DataFrame],
        output_path: str,
    ) -> StreamingQuery:
        """Apply a `transform` that requires `seq` order to each batch and append the results."""

        def append_results(batch: MicroBatch) -> None:
            batch.require_log_order(batch.rows)
            batch.append(output_path, batch.counted(transform(batch), records_out=True))

        return self.in_batches(stream, append_results)

    def in_batches(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` for each micro-batch. Writes made through the batch apply exactly once."""
        tables: dict[str, StoredTable] = {}

        def process_batch(df: DataFrame, batch_id: int) -> None:
            with MicroBatch(df, batch_id, self.checkpoint, tables) as batch:
                handler(batch)

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query on any sink with this run's checkpoint and trigger."""
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.every))
        with _STARTING, _temporary_conf_defaults(spark, QUERY_DEFAULTS):
            return writer.option("checkpointLocation", self.checkpoint).start()


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, watermarks and windows."""
    return f"{millis(duration)} milliseconds"


def await_termination(query: StreamingQuery) -> None:
    """Block until the query ends, logging its `observe_counts` metrics. Raises if it fails."""
    last_logged_id, is_terminated = -1, False
    try:
        while not is_terminated:
            is_terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_id and progress.observedMetrics:
                    last_logged_id = progress.batchId
                    metrics = {
                        name: row.asDict()
                        for name, row in progress.observedMetrics.items()
                    }
                    logger.info("batch %d: %s", last_logged_id, json.dumps(metrics))
    finally:
        query.stop()


def stop_when_caught_up(query: StreamingQuery) -> None:
    """Wait for a long-running query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_reports(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a job's metrics across restarts: one row per `batch` and `counter`, with its `value`."""
    reports = spark.read.schema("batch long, counts map<string, long>").json(
        f"{checkpoint}/{REPORTS_DIR}"
    )
    return reports.select("batch", F.explode("counts").alias("counter", "value"))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys so that a starting query inherits them."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
