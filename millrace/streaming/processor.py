"""User-defined processors with keyed state and stream-time timers.

Keys are processed in parallel even though their timers share one clock per partition. Each record
is first annotated with the preceding stream time, which determines the timers that have fired since
the key's previous record. The record that triggered each timer is looked up afterwards.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from millrace.operators.folds import State, split_into_legs, visit_in_order
from millrace.operators.records import union_by_name
from millrace.operators.skew import SizedLookupTable
from millrace.operators.stream_time import (
    CARRIED_SEQ,
    with_firing_seq,
    with_stream_time,
)
from millrace.operators.totals import PARTITION_KEY
from millrace.session import truncate_lineage
from millrace.sources.stored import DELETED
from millrace.streaming.batch import MicroBatch

_TIMERS = ArrayType(LongType())


class Record(NamedTuple):
    """A processor input record. Stream time includes the record itself."""

    seq: int
    ts_ms: int
    stream_time_ms: int
    payload: Any


class Chunk(NamedTuple):
    """One key's consecutive records as columns. `prior_time_ms` is the stream time before each."""

    seq: list[int]
    ts_ms: list[int]
    stream_time_ms: list[int]
    payload: list
    prior_time_ms: list[int | None]

    def record(self, index: int) -> Record:
        return Record(*(column[index] for column in self[: len(Record._fields)]))

    def end_by(self, due_ms: int, start: int) -> int:
        """Return the exclusive end of the records from `start` that precede a timer at `due_ms`."""
        return bisect_left(self.prior_time_ms, due_ms, start + 1)


class KeyContext:
    """State, timers and output for a single key.

    `state` is None or a tuple matching the processor's `state_type`. `timers` is the set of stream
    times at which `on_timer` is due. A processor may modify both; a key with neither is evicted.
    """

    def __init__(self, record_key: str) -> None:
        self.record_key = record_key
        self.state: State | None = None
        self.timers: set[int] = set()
        self.emitted: list[tuple] = []

    def emit(self, *values: Any) -> None:
        """Emit one row matching the processor's `output_type`."""
        self.emitted.append(values)


class Processor:
    """Base class for handling a key's records and timers in partition order.

    Override `on_record`, or `on_chunk` to process several records per call.
    """

    state_type: StructType
    output_type: StructType

    def on_chunk(self, chunk: Chunk, start: int, context: KeyContext) -> int:
        """Process one or more records from `start` and return the exclusive end index.

        The index must not exceed `chunk.end_by` for any timer. Emitted rows are attributed to the
        last record processed.
        """
        self.on_record(chunk.record(start), context)
        return start + 1

    def on_record(self, record: Record, context: KeyContext) -> None:
        """Process a record. Any timers that are due fire immediately afterwards."""
        raise NotImplementedError("a processor must define on_record or on_chunk")

    def on_timer(self, due_ms: int, context: KeyContext) -> None:
        """Handle a timer, which a record with any key in the partition can trigger."""


def run_processor(
    batch: MicroBatch, records: DataFrame, processor: Processor
) -> DataFrame:
    """Run the processor on a micro-batch and return the rows it emits.

    Each row includes `partition_no`, `record_key` and `emitted_seq`, the `seq` of the record that
    triggered it. State and timers are persisted in the `processor` store.
    """
    key_cols = list(PARTITION_KEY)
    saved_schema = (
        StructType().add("state", processor.state_type).add("timers", _TIMERS)
    )
    store_schema = StructType(
        [*records.select(*key_cols).schema, StructField("saved", saved_schema)]
    )
    result_schema = StructType([*store_schema]).add("output", processor.output_type)
    result_schema.add("armed_seq", LongType()).add("due_ms", LongType())
    store = batch.store("processor", store_schema, ["record_key", "partition_no"])
    combined, stream_times = _advance_stream_times(batch, records)
    timed_records = batch.cache(
        with_stream_time(combined).filter(F.col("seq") != CARRIED_SEQ)
    )

    # Load state only for keys with a new record or a due timer.
    is_due = (F.array_min("saved.timers") <= F.col("end_ms")).eqNullSafe(True)
    due_keys = stream_times.attach(store.before(), ["partition_no"]).filter(is_due)
    active_keys = stream_times.attach(
        store.before(among=records), ["partition_no"]
    ).filter(~is_due)
    states = union_by_name(due_keys, active_keys).select(*key_cols, "saved")

    def process_segment(df: DataFrame, is_last: bool) -> DataFrame:
        df = stream_times.attach(df, ["partition_no"])
        process_key = partial(_process_key, processor, is_last)
        return truncate_lineage(
            visit_in_order(
                df, [*key_cols, "end_ms"], Chunk._fields, process_key, result_schema
            )
        )

    is_state = F.col("saved").isNotNull()
    with split_into_legs(timed_records, states, key_cols) as split:
        results, states = [process_segment(split.short, is_last=True)], split.saved
        for segment in split.stretches:
            results.append(
                process_segment(
                    union_by_name(segment, states), segment is split.stretches[-1]
                )
            )
            states = results[-1].filter(is_state).select(*key_cols, "saved")
    should_evict = F.col("saved.state").isNull() & (F.size("saved.timers") == 0)
    store.upsert(
        union_by_name(results[0].filter(is_state), states).withColumn(
            DELETED, should_evict
        )
    )

    # Only a record that advances stream time can be the first to make a timer due.
    advancing = timed_records.filter(
        ~F.col("stream_time_ms").eqNullSafe(F.col("prior_time_ms"))
    )
    timer_triggers = union_by_name(
        advancing, combined.filter(F.col("seq") == CARRIED_SEQ)
    )
    emitted = union_by_name(*results).filter(~is_state).drop("saved")
    is_from_timer = F.col("due_ms").isNotNull()
    sequenced = union_by_name(
        with_firing_seq(emitted.filter(is_from_timer), timer_triggers),
        emitted.filter(~is_from_timer),
    )
    emitted_seq = F.coalesce("fired_seq", "armed_seq").alias("emitted_seq")
    return sequenced.select(*key_cols, "output.*", emitted_seq)


def _advance_stream_times(
    batch: MicroBatch, records: DataFrame
) -> tuple[DataFrame, SizedLookupTable]:
    """Return the records with saved stream times prepended, and each partition's new `end_ms`."""
    store = batch.store("stream_time", records.select("partition_no", "ts_ms").schema)
    combined = union_by_name(records, store.carried())
    stream_times = SizedLookupTable.of(
        combined.groupBy("partition_no").agg(F.max("ts_ms").alias("end_ms"))
    )
    store.replace(stream_times.rows.withColumnRenamed("end_ms", "ts_ms"))
    return combined, stream_times


def _process_key(
    processor: Processor,
    is_last: bool,
    group: tuple,
    saved: dict | None,
    chunks: Iterator[list],
) -> Iterator[tuple]:
    """Yield the processor's output for one key, followed by the key's state and timers."""
    *key, end_ms = group
    context = KeyContext(key[-1])
    if saved is not None:
        context.state = saved["state"] and tuple(saved["state"].values())
        context.timers = set(saved["timers"])
    last_seq = CARRIED_SEQ
    for chunk in map(Chunk._make, chunks):
        start = 0
        while start < len(chunk.seq):
            if context.timers and min(context.timers) <= (
                time_ms := chunk.prior_time_ms[start]
            ):
                yield from _fire_timers(processor, context, time_ms, key, last_seq)
            start = processor.on_chunk(chunk, start, context)
            last_seq = chunk.seq[start - 1]
            while context.emitted:
                yield *key, None, context.emitted.pop(), last_seq, None
    if is_last:
        yield from _fire_timers(processor, context, end_ms, key, last_seq)
    if saved or context.state or context.timers:
        yield *key, (context.state, sorted(context.timers)), None, None, None


def _fire_timers(
    processor: Processor,
    context: KeyContext,
    stream_time_ms: int,
    key: list,
    last_seq: int,
) -> Iterator[tuple]:
    """Fire all timers due by `stream_time_ms`, which was reached at or after `last_seq`."""
    fire_time_ms = None
    while context.timers and (due_ms := min(context.timers)) <= stream_time_ms:
        # If a timer registers another timer in the past, both fire at the same time.
        fire_time_ms = due_ms if fire_time_ms is None else max(fire_time_ms, due_ms)
        context.timers.remove(due_ms)
        processor.on_timer(due_ms, context)
        while context.emitted:
            yield *key, None, context.emitted.pop(), last_seq, fire_time_ms
