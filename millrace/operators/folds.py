"""Apply user-defined Python functions to each key's records in arrival order.

These functions can't be parallelised within a key, so hot keys are handled in two ways. Records are
streamed through Python in chunks and are never all held in memory. Keys too large for one task are
also processed in sequential segments, with state checkpointed in between, so losing an executor
only recomputes one segment. All other keys bypass segmentation.
"""

import copy
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.blocks import BLOCK, split_hot_groups
from millrace.operators.records import empty_dataframe, union_by_name
from millrace.operators.skew import broadcast_left_join, hot_group_threshold
from millrace.session import truncate_lineage, temporary

State = tuple[Any, ...]

# Segments run sequentially, so they only pay off well above the hot group threshold.
_HOT_GROUPS_PER_SEGMENT = 5
_OUTPUT_BATCH_ROWS = 10_000


class Fold(NamedTuple):
    """An initial state and a `step(state, payload)` function that returns the next state.

    `step` need not be associative. States are tuples matching `state_type`. If `by_chunk` is set,
    `step` receives an Arrow array of one key's consecutive payloads, avoiding a Python call per
    record.
    """

    start: State
    step: Callable[[State, Any], State]
    state_type: StructType
    by_chunk: bool = False


class FoldSegments(NamedTuple):
    """Records and saved states, split by whether their key fits in one task.

    `short` holds the records and states of keys that fit. For oversized keys, `saved` holds the
    states and `stretches` holds the records as consecutive segments.
    """

    short: DataFrame
    saved: DataFrame
    stretches: list[DataFrame]


def fold_by_key(
    records: DataFrame, fold: Fold, resume_from: DataFrame | None = None
) -> DataFrame:
    """Fold each key's payloads in `seq` order and return `record_key` with the final state fields.

    Pass a previous result as `resume_from` to process later records incrementally.
    """
    initial_state, step, state_type, by_chunk = fold
    keys = ["record_key"]
    schema = StructType([records.schema["record_key"], *state_type])

    def fold_group(
        group_key: tuple, saved_state: dict | None, chunks: Iterator[list]
    ) -> Iterator[tuple]:
        state = (
            copy.deepcopy(initial_state)
            if saved_state is None
            else tuple(saved_state.values())
        )
        for (payloads,) in chunks:
            state = step(state, payloads) if by_chunk else reduce(step, payloads, state)
        yield *group_key, *state

    def apply_fold(df: DataFrame) -> DataFrame:
        return visit_in_order(
            df, keys, ["payload"], fold_group, schema, as_lists=not by_chunk
        )

    def pack_states(states: DataFrame) -> DataFrame:
        return states.select(*keys, F.struct(*state_type.names).alias("saved"))

    states = empty_dataframe(records.sparkSession, schema)
    saved = pack_states(states if resume_from is None else resume_from)
    with split_into_legs(
        records.select(*keys, "seq", "payload"), saved, keys
    ) as segments:
        saved = segments.saved
        for segment in segments.stretches:
            states = truncate_lineage(apply_fold(union_by_name(segment, saved)))
            saved = pack_states(states)
    return union_by_name(apply_fold(segments.short), states)


@contextmanager
def split_into_legs(
    records: DataFrame, saved: DataFrame, keys: Sequence[str]
) -> Iterator[FoldSegments]:
    """Split oversized keys into segments.

    Only their records are copied to temporary storage, which is released when the context exits.
    """
    segment_rows = _HOT_GROUPS_PER_SEGMENT * hot_group_threshold(records)
    segmented = split_hot_groups(records, keys, ["seq"], block_rows=segment_rows)
    if segmented is None:
        yield FoldSegments(union_by_name(records, saved), saved.limit(0), [])
        return
    segment_col = F.col("leg")
    segmented = segmented.withColumnRenamed(BLOCK, "leg")
    with temporary(segmented.where(segment_col.isNotNull()), "leg") as staged:
        # Safe to broadcast: there are no more oversized keys than blocks, and those are capped.
        oversized_keys = truncate_lineage(
            staged.groupBy(*keys).agg(F.max(segment_col).alias("leg"))
        )
        saved = broadcast_left_join(saved, oversized_keys, keys)
        segment_ids = range(oversized_keys.agg(F.max(segment_col)).first()[0] + 1)
        yield FoldSegments(
            union_by_name(segmented, saved).where(segment_col.isNull()).drop("leg"),
            saved.where(segment_col.isNotNull()).drop("leg"),
            [
                staged.where(segment_col == segment_id).drop("leg")
                for segment_id in segment_ids
            ],
        )


def visit_in_order(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    process_group: Callable[[tuple, dict | None, Iterator[list]], Iterable[tuple]],
    schema: StructType,
    as_lists: bool = True,
) -> DataFrame:
    """Call `process_group(key, saved, chunks)` once per key and return its rows with `schema`.

    Each chunk holds consecutive records in `seq` order, as one Python list per column in
    `value_cols` (or one Arrow array if `as_lists` is False). A key may also have one row with a
    null `seq`, whose `saved` struct is the state to resume from.
    """
    row_type = pa.struct(to_arrow_schema(schema))

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [
            _to_python_list(batch[name]) if as_lists else batch[name]
            for name in value_cols
        ]
        starts = _group_starts(batch, keys)
        first_rows = batch.select([*keys, "saved"]).take(starts)
        group_keys = zip(*(_to_python_list(first_rows[name]) for name in keys))
        ends = [*starts[1:], len(batch)]
        for group_key, states, start, end in zip(
            group_keys, first_rows["saved"].to_pylist(), starts, ends
        ):
            yield group_key, states, [
                column[start + len(states) : end] for column in columns
            ]

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group_key, group_slices in groupby(
            chain.from_iterable(map(split_by_key, batches)), itemgetter(0)
        ):
            _, states, first_chunk = next(group_slices)
            chunks = chain(
                [first_chunk] if len(first_chunk[0]) else [],
                map(itemgetter(2), group_slices),
            )
            yield from process_group(group_key, states[0] if states else None, chunks)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = iter_output_rows(batches)
        while chunk := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    # Encode each state as an array of zero or one elements: Spark's Arrow writer is very slow on
    # null structs that contain lists, and nearly every row's state is null.
    state_array = F.when(F.col("saved").isNotNull(), F.array("saved")).otherwise(
        F.array()
    )
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "seq")
    return sorted_df.select(*keys, state_array.alias("saved"), *value_cols).mapInArrow(
        process_partition, schema
    )


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    codes = [
        batch[name].dictionary_encode("encode").indices.to_numpy() for name in keys
    ]
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, much faster than `to_pylist` for common column types."""
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
