"""Running aggregates over ordered groups of any size.

A Spark window processes each group in one task, which doesn't scale for a hot key or a log with a
dozen partitions. This module splits hot groups into blocks and scans them in parallel. Each block's
results are then merged with the aggregate of the preceding blocks (the carry), which needs one
summary row per block. The task count scales with the input, so the sort size per task is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.blocks import (
    BLOCK,
    GROUP_HASH,
    repartition_by_group,
    plan_sort_partitions,
)
from millrace.operators.skew import broadcast_left_join


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of the non-null values up to and including each row; null if there are none.

    `merge(partial, carry)` combines the result within a row's block with that of preceding blocks.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    is_backward: bool = False
    is_inclusive: bool = True

    def backward(self) -> RunningAggregate:
        """Return a copy that scans each group in reverse order."""
        return replace(self, is_backward=True)

    def exclusive(self) -> RunningAggregate:
        """Return a copy that excludes the current row."""
        return replace(self, is_inclusive=False)

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return this aggregate as a standard window expression."""
        direction = F.desc if self.is_backward else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.is_inclusive else -1
        )
        return self.aggregate(self.value).over(frame)

    def of_block(self, order: Sequence[str]) -> Column:
        """Return this aggregate over an entire block, whose rows need not be sorted."""
        if self.aggregate is not _last:
            return self.aggregate(self.value)
        last_by = F.min_by if self.is_backward else F.max_by
        return last_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of `value`."""
    return RunningAggregate(
        value, F.sum, lambda partial, carry: F.coalesce(carry + partial, partial, carry)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum of `value`."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return the cumulative minimum of `value`."""
    return RunningAggregate(value, F.min, F.least)


def last_seen(value: Column) -> RunningAggregate:
    """Return the last non-null `value` in scan order (forward fill)."""
    return RunningAggregate(value, _last, F.coalesce)


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, for chaining multiple scans.

    `order` should be unique within each group; tied rows are scanned in nondeterministic order.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _tasks: int | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect and split hot groups. This evaluates `rows`, so cache expensive inputs first."""
        split_df, num_tasks = plan_sort_partitions(rows, keys, order)
        return cls(rows if split_df is None else split_df, keys, order, num_tasks)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(BLOCK, GROUP_HASH)

    def scan(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add or replace one column per running aggregate."""
        keys, order = self._keys, self._order
        if BLOCK not in self._rows.columns:
            rows, partition_cols = repartition_by_group(self._rows, keys, self._tasks)
            window_exprs = {
                name: agg.over(partition_cols, order) for name, agg in columns.items()
            }
            return replace(self, _rows=rows.withColumns(window_exprs))

        block_keys = [*keys, BLOCK]
        rows, partition_cols = repartition_by_group(self._rows, block_keys, self._tasks)
        partial_exprs = {
            f"_near_{name}": agg.over(partition_cols, order)
            for name, agg in columns.items()
        }
        merged_exprs = {
            name: agg.merge(F.col(f"_near_{name}"), F.col(f"_carry_{name}"))
            for name, agg in columns.items()
        }
        # Join the carries after the window functions to keep them out of the sort.
        rows = broadcast_left_join(
            rows.withColumns(partial_exprs), self._carries(columns), block_keys
        )
        temp_cols = [*partial_exprs, *(f"_carry_{name}" for name in columns)]
        return replace(self, _rows=rows.withColumns(merged_exprs).drop(*temp_cols))

    def _carries(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        """For each block of a hot group, aggregate the blocks that precede it in scan order."""
        block_summaries = (
            self._rows.filter(F.col(BLOCK).isNotNull())
            .groupBy(*self._keys, BLOCK)
            .agg(
                *(
                    agg.of_block(self._order).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        carry_exprs = (
            replace(agg.exclusive(), value=F.col(name))
            .over(self._keys, [BLOCK])
            .alias(f"_carry_{name}")
            for name, agg in columns.items()
        )
        return block_summaries.select(*self._keys, BLOCK, *carry_exprs)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and ordered by `order`."""
    return OrderedGroups.of(rows, keys, order).scan(**columns).rows


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers ordered by `order`, in parallel for large inputs."""
    numbered = scan(
        rows.withColumn("_all", F.lit("")), ["_all"], order, _n=running_sum(F.lit(1))
    )
    return numbered.withColumn(output_col, F.col("_n") + (start - 1)).drop("_all", "_n")


def _last(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
