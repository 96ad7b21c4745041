"""Range-partition hot groups into blocks so that ordered operations can run in parallel.

Block boundaries and the task count are estimated from a sample taken when the plan is built.
Sampling only affects partitioning: every row is processed, and the result does not depend on the
boundaries.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import (
    broadcast_left_join,
    hot_group_threshold,
    fits_in_one_task,
    num_shuffle_partitions,
)
from millrace.session import cached

BLOCK = "_block"
GROUP_HASH = "_group_hash"

# Spark config key for the maximum average number of rows that a scan task should sort.
SORT_ROWS_SETTING = "spark.millrace.sortTaskRows"
DEFAULT_SORT_ROWS = 500_000

# Caps the number of block boundaries, and therefore the size of a scan's broadcast.
MAX_BLOCKS = 100_000

# Blocks are hash-partitioned, so the load is only balanced if each task gets many of them.
_BLOCKS_PER_TASK = 16
_SAMPLES_PER_BLOCK = 16

# Splitting groups costs a second pass, so tolerate tasks up to this multiple of the target size.
_MAX_SHARES = 2


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_rows: int | None = None,
) -> DataFrame | None:
    """Split each hot group into contiguous ranges of `order`, numbered from 0 in `BLOCK`.

    `BLOCK` is null for all other groups. Returns None if no group is hot. By default, a group is
    hot if it exceeds the target rows per task, and all large groups count as hot if they would
    otherwise overload one task; `block_rows` sets a fixed size instead. Boundaries are sampled from
    the data, so gaps or bursts in `order` don't skew the block sizes.
    """
    return plan_sort_partitions(df, keys, order, block_rows)[0]


def plan_sort_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_rows: int | None = None,
) -> tuple[DataFrame | None, int | None]:
    """Return the result of `split_hot_groups` and the task count for `repartition_by_group`."""
    if fits_in_one_task(df):
        return None, None
    with_position = df.withColumn(
        "_position", F.struct(*order) if order[1:] else F.col(order[0])
    )
    boundaries, num_tasks = _find_block_boundaries(
        with_position.select(*keys, "_position"), keys, block_rows
    )
    if boundaries is None:
        return None, num_tasks
    joined = broadcast_left_join(
        with_position, df.sparkSession.createDataFrame(boundaries), keys
    )
    max_length = max(map(len, boundaries["_cuts"]))
    return (
        count_below(joined, "_position", "_cuts", max_length, BLOCK).drop("_position"),
        num_tasks,
    )


def repartition_by_group(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> tuple[DataFrame, list[str]]:
    """Hash-partition by `keys` and return the DataFrame with its window partition columns.

    If `num_tasks` is None, the shuffle is left to Spark. A DataFrame that this function has already
    repartitioned is not shuffled again.
    """
    if num_tasks is None:
        return df, list(keys)
    # Spark drops a constant key from a window but not from a repartition, causing a second shuffle.
    # A single hash column works for both and also resolves most sort comparisons.
    if GROUP_HASH not in df.columns:
        df = df.withColumn(GROUP_HASH, F.hash(*keys)).repartition(num_tasks, GROUP_HASH)
    return df, [GROUP_HASH, *keys]


def count_below(
    df: DataFrame, value_col: str, array_col: str, max_length: int, output_col: str
) -> DataFrame:
    """Replace the sorted `array_col` with `output_col`, its count of elements below `value_col`.

    Uses a binary search unrolled for arrays of up to `max_length` elements. Unlike higher-order
    array functions, it is compiled together with the preceding join, so no array is copied.
    """
    count = F.col(output_col)
    search_df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        is_below = F.get(array_col, count.bitwiseOR(step - 1)) < F.col(value_col)
        search_df = search_df.withColumn(
            output_col, count.bitwiseOR(F.when(is_below, step).otherwise(0))
        )
    # Exploding a single-element array blocks predicate pushdown through the search, which would
    # double the size of the predicate at every step.
    final_count = F.explode(F.array(F.when(F.col(array_col).isNotNull(), count)))
    return search_df.withColumn(output_col, final_count).drop(array_col)


def _find_block_boundaries(
    positions: DataFrame, keys: Sequence[str], block_rows: int | None
) -> tuple[pa.Table | None, int | None]:
    """Return each hot group's sorted boundaries (`_cuts`) and the number of sort tasks.

    The boundaries are None if no group is hot, and are capped at about `MAX_BLOCKS` in total. They
    are collected once so that every part of the plan splits the groups identically. The same sample
    provides the row count for `_estimate_sort_tasks`.
    """
    min_hot_rows = block_rows or hot_group_threshold(positions)
    blocks_per_task = 1 if block_rows else _BLOCKS_PER_TASK
    sample_rate = min(1.0, _SAMPLES_PER_BLOCK * blocks_per_task / min_hot_rows)
    with cached(positions.sample(sample_rate, seed=0)) as sample:
        group_sizes = sample.groupBy(*keys).agg(
            (F.count("*") / sample_rate).alias("_rows")
        )
        n_rows, max_group_rows = (
            group_sizes.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
        )
        num_tasks = _estimate_sort_tasks(positions, n_rows)
        rows_per_task = block_rows or max(
            min_hot_rows, n_rows / (num_tasks or num_shuffle_partitions(positions))
        )
        hot_threshold = rows_per_task
        # With more tasks, more groups just below the threshold can hash to the same task.
        if (
            num_tasks
            and not block_rows
            and _max_rows_per_task(group_sizes, keys, num_tasks)
            > _MAX_SHARES * rows_per_task
        ):
            hot_threshold = min_hot_rows
        if max_group_rows <= hot_threshold:
            return None, num_tasks
        # Larger inputs use larger blocks and a lower rate, so one task can still sort the sample.
        rows_per_block = max(rows_per_task / blocks_per_task, n_rows / MAX_BLOCKS)
        reduced_rate = min(sample_rate, _SAMPLES_PER_BLOCK / rows_per_block)
        is_boundary = F.col("_rank") % math.ceil(rows_per_block * reduced_rate) == 0
        group_window = Window.partitionBy(*keys)
        boundaries = (
            sample.sample(reduced_rate / sample_rate, seed=1)
            .withColumn("_rank", F.row_number().over(group_window.orderBy("_position")))
            .withColumn("_sampled", F.count("*").over(group_window))
            .filter(is_boundary & (F.col("_sampled") > hot_threshold * reduced_rate))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
            .toArrow()
        )
    return (boundaries if boundaries.num_rows else None), num_tasks


def _max_rows_per_task(
    group_sizes: DataFrame, keys: Sequence[str], num_tasks: int
) -> float:
    """Estimate the largest partition's size after `repartition_by_group` if no group is split."""
    repartitioned, _ = repartition_by_group(group_sizes, keys, num_tasks)
    partition_sizes = repartitioned.groupBy(F.spark_partition_id()).agg(
        F.sum("_rows").alias("_rows")
    )
    return partition_sizes.agg(F.max("_rows")).first()[0]


def _estimate_sort_tasks(df: DataFrame, n_rows: float) -> int | None:
    """Return the number of tasks needed to sort `n_rows`, or None if Spark's default is enough.

    Spark never adds partitions to a window's shuffle. It may coalesce them down to one per core
    based on their compressed size, which is a small fraction of the memory needed to sort them.
    """
    spark = df.sparkSession
    shuffle_partitions = num_shuffle_partitions(df)
    required_tasks = math.ceil(
        n_rows / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return max(required_tasks, shuffle_partitions)
