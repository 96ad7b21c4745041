"""Helpers for running NumPy code in Spark tasks: text UDFs, reductions and shared file access."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import SLICE_BYTES, text_slices

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_FAN_IN = 8


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. A batch of full texts is copied several times across the
    executor and its Python worker, outside Spark-managed memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to size-limited slices of `text`, treating nulls as empty."""
    use_small_batches(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply, result_type)("text")


def reduce_arrays(
    df: DataFrame,
    summarize: Callable[[Batches], np.ndarray],
    combine: np.ufunc,
    zero: np.ndarray,
) -> np.ndarray:
    """Summarize each partition as an array like `zero`, then reduce the arrays with `combine`.

    Uses a tree reduction: each task holds two arrays at a time, and only the result is collected.
    """
    dtype, size = zero.dtype, zero.size

    def serialize(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"array": [values.astype(dtype, copy=False).tobytes()]})

    def merge(batches: Batches) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.frombuffer(cell.as_buffer(), dtype)
            for batch in batches
            for cell in batch[0]
        )
        return serialize(reduce(combine, arrays, np.zeros(size, dtype)))

    partials = df.mapInArrow(
        lambda batches: serialize(summarize(batches)), "array binary"
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        partials = partials.repartition(n_partitions).mapInArrow(merge, "array binary")
    results = (
        np.frombuffer(row.array, dtype).reshape(zero.shape)
        for row in partials.collect()
    )
    return reduce(combine, results, zero)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared storage URI to a PyArrow filesystem and path for use in a task."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
