"""Row-level transformations that work on both batch and streaming DataFrames."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType
from pyspark.sql.pandas.types import to_arrow_type

Callback = Callable[[Column], Column]


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null key, since they cannot update a table."""
    return records.where(F.col("record_key").isNotNull())


def drop_incomplete_records(records: DataFrame) -> DataFrame:
    """Drop records with a null key or payload, which aggregations and joins ignore."""
    payload = F.col("payload")
    payload_type = records.schema["payload"].dataType
    has_value = payload.isNotNull()
    if isinstance(payload_type, StructType):
        # To null-check a struct, Spark reads all its fields unless the plan references one.
        # This always-true predicate prunes the scan to a single field, preferably a numeric one.
        field = min(payload_type, key=lambda f: not isinstance(f.dataType, NumericType))
        has_value &= F.hash(payload[field.name]) <= 2**31 - 1
    return drop_null_keys(records).where(has_value)


def with_record_time(records: DataFrame) -> DataFrame:
    """Set the event time `ts_ms` from the producer timestamp."""
    return records.withColumn("ts_ms", F.unix_millis("ts"))


def with_payload_time(records: DataFrame, field: str) -> DataFrame:
    """Set the event time `ts_ms` from a payload field, or to null if it is null or negative."""
    time_ms = F.col("payload")[field]
    return records.withColumn("ts_ms", F.when(time_ms >= 0, time_ms))


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Return a key's log partition. A string and its UTF-8 bytes map to the same partition."""
    return F.pmod(F.hash(key), F.lit(num_partitions))


def rekey(
    records: DataFrame, key: Column, value: Column, num_partitions: int
) -> DataFrame:
    """Replace each record's key and value, and recompute its log partition from the new key."""
    partition_no = partition_for_key(key, num_partitions)
    return records.withColumns(
        {"partition_no": partition_no, "record_key": key, "payload": value}
    )


def observe_counts(
    records: DataFrame, observation: str | Observation, **conditions: Column
) -> DataFrame:
    """Count the records matching each condition as observed metrics, without an extra scan."""
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return records.observe(observation, *counts)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).where(F.lit(False))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with `union_by_name`, recording each row's source name in `label_col`."""
    return union_by_name(
        *(
            df.select(F.lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        )
    )


def apply_callbacks(
    records: DataFrame, mapper: Callback, predicate: Callback
) -> DataFrame:
    """Replace each payload with `mapper(payload)`, then filter the results with `predicate`.

    Both callbacks take and return a Column. For logic that Spark expressions cannot express, wrap a
    Python function with `vectorized_callback` or `scalar_callback`. Records with a null payload are
    dropped before either callback runs.
    """
    payload = F.col("payload")
    mapped = records.where(payload.isNotNull()).withColumn("payload", mapper(payload))
    return mapped.where(predicate(payload))


def vectorized_callback(
    function: Callable[[pa.Array], pa.Array], result_type: DataType
) -> Callback:
    """Wrap `function` in a vectorized UDF that receives each batch of values as an Arrow array."""

    def call(values: pa.Array) -> pa.Array:
        return function(values)

    # Mark the UDF as nondeterministic so that a filter on its result doesn't evaluate it twice.
    return F.arrow_udf(call, result_type).asNondeterministic()


def scalar_callback(function: Callable[[Any], Any], result_type: DataType) -> Callback:
    """Wrap `function` in a UDF that calls it once per value. This is the slowest callback type."""
    arrow_type = to_arrow_type(result_type)
    return vectorized_callback(
        lambda values: pa.array(map(function, values.to_pylist()), arrow_type),
        result_type,
    )
