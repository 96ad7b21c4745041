"""Skew-aware joins that salt hot keys to balance work across tasks.

Hot keys are detected by sampling when the plan is built. Sampling only affects partitioning:
every row is processed, and the result is the same regardless of which keys are salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.session import SHUFFLE_PARTITIONS_CONFIG_KEY, truncate_lineage

# Spark config key for the row count below which a group is not worth splitting.
HOT_ROWS_SETTING = "spark.millrace.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

# Upper bounds on what this module broadcasts.
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_ROWS = 1_000_000

# Salts are hash-partitioned, so each task needs many of them for an even distribution.
_SALTS_PER_TASK = 16

# Target number of sampled rows or join matches for a key at the hot key threshold.
_SAMPLES = 16

# Low estimate of the stored size of a record.
_BYTES_PER_ROW = 32


def hot_group_threshold(df: DataFrame) -> int:
    """Return the row count at which a group may be split, from the session config of `df`."""
    return int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is small enough for a single task.

    This lets small micro-batches skip the sampling jobs used for skew detection.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) < _BYTES_PER_ROW * hot_group_threshold(df)


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONFIG_KEY))


def broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast a table known to be small and left-join it using null-safe key equality."""
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    broadcast_df = F.broadcast(small_df.withColumnsRenamed(key_aliases))
    return df.join(broadcast_df, condition, "left").drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, salting the hot keys of `df`."""
    skewed_keys = None if fits_in_one_task(df) else _find_skewed_keys(df, None, keys)
    if skewed_keys is None:
        return df.join(lookup_df, list(keys), "left")
    salted = _add_salt(df, skewed_keys, keys, is_split=F.lit(True))
    replicated = _add_salt(lookup_df, skewed_keys, keys, is_split=F.lit(False))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


@dataclass(frozen=True, eq=False)
class SizedLookupTable:
    """A lookup table with numeric columns and a known row count.

    Joins broadcast it if it has at most `MAX_BROADCAST_ROWS` rows, and use `salted_lookup_join`
    otherwise.
    """

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> SizedLookupTable:
        """Materialize `df` and count its rows in a single pass."""
        if not all(isinstance(field.dataType, NumericType) for field in df.schema):
            raise TypeError("a row count bounds the size of numeric columns only")
        observation = Observation()
        materialized = truncate_lineage(
            df.observe(observation, F.count("*").alias("n_rows"))
        )
        return cls(materialized, observation.get["n_rows"])

    @property
    def is_small(self) -> bool:
        return self.n_rows <= MAX_BROADCAST_ROWS

    def attach(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left-join this table to `df`."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(keys), "left")
        return salted_lookup_join(df, self.rows, keys)


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that produce many matches.

    Spark's adaptive skew handling uses input size, so it misses keys with modest input but very
    large output. For those keys, the larger side is salted and the smaller side is replicated.
    """
    skewed_keys = _find_skewed_keys(left, right, keys)
    if skewed_keys is None:
        return left.join(right, list(keys))
    on = [*keys, "_salt"]
    n_partitions = num_shuffle_partitions(left)
    left = _add_salt(left, skewed_keys, keys, is_split=F.col("_left_is_larger"))
    right = _add_salt(right, skewed_keys, keys, is_split=~F.col("_left_is_larger"))
    return (
        left.repartition(n_partitions, *on)
        .join(right.repartition(n_partitions, *on), on)
        .drop("_salt")
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys with the largest estimated join output and their salt counts (`_parts`).

    Keys outside the top `MAX_SALTED_KEYS` account for too little of the work to need salting.
    The result is collected once so that both sides of the join are salted consistently.
    """
    threshold = hot_group_threshold(left)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left"))
    if right is None:
        sample_fraction = min(1.0, _SAMPLES / threshold)
    else:
        sample_fraction = min(1.0, math.sqrt(_SAMPLES / threshold))
        tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    n_left = F.greatest(F.count_if("_is_left") / sample_fraction, F.lit(1))
    n_right = F.greatest(F.count_if(~F.col("_is_left")) / sample_fraction, F.lit(1))
    skewed_keys = (
        tagged_keys.sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(
            (n_left * n_right).alias("_work"),
            (n_left >= n_right).alias("_left_is_larger"),
        )
        .filter(F.col("_work") > threshold)
        .orderBy(F.desc("_work"))
        .limit(MAX_SALTED_KEYS)
        .toArrow()
    )
    if not skewed_keys.num_rows:
        return None
    rows_per_task = max(
        threshold, sum(skewed_keys["_work"].to_pylist()) / num_shuffle_partitions(left)
    )
    n_salts = F.ceil(F.col("_work") / rows_per_task * _SALTS_PER_TASK)
    return left.sparkSession.createDataFrame(skewed_keys).withColumn("_parts", n_salts)


def _add_salt(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], is_split: Column
) -> DataFrame:
    """Assign each row of a skewed key one `_salt` if `is_split`, or replicate it for every salt."""
    n_salts = F.coalesce("_parts", F.lit(1))
    # Hash the row's contents so that the salt is deterministic across task retries.
    row_salt = F.array(F.pmod(F.xxhash64(*df.columns), n_salts))
    salts = F.when(is_split, row_salt).otherwise(F.sequence(F.lit(0), n_salts - 1))
    return broadcast_left_join(df, skewed_keys, keys).select(
        *df.columns, F.explode(salts).alias("_salt")
    )
