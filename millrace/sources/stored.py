"""A keyed, versioned Parquet table with atomic upserts and deletes."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from millrace.functions.logic import any_of
from millrace.operators.tables import get_latest_per_key
from millrace.sources.batches import BATCH_COLUMN, BatchDirectory

DELETED = "_deleted"
COMPACT_EVERY = 16

# Looking up more distinct keys than this would touch most pages anyway, so use a full scan.
MAX_SOUGHT_KEYS = 256

_MANIFEST = "_version.json"


class StoredTable:
    """A merge-on-read table that stores each version as a batch in a `BatchDirectory`.

    A version is normally a delta of changed rows, so a small update to a large table is a small
    write. Every `COMPACT_EVERY` versions the table is compacted into a full snapshot, which bounds
    the number of deltas a reader has to merge. `version` arguments default to the latest version
    for reads and the next version for writes. A table without `keys` only supports full overwrites.

    Files are sorted by the first key column so that reads can skip pages using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> None:
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self.versions = BatchDirectory(spark, path)
        self._written: list[int] = []
        self._bases: list[int] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table using the schema and keys from its latest manifest."""
        versions = BatchDirectory(spark, path)
        latest_version = versions.next_number() - 1
        if latest_version < 0:
            raise FileNotFoundError(f"no stored table at {path}")
        manifest = json.loads((versions.folder(latest_version) / _MANIFEST).read_text())
        return cls(
            spark, path, StructType.fromJson(manifest["schema"]), manifest["keys"]
        )

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to rows matching `among` on its leading keys."""
        version = self.versions.next_number() - 1 if version is None else version
        snapshot_df, changes_df = self._parts(version)
        if among is not None and version >= 0:
            snapshot_df, changes_df = self._narrowed((snapshot_df, changes_df), among)
        is_snapshot = version <= self._manifest(version)["base"]
        return snapshot_df if is_snapshot else self._applied(snapshot_df, changes_df)

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, which track what has been merged."""
        return self._manifest(self.versions.next_number() - 1)["labels"]

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`."""
        version = self.versions.next_number() if version is None else version
        self._commit(df, version, base=version)

    def upsert(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert one row per key. A row whose `DELETED` column is true deletes its key."""
        version = self.versions.next_number() if version is None else version
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        base = self._manifest(version - 1)["base"]
        if version == 0:
            self._commit(changes_df.filter(~F.col(DELETED)), version, version, label)
        elif version - base < COMPACT_EVERY:
            self._commit(changes_df, version, base, label)
        else:
            snapshot_df, prior_changes_df = self._parts(version - 1)
            new_changes_df = changes_df.withColumn(BATCH_COLUMN, F.lit(version)).select(
                *prior_changes_df.columns
            )
            self._commit(
                self._applied(snapshot_df, prior_changes_df.union(new_changes_df)),
                version,
                version,
                label,
            )

    def combined_with(
        self,
        increments_df: DataFrame,
        aggregates: Sequence[Column],
        version: int | None = None,
    ) -> DataFrame:
        """Aggregate `increments_df` with each key's stored row and return the rows to upsert."""
        existing_df = self.read(version, among=increments_df)
        return (
            increments_df.unionByName(existing_df).groupBy(*self.keys).agg(*aggregates)
        )

    def _manifest(self, version: int) -> dict[str, Any]:
        if version < 0:
            return {"base": 0, "labels": []}
        return json.loads((self.versions.folder(version) / _MANIFEST).read_text())

    def _parts(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return a version's base snapshot and the changes committed since that snapshot."""
        version_range = range(self._manifest(version)["base"], version + 1)
        change_schema = StructType([*self.schema, StructField(DELETED, BooleanType())])
        return (
            self.versions.read_batches(version_range[:1], self.schema).drop(
                BATCH_COLUMN
            ),
            self.versions.read_batches(version_range[1:], change_schema),
        )

    def _applied(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes to a snapshot. Spark avoids shuffling it when the change set is small."""
        upserts_df = get_latest_per_key(changes_df, self.keys, BATCH_COLUMN).filter(
            ~F.col(DELETED)
        )
        return self._matching(snapshot_df, changes_df, "left_anti").union(
            upserts_df.select(*snapshot_df.columns)
        )

    def _narrowed(
        self, dfs: Sequence[DataFrame], among: DataFrame
    ) -> Sequence[DataFrame]:
        """Filter `dfs` to rows matching `among`, pushing down its first-key values if few."""
        first_key, *other_keys = self.keys
        lookup_keys = among.select(first_key).distinct().take(MAX_SOUGHT_KEYS + 1)
        if len(lookup_keys) <= MAX_SOUGHT_KEYS:
            key_filter = any_of(
                [F.col(first_key).eqNullSafe(value) for (value,) in lookup_keys]
            )
            dfs = [df.filter(key_filter) for df in dfs]
            if not set(other_keys) & set(among.columns):
                return dfs
        return [self._matching(df, among, "left_semi") for df in dfs]

    def _matching(self, df: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on the key columns present in `others`."""
        join_keys = [key for key in self.keys if key in others.columns]
        keys_df = others.select(
            *(F.col(key).alias(f"_{key}") for key in join_keys)
        ).distinct()
        join_conditions = (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in join_keys)
        return df.join(keys_df, reduce(and_, join_conditions), how)

    def _commit(
        self, df: DataFrame, version: int, base: int, label: str | None = None
    ) -> None:
        manifest = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "base": base,
            "labels": self._manifest(version - 1)["labels"]
            + ([label] if label else []),
        }
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        if base < version:
            columns.append(F.col(DELETED))
        sidecar_files = {_MANIFEST: json.dumps(manifest)}
        df = df.select(*columns)
        sorted_df = df.sortWithinPartitions(self.keys[0]) if self.keys else df
        self.versions.publish(sorted_df, version, notes=sidecar_files)
        self._written.append(version)
        if base == version:
            self._drop_superseded(base)

    def _drop_superseded(self, base: int) -> None:
        """Delete versions written by this instance that predate its two latest snapshots.

        The previous snapshot is retained for in-flight readers and micro-batch retries.
        """
        self._bases = [*self._bases[-1:], base]
        while self._written[0] < self._bases[0] and len(self._bases) == 2:
            self.versions.folder(self._written.pop(0)).remove()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the stored table at `path`."""
    return StoredTable.open(spark, path).read()
