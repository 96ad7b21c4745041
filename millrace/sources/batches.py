"""An append-only Parquet directory partitioned by batch number."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from millrace.operators.records import empty_dataframe
from millrace.operators.tables import get_latest_per_key
from millrace.sources.paths import SharedPath

BATCH_COLUMN = "batch"


class BatchDirectory:
    """A directory of partitions (`batch=0`, `batch=1`, ...) readable as one Parquet table.

    Each batch is written to a hidden staging directory and then renamed, so commits are atomic
    and published files are immutable. Like Spark's streaming checkpoints, this relies on a
    file system with atomic renames and on a single writer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.root = SharedPath(spark, path)

    def folder(self, number: int) -> SharedPath:
        """Return the partition directory that a batch is published to."""
        return self.root / f"{BATCH_COLUMN}={number}"

    def numbers(self) -> list[int]:
        """Return the published batch numbers in ascending order."""
        name_parts = (name.partition("=") for name in self.root.names())
        return sorted(
            int(number) for column, _, number in name_parts if column == BATCH_COLUMN
        )

    def next_number(self) -> int:
        """Return the latest batch number plus one, or 0 if there are no batches."""
        return max(self.numbers(), default=-1) + 1

    def publish(
        self,
        df: DataFrame,
        number: int,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically commit a batch with the sidecar files in `notes` (file name to text)."""
        staging_dir = self.root / "_staging" / uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(str(staging_dir))
        for filename, text in (notes or {}).items():
            (staging_dir / filename).write_text(text)
        staging_dir.rename_to(self.folder(number))

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._spark.read.parquet(str(self.root)).drop(BATCH_COLUMN)

    def read_batches(self, numbers: Iterable[int], schema: StructType) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        paths = [str(self.folder(number)) for number in numbers]
        if not paths:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", str(self.root))
            .parquet(*paths)
        )

    def read_latest(self, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key from a changelog whose keys are unique within each batch."""
        if len(self.numbers()) == 1:
            return self.read()
        return get_latest_per_key(
            self._spark.read.parquet(str(self.root)), keys, BATCH_COLUMN
        ).drop(BATCH_COLUMN)
