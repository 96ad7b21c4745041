"""Read Parquet logs with an explicit schema, and write plain Parquet output directories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from millrace.functions.times import utc_date
from millrace.sources.batches import BATCH_COLUMN
from millrace.sources.paths import SharedPath


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all records currently in a Parquet file or directory."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_log(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream records from a Parquet file or directory, oldest files first.

    The directory may be the output of another job, even one that has written nothing yet.
    `max_files` limits the number of files per micro-batch.
    """
    if SharedPath(spark, path).is_file():
        # The file stream source only accepts directories and globs, so use a glob for the file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    fields = [field for field in schema if field.name != BATCH_COLUMN]
    reader = spark.readStream.schema(StructType(fields).add(BATCH_COLUMN, LongType()))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*schema.names)


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise on type mismatches or missing fields. Spark silently reads missing fields as null."""
    actual_types = _leaf_types(spark.read.parquet(path).schema)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in _leaf_types(schema).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise ValueError(f"{path} does not fit its schema: {'; '.join(mismatches)}")


def read_column_schema(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> StructType:
    """Return the schema of `columns` in the data at `path`. Raise if any of them is missing."""
    actual_schema = spark.read.parquet(path).schema
    if missing := [name for name in columns if name not in actual_schema.names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return StructType([field for field in actual_schema if field.name in columns])


def write_by_day(
    df: DataFrame, path: str, time_ms: Column, day: date | None = None
) -> None:
    """Write `df` partitioned by UTC day, overwriting only the partitions present in `df`.

    If `day` is given, only that partition is overwritten, even if `df` has no rows for it.
    """
    dated_df = df.withColumn("day", utc_date(time_ms))
    if day is not None:
        day_df = dated_df.filter(F.col("day") == F.lit(day)).drop("day")
        day_df.write.mode("overwrite").parquet(f"{path}/day={day.isoformat()}")
        return
    # Rebalance to avoid small files while still splitting skewed days across tasks.
    writer = dated_df.hint("rebalance", "day").write.partitionBy("day")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _leaf_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    types_by_path = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            types_by_path |= _leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            types_by_path[prefix + field.name] = (
                field.dataType.simpleString().removesuffix("_ntz")
            )
    return types_by_path
