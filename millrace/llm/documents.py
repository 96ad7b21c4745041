"""Read corpus tables and build row keys for documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["key_id", "key_hash"]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def row_key() -> list[Column]:
    """Return the two non-null `KEY` columns. Rows with the same id and text have the same key."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key_id"),
        F.xxhash64("doc_id", "text").alias("key_hash"),
    ]


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Add `KEY` and nest the input columns in a `row` struct to avoid name collisions in joins."""
    return documents.select(*row_key(), F.struct("*").alias("row"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `n_folds` is `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
