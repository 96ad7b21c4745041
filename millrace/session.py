"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.paths import SharedPath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running jobs checkpoint in every micro-batch, so let Spark clean up unreferenced files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression is most of the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the job defaults. `master` defaults to the launcher's value."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONFIG_KEY, None) is None:
        spark.conf.set(
            SHUFFLE_PARTITIONS_CONFIG_KEY, spark.sparkContext.defaultParallelism
        )
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, `spark.checkpoint.dir` must be set. Only local mode falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="millrace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/millrace-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that plans reuse them without recomputing."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save_temporary(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like `truncate_lineage`, but write Parquet for accurate size statistics and pruning."""
    return _write_and_reload(rows, new_work_folder(rows.sparkSession), partition_by)


@contextmanager
def temporary(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like `save_temporary`, but as a context manager that deletes the files on exit."""
    path = new_work_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, path, partition_by)
    finally:
        SharedPath(rows.sparkSession, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes, and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: tuple[str, ...]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
