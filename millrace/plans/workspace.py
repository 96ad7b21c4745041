"""Isolated working directories for queries that run a job end to end."""

from pyspark.sql import DataFrame, SparkSession

from millrace.session import new_work_folder
from millrace.sources.batches import BatchDirectory
from millrace.sources.stored import read_table
from millrace.streaming.runner import Run


class Workspace:
    """Output, quarantine and checkpoint paths for one job in the session's shared directory.

    The files are retained after the job ends because the result DataFrame reads them lazily.
    """

    def __init__(self, spark: SparkSession) -> None:
        root = new_work_folder(spark)
        self._spark = spark
        self.output = f"{root}/output"
        self.quarantine = f"{root}/quarantine"
        self.run = Run(f"{root}/checkpoint")

    def rows(self) -> DataFrame:
        """Read all rows from the job's output directory."""
        return BatchDirectory(self._spark, self.output).read()

    def latest(self, *keys: str) -> DataFrame:
        """Read the output as a changelog and return the latest update per key."""
        return BatchDirectory(self._spark, self.output).read_latest(keys)

    def table(self) -> DataFrame:
        """Read the output as a stored table and return its current rows."""
        return read_table(self._spark, self.output)
