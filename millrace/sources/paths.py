"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system that Spark is configured to access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, as required by non-Spark readers."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} was written by another job")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())
