"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a random name that is unique across runs and attempts."""
    return uuid4().hex


class StoragePath:
    """A file or directory on HDFS, an object store or a mounted disk. For metadata only."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme that non-Spark clients need."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        return self.create(text.encode())

    def create(self, content: bytes) -> bool:
        """Create this file atomically via a temp file. Return False if it already exists."""
        temp_path = StoragePath(
            self.spark, f"{self._path.getParent()}/.draft-{generate_unique_name()}"
        )._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists() and self._files.rename(temp_path, self._path):
            return True
        self._files.delete(temp_path, False)
        if not self.exists():
            raise OSError(f"could not create {self}")
        return False


class ManagedDirectory(StoragePath):
    """A directory created by this process. The library can delete only these directories."""

    def __init__(self, parent: StoragePath, name: str):
        super().__init__(parent.spark, f"{parent}/{name}")
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_part(self, name: str) -> None:
        """Recursively delete the named subdirectory."""
        self._files.delete((self / name)._path, True)

    def rename_part(self, name: str, target: StoragePath) -> None:
        """Move the named subdirectory to its final path, which must not already exist."""
        if target.exists() or not self._files.rename((self / name)._path, target._path):
            raise FileExistsError(str(target))

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
