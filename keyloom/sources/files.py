"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._store = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._store.makeQualified(self._hadoop_path).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._store.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._store.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._store.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, content: str) -> None:
        """Create a small UTF-8 file using :meth:`create_bytes`."""
        self.create_bytes(content.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._hadoop_path
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._store.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"{self.path} was written by another job")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Clusters must configure one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    return str(output_dir) if output_dir else create_scratch_folder(spark)


class ManagedFolder:
    """A folder created by this application. Only such folders are safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        if self._folder.exists():
            raise FileExistsError(path)
        self._folder._store.mkdirs(self._folder._hadoop_path)

    @property
    def path(self) -> str:
        """The folder path."""
        return self._folder.path

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._folder._store.delete(self._folder._hadoop_path, True)
        self._folder._store.cancelDeleteOnExit(self._folder._hadoop_path)


class ScratchFolder(ManagedFolder):
    """A folder for intermediate results, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        )
        self._folder._store.deleteOnExit(self._folder._hadoop_path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results that is deleted on application exit."""
    return ScratchFolder(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder for intermediate results and delete it when the context exits."""
    folder = ScratchFolder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()
