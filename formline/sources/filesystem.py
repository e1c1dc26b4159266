"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark import RDD
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, directory: str) -> list[str]:
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, directory: str) -> int:
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_temporary(self, parent_dir: str) -> tuple[str, Callable[[], None]]:
        """Create a directory that is deleted on application exit. Return its path and a callback to delete it early."""
        temp_dir = f"{parent_dir}/step-{uuid.uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._system.delete(hadoop_path, True)
            self._system.cancelDeleteOnExit(hadoop_path)

        return temp_dir, cleanup

    def make_checkpoint(self, rdd: RDD) -> Callable[[], None]:
        """Mark ``rdd`` for checkpointing on its first action. Return a callback that deletes the checkpoint."""
        if rdd.isCheckpointed():
            raise ValueError("These values already have a checkpoint.")
        rdd.checkpoint()
        return lambda: self._system.delete(self._path(rdd.getCheckpointFile()), True)

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another job has published {path} in the meantime.")
