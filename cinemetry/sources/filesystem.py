"""Directory and small-file operations on any Hadoop-compatible file system: local, HDFS or an object store.

PySpark has no file system API of its own, so this module calls Hadoop's in the JVM.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StorageUsage:
    """Total size and file count of a location, including subdirectories."""

    byte_count: int
    file_count: int


class Location:
    """A path or URI. Use ``location / "name"`` for a child path and ``str(location)`` to pass it to Spark."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self._uri = uri

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._uri.rstrip('/')}/{name}")

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._resolved
        return fs.isFile(path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolved
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolved
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching the glob ``pattern``. Only matches are fetched from the JVM."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob ``pattern``."""
        return len(self._matches(pattern)) > 0

    def usage(self) -> StorageUsage:
        """Return the total size and file count under this path."""
        fs, path = self._resolved
        summary = fs.getContentSummary(path)
        return StorageUsage(summary.getLength(), summary.getFileCount())

    def row_group_count(self) -> int:
        """Count the Parquet row groups at this path. Reads every footer, so use it only on a few files."""
        fs, path = self._resolved
        reader = self._java_class("org.apache.parquet.hadoop.ParquetFileReader")
        footers = reader.readAllFootersInParallel(fs.getConf(), fs.getFileStatus(path))
        return sum(footer.getParquetMetadata().getBlocks().size() for footer in footers)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        fs, path = self._resolved
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, byte_count: int) -> bytes:
        """Read the first ``byte_count`` bytes, decompressing if the file extension indicates a codec."""
        fs, path = self._resolved
        codec_factory = self._java_class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(fs.getConf())
        codec = codec_factory.getCodec(path)
        stream = (
            fs.open(path) if codec is None else codec.createInputStream(fs.open(path))
        )
        try:
            return bytes(stream.readNBytes(byte_count))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        fs, path = self._resolved
        temp_path = self._hadoop_path(path.getParent(), f".pending-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self._uri)

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        fs, path = self._resolved
        return fs.globStatus(self._hadoop_path(path, pattern))

    @cached_property
    def _resolved(self) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop_path(self._uri)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _hadoop_path(self, *parts: JavaObject | str) -> JavaObject:
        return self._java_class("org.apache.hadoop.fs.Path")(*parts)

    def _java_class(self, name: str) -> JavaClass:
        return _get_jvm_class(self.spark._jvm, name)


class ManagedFolder(Location):
    """A directory owned by this run, which must not already exist. The library never deletes anything else."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, str(parent / name))
        if self.exists():
            raise FileExistsError(self._uri)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolved
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, path = self._resolved
        fs.mkdirs(path)
        fs.deleteOnExit(path)


@cache
def _get_jvm_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
