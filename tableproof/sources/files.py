"""File utilities for any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically in every process."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def create_directory(
    spark: SparkSession, folder: str, *, temporary: bool = False
) -> None:
    """Create a directory, failing if it exists. If `temporary`, delete it when Spark exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    if temporary:
        file_system.deleteOnExit(hadoop_path)


@contextmanager
def working_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a directory, failing if it exists, and delete it when the context exits."""
    create_directory(spark, folder)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def move_path(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it exists."""
    write_bytes(spark, path, text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Like `write_text`, but write atomically by renaming a temporary file."""
    write_text(spark, f"{path}.partial", text)
    move_path(spark, f"{path}.partial", path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class VersionDirectoryManager:
    """Allocates unique version directories whose names sort chronologically.

    Retains the latest `keep` versions. Only directories allocated by this instance are deleted.
    """

    def __init__(self, spark: SparkSession, parent: str, keep: int) -> None:
        self._spark = spark
        self._parent = parent
        self._keep = keep
        self._written: list[str] = []

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a new version path. Older versions are deleted only if the block succeeds."""
        version_dir = f"{self._parent}/v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
        yield version_dir
        self._written.append(version_dir)
        if len(self._written) > self._keep:
            file_system, oldest_path = _resolve_hadoop_path(
                self._spark, self._written.pop(0)
            )
            file_system.delete(oldest_path, True)
