"""Checkpoint intermediate results to shared storage and access that storage from tasks."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tableproof.sources import files
from tableproof.sources.scratch import create_temp_directory, generate_unique_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class CheckpointStore:
    """A shared directory of intermediate tables that survive executor loss."""

    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back.

        The shuffle files are not needed after the write, so Spark is configured to delete them
        immediately. Shuffle disk usage is then bounded by the largest step, not the sum of all.
        """
        spark = df.sparkSession
        path = f"{self.folder}/{uuid.uuid4().hex}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a temporary checkpoint store that is deleted when the context exits."""
    with files.working_folder(spark, generate_unique_path(spark, "steps")) as folder:
        yield CheckpointStore(files.qualify_path(spark, folder))


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result for the caller; it stays readable while its temp directory exists."""
    return CheckpointStore(create_temp_directory(df.sparkSession, "result")).store(df)


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path for use in a task."""
    normalized_uri = re.sub(r"^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", normalized_uri))
