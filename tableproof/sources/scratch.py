"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import quoted
from tableproof.sources import files

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "tableproof.scratch"


def get_shared_directory(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder, which
    is removed with all that it holds when the application exits.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    shared_dir = f"{tempfile.gettempdir()}/tableproof-{uuid.uuid4().hex}"
    files.create_directory(spark, shared_dir, temporary=True)
    spark.sparkContext.setCheckpointDir(shared_dir)
    return spark.sparkContext.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared directory that is unique across calls and applications."""
    return f"{get_shared_directory(spark)}/tableproof/{prefix}_{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit. Recommended for long-running sessions.

    DataFrames built inside the block must be written or collected before it exits.
    """
    outer_scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    with files.working_folder(spark, generate_unique_path(spark, "scope")) as scope_dir:
        spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)


def create_temp_directory(
    spark: SparkSession, prefix: str, *, scoped: bool = True
) -> str:
    """Create a shared directory that is deleted when its `scratch_scope` or the application exits."""
    scope_dir = scoped and spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    temp_dir = (
        f"{scope_dir}/{prefix}_{uuid.uuid4().hex}"
        if scope_dir
        else generate_unique_path(spark, prefix)
    )
    files.create_directory(spark, temp_dir, temporary=not scope_dir)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage, freezes nondeterministic values, and gives downstream joins
    accurate size statistics. The result survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{create_temp_directory(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, join_key: str, identifier: str) -> DataFrame:
    """Like `materialize`, but bucket by `join_key` so downstream joins need not reshuffle `rows`.

    Spark reads bucketing metadata only from a catalog, so this overwrites the table `identifier`.
    """
    spark = rows.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(num_buckets, quoted(join_key)).write.bucketBy(
        num_buckets, join_key
    )
    path = f"{create_temp_directory(spark, 'buckets')}/rows"
    writer.saveAsTable(identifier, "parquet", "overwrite", path=path)
    return spark.table(identifier)
