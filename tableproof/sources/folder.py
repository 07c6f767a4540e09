"""Readers for a directory containing one Parquet file or subdirectory per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableproof.session import run_concurrently


def table_path(base_dir: str, table: str) -> str:
    """Return the table's Parquet path under `base_dir`."""
    return f"{base_dir}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(base_dir, table))


def read_tables(
    spark: SparkSession, base_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables concurrently and return DataFrames keyed by table name, in input order."""
    dfs = run_concurrently(
        spark, lambda table: read_table(spark, base_dir, table), tables
    )
    return dict(zip(tables, dfs))
