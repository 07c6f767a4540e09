"""Small DataFrames, such as manifests, built from Python values on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame backed by a local relation in the query plan.

    Passing an Arrow table gives the planner size statistics and avoids starting Python workers;
    a list of tuples would become an RDD of unknown size.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
