"""Helpers for applying batch functions to DataFrames and joining the results to documents."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tableproof
from tableproof.functions.expressions import quoted
from tableproof.llm.support.arrays import SLICE_SIZE, slices
from tableproof.operators.joins import lookup_join, shuffle_partitions
from tableproof.sources import files
from tableproof.sources.scratch import create_temp_directory

# One Arrow array, NumPy array or list for each field of a schema.
Columns = Sequence[object]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def text_bytes(column: str) -> Column:
    """Encode a text column as UTF-8. Nulls become empty and invalid sequences become U+FFFD."""
    return expr(f"coalesce(binary(make_valid_utf8(string({quoted(column)}))), X'')")


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, a join key independent of document IDs."""
    return unhex(substring(sha2(content, 256), 1, 32))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in tasks, whether or not it is installed on the executors."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(tableproof.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{create_temp_directory(spark, 'library', scoped=False)}/tableproof-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the column names and exact types that Spark expects."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns matching `schema`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def map_sorted_partitions(
    df: DataFrame,
    partition_cols: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_partitions`, but first repartition and sort so each group's rows are contiguous.

    Unlike a grouped map, this avoids loading whole groups into memory and a round trip per group.
    The partition count is fixed because input size is a poor predictor of a task's cost.
    """
    repartitioned_df = df.repartition(
        shuffle_partitions(df.sparkSession), *partition_cols
    )
    return map_partitions(
        repartitioned_df.sortWithinPartitions(*partition_cols), func, schema
    )


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], max_size: int = SLICE_SIZE
) -> Iterator[list[pa.Array]]:
    """Yield each batch's columns in slices sized by the first column's byte or element count."""
    for batch in batches:
        for row_slice in slices(batch.column(0), max_size):
            yield batch[row_slice].columns


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema`, computed by calling `func` with one Arrow array per input.

    Only the input columns are sent to Python. The first must be a text or list column, and it
    determines how batches are sliced.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in iter_batch_slices(
            map(pa.RecordBatch.from_struct_array, structs), slice_size
        ):
            yield to_record_batch(func(*columns), arrow_schema).to_struct_array()

    columns = [expr(value) if isinstance(value, str) else value for value in inputs]
    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(columns)]
    )
    result_col = temp_column_name("result")
    # Mark the UDF as nondeterministic so Spark does not duplicate it in every filter on its result.
    result_df = df.withColumn(
        result_col, compute_columns.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def join_by_text_digest(
    documents: DataFrame, text_col: str, results_df: DataFrame
) -> DataFrame:
    """Join result columns to documents by text digest. `results_df` must be unique on `digest`."""
    temp_names = [f"column_{i}" for i in range(len(documents.columns))]
    keyed_df = documents.select("*", content_digest(text_bytes(text_col))).toDF(
        *temp_names, "digest"
    )
    result_cols = [name for name in results_df.columns if name != "digest"]
    passthrough_cols = [
        col(temp_name).alias(name)
        for temp_name, name in zip(temp_names, documents.columns)
        if name.lower() not in result_cols
    ]
    return lookup_join(keyed_df, results_df, "digest").select(
        *passthrough_cols, *result_cols
    )
