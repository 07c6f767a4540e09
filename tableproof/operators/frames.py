"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tableproof.functions.expressions import literal, alias_columns
from tableproof.sources.scratch import materialize

MAX_INLINE_ROWS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError(
            "there is nothing to work on: no table, column or check was given"
        )
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def prepend_literal_columns(rows: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return rows.select(
        *alias_columns(**{name: literal(value) for name, value in literals.items()}),
        "*",
    )


def by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables, with a leading `table_name` column identifying each row's source."""
    return union_all(
        prepend_literal_columns(df, table_name=name) for name, df in tables.items()
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[dict]:
    """Collect a small table, such as a list of rules, to the driver.

    Raises `ValueError` instead of truncating if there are more than `limit` rows.
    """
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return arrow_table.to_pylist()


def materialize_small_result(rows: DataFrame) -> DataFrame:
    """Materialize a result expected to be small: inline in the plan if it fits, otherwise in storage."""
    arrow_table = rows.limit(MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_INLINE_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
