"""Row counts and previews of stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns
from tableproof.operators.checks.rows import preview
from tableproof.operators.frames import by_table, materialize_small_result
from tableproof.session import run_concurrently
from tableproof.sources.namespace import Namespace
from tableproof.sources.values import create_local_dataframe


def inspect_tables(
    namespace: Namespace, tables: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Check that each table is readable, returning its `row_count` and numbered preview rows.

    An empty table yields one row of nulls with `preview_no` 0. A missing table raises an error.
    """

    def inspect_table(df: DataFrame) -> DataFrame:
        row_count = df.count()
        if row_count:
            preview_df = materialize_small_result(preview(df, num_rows)).coalesce(1)
        else:
            null_row = [None] * len(df.columns)
            preview_df = create_local_dataframe(
                namespace.spark, [null_row], df.schema.toNullable()
            )
        row_number_expr = "int(monotonically_increasing_id()) + 1" if row_count else "0"
        return preview_df.select(
            *alias_columns(row_count=f"{row_count}L", preview_no=row_number_expr), "*"
        )

    with namespace.selected():
        stored_tables = namespace.read_all(tables)
        return by_table(
            dict(
                zip(
                    stored_tables,
                    run_concurrently(
                        namespace.spark, inspect_table, stored_tables.values()
                    ),
                )
            )
        )
