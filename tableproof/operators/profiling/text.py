"""String column profiling. Values are never truncated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DataType, StringType

from tableproof.functions.expressions import alias_columns
from tableproof.functions.text import has_non_ascii, is_padded, is_placeholder, shape
from tableproof.operators.profiling.scan import select_columns_by_type, measure_columns
from tableproof.operators.profiling.stack import ColumnStack


def measure_text_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute length statistics (in code points) and suspicious value counts per string column."""

    def build_metrics(column: str, _: DataType) -> dict[str, str]:
        return {
            "value_count": f"count({column})",
            "min_length": f"min(length({column}))",
            "max_length": f"max(length({column}))",
            "mean_length": f"avg(length({column}))",
            "empty_count": f"count_if({column} = '')",
            "padded_count": f"count_if({is_padded(column)})",
            "non_ascii_count": f"count_if({has_non_ascii(column)})",
            "placeholder_count": f"count_if({is_placeholder(column)})",
        }

    metrics_df = measure_columns(
        select_columns_by_type(tables, StringType), build_metrics
    )
    return metrics_df.drop("column_position", "data_type")


def find_top_text_patterns(tables: Mapping[str, DataFrame], top: int = 20) -> DataFrame:
    """Return the `top` most common character patterns per string column, each with an example.

    Values are aggregated first, so patterns are computed once per distinct value.
    """
    stack = ColumnStack(select_columns_by_type(tables, StringType))
    value_counts = stack.frequencies().filter(f"NOT {stack.is_null}")
    column_totals = value_counts.groupBy("column_id").agg(
        *alias_columns(filled_rows="sum(row_count)")
    )
    pattern_counts = value_counts.groupBy(
        "column_id", expr(shape(stack.text)).alias("shape")
    ).agg(
        *alias_columns(
            row_count="sum(row_count)",
            distinct_count="count(*)",
            example_value=f"min({stack.text})",
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY column_id ORDER BY row_count DESC, shape)"
    )
    top_patterns = pattern_counts.select(
        "*", *alias_columns(shape_rank=rank_expr)
    ).filter(f"shape_rank <= {top}")
    report = top_patterns.join(broadcast(column_totals), "column_id").selectExpr(
        "column_id",
        "shape_rank",
        "shape",
        "row_count",
        "row_count / filled_rows AS row_share",
        "distinct_count",
        "example_value",
    )
    return stack.described(report)
