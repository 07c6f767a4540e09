"""Validate tables against their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableproof.functions.expressions import first_match, is_one_of
from tableproof.operators.profiling.scan import count_nulls


def check_declared_fields(
    tables: Mapping[str, DataFrame], fields_df: DataFrame
) -> DataFrame:
    """Return a `verdict` for each declared field and each undeclared column.

    `fields_df` has `field_id`, `table_name`, `column_name`, `data_type` and `is_required`. Names
    and types must match exactly, including case.
    """
    actual_df = count_nulls(tables).selectExpr(
        "table_name", "column_name", "data_type AS actual_type", "null_count"
    )
    verdict = first_match(
        {
            "undeclared": "field_id IS NULL",
            "missing_table": f"NOT {is_one_of('table_name', tables)}",
            "missing_column": "actual_type IS NULL",
            "wrong_type": "actual_type <> data_type",
            "has_nulls": "is_required AND null_count > 0",
        },
        otherwise="ok",
    )
    return fields_df.join(actual_df, ["table_name", "column_name"], "full").selectExpr(
        "field_id",
        "table_name",
        "column_name",
        "data_type AS declared_type",
        "actual_type",
        "null_count",
        f"{verdict} AS verdict",
    )
