"""Profile null co-occurrence patterns across columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableproof.functions.expressions import all_matches, alias_columns, quoted


def count_null_patterns(df: DataFrame) -> DataFrame:
    """Count the rows for each observed combination of null columns.

    A recurring pattern suggests a structural cause, such as fields that are populated later,
    while scattered patterns suggest random errors. `null_columns` is empty for rows with no nulls.
    """
    flag_cols = {name: f"_null_{index}" for index, name in enumerate(df.columns)}
    null_checks = {
        flag_col: f"{quoted(name)} IS NULL" for name, flag_col in flag_cols.items()
    }
    patterns_df = (
        df.select(*alias_columns(**null_checks))
        .groupBy(*null_checks)
        .agg(*alias_columns(row_count="count(*)"))
    )
    total_rows = patterns_df.agg(F.sum("row_count")).scalar()
    return patterns_df.select(
        *alias_columns(
            null_columns=f"array_join({all_matches(flag_cols)}, ',')",
            null_column_count=f"size({all_matches(flag_cols)})",
            row_count="row_count",
            row_share=col("row_count") / total_rows,
        )
    )
