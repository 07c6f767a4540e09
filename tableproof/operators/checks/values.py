"""Detect disallowed and malformed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    first_match,
    is_one_of,
    literal,
    alias_columns,
    quoted,
)
from tableproof.functions.text import email_error_reason, upper_ascii


def find_disallowed_values(
    df: DataFrame, column: str, allowed: Sequence[str], key: str
) -> DataFrame:
    """Return row and key counts for each non-null value with no exact match in `allowed`.

    `suggested_value` is the allowed value, if any, that matches after trimming spaces and
    ignoring ASCII case.
    """
    normalized = upper_ascii("trim(bad_value)")
    suggestion = first_match(
        {value: f"{normalized} = {upper_ascii(literal(value))}" for value in allowed}
    )
    return (
        df.select(*alias_columns(bad_value=quoted(column), key=quoted(key)))
        .filter(f"bad_value IS NOT NULL AND NOT {is_one_of('bad_value', allowed)}")
        .groupBy("bad_value")
        .agg(
            *alias_columns(
                row_count="count(*)",
                key_count="count(DISTINCT key)",
                first_key="min(key)",
            )
        )
        .select("*", *alias_columns(suggested_value=suggestion))
    )


def find_malformed_emails(df: DataFrame, column: str) -> DataFrame:
    """Return rows with a malformed email address, adding the first error found as `reason`."""
    checked_df = df.select(
        "*", *alias_columns(reason=email_error_reason(quoted(column)))
    )
    return checked_df.filter("reason IS NOT NULL")
