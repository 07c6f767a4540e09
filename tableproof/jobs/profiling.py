"""Write full-table profiles and incrementally refresh monthly profiles."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tableproof.functions.expressions import alias_columns, quoted, named_struct
from tableproof.functions.times import month_of
from tableproof.operators.frames import collect_at_most, materialize_small_result
from tableproof.operators.monitoring.changes import upsert
from tableproof.operators.profiling.columns import column_statistics, profile_tables
from tableproof.sources.namespace import Namespace

PROFILE_TABLE = "dq_profiles"
MONTHLY_PROFILE_TABLE = "monthly_profiles"

_CALENDAR_MONTHS = 12 * 10_000
_MONTHLY_KEYS = ("_segment", "column_name")
_MONTHLY_METRICS = ("total_rows", "null_count", "distinct_count", "top_count")


def store_profiles(
    namespace: Namespace, tables: Iterable[str], profiled_at: datetime | None = None
) -> DataFrame:
    """Overwrite the profile table with one row per column of the given tables, and return it."""
    profiles_df = profile_tables(namespace.read_all(tables), profiled_at=profiled_at)
    namespace.replace(PROFILE_TABLE, profiles_df)
    return namespace.read(PROFILE_TABLE)


def refresh_months(
    namespace: Namespace, df: DataFrame, arrived: DataFrame, time: str
) -> DataFrame:
    """Incrementally refresh the stored monthly profiles and return them.

    `df` is the full table and `arrived` is the subset of new rows. Distinct counts are not
    additive, so each month with new rows is fully recomputed. Those months are pushed down to the
    scan as range predicates, so other months' files are skipped and their profiles are unchanged.
    Rows with a null timestamp are grouped under a null month.

    `refresh_action` is `kept` for profiles from the initial load, and `added` or `replaced` for
    those written by a refresh. Nothing is written if the metrics are unchanged.
    """
    segment = _segment(month_of(quoted(time)))
    affected_df = filter_to_matching_months(df, arrived, time).select("*", segment)
    profiles_df = column_statistics({"rows": affected_df}, by=["_segment"]).select(
        *_MONTHLY_KEYS, *_MONTHLY_METRICS, *alias_columns(refresh_action="'kept'")
    )
    if namespace.has(MONTHLY_PROFILE_TABLE):
        existing_df = namespace.read(MONTHLY_PROFILE_TABLE)
        merged_df = materialize_small_result(
            _upsert_monthly_profiles(
                existing_df.select(_segment("month"), "*").drop("month"), profiles_df
            )
        )
        if merged_df.filter("merge_action <> 'unchanged'").isEmpty():
            return existing_df
        profiles_df = merged_df.drop("merge_action").coalesce(1)
    namespace.replace(
        MONTHLY_PROFILE_TABLE, profiles_df.select("_segment.*", "*").drop("_segment")
    )
    return namespace.read(MONTHLY_PROFILE_TABLE)


def filter_to_matching_months(
    df: DataFrame, reference_df: DataFrame, time: str
) -> DataFrame:
    """Filter `df` to the months in `reference_df`, using ranges that allow predicate pushdown."""
    time_col = quoted(time)
    months_df = reference_df.select(
        *alias_columns(month=f"12 * year({time_col}) + month({time_col}) - 1")
    ).distinct()
    months = {
        row["month"] for row in collect_at_most(months_df, _CALENDAR_MONTHS, "months")
    }
    range_starts = sorted(month for month in months - {None} if month - 1 not in months)
    range_ends = sorted(
        month + 1 for month in months - {None} if month + 1 not in months
    )
    range_predicates = [
        f"{time_col} >= {_first_day_of_month(start)} AND {time_col} < {_first_day_of_month(end)}"
        for start, end in zip(range_starts, range_ends)
    ]
    return df.filter(
        " OR ".join(
            [*range_predicates, f"{time_col} IS NULL" if None in months else "false"]
        )
    )


def _first_day_of_month(month_index: int) -> str:
    return f"make_date({month_index // 12}, {month_index % 12 + 1}, 1)"


def _segment(month: str) -> Column:
    """Wrap the month in a struct to make it a null-safe join key."""
    return expr(named_struct(month=month)).alias("_segment")


def _upsert_monthly_profiles(
    existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    update_condition = " OR ".join(
        f"old.{metric} <> new.{metric}" for metric in _MONTHLY_METRICS
    )
    action_expr = "decode(merge_action, 'inserted', 'added', 'updated', 'replaced', refresh_action)"
    merged_df = upsert(existing_df, updates_df, _MONTHLY_KEYS, update_condition)
    return merged_df.withColumn("refresh_action", expr(action_expr))
