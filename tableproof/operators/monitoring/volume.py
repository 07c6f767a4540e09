"""Daily row counts, with alerts for volume drops and spikes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableproof.functions.expressions import (
    first_match,
    alias_columns,
    quoted,
    sum_where,
)
from tableproof.operators.frames import union_all


def compute_daily_volume(
    df: DataFrame,
    time_col: str,
    count_conditions: Mapping[str, str],
    trailing_days: int = 28,
    alert_factor: int = 2,
) -> DataFrame:
    """Return one row per calendar `day` in the data's date range, including days with no data.

    Each row has a `row_count`, a count per named condition in `count_conditions`, and
    `trailing_rows`, the total over the preceding `trailing_days`. `volume_alert` is low or high
    when the count differs from the trailing mean by more than a factor of `alert_factor`.
    `trailing_rows` and `volume_alert` are null until a full trailing window is available.
    """
    count_exprs = {"row_count": "count(*)"}
    count_exprs |= {
        name: f"count_if({condition})" for name, condition in count_conditions.items()
    }
    dated_df = df.filter(f"{quoted(time_col)} IS NOT NULL")
    daily_df = dated_df.groupBy(*alias_columns(day=f"date({quoted(time_col)})")).agg(
        *alias_columns(**count_exprs)
    )
    calendar_df = daily_df.selectExpr(
        "posexplode(sequence(min(day), max(day))) AS (day_no, day)"
    )
    # Explode each day's count onto the following days to avoid an unpartitioned window.
    trailing_df = daily_df.selectExpr(
        f"explode(sequence(day + 1, day + {trailing_days})) AS day",
        "row_count AS carried_rows",
    )
    alert_expr = first_match(
        {
            "low": f"{alert_factor * trailing_days} * row_count < trailing_rows",
            "high": f"{trailing_days} * row_count > {alert_factor} * trailing_rows",
            "ok": "trailing_rows IS NOT NULL",
        }
    )
    trailing_rows = (
        f"if(max(day_no) >= {trailing_days}, {sum_where('carried_rows')}, NULL)"
    )
    total_exprs = {name: sum_where(quoted(name)) for name in count_exprs}
    return (
        union_all([daily_df, calendar_df, trailing_df])
        .groupBy("day")
        .agg(
            *alias_columns(
                **total_exprs, trailing_rows=trailing_rows, day_no="max(day_no)"
            )
        )
        .filter("day_no IS NOT NULL")
        .select("*", *alias_columns(volume_alert=alert_expr))
        .drop("day_no")
    )
