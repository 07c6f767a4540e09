"""Model the trend and weekly seasonality of a daily count to predict its expected range."""

from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tableproof.functions.expressions import literal, alias_columns, quoted

_WEEK = 7
_REFITS = 6

# Exclude days beyond this many standard deviations, such as sales and outages, from the fit.
_OUTLIER_DEVIATIONS = 4

# Half-width of the expected range in standard deviations, and its minimum as a fraction of the
# forecast: at high volumes, count noise is far smaller than the trend extrapolation error.
_RANGE_DEVIATIONS = 2.9
_MIN_RANGE_SHARE = 0.05

# Converts the median absolute deviation (MAD) of Gaussian noise to its standard deviation.
_MEDIAN_TO_DEVIATION = 1.4826


def count_daily_distinct_keys(
    df: DataFrame, key: str, time_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct keys (`volume`) per `day` in the inclusive date range; empty days get 0."""
    calendar_df = df.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    daily_keys_df = (
        df.select(*alias_columns(day=f"date({quoted(time_column)})", key=quoted(key)))
        .filter(f"day >= {literal(start_date)} AND day <= {literal(end_date)}")
        .distinct()
    )
    gap_filled_df = daily_keys_df.unionByName(
        calendar_df.selectExpr(f"{literal(start_date)} + int(id) AS day"), True
    )
    return gap_filled_df.groupBy("day").agg(*alias_columns(volume="count(key)"))


@dataclass(frozen=True)
class VolumeModel:
    """A linear trend starting at `origin`, with multiplicative day-of-week seasonality.

    Errors are assumed to scale with the square root of the volume, as for Poisson counts.
    """

    origin: date
    level: float
    growth: float
    weekly_factors: tuple[float, ...]
    noise: float
    overall_deviation: float

    @classmethod
    def fit(cls, volumes_df: DataFrame) -> Self:
        """Fit to `count_daily_distinct_keys` output, which is one row per day at any data size."""
        days, counts = zip(*sorted(volumes_df.select("day", "volume").collect()))
        actual = np.array(counts, dtype=float)
        day_index = np.array([(day - days[0]).days for day in days])
        weekday = day_index % _WEEK
        factors, inliers = np.ones(_WEEK), np.ones(len(days), dtype=bool)
        for _ in range(_REFITS):
            design_matrix = np.column_stack(
                [factors[weekday], factors[weekday] * day_index]
            )
            level, growth = np.linalg.lstsq(
                design_matrix[inliers], actual[inliers], rcond=None
            )[0]
            trend = np.maximum(level + growth * day_index, 0)
            actual_totals, trend_totals = (
                np.bincount(weekday[inliers], y[inliers], _WEEK)
                for y in (actual, trend)
            )
            factors = np.divide(
                actual_totals, trend_totals, out=np.ones(_WEEK), where=trend_totals > 0
            )
            expected = trend * factors[weekday]
            scaled_residuals = np.abs(actual - expected) / np.sqrt(expected + 1)
            noise = _MEDIAN_TO_DEVIATION * np.median(scaled_residuals)
            inliers = scaled_residuals <= _OUTLIER_DEVIATIONS * max(noise, 1)
        return cls(days[0], level, growth, tuple(factors), noise, actual.std())

    def judge(self, volumes_df: DataFrame) -> DataFrame:
        """Add `expected`, `low_bound`, `high_bound` and an `alert` flag for out-of-range volumes.

        The range width is capped at that of a model with no trend or seasonality.
        """
        day_index = f"datediff(day, {literal(self.origin)})"
        trend = f"greatest({literal(self.level)} + {literal(self.growth)} * {day_index}, 0D)"
        expected = f"round({trend} * {literal(self.weekly_factors)}[pmod({day_index}, {_WEEK})], 6)"
        noise_margin = f"{literal(_RANGE_DEVIATIONS * self.noise)} * sqrt(expected + 1)"
        min_margin = f"{literal(_MIN_RANGE_SHARE)} * expected"
        max_margin = literal(_RANGE_DEVIATIONS * self.overall_deviation)
        margin = f"least(greatest({noise_margin}, {min_margin}), {max_margin})"
        bounds = alias_columns(
            low_bound=f"greatest(expected - {margin}, 0D)",
            high_bound=f"expected + {margin}",
        )
        return (
            volumes_df.select("*", *alias_columns(expected=expected))
            .select("*", *bounds)
            .select(
                "*", *alias_columns(alert="volume < low_bound OR volume > high_bound")
            )
        )
