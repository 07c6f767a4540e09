"""Plans for anomaly detection and volume forecasting that need no review labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import literal
from tableproof.operators.frames import materialize_small_result
from tableproof.operators.learning.anomalies import AnomalyModel
from tableproof.operators.learning.volume import VolumeModel, count_daily_distinct_keys
from tableproof.plans.inputs import read_baseline_and_current
from tableproof.sources.folder import read_table

_FIRST_DAY = date(2024, 1, 1)
_FIRST_FORECAST_DAY = date(2025, 10, 1)
_LAST_DAY = date(2025, 12, 31)


def learn_order_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score per order row; higher means further from the clean baseline."""
    baseline, current = read_baseline_and_current(spark, sf_dir)
    return AnomalyModel.fit(baseline).scored(current)


def learn_expected_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the expected range of daily order volume for the last quarter from earlier days."""
    orders = read_table(spark, sf_dir, "retail_orders")
    volumes = materialize_small_result(
        count_daily_distinct_keys(
            orders, "order_id", "order_date", _FIRST_DAY, _LAST_DAY
        )
    )
    is_history = f"day < {literal(_FIRST_FORECAST_DAY)}"
    model = VolumeModel.fit(volumes.filter(is_history))
    return model.judge(volumes.filter(f"NOT {is_history}")).withColumnsRenamed(
        {"day": "order_day", "volume": "actual_orders", "expected": "expected_orders"}
    )
