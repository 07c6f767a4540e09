"""Generate synthetic orders with distributions learned from a trusted table."""

import math
from dataclasses import dataclass
from itertools import count, pairwise
from typing import Self

from pyspark.sql import DataFrame

from tableproof.functions.expressions import literal, alias_columns, sum_where
from tableproof.functions.hashing import uniform
from tableproof.functions.numbers import exact_product
from tableproof.functions.times import EPOCH, add_micros, micros_between
from tableproof.operators.frames import collect_at_most
from tableproof.operators.joins import shuffle_partitions
from tableproof.operators.ordering import add_running_totals
from tableproof.session import run_concurrently

# Time distributions use this many equal-probability bins, which bounds the error at 0.5%.
_QUANTILE_STEPS = 200

_ORDERS_PER_CHUNK = 10_000
_GOLDEN_SECTION = 0.618

_TIME_MEASURES = {
    "order_time": micros_between(EPOCH, "order_date"),
    "shipping_delay": micros_between("order_date", "shipped_date"),
    "load_delay": micros_between("order_date", "load_ts"),
}


@dataclass(frozen=True)
class OrderProfile:
    """Statistics for generating synthetic orders, as two tables that can be persisted.

    * `kinds`: order counts per segment (customer, status, has a ship date), with running totals.
    * `times`: quantiles of the order time, shipping delay and load delay, in microseconds.
    """

    kinds: DataFrame
    times: DataFrame

    @classmethod
    def learn(cls, orders: DataFrame) -> Self:
        """Profile a table with the six order columns. The profile is exact, hence deterministic."""
        profilers = [_count_order_segments, _time_quantiles]
        return cls(
            *run_concurrently(
                orders.sparkSession, lambda profiler: profiler(orders), profilers
            )
        )

    def learned_rows(self) -> int:
        """Return the number of orders the profile was built from."""
        return self.kinds.selectExpr(sum_where("orders")).first()[0]

    def generate(self, row_count: int, seed: int) -> DataFrame:
        """Generate orders with IDs from 1 to `row_count`, increasing with the order date.

        Every random draw is a hash of the seed and the order ID, so reruns and task retries
        produce the same rows.
        """
        quantiles: dict[str, list[int]] = {name: [] for name in _TIME_MEASURES}
        for row in collect_at_most(
            self.times, len(quantiles) * (_QUANTILE_STEPS + 1), "quantiles"
        ):
            quantiles[row["measure"]].append(row["micros"])
        if row_count and not quantiles["order_time"]:
            raise ValueError(
                "orders cannot be generated from the profile of an empty table"
            )
        uniform_draws = {
            name: uniform(seed, literal(name), "order_id") for name in quantiles
        }
        uniform_draws["order_time"] = (
            f"(order_id - 1 + {uniform_draws['order_time']}) / {max(row_count, 1)}"
        )
        sampled_times = {
            name: _interpolate(sorted(quantiles[name]) or [0, 0], name)
            for name in quantiles
        }
        order_date = add_micros(EPOCH, "order_time")
        columns = alias_columns(
            customer_id="kind.customer_id",
            order_date=order_date,
            shipped_date=f"if(kind.is_shipped, {add_micros(order_date, 'shipping_delay')}, NULL)",
            status="kind.status",
            load_ts=add_micros(order_date, "load_delay"),
        )
        return (
            self._deal_order_ids(row_count, seed)
            .select("order_id", "kind", *alias_columns(**uniform_draws))
            .select("order_id", "kind", *alias_columns(**sampled_times))
            .select("order_id", *columns)
        )

    def _deal_order_ids(self, row_count: int, seed: int) -> DataFrame:
        """Allocate order IDs to segments proportionally, spread across the full ID range.

        Each segment gets a contiguous range of indices (`ticket`), which are permuted into unique
        IDs by multiplying by a stride coprime to `row_count`. Ranges are chunked before being
        exploded, so the orders of a heavily skewed customer are generated by many tasks.
        """
        modulus = max(row_count, 1)
        stride = next(
            n
            for n in count(int(modulus * _GOLDEN_SECTION))
            if math.gcd(n, modulus) == 1
        )
        order_id = f"bigint(pmod({exact_product('ticket', str(stride))} + {seed}, {modulus})) + 1"
        index_bounds = alias_columns(
            start=f"bigint(orders_before / orders_total * {row_count})",
            stop=f"bigint((orders_before + orders) / orders_total * {row_count})",
        )
        last_in_chunk = f"least(chunk + {_ORDERS_PER_CHUNK}, stop) - 1"
        return (
            self.kinds.select("kind", *index_bounds)
            .filter("start < stop")
            .selectExpr(
                "*", f"explode(sequence(start, stop - 1, {_ORDERS_PER_CHUNK})) AS chunk"
            )
            .repartition(shuffle_partitions(self.kinds.sparkSession), "chunk")
            .selectExpr("kind", f"explode(sequence(chunk, {last_in_chunk})) AS ticket")
            .select(*alias_columns(order_id=order_id), "kind")
        )


def _count_order_segments(orders: DataFrame) -> DataFrame:
    segments_df = (
        orders.groupBy(
            "customer_id",
            "status",
            *alias_columns(is_shipped="shipped_date IS NOT NULL"),
        )
        .agg(*alias_columns(orders="count(*)"))
        .selectExpr("struct(customer_id, status, is_shipped) AS kind", "orders")
    )
    return add_running_totals(segments_df, [], "kind", ["orders"])


def _time_quantiles(orders: DataFrame) -> DataFrame:
    """Compute exact time quantiles. A value appears once per quantile boundary it covers."""
    counts_df = (
        orders.select(*alias_columns(**_TIME_MEASURES))
        .unpivot([], None, "measure", "micros")
        .dropna()
        .groupBy("measure", "micros")
        .agg(*alias_columns(n="count(*)"))
    )
    first_step = f"if(n_before = 0, 0, {_QUANTILE_STEPS} * n_before div n_total + 1)"
    last_step = f"{_QUANTILE_STEPS} * (n_before + n) div n_total"
    return (
        add_running_totals(counts_df, ["measure"], "micros", ["n"])
        .filter(f"{first_step} <= {last_step}")
        .selectExpr(
            "measure", f"explode(sequence({first_step}, {last_step})) AS step", "micros"
        )
    )


def _interpolate(quantiles: list[int], probability: str) -> str:
    """Return SQL for the inverse CDF at `probability`, linearly interpolated between quantiles."""
    step_count = len(quantiles) - 1
    step = f"least(int({probability} * {step_count}), {step_count - 1})"
    width = f"{literal([high - low for low, high in pairwise(quantiles)])}[{step}]"
    offset = (
        f"least(bigint(({probability} * {step_count} - {step}) * {width}), {width})"
    )
    return f"{literal(quantiles)}[{step}] + {offset}"
