"""Interpretable boolean features (signals) for each order, derived from the four tables."""

from pyspark.sql import DataFrame

from tableproof import shop
from tableproof.functions.expressions import alias_columns
from tableproof.functions.numbers import cents
from tableproof.operators.checks.reconciliation import MONEY_LIMIT
from tableproof.operators.checks.rows import count_violations_by_key
from tableproof.plans.inputs import NO_CUSTOMER, with_customer_flag

_ORDER_SIGNALS = {
    "no_customer": NO_CUSTOMER,
    "bad_status": shop.BAD_STATUS,
    "cancelled": "status = 'CANCELLED'",
    "shipped": "shipped_date IS NOT NULL",
    "no_order_date": "order_date IS NULL",
    "ordered_before_opening": shop.BEFORE_OPENING,
    "early_shipping": shop.EARLY_SHIPPING,
    "early_load": shop.EARLY_LOAD,
    "missing_shipping": shop.MISSING_SHIPPING,
    "unexpected_shipping": shop.UNEXPECTED_SHIPPING,
}

# Predicates on per-order item and payment aggregates. A duplicate line may be legitimate or
# redelivered, so a payment is flagged only outside the totals with and without duplicates.
_BALANCE_SIGNALS = {
    "no_items": "item_lines IS NULL",
    "no_product": "lines_without_product > 0",
    "bad_quantity": "lines_with_quantity < item_lines",
    "bad_price": "lines_with_price < item_lines",
    "no_payment": "payment_lines IS NULL",
    "no_amount": "lines_with_amount < payment_lines",
    "refunded": "refunds > 0",
    "underpaid": "paid_cents < cents_without_repeats - 1",
    "overpaid": "paid_cents > cents_with_repeats + 1",
}

SIGNALS = (*_ORDER_SIGNALS, "repeated_key", *_BALANCE_SIGNALS)


def build_order_signals(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per `order_id` in `orders`, with a non-null column for each of `SIGNALS`.

    Each table is aggregated to one row per order before the joins, so orders with many rows
    do not cause skew.
    """
    flagged_orders = with_customer_flag(orders, customers)
    counts = count_violations_by_key(
        flagged_orders, "order_id", _ORDER_SIGNALS, "repeated_key"
    )
    predicates = {
        name: f"({_BALANCE_SIGNALS.get(name, f'{name} > 0')}) IS TRUE"
        for name in SIGNALS
    }
    return (
        counts.withColumnRenamed("key_value", "order_id")
        .join(_item_totals(order_items), "order_id", "left")
        .join(_payment_totals(payments), "order_id", "left")
        .select("order_id", *alias_columns(**predicates))
    )


def _item_totals(items: DataFrame) -> DataFrame:
    distinct_lines = items.groupBy(*items.columns).agg(
        *alias_columns(copies="count(*)", price=cents("unit_price", MONEY_LIMIT))
    )
    return distinct_lines.groupBy("order_id").agg(
        *alias_columns(
            item_lines="count(*)",
            lines_without_product="count_if(product_id IS NULL)",
            lines_with_quantity="count_if(quantity > 0)",
            lines_with_price="count_if(price > 0)",
            cents_without_repeats="sum(double(quantity) * price)",
            cents_with_repeats="sum(double(quantity) * price * copies)",
        )
    )


def _payment_totals(payments: DataFrame) -> DataFrame:
    totals = alias_columns(
        payment_lines="count(*)",
        lines_with_amount="count(amount)",
        refunds="count_if(amount < 0)",
        paid_cents=f"sum({cents('amount', MONEY_LIMIT)})",
    )
    return payments.distinct().groupBy("order_id").agg(*totals)
