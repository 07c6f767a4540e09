"""Recurring maintenance jobs for the shop dataset, run on caller-specified tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof import shop
from tableproof.functions.expressions import any_of, alias_columns
from tableproof.jobs.ingestion import ingest_feed
from tableproof.jobs.merging import merge_valid_rows
from tableproof.jobs.profiling import refresh_months, store_profiles
from tableproof.jobs.publishing import MonthlyPublisher
from tableproof.operators.checks.relations import flag_parent_exists
from tableproof.sources.namespace import Namespace

_INVALID_ORDER_CONDITION = any_of(
    [shop.NULL_CUSTOMER, "order_date IS NULL", shop.BAD_STATUS, shop.EARLY_SHIPPING]
)
_ORDER_DEDUP_SORT_COLUMNS = (
    "load_ts",
    "status",
    "customer_id",
    "order_date",
    "shipped_date",
)
_MAX_INVALID_PERCENT = 4


def merge_orders(
    namespace: Namespace,
    table: str,
    batch_df: DataFrame,
    rejects_table: str | None = None,
) -> DataFrame:
    """Upsert each order's latest valid row into a table, and return every row's `merge_action`."""
    return merge_valid_rows(
        namespace,
        table,
        batch_df,
        "order_id",
        _ORDER_DEDUP_SORT_COLUMNS,
        _INVALID_ORDER_CONDITION,
        rejects_table,
    )


def publish_orders(
    namespace: Namespace, name: str, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Publish load months within the threshold for missing customers and invalid statuses."""
    publisher = MonthlyPublisher(namespace, name, "load_ts")
    tables = {"orders": orders, "customers": customers}
    flagged_df = flag_parent_exists(tables, shop.ORDER_CUSTOMER, "has_customer")
    faulty_condition = any_of(["NOT has_customer", shop.BAD_STATUS])
    publisher.release(
        orders, publisher.judge(flagged_df, faulty_condition, _MAX_INVALID_PERCENT)
    )
    return publisher.report()


class MaintenanceJobs:
    """Jobs that read their state from stored tables, so they can be rerun.

    Each job reads all its inputs before writing and returns a small report. If an input table
    is missing, the job fails with an error naming it.
    """

    def __init__(self, namespace: Namespace) -> None:
        self.namespace = namespace

    def load(self, batch_table: str, table: str, rejects_table: str) -> DataFrame:
        """Upsert a batch's valid orders into a table, and add invalid ones to the rejects table."""
        merged_df = merge_orders(
            self.namespace, table, self.namespace.read(batch_table), rejects_table
        )
        return merged_df.groupBy("merge_action").agg(
            *alias_columns(row_count="count(*)")
        )

    def profile(self, tables: Sequence[str]) -> DataFrame:
        """Profile the given tables and overwrite the stored profiles."""
        return store_profiles(self.namespace, tables)

    def ingest(self, feed_table: str, table: str) -> DataFrame:
        """Parse raw feed lines into an orders table, and quarantine the rejected lines."""
        lines_df = self.namespace.read(feed_table)
        parsed_df = ingest_feed(
            self.namespace, table, lines_df, "raw_line", shop.ORDER_SCHEMA
        )
        return parsed_df.groupBy("reject_reason").agg(
            *alias_columns(row_count="count(*)")
        )

    def publish(self, orders: str, customers: str) -> DataFrame:
        """Publish orders for load months that pass the quality gate, and hold back the rest."""
        read = self.namespace.read
        return publish_orders(self.namespace, orders, read(orders), read(customers))

    def refresh(self, table: str, batch_table: str, time_column: str) -> DataFrame:
        """Recompute a table's profiles for the months affected by a new batch."""
        read = self.namespace.read
        return refresh_months(
            self.namespace, read(table), read(batch_table), time_column
        )
