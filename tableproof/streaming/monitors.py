"""Streaming jobs configured for the shop dataset."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tableproof import shop
from tableproof.operators.injection.manifest import Run
from tableproof.operators.injection.shares import key_bucket_condition
from tableproof.sources.namespace import Namespace
from tableproof.streaming.duplicates import StreamDeduplicator
from tableproof.streaming.injection import StreamDefectInjector
from tableproof.streaming.job import StreamJob
from tableproof.streaming.matching import UnmatchedChildTracker
from tableproof.streaming.orphans import OrphanFilter
from tableproof.streaming.profile import RunningProfile
from tableproof.streaming.spells import Sessionizer
from tableproof.streaming.windows import WindowedChecks

_WINDOW_CHECKS = {
    "null_customer_rows": shop.NULL_CUSTOMER,
    "bad_status_rows": shop.BAD_STATUS,
    "early_shipping_rows": shop.EARLY_SHIPPING,
}

_ORPHAN_METRICS = {
    "row_count": "count(*)",
    "order_count": "count(DISTINCT order_id)",
    "first_load": "min(load_ts)",
    "last_load": "max(load_ts)",
}

# Order IDs are split into this many buckets; each order defect is injected into one bucket.
_NUM_DEFECT_BUCKETS = 200
_DEFECT_BUCKETS = {
    "null_customer_id": 2,
    "duplicate_order_id": 22,
    "shipped_before_order": 42,
    "invalid_status": 62,
    "orphan_customer_id": 82,
    "future_order_date": 102,
}


def payment_profile(namespace: Namespace) -> StreamJob:
    """Build a job that maintains an exact column profile of the payments."""
    return RunningProfile(namespace, "payment_profile")


def order_weeks(namespace: Namespace) -> StreamJob:
    """Build a job that monitors the order violation rate over sliding seven-day windows."""
    return WindowedChecks(namespace, "order_weeks", "load_ts", _WINDOW_CHECKS)


def payment_copies(namespace: Namespace) -> StreamJob:
    """Build a job that deduplicates payments and stores redelivered duplicates separately."""
    return StreamDeduplicator(namespace, "arriving_payments")


def orphan_orders(namespace: Namespace, customers: DataFrame) -> StreamJob:
    """Build a job that quarantines orphan orders and reports the missing customer IDs."""
    return OrphanFilter(
        namespace, "arriving_orders", customers, "customer_id", _ORPHAN_METRICS
    )


def unmatched_payments(namespace: Namespace) -> StreamJob:
    """Build a job that tracks payments whose order was not loaded within 72 hours of `paid_at`."""
    return UnmatchedChildTracker(
        namespace,
        "unmatched_payments",
        "order_id",
        "paid_at",
        "load_ts",
        timedelta(hours=72),
    )


def feed_spells(namespace: Namespace) -> StreamJob:
    """Build a job that sessionizes the feed by source, splitting on gaps of over six hours."""
    count_conditions = {
        "line_count": "true",
        "blank_lines": "raw_line IS NULL OR raw_line = ''",
    }
    return Sessionizer(
        namespace,
        "feed_spells",
        "source_name",
        "received_at",
        timedelta(hours=6),
        count_conditions,
    )


def damaged_orders(namespace: Namespace) -> StreamJob:
    """Build a job that injects one of the six standard order defects into 3% of orders."""
    defect_conditions = [
        (
            defect,
            key_bucket_condition(
                defect.key, _DEFECT_BUCKETS[defect.defect_type], _NUM_DEFECT_BUCKETS
            ),
        )
        for defect, _ in shop.build_order_defects()
    ]
    return StreamDefectInjector(
        namespace, "arriving_orders_defective", defect_conditions, Run()
    )


@dataclass(frozen=True)
class Monitor:
    """A job factory with its expected streaming (`followed`) and static (`stored`) inputs."""

    build: Callable[..., StreamJob]
    followed: Sequence[str]
    stored: Sequence[str] = ()

    def catch_up(self, namespace: Namespace, tables: Sequence[str]) -> DataFrame:
        """Process rows appended to the named tables since the last call and return the result."""
        expected_inputs = [*self.followed, *self.stored]
        if len(tables) != len(expected_inputs):
            raise ValueError(
                f"this job takes the tables of {' and '.join(expected_inputs)}"
            )
        streams = [namespace.follow(table) for table in tables[: len(self.followed)]]
        job = self.build(namespace, *map(namespace.read, tables[len(self.followed) :]))
        job.start(*streams).awaitTermination()
        return job.result()


MONITORS = {
    "payment-profile": Monitor(payment_profile, ["payments"]),
    "order-weeks": Monitor(order_weeks, ["orders"]),
    "payment-copies": Monitor(payment_copies, ["payments"]),
    "orphan-orders": Monitor(orphan_orders, ["orders"], ["customers"]),
    "unmatched-payments": Monitor(unmatched_payments, ["payments", "orders"]),
    "feed-spells": Monitor(feed_spells, ["feed"]),
    "damaged-orders": Monitor(damaged_orders, ["orders"]),
}
