"""Curation of raw feeds and ingested rows into trusted tables, quarantining rejected records."""

from pyspark.sql import DataFrame, SparkSession

from tableproof import shop
from tableproof.functions.expressions import any_of, literal, alias_columns
from tableproof.jobs.ingestion import ingest_feed
from tableproof.jobs.quarantine import split_tables, read_outcomes
from tableproof.jobs.repairing import store_repairs
from tableproof.jobs.upkeep import MaintenanceJobs, merge_orders, publish_orders
from tableproof.operators.checks.reconciliation import reconcile_rows
from tableproof.operators.feeds import parse_lines
from tableproof.operators.frames import (
    by_table,
    prepend_literal_columns,
    materialize_small_result,
    union_all,
)
from tableproof.operators.repairs import Repair, normalize_category, normalize_email
from tableproof.plans.inputs import (
    PREFIX,
    SECOND_LOAD_FROM,
    register_shop_tables,
    read_shop,
)
from tableproof.sources.folder import read_table
from tableproof.sources.generators import COUNTRIES, PAYMENT_METHODS, STATUSES
from tableproof.sources.namespace import Namespace

_ROW_DEFECT_CONDITIONS = {
    "customers": any_of(["email IS NULL", shop.EMAIL_WITHOUT_AT]),
    "orders": any_of([shop.BAD_STATUS, shop.EARLY_SHIPPING]),
    "order_items": any_of(["quantity IS NULL", shop.QUANTITY_NOT_POSITIVE]),
    "payments": "amount IS NULL",
}

_REPAIR_EXPRESSIONS = {
    "customers": {
        "email": normalize_email("email"),
        "country": normalize_category("country", COUNTRIES),
    },
    "orders": {"status": normalize_category("status", STATUSES)},
    "payments": {"method": normalize_category("method", PAYMENT_METHODS)},
}


def ingest_order_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the raw order feed into a table, quarantine rejects, and return each line's outcome."""
    feed = read_table(spark, sf_dir, "order_feed")
    namespace = Namespace.fresh(spark, "feed")
    parsed_df = ingest_feed(namespace, "orders", feed, "raw_line", shop.ORDER_SCHEMA)
    return parsed_df.select("line_id", *shop.ORDER_SCHEMA.names, "reject_reason")


def reconcile_feed_with_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count feed lines per source that are unparseable, or missing, changed or intact in orders."""
    parsed_df = parse_lines(
        read_table(spark, sf_dir, "order_feed"), "raw_line", shop.ORDER_SCHEMA
    )
    orders = read_table(spark, sf_dir, "retail_orders")
    # The feed's load timestamp has only second precision, so that column is not compared.
    compare_columns = ["customer_id", "order_date", "shipped_date", "status"]
    return (
        reconcile_rows(parsed_df, orders, "order_id", compare_columns)
        .groupBy(
            "source_name",
            *alias_columns(outcome="if(reject_reason IS NULL, outcome, 'unreadable')"),
        )
        .agg(
            *alias_columns(
                line_count="count(*)", order_count="count(DISTINCT order_id)"
            )
        )
    )


def quarantine_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the four tables into valid and quarantined rows, and count stored rows by outcome."""
    namespace = Namespace.fresh(spark, "quarantine")
    split_tables(
        namespace, read_shop(spark, sf_dir), _ROW_DEFECT_CONDITIONS, shop.RELATIONS
    )

    def count_outcomes(table: str) -> DataFrame:
        counts = alias_columns(
            row_count="count(*)", key_count=f"count(DISTINCT {shop.KEYS[table]})"
        )
        return read_outcomes(namespace, table).groupBy("outcome").agg(*counts)

    return by_table({PREFIX + table: count_outcomes(table) for table in shop.TABLES})


def repair_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize emails and categories, fill nulls in orders from the baseline, and deduplicate."""
    repairs = {
        PREFIX + name: Repair.of(df, shop.KEYS[name], _REPAIR_EXPRESSIONS[name])
        for name, df in read_shop(spark, sf_dir, *_REPAIR_EXPRESSIONS).items()
    }
    repairs["retail_orders"] = repairs["retail_orders"].filled_from(
        read_table(spark, sf_dir, "baseline_orders"), ["customer_id", "order_date"]
    )
    repaired_df = by_table(store_repairs(Namespace.fresh(spark, "repair"), repairs))
    count_columns = ["source_rows", "repaired_rows"]
    return repaired_df.select(*repaired_df.drop(*count_columns).columns, *count_columns)


def upsert_valid_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest valid version of each ingested order into the trusted baseline."""
    namespace = Namespace.fresh(spark, "merge")
    namespace.replace("orders", read_table(spark, sf_dir, "baseline_orders"))
    return merge_orders(namespace, "orders", read_table(spark, sf_dir, "retail_orders"))


def maintain_existing_namespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load two batches into a catalog table, then replay the first, profiling after each load."""
    namespace = register_shop_tables(spark, sf_dir, "upkeep", PREFIX, ["orders"])
    read_table(spark, sf_dir, "baseline_orders").write.saveAsTable(
        namespace.identifier("orders")
    )
    for batch, comparison in {"first_delivery": "<", "second_delivery": ">="}.items():
        spark.sql(
            f"CREATE VIEW {namespace.identifier(batch)} AS "
            f"SELECT * FROM {namespace.identifier('retail_orders')} "
            f"WHERE load_ts {comparison} {literal(SECOND_LOAD_FROM)}"
        )
    reports = []
    for run_no, batch in enumerate(
        ["first_delivery", "second_delivery", "first_delivery"], 1
    ):
        jobs = MaintenanceJobs(Namespace(spark, namespace.name))
        jobs.load(batch, "orders", "rejected_orders")
        reports.append(
            prepend_literal_columns(
                materialize_small_result(jobs.profile(["orders", "rejected_orders"])),
                run_no=run_no,
            )
        )
    return union_all(reports).select(
        *(
            "run_no",
            "table_name",
            "column_name",
            "total_rows",
            "null_count",
            "distinct_count",
        ),
        *alias_columns(top_count="coalesce(get(value_distribution, 0).count, 0)"),
    )


def publish_passing_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish only the load months in which at most 4% of order rows are invalid."""
    tables = read_shop(spark, sf_dir, "orders", "customers")
    return publish_orders(Namespace.fresh(spark, "gate"), "orders", **tables)
