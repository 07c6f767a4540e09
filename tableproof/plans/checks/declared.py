"""Metadata-driven checks based on stored field contracts and a rule catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.jobs.rules import run_rule_catalogue, store_tagged_copies
from tableproof.operators.checks.schemas import check_declared_fields
from tableproof.operators.frames import by_table
from tableproof.plans.inputs import ALL_TABLES, read_retail
from tableproof.sources.folder import read_table
from tableproof.sources.namespace import Namespace


def check_field_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate tables against field contracts: missing or extra columns, types and nullability."""
    contracts = read_table(spark, sf_dir, "field_contracts")
    return check_declared_fields(read_retail(spark, sf_dir, *ALL_TABLES), contracts)


def evaluate_rule_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the user-defined quality rules, then store and return each rule's result."""
    tables = read_retail(spark, sf_dir, *ALL_TABLES)
    catalogue = read_table(spark, sf_dir, "quality_rules")
    results = run_rule_catalogue(
        Namespace.fresh(spark, "rules"), tables, catalogue, "run_001"
    )
    return results.drop("problem")


def tag_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all rows tagged with their rule violations, and report those with at least one."""

    def select_violations(df: DataFrame) -> DataFrame:
        return df.filter("size(broken_rules) > 0").select(
            *alias_columns(
                key_value=f"bigint({quoted(df.columns[0])})",
                broken_rules="array_join(CAST(broken_rules AS array<string>), ',')",
                rule_count="size(broken_rules)",
            )
        )

    tables = read_retail(spark, sf_dir, *ALL_TABLES)
    catalogue = read_table(spark, sf_dir, "quality_rules")
    tagged_tables = store_tagged_copies(
        Namespace.fresh(spark, "tags"), tables, catalogue
    )
    return by_table(
        {table: select_violations(df) for table, df in tagged_tables.items()}
    )
