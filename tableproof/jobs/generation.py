"""Generate and write the clean shop dataset."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableproof.errors import VerificationError
from tableproof.operators.checks.rows import compare_row_counts
from tableproof.sources.generators import RowCounts, generate_shop
from tableproof.sources.namespace import Namespace


def generate_tables(
    namespace: Namespace, row_counts: RowCounts, mode: str = "overwrite"
) -> dict[str, DataFrame]:
    """Generate and write the four tables, validate row counts, and return the stored tables."""
    expected_counts = row_counts.by_table()
    if mode == "append":
        for table in filter(namespace.has, expected_counts):
            expected_counts[table] += namespace.read(table).count()
    namespace.write_all(generate_shop(namespace.spark, row_counts), mode)
    stored_tables = namespace.read_all(expected_counts)
    require_row_counts(stored_tables, expected_counts)
    return stored_tables


def require_row_counts(
    tables: Mapping[str, DataFrame], expected_counts: Mapping[str, int]
) -> None:
    """Raise `VerificationError` listing any tables with an unexpected row count."""
    mismatches = [
        f"{row.table_name} has {row.row_count} rows instead of {row.expected_rows}"
        for row in compare_row_counts(tables, expected_counts)
        .filter("NOT passed")
        .collect()
    ]
    if mismatches:
        raise VerificationError("; ".join(mismatches))
