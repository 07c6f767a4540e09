"""Upsert newly loaded rows into a curated table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import any_of, quoted
from tableproof.jobs.quarantine import quarantine_name
from tableproof.operators.monitoring.changes import latest_per_key, upsert
from tableproof.sources.namespace import Namespace


def merge_valid_rows(
    namespace: Namespace,
    table: str,
    source_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    invalid_condition: str,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Upsert valid rows into `table` and return the merged table with each row's `merge_action`.

    Rows matching `invalid_condition` are appended to `quarantine_table` (by default the table's
    own quarantine), excluding occurrences already stored. Valid rows are deduplicated to the
    latest per key by `order_by`, whose first column is the version. An existing row is updated
    if the source row differs and has an equal or newer version. The merge is therefore idempotent
    for both tables. Readers see the previous table until the new one is fully written.
    """
    is_invalid = any_of([invalid_condition])
    version_col = quoted(order_by[0])
    latest_df = latest_per_key(source_df.filter(f"NOT {is_invalid}"), key, order_by)
    update_condition = f"new.{version_col} >= old.{version_col} AND new <> old"
    merged_df = upsert(namespace.read(table), latest_df, [key], update_condition)
    _append_new_rows(
        namespace,
        quarantine_table or quarantine_name(table),
        source_df.filter(is_invalid),
    )
    return namespace.replace_keeping(table, merged_df, ["merge_action"])


def _append_new_rows(namespace: Namespace, table: str, df: DataFrame) -> None:
    if namespace.has(table):
        existing_df = df.limit(0).unionByName(
            namespace.read(table), allowMissingColumns=True
        )
        df = df.exceptAll(existing_df.select(*map(quoted, df.columns)))
    namespace.append(table, df)
