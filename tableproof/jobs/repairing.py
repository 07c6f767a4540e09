"""Write repaired copies of tables and an audit log of every change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableproof.errors import VerificationError
from tableproof.functions.expressions import sum_where
from tableproof.operators.frames import by_table
from tableproof.operators.repairs import Repair
from tableproof.session import run_concurrently
from tableproof.sources.namespace import Namespace

LOG_TABLE = "repair_log"


def repaired_name(table: str) -> str:
    """Return the name of a table's repaired copy."""
    return f"{table}_repaired"


def store_repairs(
    namespace: Namespace, repairs: Mapping[str, Repair]
) -> dict[str, DataFrame]:
    """Overwrite the repaired copies and the log, and reconcile row counts with the input.

    Returns each repaired copy with its `source_rows` and `repaired_rows` columns.
    """

    def write_and_verify(table: str) -> DataFrame:
        repair = repairs[table]
        count_columns = ["source_rows", "repaired_rows"]
        stored_df = namespace.replace_keeping(
            repaired_name(table), repair.repaired(), count_columns
        )
        (accounted_count,) = stored_df.selectExpr(sum_where("source_rows")).first()
        if accounted_count != (input_count := repair.rows.count()):
            raise VerificationError(
                f"{table} has {input_count} rows but its repair stands for {accounted_count}"
            )
        return stored_df

    namespace.replace(
        LOG_TABLE, by_table({name: repair.log() for name, repair in repairs.items()})
    )
    return dict(
        zip(repairs, run_concurrently(namespace.spark, write_and_verify, repairs))
    )
