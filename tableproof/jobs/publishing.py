"""Quality gate for monthly loads: each month is either published or held back in full."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tableproof.functions.expressions import is_one_of, alias_columns, quoted, sum_where
from tableproof.functions.times import month_of
from tableproof.operators.frames import union_all
from tableproof.operators.monitoring.changes import upsert
from tableproof.session import run_concurrently
from tableproof.sources.namespace import Namespace
from tableproof.sources.values import create_local_dataframe

MONTH_COLUMN = "load_month"


class MonthlyPublisher:
    """Manages the published, held and verdict tables prefixed with `table`.

    The published and held tables are partitioned by the month of the `time` column, which must
    not be null.
    """

    def __init__(self, namespace: Namespace, table: str, time: str) -> None:
        self.namespace = namespace
        self.published_table = f"{table}_published"
        self.held_table = f"{table}_held"
        self.verdict_table = f"{table}_verdicts"
        self._month = alias_columns(**{MONTH_COLUMN: month_of(quoted(time))})

    def judge(
        self, df: DataFrame, faulty_condition: str, max_faulty_percent: int
    ) -> DataFrame:
        """Return each month's `row_count`, `faulty_rows` and `published` pass/fail flag."""
        return df.groupBy(*self._month).agg(
            *alias_columns(
                row_count="count(*)",
                faulty_rows=f"count_if({faulty_condition})",
                published=f"100 * count_if({faulty_condition}) <= {max_faulty_percent} * count(*)",
            )
        )

    def release(self, df: DataFrame, verdicts_df: DataFrame) -> None:
        """Overwrite each month in `df` according to its verdict, leaving other months unchanged.

        Failing months are removed from the published table before any data is written, and
        verdicts are written last. An interrupted job therefore never publishes a failing month,
        and can be completed by rerunning it.
        """
        verdict_rows = verdicts_df.collect()
        if any(row[MONTH_COLUMN] is None for row in verdict_rows):
            raise ValueError("rows without a load time belong to no month")
        months_by_table = {
            self.published_table: [
                row[MONTH_COLUMN] for row in verdict_rows if row.published
            ],
            self.held_table: [
                row[MONTH_COLUMN] for row in verdict_rows if not row.published
            ],
        }

        def write_partitions(table: str) -> None:
            output_df = df.select("*", *self._month).filter(
                is_one_of(MONTH_COLUMN, months_by_table[table])
            )
            self.namespace.replace_partitions(table, output_df, MONTH_COLUMN)

        self._withdraw(self.published_table, months_by_table[self.held_table])
        run_concurrently(self.namespace.spark, write_partitions, months_by_table)
        self._withdraw(self.held_table, months_by_table[self.published_table])
        self._store_verdicts(
            create_local_dataframe(
                self.namespace.spark, verdict_rows, verdicts_df.schema
            )
        )

    def report(self) -> DataFrame:
        """Return the stored verdicts with `published_rows` and `held_rows` counted from storage."""
        tables = {"published_rows": self.published_table, "held_rows": self.held_table}
        stored_df = union_all(
            self.namespace.read(table).select(
                MONTH_COLUMN, *alias_columns(**{column: "1"})
            )
            for column, table in tables.items()
        )
        counts_df = stored_df.groupBy(MONTH_COLUMN).agg(
            *alias_columns(**{column: sum_where(column) for column in tables})
        )
        return (
            self.namespace.read(self.verdict_table)
            .join(counts_df, MONTH_COLUMN, "left")
            .fillna(0)
        )

    def _withdraw(self, table: str, months: Iterable[date]) -> None:
        if self.namespace.has(table):
            existing_months_df = (
                self.namespace.read(table)
                .filter(is_one_of(MONTH_COLUMN, months))
                .select(MONTH_COLUMN)
            )
            for (month,) in existing_months_df.distinct().collect():
                self.namespace.empty_partition(table, MONTH_COLUMN, month)

    def _store_verdicts(self, verdicts_df: DataFrame) -> None:
        if self.namespace.has(self.verdict_table):
            existing_df = self.namespace.read(self.verdict_table)
            verdicts_df = upsert(existing_df, verdicts_df, [MONTH_COLUMN]).drop(
                "merge_action"
            )
        self.namespace.replace(self.verdict_table, verdicts_df.coalesce(1))
