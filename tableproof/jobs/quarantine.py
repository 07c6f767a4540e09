"""Split related tables into accepted and quarantined rows, enforcing referential integrity."""

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tableproof.errors import VerificationError
from tableproof.functions.expressions import any_of, first_match, alias_columns, quoted
from tableproof.operators.checks.relations import ForeignKey, count_orphans
from tableproof.operators.frames import cached
from tableproof.operators.joins import lookup_join
from tableproof.session import run_concurrently
from tableproof.sources.namespace import Namespace


def accepted_name(table: str) -> str:
    """Return the name of the table that stores the accepted rows of `table`."""
    return f"{table}_accepted"


def quarantine_name(table: str) -> str:
    """Return the name of the table that stores the rejected rows of `table`."""
    return f"{table}_quarantine"


def split_tables(
    namespace: Namespace,
    tables: Mapping[str, DataFrame],
    defect_conditions: Mapping[str, str],
    foreign_keys: Sequence[ForeignKey],
) -> None:
    """Write each table's accepted rows and quarantine the rest with their `outcome`.

    The first applicable rejection reason is used: `own_defect` (the row matches its table's
    defect condition), `parent_missing` (no parent row has its key) or `parent_rejected` (no
    matching parent row was accepted). Tables are processed in topological order, parents first,
    so rejections cascade to any depth.
    """

    def split_table(table: str) -> None:
        table_foreign_keys = [fk for fk in foreign_keys if fk.child == table]
        classified_df = _classify_rows(
            namespace,
            tables[table],
            defect_conditions.get(table, "false"),
            table_foreign_keys,
        )
        with cached(classified_df):
            namespace.write_all(
                {
                    accepted_name(table): classified_df.filter(
                        "outcome = 'accepted'"
                    ).drop("outcome"),
                    quarantine_name(table): classified_df.filter(
                        "outcome <> 'accepted'"
                    ),
                }
            )

    sorter = TopologicalSorter({table: () for table in tables})
    for fk in foreign_keys:
        sorter.add(fk.child, fk.parent)
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        run_concurrently(namespace.spark, split_table, ready_tables)
        sorter.done(*ready_tables)
    if foreign_keys:
        _require_no_orphans(namespace, tables, foreign_keys)


def read_outcomes(namespace: Namespace, table: str) -> DataFrame:
    """Read a split table's accepted and quarantined rows with their `outcome`."""
    accepted_df = namespace.read(accepted_name(table)).select(
        "*", *alias_columns(outcome="'accepted'")
    )
    return accepted_df.unionByName(namespace.read(quarantine_name(table)))


def _classify_rows(
    namespace: Namespace,
    df: DataFrame,
    defect_condition: str,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    joined_df = df
    flag_columns = [f"_parent_{index}_accepted" for index in range(len(foreign_keys))]
    for fk, flag in zip(foreign_keys, flag_columns):
        parent_status_df = (
            read_outcomes(namespace, fk.parent)
            .groupBy(*alias_columns(**{fk.column: quoted(fk.parent_key)}))
            .agg(*alias_columns(**{flag: "bool_or(outcome = 'accepted')"}))
        )
        joined_df = lookup_join(joined_df, parent_status_df, fk.column, keys_like=df)
    outcome_expr = first_match(
        {
            "own_defect": defect_condition,
            "parent_missing": any_of(f"{flag} IS NULL" for flag in flag_columns),
            "parent_rejected": any_of(f"NOT {flag}" for flag in flag_columns),
        },
        otherwise="accepted",
    )
    return joined_df.select(
        *map(quoted, df.columns), *alias_columns(outcome=outcome_expr)
    )


def _require_no_orphans(
    namespace: Namespace,
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> None:
    accepted_tables = {table: namespace.read(accepted_name(table)) for table in tables}
    failed_checks = (
        count_orphans(accepted_tables, foreign_keys).filter("NOT passed").collect()
    )
    if failed_checks:
        table_names = ", ".join(
            accepted_name(check.child_table) for check in failed_checks
        )
        raise VerificationError(
            f"accepted rows lack an accepted parent in: {table_names}"
        )
