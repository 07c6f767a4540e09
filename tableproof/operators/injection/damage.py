"""Define mutations for defect injection and apply them to rows that match a condition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from tableproof.functions.expressions import literal, alias_columns, quoted


@dataclass(frozen=True)
class RewriteColumn:
    """Replace a column with a SQL expression; `reads` lists the other columns it references."""

    column: str
    expression: str
    reads: tuple[str, ...] = ()

    def new_value(self, df: DataFrame) -> Column:
        """Return the mutated value, cast to the column's original type to preserve the schema."""
        return expr(self.expression).cast(df.schema[self.column].dataType)

    def changes(self, df: DataFrame) -> Column:
        """Return a condition that is true for rows the mutation would change."""
        return ~self.new_value(df).eqNullSafe(expr(quoted(self.column)))

    def columns(self, key: str) -> tuple[str, ...]:
        """Return the columns in which the defect can be detected."""
        return (self.column, *self.reads)


@dataclass(frozen=True)
class DuplicateRow:
    """Add one exact duplicate of the original, unmutated row."""

    def changes(self, df: DataFrame) -> Column:
        """Return a true literal, since adding a duplicate always changes the table."""
        return lit(True)

    def columns(self, key: str) -> tuple[str, ...]:
        """Return the key column, since the defect appears as a duplicate key."""
        return (key,)


Mutation = RewriteColumn | DuplicateRow


def set_value(column: str, value: object) -> RewriteColumn:
    """Overwrite a column with a literal, e.g. null, a negative number, an unknown key or invalid text."""
    return RewriteColumn(column, literal(value))


def shift_time(column: str, days: int, source: str | None = None) -> RewriteColumn:
    """Set a timestamp column to `source` (by default, itself) offset by `days`. Nulls propagate."""
    shifted_expr = f"{quoted(source or column)} + make_dt_interval({days})"
    return RewriteColumn(column, shifted_expr, reads=(source,) if source else ())


def apply_mutations(
    df: DataFrame,
    mutations: Sequence[tuple[Mutation, str]],
    copy_flag: str | None = None,
) -> DataFrame:
    """Apply each mutation to the rows matching its SQL condition, in one pass with no shuffle.

    Conditions are evaluated on the original row, so a mutation cannot affect which rows later ones
    target. Rewrites are applied in order, each to the result of the previous ones. `copy_flag` names
    an optional boolean output column that marks the duplicates. Supports streaming DataFrames.
    """
    flag_exprs = {
        f"_hit_{index}": f"coalesce({condition}, false)"
        for index, (_, condition) in enumerate(mutations)
    }
    flagged_mutations = list(zip(flag_exprs, (mutation for mutation, _ in mutations)))
    copy_counts = [
        f"int({flag})"
        for flag, mutation in flagged_mutations
        if isinstance(mutation, DuplicateRow)
    ]
    copy_no_expr = (
        f"explode(sequence(0, {' + '.join(copy_counts)}))" if copy_counts else "0"
    )
    mutated_df = df.select("*", *alias_columns(**flag_exprs)).selectExpr(
        "*", f"{copy_no_expr} AS _copy_no"
    )
    for flag, mutation in flagged_mutations:
        if isinstance(mutation, RewriteColumn):
            mutated_value = when(
                expr(f"{flag} AND _copy_no = 0"), mutation.new_value(df)
            )
            mutated_df = mutated_df.withColumn(
                mutation.column, mutated_value.otherwise(expr(quoted(mutation.column)))
            )
    copy_flag_exprs = [f"_copy_no > 0 AS {quoted(copy_flag)}"] if copy_flag else []
    return mutated_df.selectExpr(*map(quoted, df.columns), *copy_flag_exprs)
