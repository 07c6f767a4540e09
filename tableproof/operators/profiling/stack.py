"""Value frequency counts across multiple columns and tables, shuffling each value once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tableproof.functions.expressions import literal, alias_columns, quoted
from tableproof.operators.frames import union_all
from tableproof.operators.grouping import aggregate_in_partitions

TIME_TYPES = (TimestampType, TimestampNTZType)

# Types for which min and max are meaningful column statistics.
BOUNDED_TYPES = (NumericType, DateType, *TIME_TYPES)

_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class StackedColumn:
    """Metadata for the source column identified by a `column_id`."""

    table_name: str
    column_name: str
    column_position: int
    data_type: str
    is_bounded: bool


class ColumnStack:
    """Multiple tables unpivoted into one long-format DataFrame with a row per cell.

    Each row has a `column_id` and one value column (slot) per data type. Only the slot matching
    the cell's type is populated, so values are grouped and sorted in their native type:
    `['a, b']` differs from `['a', 'b']`, -0.0 equals 0.0, and 2 sorts before 10. Only the few
    values shown in a report are cast to strings.

    The `carry` columns are not unpivoted; they are repeated for each cell of their source row.
    Callers that do not display values can set `digest_long` to replace long string and binary
    values with the SHA-256 of their full content before the shuffle.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        carry: Sequence[str] = (),
        digest_long: bool = False,
    ) -> None:
        self._digest_long = digest_long
        self.columns: list[StackedColumn] = []
        self.slots: dict[DataType, str] = {}
        self.cells = union_all(
            self._stack(name, df, carry) for name, df in tables.items()
        )

    @property
    def is_null(self) -> str:
        """SQL predicate that is true when the cell is null."""
        return (
            "(" + " AND ".join(f"{slot} IS NULL" for slot in self.slots.values()) + ")"
        )

    @property
    def text(self) -> str:
        """SQL expression for the cell as a string, with binary values hex-encoded."""
        string_exprs = [
            f"hex({slot})" if isinstance(data_type, BinaryType) else f"string({slot})"
            for data_type, slot in self.slots.items()
        ]
        return f"coalesce({', '.join(string_exprs)})"

    @property
    def number(self) -> str:
        """SQL expression for the cell as a double, or null for non-numeric types."""
        double_exprs = [f"double({slot})" for slot in self.slots_of(NumericType)]
        return f"coalesce({', '.join([*double_exprs, 'double(NULL)'])})"

    @property
    def bounded_slots(self) -> list[str]:
        """Names of the numeric, date and timestamp slots."""
        return self.slots_of(*BOUNDED_TYPES)

    def slots_of(self, *types: type) -> list[str]:
        """Return the names of the slots matching any of the given data types."""
        return [
            slot
            for data_type, slot in self.slots.items()
            if isinstance(data_type, types)
        ]

    def bound_text(self, template: str) -> str:
        """Build SQL for a column bound as a string, applying `template` to each bounded `{slot}`."""
        bounds = [
            f"string({template.format(slot=slot)})" for slot in self.bounded_slots
        ]
        return f"coalesce({', '.join([*bounds, 'string(NULL)'])})"

    def attribute(self, name: str) -> str:
        """Build a SQL expression that looks up a `StackedColumn` field by `column_id`."""
        return (
            f"{literal([getattr(column, name) for column in self.columns])}[column_id]"
        )

    def frequencies(self, by: Sequence[str] = (), **aggregations: str) -> DataFrame:
        """Aggregate by column and value, including nulls. Computes `row_count` by default."""
        keys = [*by, "column_id", *self.slots.values()]
        aggregations = aggregations or {"row_count": "count(*)"}
        return aggregate_in_partitions(self.cells, "column_id", keys, **aggregations)

    def padded(self, frequencies: DataFrame) -> DataFrame:
        """Add a zero-count row per column so that columns of empty tables are still reported."""
        keys = {"column_id", *self.slots.values()}
        zeros = {name: "0L" for name in frequencies.columns if name not in keys}
        ids = frequencies.sparkSession.range(0, len(self.columns), numPartitions=1)
        return union_all(
            [frequencies, ids.select(*alias_columns(column_id="int(id)", **zeros))]
        )

    def described(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Replace `column_id` with the table name, column name and any extra `attributes`."""
        names = ("table_name", "column_name", *attributes)
        metadata_columns = alias_columns(
            **{name: self.attribute(name) for name in names}
        )
        return df.select(*metadata_columns, "*").drop("column_id")

    def _stack(self, table_name: str, df: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Unpivot a table, renaming columns by position to handle arbitrary or duplicate names."""
        positional_names = [f"_column_{index}" for index in range(len(df.columns))]
        passthrough_exprs, cells = [], []
        for index, field in enumerate(df.schema):
            if field.name in carry:
                passthrough_exprs.append(
                    f"{positional_names[index]} AS {quoted(field.name)}"
                )
                continue
            value, slot_type = _grouping_expression(
                positional_names[index], field.dataType
            )
            if self._digest_long:
                value = _hash_if_long(value, slot_type)
            slot = self.slots.setdefault(slot_type, f"_slot_{len(self.slots)}")
            cells.append((len(self.columns), slot, value))
            is_bounded = isinstance(field.dataType, BOUNDED_TYPES)
            data_type = field.dataType.simpleString()
            self.columns.append(
                StackedColumn(table_name, field.name, index + 1, data_type, is_bounded)
            )
        if not cells:
            raise ValueError(f"table {table_name} has no columns to profile")
        slots = list(dict.fromkeys(slot for _, slot, _ in cells))
        stack_args = [
            ", ".join(
                [
                    str(column_id),
                    *(value if slot == cell_slot else "NULL" for slot in slots),
                ]
            )
            for column_id, cell_slot, value in cells
        ]
        stacked_df = df.toDF(*positional_names).selectExpr(
            *passthrough_exprs,
            f"stack({len(cells)}, {', '.join(stack_args)}) AS (_id, {', '.join(slots)})",
        )
        # A non-nullable id keeps inferred join filters from being pushed into the downstream
        # aggregate, so all consumers of that aggregate can reuse one shuffle.
        return stacked_df.selectExpr("coalesce(_id, -1) AS column_id", "*").drop("_id")


def _grouping_expression(value: str, data_type: DataType) -> tuple[str, DataType]:
    """Return the SQL expression and data type used to group a column's values."""
    if isinstance(data_type, IntegralType):
        return f"bigint({value})", LongType()
    if isinstance(data_type, VariantType):
        return f"to_json({value})", StringType()
    if isinstance(data_type, (StringType, NullType)):
        return f"CAST({value} AS STRING COLLATE UTF8_BINARY)", StringType()
    return value, data_type


def _hash_if_long(value: str, data_type: DataType) -> str:
    """Hash long strings and binaries. The rest must be shorter than a digest to avoid collisions."""
    if not isinstance(data_type, (StringType, BinaryType)):
        return value
    digest = f"CAST(sha2({value}, 256) AS {data_type.simpleString()})"
    return f"if(octet_length({value}) >= {_DIGEST_LENGTH}, {digest}, {value})"
