"""Profile the leaf fields of array, map and struct columns."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tableproof.functions.expressions import alias_columns, quoted, sum_where
from tableproof.operators.profiling.stack import ColumnStack


def profile_nested(df: DataFrame) -> DataFrame:
    """Return one profile row per leaf `field_path` in the nested columns, at any depth.

    A slot is one occurrence of a leaf field: `tags[]` has one per array element, and
    `size.width` has one per row. Maps are treated as arrays of `key`/`value` structs. A slot is
    null if its value or a parent struct is null. `filled_rows` counts input rows with at least
    one non-null value at the path. `top_value` is the most frequent value, with ties broken by
    ascending string value.
    """
    dfs_by_path = {
        path: _slots(df, array_expr)
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
        for path, array_expr in _paths(
            field.name, f"array({quoted(field.name)})", field.dataType
        )
    }
    stack = ColumnStack(dfs_by_path, carry=["is_first_value"])
    frequencies_df = stack.frequencies(
        slots="count(*)", first_values="count_if(is_first_value)"
    )
    mode_expr = f"min(struct(-slots AS rarity, {stack.text} AS text)) FILTER (WHERE NOT {stack.is_null})"
    summary_df = (
        stack.padded(frequencies_df)
        .groupBy("column_id")
        .agg(
            *alias_columns(
                slot_count="sum(slots)",
                null_count=sum_where("slots", stack.is_null),
                distinct_count=f"count_if(NOT {stack.is_null})",
                filled_rows="sum(first_values)",
                top_value=f"({mode_expr}).text",
                top_count=f"coalesce(-({mode_expr}).rarity, 0)",
            )
        )
    )
    field_path = alias_columns(field_path=stack.attribute("table_name"))
    return summary_df.select(*field_path, "*").drop("column_id")


def _paths(
    path: str, array_expr: str, data_type: DataType
) -> Iterator[tuple[str, str]]:
    """Yield each leaf path with an expression for the array of a row's values at that path.

    `array_expr` must evaluate to an array of `data_type`.
    """
    match data_type:
        case StructType():
            for field in data_type:
                field_expr = f"({array_expr}).{quoted(field.name)}"
                yield from _paths(f"{path}.{field.name}", field_expr, field.dataType)
        case ArrayType():
            yield from _paths(
                f"{path}[]",
                f"flatten(array_compact({array_expr}))",
                data_type.elementType,
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            entries_expr = f"transform({array_expr}, pairs -> map_entries(pairs))"
            yield from _paths(path, entries_expr, ArrayType(entry_type))
        case _:
            yield path, array_expr


def _slots(df: DataFrame, array_expr: str) -> DataFrame:
    """Explode `array_expr`, flagging the first non-null value from each input row.

    The flag allows input rows to be counted without a row key.
    """
    first_non_null_index = (
        "array_position(transform(slots, slot -> slot IS NOT NULL), true) - 1"
    )
    return (
        df.selectExpr(f"{array_expr} AS slots")
        .selectExpr("slots", f"{first_non_null_index} AS first_index")
        .selectExpr("first_index", "posexplode(slots) AS (index, value)")
        .selectExpr("value", "index = first_index AS is_first_value")
    )
